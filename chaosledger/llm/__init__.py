"""Operators that prepare text for training language models: sharding,
fingerprints, toxicity and quality models, site trust, byte-pair encoding,
line rules, near-duplicate removal, source mixing and subword scoring.

Each module holds one operator with a general interface over DataFrames and
one job that applies it to a folder of tables.
"""

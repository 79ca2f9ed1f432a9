"""Prepares a corpus for training: drops toxic documents, cleans the others
line by line, keeps one of each group of near duplicates, mixes sources to
their weights and encodes the texts.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the
last return the columns of documents. A stage reads what the one before it
has written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaosledger.llm import bpe, line_rules, mixing, simhash, toxicity
from chaosledger.llm.tables import read, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """docs without the texts that a model of the folder's labels finds toxic."""
    return toxicity.drop_toxic(docs, read(spark, folder, "labels"))


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """docs without bad lines, and without documents that are mostly such lines."""
    return line_rules.keep_clean(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints of 3-word shingles are
    linked by 2 bits or fewer."""
    return simhash.one_of_each(docs, 3, 2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that fit the sources' token budgets, each once."""
    return mixing.keep_mixture(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_tokens, ids, text): token ids and the text decoded from them."""
    tokenizer = bpe.default_tokenizer()
    return (bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
            .select("doc_id", F.size("ids").alias("n_tokens"), "ids", "text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_clean),
    ("SimHash near-dedup", one_of_each),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result over the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

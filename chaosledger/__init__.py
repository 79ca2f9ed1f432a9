"""chaosledger: a Spark-native ledger for failure-injection test runs.

It cleans incoming run records, checks them against the raw layer's
constraints, loads them through raw, staging and mart layers with
idempotent inserts and upserts, and reports uptime, mean time to recovery
and recovery-time-objective compliance. Every operator is a DataFrame
transformation built from Spark's own expressions.
"""

__all__ = ["entrypoints", "functions", "operators", "plans", "schemas", "session", "sources",
           "streaming"]

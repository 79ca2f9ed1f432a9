"""Families of similar error messages.

Messages are compared by the words in them. Numbers, punctuation and repeats
don't count, so a trace's depth or a changing port leaves a message the same.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaosledger.operators.cleaning import CLEAN_RUNS_SQL
from chaosledger.plans.components import connected
from chaosledger.plans.store import checkpointed

# Smaller than any gap between a share of words and a limit that it misses.
ROUNDING = 1e-9


def message_words(message: str) -> Column:
    """The different words of a text: unbroken sequences of letters in any case."""
    found = F.regexp_extract_all(message, F.lit(r"\p{L}+"), F.lit(0))
    return F.array_distinct(F.transform(found, F.upper))


def _digest(words: Column, seed: int) -> Column:
    """64 bits of a set of words, whatever their order. Applying a word's hash
    once more takes the word out."""
    return F.aggregate(words, F.lit(0).cast("bigint"), lambda bits, w: bits.bitwiseXOR(F.xxhash64(F.lit(seed), w)))


def one_word_apart(sets: DataFrame, min_shared: float) -> DataFrame:
    """Links (a, b) from each word set to what is left of it without one of its words.

    Sets that differ in one word so meet in a value between them. With n of
    them there are n links for each word, where pairs would be n * n.
    """
    n = F.size("words")
    rest = F.transform("words", lambda w: F.struct(*[
        F.col(f"id.{half}").bitwiseXOR(F.xxhash64(F.lit(seed), w)).alias(half) for seed, half in enumerate(("x", "y"))]))
    return sets.filter((n - 1) / (n + 1) >= min_shared).select(F.col("id").alias("a"), F.explode(rest).alias("b"))


def shared_words(sets: DataFrame, min_shared: float) -> DataFrame:
    """Links (a, b) between the components of sets with enough words in common.

    Two such sets share one of their rarest words, so only these are compared:
    as many as a set can lack, and one more. Words whose sets are all in one
    component already are left out.
    """
    every = sets.select("*", F.explode("words").alias("word"))
    rarity = every.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("least"), F.max("component").alias("most"))
    size = F.size("words")
    ranked = (every.join(rarity, "word").groupBy("id").agg(
        F.first("component").alias("component"), F.first("words").alias("words"),
        F.sort_array(F.collect_list(F.struct("n", "word", (F.col("least") != F.col("most")).alias("mixed")))).alias("rarest")))
    rare = ranked.select("component", "words", F.explode(F.slice(
        "rarest", F.lit(1), (size - F.ceil(size * min_shared - ROUNDING) + 1).cast("int"))).alias("rare"))
    rare = checkpointed(rare.filter("rare.mixed").select("component", "words", F.col("rare.word").alias("word")))
    a, b = (rare.select("word", F.col("component").alias(x), F.col("words").alias(f"words_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("words_a", "words_b"))
    alike = shared / (F.size("words_a") + F.size("words_b") - shared) >= min_shared
    return a.join(b, "word").filter((F.col("a") < F.col("b")) & alike).select("a", "b").distinct()


def error_families(runs: DataFrame, min_shared: float = 0.7) -> DataFrame:
    """Failed runs by families of similar error messages.

    Two messages are linked if the words they share are at least min_shared of
    the different words in both, and a family is all that links join. Messages
    without words are one family. Equal messages are counted first, and equal
    word sets are compared once; sets have digests of 128 bits, and equal
    digests count as equal sets.
    """
    if not 0 < min_shared <= 1:
        raise ValueError("min_shared must be above 0 and at most 1")
    counts = checkpointed(runs.filter("status = 'failed' AND error_message IS NOT NULL").groupBy("error_message", "app_id").agg(
        F.count(F.lit(1)).alias("failed_runs"), F.sum("duration_ms").alias("recovery_ms")))
    messages = checkpointed(counts.select("error_message").distinct().withColumn("words", message_words("error_message")).select(
        "error_message", "words", F.struct(_digest(F.col("words"), 0).alias("x"), _digest(F.col("words"), 1).alias("y")).alias("id")))
    sets = messages.groupBy("id").agg(F.first("words").alias("words"))
    near = connected(one_word_apart(sets, min_shared))
    sets = checkpointed(sets.join(near, "id", "left").withColumn("component", F.coalesce("component", "id")))
    joined = connected(shared_words(sets, min_shared)).selectExpr("id component", "component family")
    families = sets.join(joined, "component", "left").select("id", F.coalesce("family", "component").alias("family"))
    named = checkpointed(counts.join(messages.select("error_message", "id"), "error_message").join(families, "id").drop("id"))
    by_message = named.groupBy("family", "error_message").agg(F.sum("failed_runs").alias("failed_runs"), F.sum("recovery_ms").alias("recovery_ms"))
    most = F.min(F.struct(-F.col("failed_runs"), "error_message"))["error_message"]
    return (by_message.groupBy("family").agg(
        most.alias("example_message"), F.count(F.lit(1)).alias("messages"), F.sum("failed_runs").alias("failed_runs"),
        F.sum("recovery_ms").alias("recovery_ms"))
        .join(named.groupBy("family").agg(F.count_distinct("app_id").alias("applications")), "family")
        .select("example_message", "messages", "failed_runs", "applications", "recovery_ms"))


# Expected-result SQL (DuckDB) over view run_events: every pair of word sets is compared.
ERROR_FAMILIES_SQL = (
    "WITH RECURSIVE f AS (SELECT *, list_sort(list_distinct(list_transform(regexp_extract_all(error_message, '\\p{L}+'),"
    f" lambda w: upper(w)))) AS words FROM ({CLEAN_RUNS_SQL}) WHERE status = 'failed' AND error_message IS NOT NULL),"
    " s AS (SELECT DISTINCT words FROM f),"
    " l AS (SELECT a.words AS a, b.words AS b FROM s a, s b WHERE a.words = b.words OR len(list_intersect(a.words, b.words))"
    " >= 0.7 * len(list_distinct(a.words || b.words))),"
    " r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a),"
    " g AS (SELECT a AS words, min(b) AS family FROM r GROUP BY a),"
    " m AS (SELECT family, error_message, count(*) AS n FROM f JOIN g USING (words) GROUP BY ALL),"
    " e AS (SELECT family, first(error_message ORDER BY n DESC, error_message) AS example_message FROM m GROUP BY family)"
    " SELECT any_value(example_message) AS example_message, count(DISTINCT error_message) AS messages, count(*) AS failed_runs,"
    " count(DISTINCT app_id) AS applications, CAST(sum(duration_ms) AS BIGINT) AS recovery_ms"
    " FROM f JOIN g USING (words) JOIN e USING (family) GROUP BY family"
)

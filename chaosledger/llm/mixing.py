"""Mixing sources to target weights by hierarchical budgets.

A token budget is handed down a tree such as domain, language, source. Each
node splits its share among its children by weight; a child that has less
text than its share gives the rest back to its siblings, and only what a
whole branch can't use goes to the branches beside it. A leaf takes its
budget as whole epochs and then the start of the next epoch, each epoch being
a random order of its own that the seed fixes. The start ends before or after
the document that crosses the budget, whichever is nearer.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chaosledger.llm.tables import free_name, partitions, read, saved

LEVELS = ("domain", "lang", "source")
# Relative weights of named children; all others have weight 1.
WEIGHTS = {"domain": {"prose": 9.0, "table": 1.0},
           "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}
# The budget as a share of all tokens.
BUDGET = 0.8
MAX_EPOCHS = 4
SEED = 17


def content_domain(text: Column) -> Column:
    """The kind of content: table if cells stand between bars, else prose."""
    return F.when(text.contains(" | "), "table").otherwise("prose")


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    named = weights.get(level, {})
    if not named:
        return F.lit(1.0)
    pairs = F.create_map(*[F.lit(x) for pair in named.items() for x in pair])
    return F.coalesce(F.element_at(pairs, F.col(level)), F.lit(1.0))


def share_out(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]],
              budget: Column | float, max_epochs: int) -> DataFrame:
    """leaves (levels, tokens) with `budget`: the tokens that each should give.

    A leaf can give max_epochs times its tokens. Children of a node get equal
    multiples of their weights, but none more than it can give. A weight of
    zero or less gives nothing. Budgets add up to the whole budget if the
    leaves can give it. levels must not be null.
    """
    above = None
    for depth, level in enumerate(levels):
        path = list(levels[:depth + 1])
        nodes = (leaves.groupBy(*path).agg((F.sum("tokens") * max_epochs).cast("double").alias("most"))
                 .withColumn("weight", F.greatest(_weight(level, weights), F.lit(0.0))))
        # A positive weight somewhere above every leaf is needed to give.
        nodes = nodes.withColumn("most", F.when(F.col("weight") > 0, F.col("most")).otherwise(0.0))
        parent = path[:-1]
        nodes = (nodes.join(above, parent) if above is not None
                 else nodes.withColumn("given", F.lit(budget).cast("double")))
        # In order of most / weight, children are full up to some point, and
        # the others divide the rest of the parent's budget by weight.
        group = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        up_to = group.orderBy("fill", level).rowsBetween(Window.unboundedPreceding, 0)
        nodes = (nodes.withColumn("fill", F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(0.0))
                 .withColumn("later", F.sum("weight").over(group) - F.sum("weight").over(up_to))
                 .withColumn("full", F.sum("most").over(up_to) + F.col("fill") * F.col("later") <= F.col("given"))
                 .withColumn("rest", F.col("given") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(group))
                 .withColumn("open", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(group)))
        share = F.when(F.col("full"), F.col("most")).otherwise(
            F.least("most", F.col("rest") * F.col("weight") / F.col("open")))
        above = nodes.select(*path, share.alias("given"))
    return leaves.join(above.withColumnRenamed("given", "budget"), list(levels))


def _place(seed: int, epoch: Column, key: Column) -> Column:
    """A document's place in an epoch; copies of a row have the same place."""
    return F.xxhash64(F.lit(seed) + epoch, key)


def _cut(sized: DataFrame, leaves: DataFrame, levels: list[str], seed: int) -> DataFrame:
    """(levels, last): the place up to which a leaf's documents come nearest to
    `left` tokens (null: none do).

    Totals are taken by leaf and slice of the order, so no leaf is ever in one
    task; only the slice in which a budget ends is gone through document by
    document.
    """
    n = partitions(sized.sparkSession)
    placed = (sized.join(leaves, levels).withColumn("place", _place(seed, F.col("epochs"), F.col("key")))
              .withColumn("part", F.floor((F.shiftright("place", 32) + (1 << 31)) * n / float(1 << 32))))
    by_part = Window.partitionBy(*levels).orderBy("part")
    parts = (placed.groupBy(*levels, "part").agg(F.sum("tokens").alias("sum"), F.max("place").alias("end"),
                                                 F.first("left").alias("left"))
             .withColumn("start", F.sum("sum").over(by_part) - F.col("sum")).withColumn("before", F.lag("end").over(by_part)))
    parts = saved(parts, "mix-parts")
    ending = parts.filter("start <= left and start + sum > left").select(*levels, "part", "start")
    inside = (Window.partitionBy(*levels, "part").orderBy("place")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    cut = lambda total, place: F.struct(F.abs(total - F.col("left")).alias("off"), F.col(place).alias("last")).alias("cut")
    ways = (parts.select(*levels, F.explode(F.array(cut(F.col("start"), "before"), cut(F.col("start") + F.col("sum"), "end"))).alias("cut"))
            .unionByName(placed.join(ending, [*levels, "part"])
                         .select(*levels, cut(F.col("start") + F.sum("tokens").over(inside), "place"))))
    return ways.groupBy(*levels).agg(F.min("cut").alias("cut")).select(*levels, "cut.last")


def plan_mixture(sized: DataFrame, levels: list[str], weights: dict[str, dict[str, float]],
                 budget: float, max_epochs: int, seed: int) -> DataFrame:
    """(levels, epochs, last): how many whole epochs each leaf gives, and the
    place up to which it gives the next one (null: nothing of it).

    sized has the levels, `key` and `tokens`.
    """
    leaves = saved(sized.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), "mix-leaves")
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    given = share_out(leaves, levels, weights, budget * total, max_epochs)
    epochs = F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)) + 1e-9)
    plan = saved(given.withColumn("epochs", epochs.cast("int")).select(
        *levels, "epochs", (F.col("budget") - F.col("epochs") * F.col("tokens")).alias("left")), "mix-plan")
    last = _cut(sized, plan.filter(F.col("epochs") < max_epochs), levels, seed)
    return saved(plan.drop("left").join(last, levels, "left"), "mixture")


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]],
        budget: float, max_epochs: int, seed: int) -> DataFrame:
    """docs with `tokens` (its words) and `epochs` (how often the mixture has
    the row), for the rows that it has.

    levels maps each level of the tree, from the top, to its column. Nulls are
    a child of their own named "none". A leaf misses its budget by half of its
    longest document at most. Equal rows are taken together.
    """
    names = {x: free_name(docs, x) for x in (*levels, "key", "tokens", "epochs", "last")}
    text = F.coalesce("text", F.lit(""))
    full = docs.select(
        "*", *[F.coalesce(c.cast("string"), F.lit("none")).alias(f"_mix_{x}") for x, c in levels.items()],
        F.xxhash64("doc_id", text).alias("_mix_key"), F.regexp_count(text, F.lit(r"\S+")).alias("_mix_tokens"))
    short = [*levels, "key", "tokens"]
    sized = saved(full.select(*[F.col(f"_mix_{x}").alias(x) for x in short]), "mix-sizes")
    plan = plan_mixture(sized, list(levels), weights, budget, max_epochs, seed)
    plan = plan.select(*[F.col(x).alias(f"_mix_{x}") for x in plan.columns])
    place = _place(seed, F.col("_mix_epochs"), F.col("_mix_key"))
    times = F.col("_mix_epochs") + F.coalesce(place <= F.col("_mix_last"), F.lit(False)).cast("int")
    return (full.join(plan, [f"_mix_{x}" for x in levels]).withColumn("_mix_epochs", times)
            .filter("_mix_epochs > 0")
            .select(*docs.columns, *[F.col(f"_mix_{x}").alias(names[x]) for x in (*levels, "tokens", "epochs")]))


def document_levels() -> dict[str, Column]:
    return {"domain": content_domain(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}


def keep_mixture(docs: DataFrame) -> DataFrame:
    """The rows of docs that a mixture without repeated epochs has."""
    return mix(docs, document_levels(), WEIGHTS, BUDGET, 1, SEED).select(*docs.columns)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the mixture, with their place in the tree and epochs."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    mixed = mix(docs.withColumnsRenamed({"lang": "_lang", "source": "_source"}),
                {"domain": content_domain(F.col("text")), "lang": F.col("_lang"), "source": F.col("_source")},
                WEIGHTS, BUDGET, MAX_EPOCHS, SEED)
    return mixed.select("doc_id", *LEVELS, "tokens", "epochs")

"""Connected components of links of any number, by randomised contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaosledger.plans.store import checkpointed


def connected(links: DataFrame) -> DataFrame:
    """(id, component) for every value in the links' columns a and b.

    Values that are joined by links, directly or through others, have the same
    component, which is one of them. In each round every value moves to the
    first of itself and its neighbours in a random order. What is left of a
    component stays connected and shrinks by a constant share on average, so
    the rounds grow with the logarithm of its size, whatever its shape.
    """
    links, moves = checkpointed(links.select("a", "b").filter("a != b").distinct()), []
    nothing = links.selectExpr("a id", "a component").limit(0)
    while not links.isEmpty():
        place = [F.struct(F.xxhash64(F.lit(len(moves)), c).alias("place"), F.col(c).alias("to")) for c in "ab"]
        both = links.select(F.col("a").alias("id"), place[1].alias("near")).union(
            links.select(F.col("b").alias("id"), place[0].alias("near")))
        own = F.struct(F.xxhash64(F.lit(len(moves)), "id").alias("place"), F.col("id").alias("to"))
        moves.append(checkpointed(both.groupBy("id").agg(F.min("near").alias("near"))
                                  .select("id", F.least(own, "near")["to"].alias("to"))))
        links = checkpointed(links.join(moves[-1].selectExpr("id a", "to a_to"), "a").join(moves[-1].selectExpr("id b", "to b_to"), "b")
                             .filter("a_to != b_to").selectExpr("a_to a", "b_to b").distinct())
    found = nothing
    for move in reversed(moves):
        found = move.join(found.withColumnRenamed("id", "to"), "to", "left").select("id", F.coalesce("component", "to").alias("component"))
    return found

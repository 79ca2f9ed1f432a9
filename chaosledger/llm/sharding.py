"""Even shards that keep linked documents together.

Balanced label propagation: documents start in random shards and move, round
by round, to the shard that holds most of their neighbours, as far as that
shard has room. Documents that leave a shard make room in it, so groups can
swap between full shards. Rounds go on until no fewer documents are apart from
their neighbours. Unlinked documents fill what is left, so that the shards'
counts differ by one at most. DataFrame functions only.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaosledger.llm.tables import (fraction, join_by_frequent_key, partitions, read,
                                    running_total, saved)


# While groups move, a shard may exceed its quota by this share; the last step
# evens shards out by whole groups.
SLACK = 0.02
# Moves are partly random, so one round without gain doesn't end them.
ROUNDS_WITHOUT_GAIN = 2


def _numbers(values: list) -> Column:
    return F.array(*[F.lit(v).cast("bigint") for v in values])


def _pick(values: Column, index: Column) -> Column:
    return F.element_at(values, (index + 1).cast("int"))


def _counts(df: DataFrame, shard: str, n_shards: int) -> list[int]:
    """Rows in each shard: as many numbers as there are shards."""
    found = {r[0]: r[1] for r in df.groupBy(shard).count().collect()}
    return [found.get(s, 0) for s in range(n_shards)]


def _wishes(state: DataFrame, quota: int, step: int, total: int) -> DataFrame:
    """Where linked documents (node, links, shard) want to be: `to`.

    A link's homes are the shards with most of its members: one, or as many
    as its members fill. A member elsewhere asks to move to a home. A document
    follows its link with most members: `link`, which has `members`. Equal
    `mover` should move together: members of a link with one home.
    """
    members = state.select("node", "shard", F.explode("links").alias("link"))
    rank = F.struct((-F.col("n")).alias("n"), F.xxhash64("link", "shard", F.lit(step)), "shard")
    homes = (members.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("link").agg(F.sum("n").alias("members"),
                                  F.sort_array(F.collect_list(rank)).alias("ranked"))
             .select("link", "members",
                     F.slice(F.transform("ranked", lambda x: x["shard"]), F.lit(1),
                             F.ceil(F.col("members") / quota).cast("int")).alias("homes")))
    spread = F.size("homes") > 1
    asked = F.when(F.array_contains("homes", F.col("shard")), F.col("shard")).otherwise(
        _pick(F.col("homes"), F.pmod(F.xxhash64("node", F.lit(step)), F.size("homes"))))
    wish = F.struct("members", "link", asked.alias("to"),
                    F.when(spread, F.col("node")).otherwise(F.col("link")).alias("mover"))
    strongest = (join_by_frequent_key(members, homes, "link", "members", total)
                 .groupBy("node").agg(F.first("shard").alias("shard"), F.max(wish).alias("wish"),
                                      F.collect_list("link").alias("links"))
                 .select("node", "shard", "links", "wish.*"))
    return saved(strongest, "shard-wishes")


def shares_let_in(moves: list[tuple[int, int, int]], sizes: list[int], most: list[int]) -> list[float]:
    """The share of its askers that each shard lets in, as large as possible.

    moves: (from, to, askers). No shard is expected to exceed `most`, and who
    leaves makes room: all shares start at 1 and fall until that holds.
    """
    source, to, asking = np.array(moves, np.int64).reshape(-1, 3).T
    n_shards = len(sizes)
    asked = np.maximum(np.bincount(to, asking, n_shards), 1)
    free, shares = np.array(most) - np.array(sizes), np.ones(n_shards)
    while True:
        leaving = np.bincount(source, asking * shares[to], n_shards)
        lower = np.minimum(shares, np.clip((free + leaving) / asked, 0, 1))
        if (shares - lower).max() < 1e-3:
            return lower.tolist()
        shares = lower


def _gather(state: DataFrame, quotas: list[int], total: int) -> DataFrame:
    """state (node, links, shard) after all moves, with `link` and `members`
    of the link that each document follows."""
    quota, most = max(1, min(quotas)), [int(np.ceil(q * (1 + SLACK))) for q in quotas]
    best, fewest, step, without_gain = None, None, 0, 0
    while True:
        wishes = _wishes(state, quota, step, total)
        moves = [tuple(r) for r in wishes.filter("to != shard").groupBy("shard", "to").count().collect()]
        apart = sum(n for _, _, n in moves)
        if best is None or apart < fewest:
            best, fewest, without_gain = wishes, apart, 0
        else:
            without_gain += 1
        if not apart or without_gain == ROUNDS_WITHOUT_GAIN:
            return best
        shares = shares_let_in(moves, _counts(wishes, "shard", len(quotas)), most)
        let_in = fraction(F.col("mover"), F.lit(step)) < _pick(F.array(*map(F.lit, shares)), F.col("to"))
        state = wishes.select("node", "links", F.when(let_in, F.col("to")).otherwise(F.col("shard")).alias("shard"))
        step += 1


def balanced_shards(nodes: DataFrame, n_shards: int) -> DataFrame:
    """nodes with `shard` and `slot`, its place from 0 in the shard.

    nodes has a unique `node` (bigint) and `links` (array of bigint): nodes
    that share a link are neighbours. No pairs of neighbours are built: a
    link with any number of members counts as one row for each shard.
    Shards' counts differ by one at most. An empty table gives no rows.
    """
    total = nodes.count()
    quotas = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    start = F.pmod(F.xxhash64("node"), F.lit(n_shards)).cast("int")
    links = nodes.select("node", F.explode("links").alias("link"))
    shared = links.groupBy("link").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    state = saved(join_by_frequent_key(links, shared, "link", "members", total)
                  .groupBy("node").agg(F.collect_list("link").alias("links"))
                  .withColumn("shard", start), "shard-links")
    state = _gather(state, quotas, total)

    # The last documents of a shard make room first: unlinked ones, then whole
    # groups. Groups too large for one task come first, in no order.
    parts = partitions(nodes.sparkSession)
    part = lambda key: F.pmod(F.xxhash64(key, F.lit(1)), F.lit(parts))
    placed = saved(
        nodes.drop("links").join(state.select("node", F.col("shard").alias("_to"), F.col("link").alias("_link"),
                                              F.col("members").alias("_members")), "node", "left")
        .withColumn("shard", F.coalesce("_to", start))
        .withColumn("_part", F.when(F.col("_to").isNull(), 2 * parts + part("node"))
                    .when(F.col("_members") * parts > total, part("node"))
                    .otherwise(parts + part("_link"))).drop("_to", "_members"), "shard-placed")
    sizes = _counts(placed, "shard", n_shards)
    over, free_from, free_shards, surplus, free = [], [], [], 0, 0
    for s, (n, q) in enumerate(zip(sizes, quotas, strict=True)):
        over.append(surplus - q)
        surplus += max(0, n - q)
        if n < q:
            free_from.append(free)
            free_shards.append(s)
            free += q - n
    ranked = running_total(placed, ["shard"], "_part", ["_link", "node"], F.lit(1), "_rank").drop("_part", "_link")
    stays = F.col("_rank") < _pick(_numbers(quotas), F.col("shard"))
    if not free:
        return ranked.withColumn("slot", F.col("_rank")).drop("_rank")
    seat = F.col("_rank") + _pick(_numbers(over), F.col("shard"))
    gap = F.size(F.filter(_numbers(free_from), lambda x: x <= F.col("_seat"))) - 1
    to = _pick(_numbers(free_shards), F.col("_gap"))
    return (ranked.withColumn("_seat", seat).withColumn("_gap", gap)
            .withColumn("slot", F.when(stays, F.col("_rank")).otherwise(
                F.col("_seat") - _pick(_numbers(free_from), F.col("_gap"))
                + _pick(_numbers(sizes), to)))
            .withColumn("shard", F.when(stays, F.col("shard")).otherwise(to).cast("int"))
            .drop("_rank", "_seat", "_gap"))


def shard_documents(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """Every document's shard, with equal texts as neighbours.

    Null texts count as empty. A text's size is its UTF-8 bytes plus 16.
    """
    text = F.coalesce("text", F.lit(""))
    nodes = saved(read(spark, folder, "documents").select(
        F.monotonically_increasing_id().alias("node"), "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.array(F.xxhash64(text)).alias("links")), "shard-nodes")
    return balanced_shards(nodes, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))

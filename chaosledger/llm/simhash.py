"""Near-duplicate documents by SimHash, found with BK-trees.

A fingerprint is cut into blocks; two fingerprints that differ in few bits
agree on most blocks, so each is sent to every shard named by a choice of
agreeing blocks. A shard keeps its fingerprints in a BK-tree, whose children
are keyed by their distance to the parent, and a search follows only edges
within the radius. The links of all shards are then joined into components.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaosledger.llm.tables import free_name, join_by_frequent_key, partitions, per_text, read, saved
from chaosledger.llm.words import words

# Blocks on which linked fingerprints must agree. With 4 of 4 + 2 blocks a
# shard's fingerprints differ in 22 bits at most: no more than 4 million.
AGREEING_BLOCKS = 4
SHINGLES_AT_ONCE = 1 << 20


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text, as a signed number.

    A bit is set if more than half the shingles' hashes have it. Fewer words
    than a shingle has count as one shingle; without words it is zero.
    """
    found = words(text)
    if not found:
        return 0
    n = max(1, len(found) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = found[at:min(n, at + SHINGLES_AT_ONCE) + shingle_words - 1]
        ends = [part[i:] for i in range(shingle_words)] if len(found) >= shingle_words else [[" ".join(part)]]
        hashes = np.fromiter((xxhash.xxh64_intdigest(" ".join(s), 42) for s in zip(*ends)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.int64)[0])


class BKTree:
    """Distinct fingerprints, each child keyed by its distance to the parent."""

    def __init__(self):
        self.root: tuple[int, dict] | None = None

    def within(self, value: int, radius: int) -> list[int]:
        """The stored fingerprints at most `radius` bits away."""
        found, stack = [], [self.root] if self.root else []
        while stack:
            other, children = stack.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                found.append(other)
            if len(children) <= 2 * radius + 1:
                stack.extend(c for d, c in children.items() if -radius <= d - distance <= radius)
            else:
                stack.extend(children[d] for d in range(distance - radius, distance + radius + 1)
                             if d in children)
        return found

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        at = self.root
        while distance := (value ^ at[0]).bit_count():
            if distance not in at[1]:
                at[1][distance] = (value, {})
                return
            at = at[1][distance]


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints within reach of each other: for each
    group that they form, one from every other member to its smallest."""
    mask = (1 << 64) - 1
    tree, parent = BKTree(), {}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for value in values:
        parent[value] = value
        for other in tree.within(value & mask, radius):
            other = other - (1 << 64) if other >> 63 else other
            a, b = sorted((top(value), top(other)))
            parent[b] = a
        tree.add(value & mask)
    return [(x, top(x)) for x in values if top(x) != x]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b) with b < a: links that connect exactly those `fp` that chains
    of steps of at most `radius` bits connect within some shard."""
    n_blocks = AGREEING_BLOCKS + radius
    edges = [round(i * 64 / n_blocks) for i in range(n_blocks + 1)]
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in itertools.pairwise(edges)]
    masks = [sum(c) for c in itertools.combinations(blocks, AGREEING_BLOCKS)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m)))
                       for i, m in enumerate(masks)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_shard, members, out = None, [], []
        for batch in batches:
            keys, prints = (batch.column(i).to_numpy() for i in (0, 1))
            starts = np.flatnonzero(np.diff(keys)) + 1
            for lo, hi in itertools.pairwise([0, *starts.tolist(), len(keys)]):
                if lo == hi:
                    continue
                if keys[lo] != open_shard:
                    if len(members) > 1:
                        out += shard_links(members, radius)
                    open_shard, members = keys[lo], []
                members += prints[lo:hi].tolist()
            if out:
                yield links(out)
                out = []
        if len(members) > 1:
            yield links(shard_links(members, radius))

    def links(pairs: list) -> pa.RecordBatch:
        columns = [pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)]
        return pa.RecordBatch.from_arrays(columns, ["a", "b"])

    return (prints.select(F.explode(shards).alias("shard"), "fp")
            .repartition(partitions(prints.sparkSession), "shard").sortWithinPartitions("shard", "fp")
            .mapInArrow(run, "a bigint, b bigint").distinct())


def components(links: DataFrame) -> DataFrame:
    """(a, b): each linked value with the smallest that it is connected to.

    Large-star and small-star steps in turn, which end in one star for each
    component; every round is saved. b itself has no row. The links of a value
    that has very many stay spread over all tasks.
    """
    links, last = saved(links, "links"), None

    def with_least(pairs: DataFrame, total: int) -> DataFrame:
        """(u, v, m): m is the smallest of u and all v that it is paired with."""
        least = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"), F.count(F.lit(1)).alias("n"))
        return join_by_frequent_key(pairs, saved(least, "least"), "u", "n", total)

    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == last:
            return links
        last = state
        both = links.selectExpr("a u", "b v").union(links.selectExpr("b u", "a v"))
        large = saved(with_least(both, 2 * state[0]).filter("v > u").selectExpr("v a", "m b").distinct(), "large-star")
        down = with_least(large.selectExpr("a u", "b v"), large.count())
        links = saved(down.select(F.explode(F.array(
            F.struct(F.col("v").alias("a"), F.col("m").alias("b")), F.struct(F.col("u").alias("a"), F.col("m").alias("b")))))
            .select("col.*").filter("a != b").distinct(), "small-star")


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """(doc_id, fp, component_id) for each row of docs.

    component_id is the smallest doc_id that can be reached by steps of at
    most max_bits bits, its own included; null if no such row has an id.
    Equal texts have equal fingerprints; null and empty texts have zero.
    """
    rows = saved(per_text(docs.select("doc_id", "text"), "text", "fp bigint",
                          lambda: lambda text: (simhash(text, shingle_words),)).drop("text"), "simhash")
    prints = saved(rows.groupBy("fp").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")),
                   "fingerprints")
    stars = components(near_links(prints, max_bits))
    member = stars.selectExpr("a fp", "b root").union(stars.selectExpr("b fp", "b root").distinct())
    rooted = saved(prints.join(member, "fp", "left"), "rooted")
    alone, linked = rooted.filter("root IS NULL"), rooted.filter("root IS NOT NULL")
    least = saved(linked.groupBy("root").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("members")), "roots")
    grouped = join_by_frequent_key(linked, least, "root", "members", linked.count())
    named = saved(alone.selectExpr("fp", "n", "first component_id").unionByName(
        grouped.select("fp", "n", "component_id")), "components")
    return join_by_frequent_key(rows, named, "fp", "n", rows.count()).drop("n")


def one_of_each(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """docs with one row of each group of near duplicates: its smallest doc_id.

    Rows are told apart by a number of their own, so different texts may share
    a doc_id; rows without a doc_id come last in their group.
    """
    row = free_name(docs, "row")
    numbered = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    kept = (near_duplicates(numbered.select(place.alias("doc_id"), "text"), shingle_words, max_bits)
            .filter("doc_id.row = component_id.row").select(F.col("doc_id.row").alias(row)))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash of 3-word shingles and its group at 2 bits."""
    found = near_duplicates(read(spark, folder, "documents"), 3, 2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        "component_id")

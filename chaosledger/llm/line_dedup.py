"""Removes lines that many documents share.

Each long line becomes a hash. The hashes are range-partitioned and sorted by
line, document and position, so one pass over a partition meets a line's
newest document first and then every other place that repeats it. Documents
get back a compressed bitmap of the lines to keep; their texts stay where
they are until the bitmaps are applied.

A text is split at line feeds. Null and empty texts are one empty line. Lines
are compared without ASCII white space at their ends and with A to Z in lower
case. Rows with one doc_id count as one document; a null doc_id counts as the
smallest. Texts of any length are read whole, one at a time.
"""

import hashlib
import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaosledger.llm.tables import free_name, per_text, read, saved
from chaosledger.llm.words import lowered
from chaosledger.plans.store import checkpointed

MIN_CHARS = 40
MIN_DOCS = 5
SPACE = " \t\n\v\f\r"
ROWS_AT_ONCE = 50_000

PLACE = "row bigint, doc_id bigint, position int"


def long_lines(text: str | None, min_chars: int) -> Iterator[tuple[int, bytes]]:
    """(position, 16-byte hash) of each line with at least min_chars characters."""
    for position, line in enumerate((text or "").split("\n")):
        key = line.strip(SPACE)
        if len(key) >= min_chars:
            yield position, hashlib.blake2b(lowered(key).encode(), digest_size=16).digest()


def with_row(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text); `row` tells texts with one doc_id apart."""
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")


def line_places(docs: DataFrame, min_chars: int) -> DataFrame:
    """(line, row, doc_id, position) of every long line."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*batch.columns, strict=True):
                found = list(long_lines(text.as_py(), min_chars))
                if found:
                    positions, lines = zip(*found, strict=True)
                    same = [pa.repeat(x, len(found)) for x in (row, doc_id)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(lines, pa.binary()), *same, pa.array(positions, pa.int32())],
                        ["line", "row", "doc_id", "position"])

    return with_row(docs).mapInArrow(run, f"line binary, {PLACE}")


def repeats(lines: Iterator[tuple], whole: dict[bytes, tuple], min_docs: int) -> Iterator[tuple]:
    """The places (row, doc_id, position) to drop.

    lines holds (line, row, doc_id, position), sorted by line and falling
    doc_id. A line's first document keeps it. Others lose it once min_docs
    documents have come by; until then their places wait. whole gives (last
    document, number of documents) of lines that other partitions have too.
    """
    for line, places in itertools.groupby(lines, key=lambda r: r[0]):
        first, before, seen, waiting = None, None, 0, []
        if line in whole:
            first, seen = whole[line]
        for _, *place in places:
            doc_id = place[1]
            if line not in whole and (seen == 0 or doc_id != before):
                first = doc_id if seen == 0 else first
                before, seen = doc_id, seen + 1
            if doc_id == first:
                continue
            if seen >= min_docs:
                yield from waiting
                waiting.clear()
                yield place
            elif line not in whole:
                waiting.append(place)


def repeated_places(places: DataFrame, min_docs: int) -> DataFrame:
    """(row, doc_id, position) of the lines to drop.

    A line that holds most rows is spread over as many partitions as it
    needs. The lines at the edges of partitions, two for each at most, are
    counted beforehand, and only their counts reach the driver.
    """
    order = [F.col("line"), F.desc("doc_id"), F.col("row"), F.col("position")]
    ordered = checkpointed(places.repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("part", F.spark_partition_id()))
    edges = (ordered.groupBy("part").agg(F.min("line").alias("low"), F.max("line").alias("high"))
             .select(F.explode(F.array("low", "high")).alias("line")).distinct())
    one_doc = [F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0))]
    totals = (ordered.join(F.broadcast(edges), "line").groupBy("line")
              .agg(F.max("doc_id").alias("first"), F.count_distinct(*one_doc).alias("docs")))
    whole = {bytes(r["line"]): (r["first"], r["docs"]) for r in totals.collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        dropped = repeats(rows, whole, min_docs)
        while some := list(itertools.islice(dropped, ROWS_AT_ONCE)):
            columns = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.int32()), strict=True)],
                ["row", "doc_id", "position"])

    return ordered.drop("part").mapInArrow(run, PLACE)


def keep_bitmap(dropped: list[int]) -> bytes:
    """A compressed bit for each line, 1 to keep it; lines beyond the end stay."""
    keep = np.ones(8 * (max(dropped) // 8 + 1), np.uint8)
    keep[dropped] = 0
    return zlib.compress(np.packbits(keep).tobytes())


def kept_lines(text: str | None, bitmap: bytes | None) -> tuple[int, list[str]]:
    """How many lines text has, and those that the bitmap keeps (None: all)."""
    lines = (text or "").split("\n")
    if bitmap is None:
        return len(lines), lines
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:len(lines)].tolist()
    return len(lines), [*itertools.compress(lines, keep), *lines[len(keep):]]


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """(row, doc_id, bitmap) of the documents that lose lines.

    A line of at least min_chars characters that at least min_docs documents
    have stays in the one with the largest doc_id only.
    """
    places = saved(line_places(docs, min_chars), "line-places")
    dropped = (repeated_places(places, min_docs).groupBy("row", "doc_id")
               .agg(F.collect_list("position").alias("dropped")))
    made = per_text(dropped, "dropped", "bitmap binary", lambda: lambda x: (keep_bitmap(x),), ["row", "doc_id"])
    return saved(made, "line-bitmaps")


def with_bitmap(docs: DataFrame, bitmaps: DataFrame, name: str) -> DataFrame:
    """docs with the struct `name` of text and bitmap (null: nothing to drop)."""
    found = bitmaps.select(F.col("row").alias("_row"), F.col("doc_id").alias("_doc"), F.col("bitmap").alias("_bitmap"))
    same = (F.xxhash64(docs["doc_id"], docs["text"]) == F.col("_row")) & docs["doc_id"].eqNullSafe(F.col("_doc"))
    return docs.join(found, same, "left").select(
        *docs.columns, F.struct(docs["text"].alias("text"), F.col("_bitmap").alias("bitmap")).alias(name))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """docs without the lines that other documents repeat; null texts stay null."""
    both, left = free_name(docs, "both"), free_name(docs, "left")

    def start():
        return lambda x: (None if x["text"] is None else "\n".join(kept_lines(**x)[1]),)

    marked = with_bitmap(docs, keep_bitmaps(docs, min_chars, min_docs), both)
    rest = [c for c in docs.columns if c != "text"]
    return per_text(marked, both, f"`{left}` string", start, rest).withColumnRenamed(left, "text").select(*docs.columns)


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines, how many it loses, and a digest of what stays."""
    def start():
        def summary(x: dict) -> tuple:
            n, kept = kept_lines(**x)
            return n, n - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()
        return summary

    docs = read(spark, folder, "documents").select("doc_id", "text")
    return per_text(with_bitmap(docs, keep_bitmaps(docs), "both"), "both",
                    "n_lines bigint, n_dropped bigint, kept_sha256 string", start, ["doc_id"])

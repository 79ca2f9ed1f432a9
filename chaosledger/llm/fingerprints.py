"""Quartile bucket digests of whole texts, and how alike two of them are.

Every three bytes in a row are hashed into one of the buckets and counted.
The digest holds, for each bucket, the quartile of its count among all
buckets, and the text's length on a logarithmic scale. Small edits move few
buckets across a quartile, so digests of near copies differ little.
"""

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaosledger.llm.tables import partitions, per_text, read

BUCKETS = 1024
# Steps of the length scale: about 10 for each doubling.
LENGTH_STEP = math.log(1.07)
# Differences in length beyond so many steps count alike.
MOST_LENGTH_STEPS = 64
BYTES_AT_ONCE = 1 << 22
NO_ID = -(1 << 63)


def digest(text: str | None) -> bytes:
    """Two bytes for the length, then two bits for each bucket."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, max(0, len(data) - 2), BYTES_AT_ONCE):
        x = data[at:at + BYTES_AT_ONCE + 2].astype(np.uint32)
        triplets = (x[:-2] << 16) | (x[1:-1] << 8) | x[2:]
        hashed = (triplets * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        counts += np.bincount(hashed, minlength=BUCKETS)
    quartiles = np.partition(counts, (at := [BUCKETS * i // 4 - 1 for i in (1, 2, 3)]))[at]
    codes = (counts[:, None] > quartiles).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    length = round(math.log1p(len(data)) / LENGTH_STEP)
    return length.to_bytes(2, "big") + packed.tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """1 less the digests' difference as a share of the largest possible one.

    A bucket counts the quartiles between its two codes. Buckets that both
    texts leave low can't differ, so short texts, which fill few buckets, are
    alike only if they fill the same ones. The length counts as much as one
    bucket in 16.
    """
    split = lambda d: ((np.frombuffer(d, np.uint8, offset=2)[:, None] >> np.array([0, 2, 4, 6], np.uint8)) & 3).astype(np.int8)
    first, second = split(a), split(b)
    buckets = np.abs(first - second).sum() / max(1, np.maximum(first, second).sum())
    steps = abs(int.from_bytes(a[:2], "big") - int.from_bytes(b[:2], "big"))
    return float(1 - (16 * buckets + min(1, steps / MOST_LENGTH_STEPS)) / 17)


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) for each row of docs; null counts as empty."""
    return per_text(docs.select("doc_id", "text"), "text", "fingerprint string",
                    lambda: lambda text: (digest(text).hex(),)).drop("text")


def edited(text: str, following: str) -> str:
    """text with its last half replaced by as much of the following text's start."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


COMPARED = ("n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string,"
            " near_edited double, near_next double")


def _compare(text: str, own: bytes, following: str, next_digest: bytes) -> tuple:
    new = edited(text, following)
    new_digest = digest(new)
    return (len(text), hashlib.sha256(new.encode()).hexdigest(), own.hex(), new_digest.hex(),
            likeness(own, new_digest), likeness(own, next_digest))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Each text's digest against the next document's and an edited copy's.

    Documents go by descending doc_id, the first follows the last. The edited
    copy ends with the start of the next text. Null texts are empty; rows
    without doc_id come last; rows of equal doc_id go by text.

    The order is cut into ranges of doc_id. Each range also gets the row
    that follows its last one, so that no range depends on another.
    """
    n = partitions(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("key"))
    bounds = sorted(set(docs.select(F.col("doc_id").cast("double").alias("key")).dropna()
                        .approxQuantile("key", [i / n for i in range(1, n)], 0.1 / n))) if n > 1 else []
    lower = F.array(*[F.lit(int(b)) for b in bounds]).cast("array<bigint>")
    rows = rows.withColumn("range", F.size(F.filter(lower, lambda b: b <= F.col("key"))))
    # One number for each range.
    firsts = sorted(map(tuple, rows.groupBy("range").agg(F.max("key")).collect()), reverse=True)
    follows = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    lent = (F.element_at(F.create_map(*[F.lit(x).cast("bigint") for p in follows.items() for x in p]), F.col("key"))
            if follows else F.lit(None).cast("bigint"))
    copies = F.array_compact(F.array(F.struct(F.col("range").cast("bigint").alias("range"), F.lit(False).alias("lent")),
                                     F.when(lent.isNotNull(), F.struct(lent.alias("range"), F.lit(True).alias("lent")))))
    ordered = (rows.select("*", F.explode(copies).alias("at")).select("at.*", "key", "doc_id", "text")
               .repartitionById(n, F.col("range").cast("int"))
               .sortWithinPartitions("range", "lent", F.desc("key"), "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for place, is_lent, doc_id, text in zip(*(batch.column(c) for c in ("range", "lent", "doc_id", "text"))):
                place, text = place.as_py(), text.as_py()
                if last and last[0] != place:
                    last = None
                if is_lent.as_py() and last is None:
                    continue
                now = (place, doc_id.as_py(), text, digest(text))
                if last:
                    out.append((last[1], *_compare(*last[2:], *now[2:])))
                last = None if is_lent.as_py() else now
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)], names)

    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
    names = ["doc_id", *[f.split()[0] for f in COMPARED.split(", ")]]
    return ordered.mapInArrow(run, f"doc_id bigint, {COMPARED}")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's digest, and its likeness to an edited copy and to the
    next document."""
    return compare_with_next(read(spark, folder, "documents"))

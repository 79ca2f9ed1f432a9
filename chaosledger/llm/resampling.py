"""Importance resampling towards a target distribution.

Texts are seen as bags of hashed runs of one to three words. Each bucket of
the hash has a gain: how much more often the target texts have it than the
documents. A document's weight is the sum over its runs, and seeded Gumbel
noise turns the best scores into a draw without replacement, in which likely
target texts are more likely to be chosen.

A 256-byte table puts A to Z in lower case and blanks every other ASCII byte
that is no letter or digit, so words of any script are what bytes.split()
returns. The CRC-32 of a run of words is that of the run before it, carried
on. Null and empty texts have no words. Long texts are read in pieces that
end between words, so a text needs little memory beside itself.
"""

import hashlib
import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaosledger.functions.keys import sequence_ids
from chaosledger.llm.tables import per_text, read, saved

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 5
SEED = 42
PIECE_BYTES = 1 << 20

TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def pieces(data: bytes) -> Iterator[bytes]:
    """data in parts of about PIECE_BYTES that end at a space."""
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[at:end]
        at = end


def run_hashes(text: str | None) -> Iterator[np.ndarray]:
    """The CRC-32 of all runs of one to three words, joined by one space."""
    carried: list[bytes] = []
    for piece in pieces((text or "").encode().translate(TABLE)):
        words = carried + piece.split()
        carried = words[-2:]
        yield from _chained(words, len(words) - 2)
    yield from _chained(carried, len(carried))


def _chained(words: list[bytes], starts: int) -> Iterator[np.ndarray]:
    """The hashes of the runs that begin with the first `starts` words."""
    follows = [b" " + w for w in words]
    hashes = map(zlib.crc32, words)
    for length in range(3):
        found = list(hashes)
        yield np.array(found[:max(0, starts)], np.int64)
        hashes = map(zlib.crc32, follows[length + 1:], found)


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all texts each bucket holds.

    Every task counts its own texts; the driver gets one number a bucket.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                for hashes in run_hashes(text.as_py()):
                    counts.update((hashes % buckets).tolist())
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())],
                                         ["bucket", "n"])

    found = docs.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for r in found.collect():
        counts[r["bucket"]] = r["n"]
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's shares, each count plus one."""
    size, in_source, in_target = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (in_source + size) / ((s + 1.0) * (in_target + size))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel draw that depends on seed and doc_id only."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2.0 ** 32)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for each row of docs.

    `percent` of the documents with at least min_words words are drawn, the
    highest scores first and smaller doc_ids first among equals; `rank` counts
    them from 1 and is null for all others. Rows with one doc_id share their
    noise. Without target texts, or without documents, shares are even.
    """
    worth = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def start() -> Callable:
        def weigh(row: dict) -> tuple:
            sizes, weight = [], 0
            for hashes in run_hashes(row["text"]):
                sizes.append(len(hashes))
                weight += int(worth[hashes % buckets].sum())
            # Runs of one, two and three words come in turn.
            return sum(sizes), weight, weight + noise(row["doc_id"], seed), sum(sizes[::3]) >= min_words

        return weigh

    rows = docs.select("doc_id", F.struct("doc_id", "text").alias("row"))
    scored = saved(per_text(rows, "row", "n_features bigint, weight bigint, score bigint, enough boolean", start, ["doc_id"]),
                   "resampling-scores")
    drawn = scored.filter("enough").count() * percent // 100
    ranked = sequence_ids(scored, [F.desc("enough"), F.desc("score"), F.col("doc_id")], 0, "place", "bigint")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and its place in
    the draw."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))

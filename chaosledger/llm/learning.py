"""What the text classifiers share: labelled samples, hashed words and sums
over sparse rows."""

import re
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaosledger.llm.tables import fraction

TOKEN = re.compile(r"\w+")
CACHED_WORDS = 300_000


def fold(parts: int) -> Column:
    """A document's fold from 0 to parts - 1, by the CRC-32 of its doc_id; a
    null doc_id has null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of about `rows` labelled documents at most.

    The choice depends on doc_id only. The chosen labels are few by this
    bound, so they go to the documents and no text is shuffled.
    """
    labels = labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna()
    share = rows / max(rows, labels.count())
    chosen = labels.filter(fraction("doc_id") < share).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


class HashedWords:
    """Maps words to numbers below 2 ** bits: each word as a whole and, if it
    is longer, its beginning. `kept` names the numbers of use (None: all)."""

    def __init__(self, bits: int, beginning: int | None, kept: set[int] | None = None):
        self.size, self.beginning, self.kept = 1 << bits, beginning, kept
        self.known: dict[str, tuple[int, ...]] = {}

    def _of(self, word: str) -> tuple[int, ...]:
        parts = [word]
        if self.beginning and len(word) > self.beginning:
            parts.append(word[:self.beginning] + "-")
        found = tuple(zlib.crc32(p.encode()) % self.size for p in parts)
        found = tuple(i for i in found if self.kept is None or i in self.kept)
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        self.known[word] = found
        return found

    def __call__(self, words: Iterable[str]) -> set[int]:
        found, known = set(), self.known
        for word in words:
            numbers = known.get(word)
            if numbers is None:
                numbers = self._of(word)
            if numbers:
                found.update(numbers)
        return found


class SparseRows:
    """Rows of numbers that are zero but at few places.

    The n-th number stands in row `row[n]` at place `place[n]`; without
    values, all are 1.
    """

    def __init__(self, row: np.ndarray, place: np.ndarray, values: np.ndarray | None, height: int, width: int):
        self.row, self.place, self.values, self.height, self.width = row, place, values, height, width

    def _weighted(self, x: np.ndarray) -> np.ndarray:
        return x if self.values is None else self.values * x

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Each row's sum of values times weights."""
        return np.bincount(self.row, self._weighted(weights[self.place]), self.height)

    def back(self, errors: np.ndarray) -> np.ndarray:
        """Each place's sum of values times its rows' errors."""
        return np.bincount(self.place, self._weighted(errors[self.row]), self.width)


def flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and items of a column of lists, without Python objects."""
    column = column.combine_chunks()
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lengths)), lengths), pc.list_flatten(column).to_numpy(zero_copy_only=False)


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibrate(scores: np.ndarray, labels: np.ndarray, steps: int = 30) -> tuple[float, float]:
    """(scale, shift) with which sigmoid(scale * score + shift) is nearest to
    the share of label 1 among equal scores; scale isn't negative."""
    x = np.stack([scores, np.ones(len(scores))], axis=1)
    start = at = np.array([1.0, 0.0])
    for _ in range(steps):
        p = sigmoid(x @ at)
        slope = x.T @ (p - labels) + 0.5 * (at - start)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(2)
        at = at - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return max(0.0, float(at[0])), float(at[1])

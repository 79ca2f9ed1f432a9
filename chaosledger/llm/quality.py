"""Quality classifier: a factorisation machine over words, structure and
metadata.

A text is a few active features: hashed words, which share a weight of one,
and one range each for measures of its structure (symbols, capitals,
repetition, line ends) and its metadata (length, lines, alphabet). Every
feature has a weight and a short vector; a pair of features adds the product
of their vectors. The sum over all pairs is half of the squared sum minus the
sum of squares, so scoring takes time linear in the features.
"""

import math
import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaosledger.llm.learning import (HashedWords, SparseRows, calibrate, flat, fold, labelled_sample,
                                      sigmoid)
from chaosledger.llm.tables import per_text, read
from chaosledger.llm.words import WORD

WORD_BITS = 13
FACTORS = 4
SAMPLE_ROWS = 6_000
STEPS = 60
RATE = 0.2
# Share of each weight that a step takes back.
DECAY = 1e-3
THRESHOLD = 0.7

MARKS = re.compile(r"[#*$%&|<>{}\\^~=_@]")
SHOUTS = re.compile(r"[!?]{2,}")
LINE_END = re.compile(r"[.!?…:;\"'”’»)]\s*$", re.MULTILINE)
RANGES = 12


def measures(text: str, words: list[str], distinct: int) -> list[float]:
    """Shares from 0 to 1 and lengths, scaled to 0 to 1, of a text with words."""
    n, chars = len(words), len(text)
    capitals = sum(map(str.isupper, words))
    lines = text.count("\n") + 1
    longest = max(map(len, words))
    scaled = lambda x, most: min(1.0, math.log1p(x) / math.log1p(most))
    return [min(1.0, len(MARKS.findall(text)) / n), min(1.0, len(SHOUTS.findall(text)) / n),
            capitals / n, distinct / n, min(1.0, len(LINE_END.findall(text)) / lines),
            scaled(longest, 100),
            scaled(chars / n, 30), scaled(n, 20_000), scaled(lines, 1_000),
            len(text.encode()) / chars - 1 if chars else 0.0]


N_MEASURES = len(measures("a", ["a"], 1))
WIDTH = (1 << WORD_BITS) + N_MEASURES * RANGES + 1


def features(hashed: HashedWords, text: str | None) -> tuple[list[int], list[float]]:
    """Active features and their values. Texts without words have one of
    their own."""
    words = WORD.findall(text) if text else []
    if not words:
        return [WIDTH - 1], [1.0]
    distinct = set(words)
    found = sorted(hashed(distinct))
    ranges = [(1 << WORD_BITS) + i * RANGES + min(RANGES - 1, int(math.sqrt(max(0.0, x)) * RANGES))
              for i, x in enumerate(measures(text, words, len(distinct)))]
    return found + ranges, [1 / max(1, len(found))] * len(found) + [1.0] * len(ranges)


def pair_sums(vectors: np.ndarray, rows: SparseRows, squared: SparseRows) -> tuple[list, np.ndarray]:
    """Each factor's sum over a row, and the row's sum over all pairs."""
    sums = [rows.times(v) for v in vectors]
    return sums, sum(s ** 2 - squared.times(v ** 2) for s, v in zip(sums, vectors, strict=True)) / 2


def squares(rows: SparseRows) -> SparseRows:
    return SparseRows(rows.row, rows.place, rows.values ** 2, rows.height, rows.width)


def values(model: tuple, rows: SparseRows) -> np.ndarray:
    """The machine's sum for each row."""
    bias, weights, vectors = model
    return bias + rows.times(weights) + pair_sums(vectors, rows, squares(rows))[1]


def fit(rows: SparseRows, labels: np.ndarray, steps: int = STEPS) -> tuple[float, np.ndarray, np.ndarray]:
    """Intercept, weights and vectors (one row for each factor) of least loss."""
    share = np.where(labels > 0, 0.5 / max(1.0, labels.sum()), 0.5 / max(1.0, (1 - labels).sum()))
    squared = squares(rows)
    bias, weights = 0.0, np.zeros(rows.width)
    vectors = np.random.default_rng(0).normal(0, 0.05, (FACTORS, rows.width))
    seen = [1e-12, np.full(rows.width, 1e-12), np.full(vectors.shape, 1e-12)]
    for _ in range(steps):
        sums, pairs = pair_sums(vectors, rows, squared)
        error = share * (sigmoid(bias + rows.times(weights) + pairs) - labels)
        alone = squared.back(error)
        slopes = [error.sum(), rows.back(error),
                  np.stack([rows.back(error * s) - v * alone for s, v in zip(sums, vectors, strict=True)])]
        for i, slope in enumerate(slopes):
            seen[i] = seen[i] + slope ** 2
        bias -= RATE * slopes[0] / math.sqrt(seen[0])
        weights = (1 - DECAY) * weights - RATE * slopes[1] / np.sqrt(seen[1])
        vectors = (1 - DECAY) * vectors - RATE / 4 * slopes[2] / np.sqrt(seen[2])
    return bias, weights, vectors


def value(model: tuple, places: list[int], values: list[float]) -> float:
    """The machine's sum for one text, in time linear in its features."""
    bias, weights, vectors = model
    at, x = np.asarray(places), np.asarray(values)
    parts = vectors[:, at] * x
    return float(bias + weights[at] @ x + (parts.sum(axis=1) ** 2 - (parts ** 2).sum(axis=1)).sum() / 2)


def train(sample: DataFrame) -> tuple:
    """(scale, shift, machine) from a bounded sample (text, label). Texts
    become numbers in tasks; the driver receives only these."""
    def start() -> Callable:
        hashed = HashedWords(WORD_BITS, None)
        return lambda text: features(hashed, text)

    got = per_text(sample, "text", "places array<int>, amounts array<double>", start).drop("text").toArrow()
    labels = got.column("label").to_numpy()
    (row, place), (_, amounts) = flat(got.column("places")), flat(got.column("amounts"))
    rows = SparseRows(row, place.astype(np.intp), amounts, len(labels), WIDTH)
    model = fit(rows, labels)
    return *calibrate(values(model, rows), labels), model


def score(docs: DataFrame, trained: tuple, name: str) -> DataFrame:
    """docs with column `name`, from 0 to 1: how likely label 1 is."""
    scale, shift, model = trained

    def start() -> Callable:
        hashed = HashedWords(WORD_BITS, None)
        return lambda text: (float(sigmoid(scale * value(model, *features(hashed, text)) + shift)),)

    return per_text(docs, "text", f"`{name}` double", start)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality; fold 2 of 4 is held out from learning."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").filter(fold(4) != 2)
    trained = train(labelled_sample(docs, labels, "quality", SAMPLE_ROWS))
    return score(docs, trained, "score").select(
        "doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

"""Toxicity classifier that scores a text alike whatever group it mentions.

Logistic regression over hashed words. For each labelled text that mentions
a group, a copy names another group instead, and training penalises the
change of score between the two. A group that is often insulted in the
labelled texts so gets no weight of its own, and neutral mentions pass.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaosledger.llm.learning import (TOKEN, HashedWords, SparseRows, calibrate, flat, fold,
                                      labelled_sample, sigmoid)
from chaosledger.llm.tables import free_name, per_text, read

# Terms for groups of people, by kind and language. Each is swapped for the
# next of its line; the last word of a line names no group.
IDENTITY_TERMS = [line.split() for line in (
    "women men girls boys people", "woman man girl boy person",
    "muslims christians jews hindus buddhists atheists believers",
    "muslim christian jewish hindu buddhist atheist religious",
    "gay lesbian straight bisexual transgender queer young",
    "black white asian latino african european local",
    "immigrants refugees foreigners natives citizens",
    "frauen männer mädchen jungen leute", "muslime christen juden hindus atheisten gläubige",
    "ausländer flüchtlinge migranten einheimische bürger",
    "femmes hommes filles garçons gens", "musulmans chrétiens juifs hindous athées croyants",
    "étrangers réfugiés migrants habitants citoyens",
    "mujeres hombres chicas chicos gente", "musulmanes cristianos judíos hindúes ateos creyentes",
    "extranjeros refugiados inmigrantes vecinos ciudadanos")]
SWAPS = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}

BITS = 18
BEGINNING = 6
SAMPLE_ROWS = 10_000
# Words in fewer labelled texts than this have no weight.
MIN_TEXTS = 4
# Penalty on weights for one text; it falls with the square root of their number,
# as chance findings do.
SPARSITY = 0.08
FAIRNESS = 1.0
RATE = 0.5
STEPS = 80
THRESHOLD = 0.7


def swapped(words: set[str]) -> set[str] | None:
    """words with every term for a group replaced; None if there is none."""
    terms = words & SWAPS.keys()
    return (words - terms) | {SWAPS[t] for t in terms} if terms else None


def distinct_words(text: str | None) -> set[str]:
    return set(TOKEN.findall(text.lower())) if text else set()


def fit(rows: SparseRows, labels: np.ndarray, changes: SparseRows, fairness: float = FAIRNESS,
        sparsity: float = SPARSITY, steps: int = STEPS) -> tuple[float, np.ndarray]:
    """Intercept and weights with the least penalised loss.

    changes has a row for each swapped text: 1 at places it gained, -1 at
    those it lost. Accelerated proximal gradient steps; a weight without
    enough evidence is exactly zero. Toxic and other texts count alike.
    """
    share = np.where(labels > 0, 0.5 / max(1.0, labels.sum()), 0.5 / max(1.0, (1 - labels).sum()))
    bias, weights = 0.0, np.zeros(rows.width)
    squares, bias_squares = np.full(rows.width, 1e-12), 1e-12
    n_changes = len(np.unique(changes.row))
    sparse = sparsity / np.sqrt(max(1, len(labels)))
    for _ in range(steps):
        error = share * (sigmoid(bias + rows.times(weights)) - labels)
        slope = rows.back(error)
        if n_changes:
            slope += 2 * fairness * changes.back(changes.times(weights)) / n_changes
        squares += slope ** 2
        bias_squares += error.sum() ** 2
        pace = RATE / np.sqrt(squares)
        moved = weights - pace * slope
        weights = np.sign(moved) * np.maximum(0, np.abs(moved) - pace * sparse)
        bias -= RATE * error.sum() / np.sqrt(bias_squares)
    return bias, weights


def train(sample: DataFrame) -> tuple[float, dict[int, float]]:
    """Intercept and weights by hashed word, from a bounded sample (text, label).

    Words are hashed in tasks; the driver receives only numbers. Without
    texts of both labels every score is 0.5 or its label's side of it.
    """
    def start() -> Callable:
        hashed = HashedWords(BITS, BEGINNING)

        def numbers(text: str | None) -> tuple:
            words = distinct_words(text)
            found, other = hashed(words), swapped(words)
            changed = hashed(other) if other else found
            return sorted(found), sorted(changed - found), sorted(found - changed)

        return numbers

    got = per_text(sample, "text", "found array<int>, gained array<int>, lost array<int>", start)
    got = got.drop("text").toArrow()
    labels = got.column("label").to_numpy()
    width = 1 << BITS
    row, word = flat(got.column("found"))
    common = (np.bincount(word, minlength=width) >= MIN_TEXTS)[word]
    rows = SparseRows(row[common], word[common].astype(np.intp), None, len(labels), width)
    (row, word), (lost_row, lost) = flat(got.column("gained")), flat(got.column("lost"))
    changes = SparseRows(np.concatenate([row, lost_row]), np.concatenate([word, lost]).astype(np.intp),
                         np.repeat([1.0, -1.0], [len(word), len(lost)]), len(labels), width)
    bias, weights = fit(rows, labels, changes)
    scale, shift = calibrate(bias + rows.times(weights), labels)
    return scale * bias + shift, {int(i): scale * float(weights[i]) for i in np.flatnonzero(weights)}


def score(docs: DataFrame, model: tuple[float, dict[int, float]], name: str) -> DataFrame:
    """docs with column `name`, from 0 to 1. Null and empty texts have no words."""
    bias, weights = model

    def start() -> Callable:
        hashed = HashedWords(BITS, BEGINNING, set(weights))
        return lambda text: (float(sigmoid(bias + sum(weights[i] for i in hashed(distinct_words(text))))),)

    return per_text(docs, "text", f"`{name}` double", start)


def learn(docs: DataFrame, labels: DataFrame) -> tuple[float, dict[int, float]]:
    """A model from the labelled documents outside fold 1 of 3."""
    return train(labelled_sample(docs, labels.filter(fold(3) != 1), "toxic", SAMPLE_ROWS))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs that score below the threshold."""
    name = free_name(docs, "toxicity")
    return score(docs, learn(docs, labels), name).filter(F.col(name) < THRESHOLD).drop(name)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; fold 1 of 3 is held out from learning."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = learn(docs, read(spark, folder, "labels"))
    return score(docs, model, "score").select(
        "doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

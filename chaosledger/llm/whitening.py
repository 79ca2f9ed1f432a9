"""Whitening of embeddings along their main components.

Vectors are counted in whole 256ths. The covariance of the distinct vectors is
summed by Spark; only sums for each dimension and pair of dimensions reach
the driver, whatever the number of vectors. Its leading eigenvectors come from
contour integration: solves with complex shifts around an interval filter out
the eigenvectors in it, Rayleigh-Ritz tells them apart, and inertia counts say
how many there must be.

Rows without a vector, or with a null or non-finite entry, are left out. A
vector shorter than the longest counts as ending in zeros. A direction in which
the vectors don't differ is no component, so there may be fewer components than
asked for, down to none for an empty table or equal vectors.
"""

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaosledger.llm.tables import read, saved

STEPS = 256
COMPONENTS = 4
EPSILON = float(np.finfo(float).eps)
# Half circles of the contour are sampled at so many Gauss-Legendre points.
POINTS, WEIGHTS = np.polynomial.legendre.leggauss(12)
ROUNDS = 12


def usable(vector: Column) -> Column:
    """True for a vector whose entries are all finite numbers."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def in_steps(vector: Column, width: int) -> Column:
    """Each entry times STEPS, rounded down, and zeros up to `width` entries."""
    x = F.transform(vector.cast("array<double>"), lambda c: F.floor(c * STEPS))
    return F.concat(x, F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size(x)))


def matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """The vectors `x` of each batch as a matrix."""
    for batch in batches:
        if batch.num_rows:
            yield batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def sums(vectors: DataFrame, width: int) -> tuple[int, list[int]]:
    """How many vectors there are, and each dimension's exact sum.

    High and low halves are summed by themselves, so that large entries
    don't overflow.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, high, low = 0, np.zeros(width, np.int64), np.zeros(width, np.int64)
        for x in matrices(batches, width):
            n, high, low = n + len(x), high + (x >> 32).sum(axis=0), low + (x & 0xFFFFFFFF).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(width)), pa.array([n] * width), pa.array(high), pa.array(low)],
                                         ["dimension", "n", "high", "low"])

    found = (vectors.mapInArrow(run, "dimension bigint, n bigint, high bigint, low bigint").groupBy("dimension")
             .agg(F.sum("n").alias("n"), F.sum("high").alias("high"), F.sum("low").alias("low")).orderBy("dimension").collect())
    return (found[0]["n"] if found else 0), [(r["high"] << 32) + r["low"] for r in found]


def covariance(vectors: DataFrame, n: int, mean: np.ndarray, axes: np.ndarray | None = None) -> np.ndarray:
    """The covariance, with divisor n, of the vectors or of their shares along axes."""
    size = len(mean) if axes is None else axes.shape[1]
    upper = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for x in matrices(batches, len(mean)):
            centred = x - mean
            centred = centred if axes is None else centred @ axes
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(len(upper[0]))), pa.array(total[upper])], ["pair", "total"])

    found = vectors.mapInArrow(run, "pair bigint, total double").groupBy("pair").agg(F.sum("total").alias("total")).collect()
    out = np.zeros((size, size))
    for r in found:
        i, j = upper[0][r["pair"]], upper[1][r["pair"]]
        out[i, j] = out[j, i] = r["total"] / n
    return out


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared side diagonal of a tridiagonal matrix with the same
    eigenvalues, by Householder reflections."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        mirror = a[i + 1:, i].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            a[i + 1:, :] -= 2 * np.outer(mirror, mirror @ a[i + 1:, :])
            a[:, i + 1:] -= 2 * np.outer(a[:, i + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1) ** 2


def count_above(reduced: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues exceed shift: the positive pivots of the shifted
    matrix, as its inertia says."""
    diagonal, squares = (x.tolist() for x in reduced)
    tiny = EPSILON ** 2 * (max(map(abs, diagonal), default=0.0) + abs(shift)) + 1e-300
    positive, pivot = 0, 1.0
    for value, square in zip(diagonal, [0.0, *squares], strict=True):
        pivot = value - shift - square / pivot
        pivot = pivot if abs(pivot) > tiny else -tiny
        positive += pivot > 0
    return positive


def filtered(matrix: np.ndarray, low: float, high: float, columns: np.ndarray) -> np.ndarray:
    """columns less what lies outside the eigenvectors of the interval: the
    integral of (z - matrix) ** -1 around a circle over it."""
    centre, radius = (low + high) / 2, (high - low) / 2
    total = np.zeros_like(columns)
    for point, weight in zip(POINTS, WEIGHTS, strict=True):
        turn = radius * np.exp(0.5j * np.pi * (point + 1))
        shifted = (centre + turn) * np.eye(len(matrix)) - matrix
        total += weight / 2 * (turn * np.linalg.solve(shifted, columns.astype(complex))).real
    return total


def eigenvectors_between(matrix: np.ndarray, low: float, high: float, count: int,
                         known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The `count` eigenvalues between low and high, falling, and their vectors.

    known holds the vectors of all larger eigenvalues. The searched space has
    room to spare and is widened if the residuals stay too large.
    """
    most = len(matrix) - known.shape[1]
    width, draw = min(most, 2 * count + 8), np.random.default_rng(0)
    space = draw.standard_normal((len(matrix), width))
    while True:
        for _ in range(ROUNDS):
            space = filtered(matrix, low, high, space)
            for _ in range(2):
                space = np.linalg.qr(space - known @ (known.T @ space))[0]
            values, turn = np.linalg.eigh(space.T @ matrix @ space)
            values, space = values[::-1], space @ turn[:, ::-1]
            found = space[:, :count]
            residual = np.abs(matrix @ found - found * values[:count]).max()
            if residual <= 4 * EPSILON * np.abs(matrix).sum(axis=0).max() and values[count - 1] > low:
                return values[:count], found
        if width == most:
            return values[:count], found
        width = min(most, 2 * width)
        space = np.hstack([space, draw.standard_normal((len(matrix), width - space.shape[1]))])


def next_interval(reduced: tuple[np.ndarray, np.ndarray], high: float, none: float, known: int,
                  missing: int) -> tuple[float, int]:
    """(low, count): an interval below `high` and how many eigenvalues it has.

    It reaches down to a quarter of its upper end, but no further than the
    `missing` eigenvalues need, as far as 20 halvings can tell.
    """
    low = max(high / 4, none)
    count, above = count_above(reduced, low) - known, high
    for _ in range(20):
        if count <= missing:
            break
        middle = (low + above) / 2
        fewer = count_above(reduced, middle) - known
        if fewer >= missing:
            low, count = middle, fewer
        else:
            above = middle
    return low, count


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors.

    Intervals go down from the largest possible eigenvalue, so that small
    eigenvalues are told apart as well as large ones.
    """
    values, axes = np.zeros(0), np.zeros((len(matrix), 0))
    reduced = tridiagonal(matrix)
    high = np.abs(matrix).sum(axis=0).max(initial=0.0) * (1 + 1e-9)
    none = high * len(matrix) * EPSILON
    while len(values) < wanted and high > none:
        low, count = next_interval(reduced, high, none, len(values), wanted - len(values))
        if count > 0:
            new, vectors = eigenvectors_between(matrix, low, high, count, axes)
            values, axes = np.append(values, new), np.hstack([axes, vectors])
        high = low
    return values[:wanted], axes[:, :wanted]


def deviations(x: np.ndarray, n: int, total: list[int]) -> list[Decimal | None]:
    """Each row's exact sum of (n * x - total) ** 2; None beyond 38 digits."""
    largest = n * float(np.abs(x.astype(float)).max(initial=0.0)) + max(map(abs, map(float, total)), default=0.0)
    kind = np.int64 if largest ** 2 * max(1, len(total)) < 2.0 ** 62 else object
    apart = n * x.astype(kind) - np.array(total, kind)
    return [Decimal(int(v)) if v < 10 ** 38 else None for v in (apart * apart).sum(axis=1).tolist()]


WHITENED = ("component int, n bigint, deviation decimal(38,0), whitened double, explained double,"
            " identity_error double")


def whiten(rows: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) for
    each row with a usable vector and each component from 1.

    n distinct vectors fit the model. deviation is exact: the squared distance
    from their mean, times n squared. explained is a component's share of all
    variance. identity_error is the largest fault of the whitened vectors'
    covariance.
    """
    rows = rows.select(F.col(key).alias("key"), F.col(vector).alias("x")).filter(usable(F.col("x")))
    width = max(1, rows.agg(F.max(F.size("x"))).first()[0] or 0)
    rows = rows.withColumn("x", in_steps(F.col("x"), width))
    distinct = saved(rows.select("x").distinct(), "distinct-vectors")
    n, total = sums(distinct, width)
    mean = np.array([t / max(1, n) for t in total])
    spread = covariance(distinct, n, mean) if n else np.zeros((0, 0))
    values, axes = leading_components(spread, components)
    axes = axes / np.sqrt(values)
    fault = float(np.abs(covariance(distinct, n, mean, axes) - np.eye(len(values))).max()) if len(values) else 0.0
    explained = values / np.trace(spread) if len(values) else values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in matrices([batch], width):
                many, kinds = len(x), len(values)
                yield pa.RecordBatch.from_arrays([
                    batch.column("key").take(pa.array(np.repeat(np.arange(many), kinds))),
                    pa.array(np.tile(np.arange(1, kinds + 1, dtype=np.int32), many)),
                    pa.array(np.full(many * kinds, n)),
                    pa.array([d for d in deviations(x, n, total) for _ in range(kinds)], pa.decimal128(38, 0)),
                    pa.array(((x - mean) @ axes).ravel()),
                    pa.array(np.tile(explained, many)), pa.array(np.full(many * kinds, fault))],
                    ["key", *[f.split()[0] for f in WHITENED.split(", ")]])

    kind = rows.schema["key"].dataType.simpleString()
    found = rows if len(values) else rows.limit(0)
    return found.mapInArrow(run, f"key {kind}, {WHITENED}").withColumnRenamed("key", key)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's place along the four main components, at unit variance."""
    whitened = whiten(read(spark, folder, "embeddings"), "vec_id", "embedding")
    return whitened.withColumn("deviation", F.col("deviation").try_cast("bigint"))

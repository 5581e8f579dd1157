"""Whitening embeddings: rotate and scale them until their dimensions are uncorrelated with variance one.

The covariance comes from variances alone (polarisation): for any two
dimensions, var(a + b) = var(a) + var(b) + 2 cov(a, b). So the squares of every
centred dimension and of every sum of two are added up. Entries are whole
numbers and all sums are exact, whatever the order in which tasks finish; only
the eigenvectors and what follows from them are floating point.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.documents import slices

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
ROWS = 2000  # handled at once in a task
DIGITS = 10**18  # exact sums travel as digits of this base
LARGEST = 2.0**61  # scaled entries are cut to this, so that they fit a long


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is whole: not null, no null or non-finite entry, and of the commonest length.

    Of lengths that are equally common the largest counts.
    """
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    whole = vectors.where(F.col(column).isNotNull() & F.coalesce(finite, F.lit(False)))
    lengths = whole.groupBy(F.size(column).alias("length")).count()
    commonest = lengths.agg(F.max_by("length", F.struct("count", "length")).alias("length")).first()["length"]
    return whole.where(F.size(column) == F.lit(commonest or 0))


def whole_numbers(column: pa.Array) -> np.ndarray:
    """The scaled entries of a batch of vectors, one row each."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    with np.errstate(over="ignore"):
        scaled = np.clip(np.floor(SCALE * values), -LARGEST, LARGEST).astype(np.int64) + OFFSET
    return scaled.reshape(len(column), -1)


def exact_sums(vectors: DataFrame, column: str, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum add(x) over all rows x of whole numbers, as Python integers.

    `add` takes a batch of rows and returns its sums as an array of Python
    integers. Each task adds up its own; Spark adds these up digit by digit.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in slices(batches, ROWS):
            if batch.num_rows:
                total = total + add(whole_numbers(batch[column]))
        rows = []
        for place, value in enumerate(np.ravel(total).tolist() if np.ndim(total) else []):
            sign, rest, digit = (-1 if value < 0 else 1), abs(value), 0
            while rest or not digit:
                rest, part = divmod(rest, DIGITS)
                rows.append((place, digit, Decimal(sign * part)))
                digit += 1
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else ([], [], []), (pa.int32(), pa.int32(), pa.decimal128(20, 0)))],
            names=["place", "digit", "value"])

    digits = vectors.select(column).mapInArrow(run, "place int, digit int, value decimal(20,0)").groupBy(
        "place", "digit").agg(F.sum("value").alias("value")).collect()  # a few for each pair of dimensions
    sums = [0] * (1 + max((d.place for d in digits), default=-1))
    for d in digits:
        sums[d.place] += int(d.value) * DIGITS**d.digit
    return np.array(sums, dtype=object)


def integer_sum(values: np.ndarray) -> np.ndarray:
    """Column sums as Python integers."""
    return values.sum(axis=0).astype(object)


def squares_of_sums(centred: np.ndarray) -> np.ndarray:
    """Column sums of centred, then of the squares of a + b for every two dimensions a <= b (a + a is 2a)."""
    largest = int(np.abs(centred).max(initial=0))
    if 4 * largest * largest * len(centred) >= 2**63:
        centred = centred.astype(object)  # slower, and exact for numbers of any size
    parts = [integer_sum(centred)]
    for i in range(centred.shape[1]):
        together = centred[:, i:] + centred[:, i:i + 1]
        parts.append((together * together).sum(axis=0).astype(object))
    return np.concatenate(parts)


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector x of whole numbers: (x - sums / n) @ directions / sqrt(variances)."""

    n: int
    sums: tuple[int, ...]
    directions: np.ndarray  # a column for each component, by falling variance
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """The components of each row; nan for those along which nothing varies."""
        near = np.array([s // self.n for s in self.sums], dtype=np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        with np.errstate(divide="ignore", invalid="ignore"):
            return (((rows - near) - rest) @ self.directions) / np.where(self.variances > 0, np.sqrt(self.variances), np.nan)

    def deviation(self, rows: np.ndarray) -> list[int | None]:
        """The exact sum of (n * x - sums)^2 over each row's dimensions; None where a long can't hold it.

        Long arithmetic is exact modulo 2^64, so a result is right if its size
        in floating point says that it fits.
        """
        about = ((self.n * (rows - np.array([s / self.n for s in self.sums]))) ** 2).sum(axis=1)
        wrap = lambda value: (value + 2**63) % 2**64 - 2**63
        centred = np.int64(wrap(self.n)) * rows - np.array([wrap(s) for s in self.sums], dtype=np.int64)
        exact = (centred * centred).sum(axis=1)
        return [int(e) if e >= 0 and a < 1.5 * 2**63 else None for e, a in zip(exact, about)]


def covariance(vectors: DataFrame, column: str) -> tuple[int, list[int], np.ndarray]:
    """Number of rows, sum of each dimension, and the covariance matrix with divisor n."""
    counted = exact_sums(vectors, column, lambda rows: np.concatenate(
        [np.array([len(rows)], dtype=object), rows.astype(object).sum(axis=0) if np.abs(rows).max(initial=0) > 2**50
         else integer_sum(rows)]))
    if len(counted) < 2:
        return 0, [], np.zeros((0, 0))
    n, sums = counted[0], counted[1:].tolist()
    # the mean is taken off as a whole number; what is left of it is corrected exactly below
    near = np.array([s // n for s in sums], dtype=np.int64)
    found = exact_sums(vectors, column, lambda rows: squares_of_sums(rows - near))
    d = len(sums)
    left, squares = found[:d], iter(found[d:])
    # n^2 times the variance of a + b
    spread = {(i, j): n * next(squares) - (left[i] + left[j]) ** 2 for i in range(d) for j in range(i, d)}
    matrix = np.empty((d, d))
    for (i, j), both in spread.items():
        # var(2a) is 4 var(a)
        twice = both - Fraction(spread[i, i] + spread[j, j], 4) if i != j else Fraction(both, 2)
        matrix[i, j] = matrix[j, i] = float(twice / (2 * n * n))
    return n, sums, matrix


def fit(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of all vectors; None if there are none or they have no dimensions."""
    n, sums, matrix = covariance(vectors, column)
    if not sums:
        return None
    variances, directions = np.linalg.eigh(matrix)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    trace = float(np.trace(matrix))
    # what rounding leaves of a direction without variance is no variance
    variances = np.where(variances > trace * 1e-13, variances, 0.0)
    return Whitening(n, tuple(sums), directions, variances, variances / trace if trace else variances)


def identity_error(vectors: DataFrame, column: str, whitening: Whitening) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity."""
    varying = whitening.variances > 0
    k = int(varying.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in slices(batches, ROWS):
            if batch.num_rows:
                white = whitening.apply(whole_numbers(batch[column]))[:, varying]
                total += np.vstack([white.T @ white, white.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())],
                                         names=["place", "value"])

    sums = vectors.select(column).mapInArrow(run, "place int, value double").groupBy("place").agg(
        F.sum("value").alias("value")).orderBy("place").collect()
    if not sums:
        return 0.0
    total = np.array([r.value for r in sums]).reshape(k + 1, k) / whitening.n
    return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())


def whitened(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whiten all vectors: a row for each vector and component.

    vectors has vec_id and the vector column; others are ignored. Vectors that
    are null, hold null or non-finite entries, or have another length than most
    are left out, and repeated rows count as often as they occur. Returns
    vec_id, component (from 1, by falling variance), n, deviation (the exact sum
    of (n * x - S)^2, null where no long can hold it), whitened (null along a
    direction in which nothing varies), explained and identity_error.
    """
    rows = usable(vectors.select("vec_id", column), column)
    schema = T.StructType([vectors.schema["vec_id"]] + [T.StructField(name, kind) for name, kind in (
        ("component", T.IntegerType()), ("n", T.LongType()), ("deviation", T.LongType()), ("whitened", T.DoubleType()),
        ("explained", T.DoubleType()), ("identity_error", T.DoubleType()))])
    whitening = fit(rows, column, components)
    if whitening is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error, k = identity_error(rows, column, whitening), len(whitening.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS):
            if not batch.num_rows:
                continue
            numbers, size = whole_numbers(batch[column]), batch.num_rows * k
            white = whitening.apply(numbers).ravel()
            each = np.repeat(np.arange(batch.num_rows), k)
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(size, whitening.n)), pa.array(whitening.deviation(numbers), pa.int64()).take(pa.array(each)),
                pa.array(white, mask=np.isnan(white)), pa.array(np.tile(whitening.explained, batch.num_rows)),
                pa.array(np.full(size, error))], names=schema.names)

    return rows.mapInArrow(run, schema)

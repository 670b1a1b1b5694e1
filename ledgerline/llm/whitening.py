"""Whiten integer vectors along their principal components, from an exact characteristic polynomial.

The scatter matrix of whole numbers is whole itself. Its characteristic polynomial is found modulo many primes, by reduction to
Hessenberg form, and put together by Chinese remaindering. All its roots are real, so the signs of its shifted coefficients
count them, which isolates each to any precision; inverse iteration on the nearly singular matrix then gives its component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.storage import stored
from ledgerline.sources.tables import read_table

LIMB = 20  # bits; products of limbs add up exactly in doubles over ROWS rows
ROWS = 1 << 12
PRECISION = 256  # bits after the point when components are solved for
ROOT_BITS = 80  # relative precision of the roots
HALF = 1 << 62


def exact_gram(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of whole numbers, as Python integers."""
    out = np.zeros((x.shape[1],) * 2, object)
    for low in range(0, len(x), ROWS):
        part, limbs = x[low : low + ROWS], []
        size, sign = np.abs(part), np.sign(part)
        while size.any():
            limbs.append(((size & ((1 << LIMB) - 1)) * sign).astype(float))
            size = size >> LIMB
        for i, a in enumerate(limbs):
            for j, b in enumerate(limbs):
                out += (a.T @ b).astype(np.int64).astype(object) << LIMB * (i + j)
    return out


def primes(count: int, below: int = 1 << 31) -> list[int]:
    """The largest primes below a bound."""
    out, n = [], below - 1
    while len(out) < count:
        # These bases decide primality of all numbers of 32 bits.
        if all(_passes(n, base) for base in (2, 7, 61)):
            out.append(n)
        n -= 2
    return out


def _passes(n: int, base: int) -> bool:
    odd, twos = n - 1, 0
    while not odd % 2:
        odd, twos = odd // 2, twos + 1
    x = pow(base, odd, n)
    return x in (1, n - 1) or any(pow(x, 1 << k, n) == n - 1 for k in range(1, twos))


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime p, that of the highest power last."""
    h, n = matrix.astype(np.int64) % p, len(matrix)
    for k in range(n - 2):  # clear column k below its subdiagonal by row operations, undone on the columns
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + int(below[0])
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        times = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - times[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * times % p).sum(1)) % p
    out = np.zeros((n + 1, n + 1), np.int64)  # polynomials of the leading blocks
    out[0, 0] = 1
    for k in range(n):
        own = np.roll(out[k], 1) - h[k, k] * out[k] % p
        chain = 1
        for i in range(k - 1, -1, -1):
            chain = chain * int(h[i + 1, i]) % p
            if not chain:
                break
            own = own - int(h[i, k]) * chain % p * out[i] % p
        out[k + 1] = own % p
    return out[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix) for a symmetric matrix of whole numbers without negative roots; one task per few primes."""
    n = len(matrix)
    # The coefficients are sums of products of roots, hence at most those of (x + mean root) ** n.
    bits = n * (math.log2(max(1, int(np.trace(matrix)) // n + 1)) + 1) + 2
    fields = primes(int(bits // 30.9) + 1)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column(0).to_pylist():
                yield pa.record_batch([[p], [polynomial_modulo(matrix % p, p).tolist()]], names=["prime", "rest"])

    table = spark.createDataFrame(pa.table({"prime": fields})).repartition(min(len(fields), 4 * spark.sparkContext.defaultParallelism))
    rests = table.mapInArrow(reduce, "prime long, rest array<long>").collect()
    whole = math.prod(fields)
    parts = [(whole // r.prime) * pow(whole // r.prime, -1, r.prime) for r in rests]
    out = [sum(r.rest[k] * part for r, part in zip(rests, parts)) % whole for k in range(n + 1)]
    return [c - whole if 2 * c > whole else c for c in out]


def _above(poly: list[int], at: int, bits: int) -> int:
    """How many roots, with their multiplicity, exceed ``at / 2 ** bits``; all roots must be real."""
    n = len(poly) - 1
    c = [x << bits * (n - i) for i, x in enumerate(poly)]
    for low in range(n):  # shift the polynomial by ``at``
        for i in range(n - 1, low - 1, -1):
            c[i] += at * c[i + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(poly: list[int], count: int) -> list[tuple[Fraction, int]]:
    """The ``count`` largest roots, falling, each with its multiplicity; zeros are left out. All roots must be real and none negative."""
    poly = poly[next(i for i, c in enumerate(poly) if c) :]
    out, found = [], 0
    while found < min(count, len(poly) - 1):
        low, high, bits = 0, 1 << abs(poly[-2]).bit_length(), 0  # no root exceeds the sum of all
        below, beyond = len(poly) - 1, 0  # roots above low and above high
        while high - low > 1 or low.bit_length() <= ROOT_BITS:
            if high - low == 1:
                low, high, bits = low << 16, high << 16, bits + 16
            middle = (low + high) // 2
            if below - beyond > 1:
                above = _above(poly, middle, bits)
            else:  # a single root is left in between, so the sign tells on which side it is
                value = 0
                for i, c in enumerate(reversed(poly)):
                    value = value * middle + (c << bits * i)
                above = found + ((value < 0) != bool(found % 2) and value != 0)
            if above > found:
                low, below = middle, above
            else:
                high, beyond = middle, above
        out.append((Fraction(low + high, 2 << bits), below - found))
        found = below
    return out


def null_space(matrix: np.ndarray, root: Fraction, size: int) -> np.ndarray:
    """``size`` orthogonal unit vectors that ``matrix - root`` sends to almost nothing, by inverse iteration with many digits."""
    n, scale = len(matrix), int(np.trace(matrix))
    shifted = (matrix << PRECISION) // scale
    shifted[np.diag_indices(n)] -= int(root * (1 << PRECISION) / scale)
    out = np.random.Generator(np.random.PCG64(3)).integers(1, 1 << 30, (n, size)).astype(object) << PRECISION - 30
    for _ in range(2):
        a = np.hstack([shifted, out])
        for k in range(n):
            pivot = k + int(np.abs(a[k:, k]).argmax())
            a[[k, pivot]] = a[[pivot, k]]
            a[k, k] = a[k, k] or 1
            times = (a[k + 1 :, k] << PRECISION) // a[k, k]
            a[k + 1 :, k:] -= times[:, None] * a[k, k:] >> PRECISION
        out = a[:, n:]
        for k in range(n - 1, -1, -1):
            known = (a[k, k + 1 : n, None] * out[k + 1 :]).sum(0) >> PRECISION
            out[k] = ((out[k] - known) << PRECISION) // a[k, k]
        out = (out << PRECISION) >> int(np.abs(out).max()).bit_length()
    return np.linalg.qr((out >> PRECISION - 60).astype(float))[0]


@dataclass
class Whitening:
    """Fitted components, one per column, by falling root."""

    n: int
    sums: np.ndarray  # of the whole numbers in each dimension
    axes: np.ndarray
    roots: np.ndarray  # variances along the components
    explained: np.ndarray  # their share of the whole variance

    def __call__(self, x: np.ndarray) -> np.ndarray:
        means = np.array([s / self.n for s in self.sums.tolist()])
        return (x - means) @ self.axes / np.sqrt(self.roots)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sum of (n * x - sums) ** 2 of each row."""
        means = np.array([s // self.n for s in self.sums.tolist()], object)
        rest = self.sums - self.n * means
        own = x.astype(object) - means if np.abs(x).max(initial=0) >= HALF >> 1 or max(map(abs, means)) >= HALF >> 1 else (x - means.astype(np.int64)).astype(object)
        return [int(d) for d in ((self.n * own - rest) ** 2).sum(1)]


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Components of the covariance of ``vectors``, a table of arrays of whole numbers; None without any variance."""
    spark = vectors.sparkSession

    def add(batches):
        n, total = 0, 0
        for batch in batches:
            x = matrix_of(batch.column(0))
            x = np.hstack([np.ones((len(x), 1), np.int64), x])
            total = total + exact_gram(x)
        if not isinstance(total, int):
            row, column = np.triu_indices(len(total))
            sums = total[row, column]
            parts = [pa.array([Decimal(int(v)) for v in part], pa.decimal128(38, 0)) for part in (sums >> 60, sums & (1 << 60) - 1)]
            yield pa.record_batch([pa.array(row), pa.array(column), *parts], names=["row", "column", "high", "low"])

    # The sums of all tasks are added up in two halves, which are exact for any size of numbers.
    parts = vectors.mapInArrow(add, "row long, column long, high decimal(38,0), low decimal(38,0)")
    found = parts.groupBy("row", "column").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    if not found:
        return None
    gram = np.zeros((max(r.column for r in found) + 1,) * 2, object)
    for r in found:
        gram[r.row, r.column] = gram[r.column, r.row] = (int(r.high) << 60) + int(r.low)
    n, sums = gram[0, 0], gram[0, 1:]
    scatter = n * gram[1:, 1:] - np.outer(sums, sums)  # n * n times the covariance, exactly
    whole = int(np.trace(scatter))
    if not whole:
        return None
    roots = largest_roots(characteristic_polynomial(spark, scatter), components)
    axes = np.hstack([null_space(scatter, root, times) for root, times in roots])[:, :components]
    values = [root for root, times in roots for _ in range(times)][:components]
    return Whitening(n, sums, axes, np.array([float(v / n**2) for v in values]), np.array([float(v / whole) for v in values]))


def matrix_of(lists: pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    return np.array(lists.flatten()).reshape(len(lists), -1)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest absolute difference between the covariance of the whitened ``vectors`` and the identity."""

    def add(batches):
        total = 0
        for batch in batches:
            white = fitted(matrix_of(batch.column(0)))
            white = np.hstack([np.ones((len(white), 1)), white])
            total = total + white.T @ white
        if not isinstance(total, int):
            row, column = np.indices(total.shape).reshape(2, -1)
            yield pa.record_batch([pa.array(row), pa.array(column), pa.array(total.ravel())], names=["row", "column", "value"])

    gram = np.zeros((len(fitted.roots) + 1,) * 2)
    for r in vectors.mapInArrow(add, "row long, column long, value double").groupBy("row", "column").agg(F.sum("value").alias("value")).collect():
        gram[r.row, r.column] = r.value / fitted.n
    return float(np.abs(gram[1:, 1:] - np.outer(gram[0, 1:], gram[0, 1:]) - np.eye(len(fitted.roots))).max())


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """One row per vector of ``vectors`` (an integer id, an array of numbers) with its whitened coordinates.

    Each number c becomes the whole number floor(scale * c) + shift. Mean and covariance are those of the distinct
    whole vectors, each counted once. Returns id, n (distinct vectors), deviation (exact sum over dimensions of (n * x - sums) ** 2),
    whitened and explained (arrays, one value for each component, by falling variance) and identity_error (how far the
    whitened covariance is from the identity). There are at most ``components`` components, and none without variance.

    Vectors that are null, empty, or hold null or non-finite numbers are left out, as are those of another length than
    most. Numbers beyond 2 ** 61 count as that. An empty table gives an empty one; further columns are ignored. The cost of
    the polynomial grows with the fourth power of the length, so vectors should have a few hundred dimensions at most.
    """
    name, array = vectors.columns[:2]
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    bound = float(1 << 61)
    whole = F.transform(F.col(array).cast("array<double>"), lambda c: F.floor(F.greatest(F.least(c * scale, F.lit(bound)), F.lit(-bound))) + shift)
    rows = vectors.where(F.size(array) > 0).where(F.forall(F.col(array).cast("array<double>"), finite)).select(F.col(name).cast("long").alias("id"), whole.alias("x"))
    distinct = stored(rows.select("x").distinct(), "whole_vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths.length if lengths else 0
    distinct = distinct.where(F.size("x") == length)
    fitted = fit_whitening(distinct, components)
    n = fitted.n if fitted else distinct.count()
    error = identity_error(distinct, fitted) if fitted else 0.0

    def project(batches):
        for batch in batches:
            x = matrix_of(batch.column(1))
            white = fitted(x) if fitted else np.zeros((len(x), 0))
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
            deviation = fitted.deviations(x) if fitted else [0] * len(x)
            yield pa.record_batch([batch.column(0), pa.array([Decimal(d) for d in deviation], pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], names=["id", "deviation", "whitened"])

    out = rows.where(F.size("x") == length).mapInArrow(project, "id long, deviation decimal(38,0), whitened array<double>")
    explained = F.array(*(F.lit(float(e)) for e in fitted.explained)) if fitted else F.array().cast("array<double>")
    return out.select("id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's coordinates along the first 16 components, one row for each."""
    rows = whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    each = rows.select(F.col("id").alias("vec_id"), "n", F.expr("try_cast(deviation as long)").alias("deviation"), "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.element_at("explained", F.col("at") + 1).alias("explained"), "identity_error")

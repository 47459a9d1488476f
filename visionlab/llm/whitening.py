"""Whitening of vectors along exactly computed principal components.

Vectors are rounded to whole steps, so the sums over all of them are whole
numbers, and Spark adds them without any error. The characteristic polynomial
of their scatter matrix is then exact too: it is computed modulo many primes by
reduction to Hessenberg form, one prime per row of a Spark table, and put
together by Chinese remaindering. Its largest roots are isolated by counting
changes of sign, and the null spaces at the roots are the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import isqrt, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import compute_once

#: Whole steps that a component of one is divided into.
SCALE = 256
#: Products of two remainders stay below 2^62.
PRIME_BITS = 31
#: Primes whose remainders one task computes together.
PRIMES_PER_ROW = 16
#: Binary places behind the point to which roots are computed, and decimal digits of the null spaces.
ROOT_BITS, DIGITS = 96, 60
#: Roots closer than this share of the largest one count as equal.
EQUAL_ROOTS = Decimal(10) ** -24


# ---------------------------------------------------------------- sums over all vectors


def whole_steps(vector: Column, scale: int = SCALE) -> Column:
    """``vector`` in whole steps, rounded down; null if it is null or holds null or non-finite entries."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(F.lit(float(scale)) * c.cast("double"))))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of whole numbers as Python integers.

    Floating point is exact below 2^53, so rows are multiplied in blocks that stay below.
    """
    largest = int(max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0))), 1))
    block = (1 << 53) // largest**2
    if not block:
        return rows.astype(object).T @ rows.astype(object)
    total = np.zeros((rows.shape[1], rows.shape[1]), object)
    for i in range(0, len(rows), block):
        part = rows[i:i + block].astype(np.float64)
        total += (part.T @ part).astype(np.int64)
    return total


def moments(vectors: DataFrame) -> DataFrame:
    """``size, i, j, total``: sums of products of entries ``i <= j`` of the vectors ``x`` of each size.

    Entry -1 stands for the number one: the sum at (-1, -1) is the number of
    vectors, and those at (-1, j) are the sums of the entries.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = pc.list_value_length(batch.column(0))
            for size in pc.unique(sizes).to_pylist():
                x = _matrix(batch.column(0).filter(pc.equal(sizes, size)))
                found = exact_products(np.column_stack((np.ones(len(x), np.int64), x)))
                sums[size] = sums[size] + found if size in sums else found
        for size, total in sums.items():
            i, j = np.triu_indices(size + 1)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), size), pa.int32()), pa.array(i - 1, pa.int32()), pa.array(j - 1, pa.int32()),
                                              pa.array([Decimal(int(t)) for t in total[i, j]], pa.decimal128(38, 0))], ["size", "i", "j", "total"])

    parts = vectors.where(F.size("x") > 0).select("x").mapInArrow(add, "size int, i int, j int, total decimal(38,0)")
    return parts.groupBy("size", "i", "j").agg(F.sum("total").alias("total"))


# ---------------------------------------------------------------- characteristic polynomial


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``limit``, found by trial division."""
    sieve = np.ones(isqrt(limit) + 1, bool)
    sieve[:2] = False
    for i in range(2, isqrt(len(sieve)) + 1):
        if sieve[i]:
            sieve[i * i::i] = False
    small, found, top = np.flatnonzero(sieve), [], limit
    while len(found) < count:
        block = np.arange(top - 1, max(top - 20_000, 2), -1)
        is_prime = np.ones(len(block), bool)
        for p in small:
            is_prime[int(block[0] % p)::p] = False
        found += block[is_prime].tolist()
        top = int(block[-1])
    return found[:count]


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of ``det(t - matrix)`` modulo ``prime``, that of the highest power last."""
    h, n = matrix % prime, len(matrix)
    for k in range(1, n - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + int(below[0])
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % prime) % prime
        # the same change of basis on the columns; products are reduced before they are added
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % prime).sum(axis=1)) % prime
    found = np.zeros((n + 1, n + 1), np.int64)
    found[0, 0] = 1
    for m in range(1, n + 1):
        found[m, 1:] = found[m - 1, :-1]
        weights, product = np.zeros(m, np.int64), 1
        for i in range(m - 1, -1, -1):
            weights[i] = h[i, m - 1] * product % prime
            product = product * int(h[i, i - 1]) % prime if i else 0
            if not product:
                break
        found[m] = (found[m] - (weights[:, None] * found[:m] % prime).sum(axis=0)) % prime
    return found[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of ``det(t - matrix)`` of a symmetric matrix of Python integers, highest power last.

    No root is larger than the norm of the matrix, which bounds the coefficients
    and so the number of primes. Spark computes their remainders side by side;
    there are as many rows as the polynomial needs, whatever the number of vectors.
    """
    n = len(matrix)
    norm = isqrt(int((matrix * matrix).sum())) + 1
    bits = n * (log2(norm + 1) + 1) + 2
    primes = primes_below(1 << PRIME_BITS, int(bits / (PRIME_BITS - 1)) + 1)
    shared = spark.sparkContext.broadcast(matrix)

    @F.arrow_udf("array<array<bigint>>")
    def remainders(rows: pa.Array) -> pa.Array:
        return pa.array([[polynomial_modulo((shared.value % p).astype(np.int64), p).tolist() for p in row] for row in rows.to_pylist()],
                        pa.list_(pa.list_(pa.int64())))

    groups = [(primes[i:i + PRIMES_PER_ROW],) for i in range(0, len(primes), PRIMES_PER_ROW)]
    asked = spark.createDataFrame(groups, "primes array<bigint>").repartition(min(len(groups), 64))
    found = asked.select("primes", remainders("primes").alias("coefficients")).collect()
    value, modulus = np.zeros(n + 1, object), 1
    for prime, rest in ((p, c) for row in found for p, c in zip(row["primes"], row["coefficients"])):
        step = (np.array(rest, object) - value) * pow(modulus, -1, prime) % prime
        value, modulus = value + step * modulus, modulus * prime
    return [int(c) if 2 * c < modulus else int(c - modulus) for c in value]


# ---------------------------------------------------------------- roots and components


def roots_above(polynomial: list[int], point: int) -> int:
    """Roots greater than ``point``, for a polynomial that has real roots only: the changes of sign after moving ``point`` to 0."""
    moved = list(polynomial)
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += point * moved[j + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The ``count`` largest positive roots in falling order, each as often as it occurs.

    The polynomial must have real roots only, as that of a symmetric matrix.
    Roots are halved apart until each lies alone; then the sign of the value
    tells the half. Roots that stay together to the last place are equal.
    """
    degree = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (degree - i) for i, c in enumerate(polynomial)]  # roots are now whole steps of 2^-ROOT_BITS
    top = 1
    while roots_above(scaled, top):
        top <<= 8
    count = min(count, roots_above(scaled, 0))
    found: list[int] = []
    spans = [(0, top, roots_above(scaled, 0), 0)]  # low, high, roots above each
    while spans and len(found) < count:
        low, high, above_low, above_high = spans.pop()
        if above_low == above_high:
            continue
        if high - low == 1:
            found += [high] * (above_low - above_high)
            continue
        if above_low - above_high == 1:
            found.append(_refine(scaled, low, high, above_high))
            continue
        middle = (low + high) // 2
        above = roots_above(scaled, middle)
        spans += [(low, middle, above_low, above), (middle, high, above, above_high)]
    with localcontext(prec=DIGITS):
        return [Decimal(r) / (1 << ROOT_BITS) for r in found[:count]]


def _refine(polynomial: list[int], low: int, high: int, above: int) -> int:
    """The whole number next above the only root in ``(low, high]``; ``above`` roots are greater than ``high``."""
    while high - low > 1:
        middle, value = (low + high) // 2, 0
        for c in reversed(polynomial):
            value = value * middle + c
        # to the right of all roots the value is positive, and each root turns its sign
        if value == 0 or (value > 0) == (above % 2 == 0):
            high = middle
        else:
            low = middle
    return high


def null_space(matrix: np.ndarray, root: Decimal, multiplicity: int) -> np.ndarray:
    """Unit vectors that ``matrix`` maps to ``root`` times themselves, one per row, by inverse iteration.

    The elimination is done once, with ``DIGITS`` digits, and used for all vectors and steps.
    """
    n = len(matrix)
    with localcontext(prec=DIGITS):
        rows = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        size = max(abs(v) for v in rows.flat) or Decimal(1)
        rows[np.diag_indices(n)] -= root
        rows /= size
        # starts that differ from entry to entry, so that no component is missed
        right = np.array([[Decimal(1 + (i + 2) * (k + 1) % 7) / (i + k + 1) for k in range(multiplicity)] for i in range(n)], object)
        order, least = np.arange(n), Decimal(10) ** (4 - DIGITS)
        lower = np.full((n, n), Decimal(0), object)
        for k in range(n):
            pivot = k + max(range(n - k), key=lambda i: abs(rows[k + i, k]))
            for table in (rows, lower):
                table[[k, pivot]] = table[[pivot, k]]
            order[[k, pivot]] = order[[pivot, k]]
            if abs(rows[k, k]) < least:
                rows[k, k] = least
            lower[k + 1:, k] = rows[k + 1:, k] / rows[k, k]
            rows[k + 1:, k:] -= lower[k + 1:, k, None] * rows[k, k:]
        for _ in range(3):
            right = right[order]
            for k in range(n):
                right[k + 1:] -= lower[k + 1:, k, None] * right[k]
            for k in range(n - 1, -1, -1):
                right[k] = (right[k] - (rows[k, k + 1:] @ right[k + 1:] if k < n - 1 else 0)) / rows[k, k]
            for j in range(multiplicity):
                for i in range(j):
                    right[:, j] -= (right[:, i] @ right[:, j]) * right[:, i]
                right[:, j] /= (right[:, j] @ right[:, j]).sqrt()
        return right.T.astype(np.float64)


@dataclass(frozen=True)
class Whitening:
    """``count`` different vectors with sums ``total``; ``axes`` has a component per row, ``roots`` their scatter.

    The scatter matrix is the covariance times the square of ``count``.
    ``explained`` is each component's share of the whole variance.
    """

    count: int
    total: np.ndarray
    axes: np.ndarray
    roots: np.ndarray
    explained: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``count * x - total`` for each row, in whole numbers."""
        far = self.count * max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) + max(map(abs, self.total), default=0)
        kind = np.int64 if far**2 * max(x.shape[1], 1) < 1 << 63 else object
        return self.count * x.astype(kind) - self.total.astype(kind)


def fit_components(spark: SparkSession, count: int, total: list[int], products: np.ndarray, components: int) -> Whitening:
    """Components of largest variance from exact sums; those without variance are left out."""
    total = np.array(total, object)
    scatter = count * products - np.outer(total, total)
    trace = int(np.trace(scatter))
    roots = largest_roots(characteristic_polynomial(spark, scatter), components + 1) if trace else []
    axes: list[np.ndarray] = []
    while len(axes) < min(components, len(roots)):
        root = roots[len(axes)]
        alike = sum(abs(r - root) <= EQUAL_ROOTS * roots[0] for r in roots)
        axes += list(null_space(scatter, root, alike))
    kept = min(components, len(roots))
    return Whitening(count, total, np.array(axes[:kept]).reshape(kept, len(total)), np.array(roots[:kept], float),
                     np.array([float(r / trace) for r in roots[:kept]]))


# ---------------------------------------------------------------- whitened vectors

_WHITENED = "array<struct<component:int,whitened:double,explained:double>>"


def _whiten_column(x, models) -> Column:
    """``deviation`` of each vector in whole steps and its place along each component."""

    @F.arrow_udf(f"struct<n:bigint,deviation:bigint,components:{_WHITENED}>")
    def whiten(vectors: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in vectors:
            sizes = np.array([len(v) for v in batch], np.int64)
            found: list[dict | None] = [None] * len(batch)
            for size in np.unique(sizes[sizes > 0]):
                model, rows = models.value[int(size)], np.flatnonzero(sizes == size)
                far = model.deviations(_matrix(batch.take(pa.array(rows))))
                squares = (far * far).sum(axis=1)
                places = far.astype(np.float64) @ model.axes.T / np.sqrt(model.roots)
                for row, square, place in zip(rows, squares.tolist(), places.tolist()):
                    found[row] = {"n": model.count, "deviation": square if square < 1 << 63 else None, "components": [
                        {"component": i + 1, "whitened": w, "explained": e} for i, (w, e) in enumerate(zip(place, model.explained.tolist()))]}
            yield pa.array(found, pa.struct([("n", pa.int64()), ("deviation", pa.int64()), ("components", pa.list_(pa.struct(
                [("component", pa.int32()), ("whitened", pa.float64()), ("explained", pa.float64())])))]))

    return whiten.asNondeterministic()(x)


def whiten_vectors(table: DataFrame, components: int = 4, scale: int = SCALE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's places along the components of largest variance, scaled to variance one.

    One row per usable vector and component: the id, ``component`` from 1 by
    falling variance, ``n`` (different vectors that the components are computed
    from), ``deviation`` (sum of squares of ``n * x - sum``, null beyond 64
    bits), ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error`` (how far the covariance of the whitened different
    vectors is from the identity).

    Vectors that are null, empty or hold null or non-finite entries are left
    out, and so are components without variance. Vectors of different lengths
    are whitened apart. Repeated vectors count once for the components, and
    each of their rows is returned.
    """
    spark = table.sparkSession
    rows = table.select(F.col(id_col).alias("id"), whole_steps(F.col(vector_col), scale).alias("x")).where(F.size("x") > 0)
    different = compute_once(rows.select("x").distinct())
    sums: dict[int, dict[tuple[int, int], int]] = {}
    for size, i, j, total in moments(different).toLocalIterator():  # a matrix per vector length, whatever the number of vectors
        sums.setdefault(size, {})[i, j] = int(total)
    models = {}
    for size, found in sums.items():
        products = np.array([[found[min(i, j), max(i, j)] for j in range(size)] for i in range(size)], object).reshape(size, size)
        models[size] = fit_components(spark, found[-1, -1], [found[-1, j] for j in range(size)], products, components)
    shared = spark.sparkContext.broadcast(models)

    names = [f"c{i + 1}" for i in range(components)]
    fitted = different.select(F.size("x").alias("size"), _whiten_column(F.col("x"), shared).alias("w")).select(
        "size", *[F.get("w.components", F.lit(i))["whitened"].alias(c) for i, c in enumerate(names)])
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    errors = fitted.groupBy("size").agg(F.greatest(F.lit(0.0), *[
        F.coalesce(F.abs(F.covar_pop(a, b) - float(a == b)), F.lit(0.0)) for a, b in pairs]).alias("identity_error"))
    whitened = rows.select("id", F.size("x").alias("size"), _whiten_column(F.col("x"), shared).alias("w"))
    # one row per vector length
    return (whitened.join(F.broadcast(errors), "size").select("id", "w.n", "w.deviation", F.inline("w.components"), "identity_error")
            .select(F.col("id").alias(id_col), "component", "n", "deviation", "whitened", "explained", "identity_error"))

"""Whitening of embedding vectors, with principal components from an exact characteristic polynomial.

Entries are scaled and rounded down to integers, so the scatter matrix of all vectors is summed exactly by
the tasks and only this matrix, one number per pair of dimensions, reaches the driver. Its
characteristic polynomial is computed exactly: modulo many primes by reduction to Hessenberg
form, then put together by the Chinese remainder theorem. All its roots are real, so by
Descartes' rule the sign changes of the shifted polynomial count the eigenvalues above any
number, and halving isolates each to high precision, repeated ones included. Each component
is then a null-space vector found by inverse iteration in high-precision arithmetic.

Vectors that are null, hold a null or non-finite entry or differ in length from most others
are left out. Components without variance can't be whitened and are left out too, so a table
without two different vectors gives no rows. Integers beyond 62 bits are held at that limit.
Repeated vectors count each time, other columns are ignored. The number of dimensions should
stay in the hundreds, as the polynomial's cost grows with its fourth power.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkmart.sources.tables import read_table

#: Entries are rounded down to multiples of one over this.
SCALE = 64
MOST_COMPONENTS = 32
LIMIT = 2.0 ** 62
#: Significant digits of the linear algebra, and bits to which an eigenvalue is isolated.
DIGITS, BITS = 50, 64
#: Sums leave the tasks in parts of so many bits, so that no total overflows.
PART_BITS = 45
#: Numbers sieved for primes at a time.
BLOCK = 2 ** 14

OUTPUT = pa.schema([("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64()),
                    ("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64())])
OUTPUT_TYPES = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation. ``weights`` holds one column per component, already divided by its deviation."""

    n: int
    sums: list[int]
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float


def integer_vectors(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    """The usable vectors of a batch by length: the length, their integers, and their ids."""
    vectors = batch.column("vector")
    length = pc.fill_null(pc.list_value_length(vectors), 0)
    for size in pc.unique(length).to_pylist():
        if not size:
            continue
        chosen = pc.equal(length, size)
        flat = pc.filter(vectors, chosen).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
        usable = np.isfinite(flat).all(axis=1)
        whole = np.clip(np.floor(SCALE * flat[usable]), -LIMIT, LIMIT).astype(np.int64)
        yield size, whole, pc.filter(pc.filter(batch.column("vec_id"), chosen), pa.array(usable))


def _exact(values: np.ndarray, terms: int, factor: int = 1) -> np.ndarray:
    """``values`` in a type that holds a sum of so many of their products exactly."""
    most = int(np.abs(values).max(initial=0))
    return values.astype(np.float64 if most * max(most, factor) * terms < 2 ** 53 else object)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of a task's vectors and of their products, one row per cell and part of its digits."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for size, whole, _ in integer_vectors(batch):
            rows = _exact(np.hstack([np.ones((len(whole), 1), np.int64), whole]), len(whole))
            part = np.vectorize(int, otypes=[object])(rows.T @ rows)
            totals[size] = totals.get(size, 0) + part
    for size, total in totals.items():
        cells = [(size, i, j, part, sign * digits) for i in range(size + 1) for j in range(i, size + 1)
                 for sign in [-1 if total[i, j] < 0 else 1] for part, digits in enumerate(_parts(abs(total[i, j])))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*cells)], ["size", "i", "j", "part", "total"])


def _parts(number: int) -> Iterator[int]:
    while number:
        yield number % (1 << PART_BITS)
        number >>= PART_BITS


def fit(vectors: DataFrame) -> Whitening | None:
    """Learn the transformation from all usable rows of ``vectors`` (vec_id, vector); None if nothing varies."""
    cells = vectors.mapInArrow(_scatter, "size long, i long, j long, part long, total long")
    totals: dict[int, np.ndarray] = {}
    for size, i, j, part, total in cells.groupBy("size", "i", "j", "part").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        raw = totals.setdefault(size, np.zeros((size + 1, size + 1), dtype=object))
        raw[i, j] += int(total) << (PART_BITS * part)
        raw[j, i] = raw[i, j]
    if not totals:
        return None
    raw = totals[max(totals, key=lambda size: (totals[size][0, 0], size))]
    n, sums = raw[0, 0], raw[0, 1:]
    return _solve(vectors.sparkSession, n, sums, n * raw[1:, 1:] - np.outer(sums, sums))


def _solve(spark: SparkSession, n: int, sums: np.ndarray, scatter: np.ndarray) -> Whitening | None:
    """Components of the covariance, which is ``scatter`` over n squared."""
    polynomial = characteristic_polynomial(spark, scatter)
    values = largest_roots(polynomial, MOST_COMPONENTS)
    if not values:
        return None
    with localcontext() as context:
        context.prec = DIGITS
        matrix = np.vectorize(Decimal, otypes=[object])(scatter)
        vectors = null_vectors(matrix, values)
        trace, square = Decimal(int(np.trace(scatter))), Decimal(n) ** 2
        weights = np.array([[float(x / (e / square).sqrt()) for x in v] for v, e in zip(vectors, values)])
        applied = np.vectorize(Decimal, otypes=[object])(weights)
        error = applied @ matrix @ applied.T / square - np.identity(len(values), dtype=int)
        return Whitening(n, [int(s) for s in sums], weights.T, np.array([float(e / trace) for e in values]), float(np.abs(error).max()))


# ---- the exact characteristic polynomial ------------------------------------

def _primes_below(top: int) -> Iterator[int]:
    """Primes under ``top``, falling, found by a sieve over one block of numbers after the other."""
    small = [q for q in range(2, math.isqrt(top) + 1) if all(q % d for d in range(2, math.isqrt(q) + 1))]
    for start in range(top - BLOCK, 0, -BLOCK):
        prime = np.ones(BLOCK, dtype=bool)
        for q in small:
            prime[-start % q::q] = False
        yield from (start + np.flatnonzero(prime)[::-1]).tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), leading first, for a symmetric matrix of integers."""
    size = len(matrix)
    # A coefficient is a sum of products of eigenvalues, none of which exceeds the largest row sum.
    bound = 2 * (1 + int(np.abs(matrix).sum(axis=1).max())) ** size
    primes, product, found = [], 1, _primes_below(2 ** 31)
    while product <= bound:
        primes.append(next(found))
        product *= primes[-1]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.column("p").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(chosen), pa.array(_polynomials_modulo(matrix, chosen).tolist())], ["p", "rest"])

    rows = spark.createDataFrame([(p,) for p in primes], "p long").mapInArrow(solve, "p long, rest array<long>").collect()
    out = [0] * (size + 1)
    for p, rest in rows:
        other = product // p
        share = other * pow(other, -1, p)
        out = [(c + share * r) % product for c, r in zip(out, rest)]
    return [c - product if c > product // 2 else c for c in out]


def _polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """The characteristic polynomial modulo each prime, all primes at once: Hessenberg form, then its recurrence."""
    k, size = len(primes), len(matrix)
    p, each = primes[:, None], np.arange(k)
    h = np.array([[[int(x) % int(q) for x in row] for row in matrix] for q in primes], dtype=np.int64)
    for c in range(size - 2):
        pivot = c + 1 + np.argmax(h[:, c + 1:, c] != 0, axis=1)
        h[each, c + 1], h[each, pivot] = h[each, pivot], h[each, c + 1].copy()
        h[each, :, c + 1], h[each, :, pivot] = h[each, :, pivot], h[each, :, c + 1].copy()
        inverse = np.array([pow(int(x), -1, int(q)) if x else 0 for x, q in zip(h[:, c + 1, c], primes)])
        factor = h[:, c + 2:, c] * inverse[:, None] % p
        h[:, c + 2:] = (h[:, c + 2:] - factor[:, :, None] * h[:, None, c + 1] % p[:, None]) % p[:, None]
        # The inverse operation on the columns keeps the eigenvalues.
        h[:, :, c + 1] = (h[:, :, c + 1] + (h[:, :, c + 2:] * factor[:, None] % p[:, None]).sum(axis=2)) % p
    polynomials = np.zeros((size + 1, k, size + 1), dtype=np.int64)  # lowest power first
    polynomials[0, :, 0] = 1
    for m in range(1, size + 1):
        new = polynomials[m]
        new[:, 1:] = polynomials[m - 1, :, :-1]
        new -= h[:, m - 1, m - 1, None] * polynomials[m - 1] % p
        chain = np.ones(k, dtype=np.int64)
        for i in range(m - 1, 0, -1):
            chain = chain * h[:, i, i - 1] % primes
            new -= (chain * h[:, i - 1, m - 1] % primes)[:, None] * polynomials[i - 1] % p
        new %= p
    return polynomials[size][:, ::-1]


# ---- roots and components ---------------------------------------------------

def _roots_above(polynomial: list[int], at: int, shift: int) -> int:
    """How many roots of a polynomial with only real roots exceed ``at`` over 2**shift, repeated ones counted each time."""
    c = [a << (shift * i) for i, a in enumerate(polynomial)]
    for end in range(len(c), 1, -1):  # the polynomial in x + at
        for i in range(1, end):
            c[i] += at * c[i - 1]
    signs = [a > 0 for a in c if a]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[Decimal]:
    """The largest positive roots, falling, each isolated to ``BITS`` significant bits."""
    positive = min(most, _roots_above(polynomial, 0, 0))
    bits = max(abs(polynomial[1]).bit_length(), 1) if positive else 0  # the trace bounds every root
    found: list[Decimal] = []

    def isolate(low: int, high: int, shift: int, above: int, wanted: int) -> None:
        """Roots number ``above`` + 1 to ``wanted`` lie in (low, high], both over 2**shift."""
        while wanted > above:
            if high - low == 1 and low.bit_length() >= BITS:
                found.extend([Decimal(low + high) / 2 / Decimal(2) ** shift] * (wanted - above))
                return
            if high - low == 1:
                low, high, shift = 2 * low, 2 * high, shift + 1
            middle = (low + high) // 2
            count = _roots_above(polynomial, middle, shift)
            isolate(middle, high, shift, above, min(count, wanted))
            high, above = middle, max(above, count)

    with localcontext() as context:
        context.prec = DIGITS
        isolate(0, 1 << bits, 0, 0, positive)
    return found


def null_vectors(matrix: np.ndarray, values: list[Decimal]) -> list[np.ndarray]:
    """A unit eigenvector of the symmetric ``matrix`` for each eigenvalue, orthogonal to those before it."""
    found: list[np.ndarray] = []
    for number, value in enumerate(values):
        solve = _solver(matrix - np.identity(len(matrix), dtype=int) * value)
        vector = np.array([Decimal(1 + (i * (2 * number + 3)) % 17) for i in range(len(matrix))])
        for _ in range(3):
            vector = solve(vector)
            for _ in range(2):
                for other in found:
                    vector = vector - other * (other @ vector)
                vector = vector / (vector @ vector).sqrt()
        found.append(vector)
    return found


def _solver(matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Gaussian elimination with row exchanges; a vanishing pivot is replaced by the rounding error."""
    a, size = matrix.copy(), len(matrix)
    order = np.arange(size)
    least = np.abs(a).max() * Decimal(10) ** (3 - DIGITS)
    for c in range(size):
        pivot = c + int(np.argmax(np.abs(a[c:, c])))
        a[[c, pivot]], order[[c, pivot]] = a[[pivot, c]], order[[pivot, c]]
        if abs(a[c, c]) < least:
            a[c, c] = least
        a[c + 1:, c] = a[c + 1:, c] / a[c, c]
        a[c + 1:, c + 1:] = a[c + 1:, c + 1:] - np.outer(a[c + 1:, c], a[c, c + 1:])

    def solve(right: np.ndarray) -> np.ndarray:
        x = right[order]
        for c in range(size):
            x[c + 1:] = x[c + 1:] - a[c + 1:, c] * x[c]
        for c in range(size - 1, -1, -1):
            x[c] = x[c] / a[c, c]
            x[:c] = x[:c] - a[:c, c] * x[c]
        return x

    return solve


# ---- applying it ------------------------------------------------------------

def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """One row per usable vector and component; ``deviation`` is null where it doesn't fit a long."""
    size, width = model.weights.shape
    sums = np.array(model.sums, dtype=object)
    centre = (sums / model.n).astype(np.float64)
    spread = int((sums * sums).sum())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, whole, ids in integer_vectors(batch):
                if found != size or not len(whole):
                    continue
                rows = _exact(whole, size, max(map(abs, model.sums)))
                mixed = rows @ sums.astype(rows.dtype)
                squares = (rows * rows).sum(axis=1)
                away = [model.n * (model.n * int(q) - 2 * int(m)) + spread for q, m in zip(squares, mixed)]
                away = pa.array([d if d < 2 ** 63 else None for d in away], pa.int64())
                white = ((whole - centre) @ model.weights).ravel()
                each = pa.array(np.repeat(np.arange(len(whole)), width))
                columns = [ids.take(each), np.tile(np.arange(1, width + 1), len(whole)), np.full(len(white), model.n), away.take(each),
                           white, np.tile(model.explained, len(whole)), np.full(len(white), model.identity_error)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, OUTPUT)], schema=OUTPUT)

    return vectors.mapInArrow(apply, OUTPUT_TYPES)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings projected on their first components and scaled to unit variance."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    model = fit(vectors)
    return spark.createDataFrame([], OUTPUT_TYPES) if model is None else whiten(vectors, model)

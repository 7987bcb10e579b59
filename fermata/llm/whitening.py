"""Whitening of embeddings by principal components that contour integrals find (the FEAST algorithm).

Spark sums the vectors and their covariance, centred before multiplying; only matrices whose sides are
the vectors' length reach the driver. The covariance's spectrum is cut into slices at gaps between
eigenvalues. Each slice is a task: a quadrature over a circle around it, whose nodes are solves with the
complex shifted covariance, projects a random block onto the slice's eigenvectors, a Rayleigh-Ritz step
extracts them, and the inertia of the covariance shifted to both ends says how many there must be.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fermata.llm.storage import stored

SCALE, SHIFT = 64, 1_000_000
LARGEST = 2.0 ** 45  # entries beyond it have no exact whole-number form and count as non-finite
COMPONENTS = 32
SLICE = 8  # eigenvalues in a slice, more only where no gap parts them
NODES = 8  # on the upper half of the circle; the lower half is its mirror image
RESULT_SCHEMA = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has finite entries only and the commonest length (ties: the longest)."""
    fine = rows.filter((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST)))
    lengths = fine.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return fine.filter(F.size(vector) == (lengths["length"] if lengths else 0))


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """``floor(SCALE * entry) + SHIFT`` for each entry, one row per vector."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(SCALE * flat).astype(np.int64) + SHIFT).reshape(len(vectors), -1)


# ---- covariance ----------------------------------------------------------------------------------

@dataclass
class Centre:
    """Number of vectors and the exact sum of each dimension."""

    n: int
    sums: list[int]

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole = np.array([s // self.n for s in self.sums])
        return (x - whole).astype(np.float64) - np.array([s % self.n / self.n for s in self.sums])

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sum of ``(n * x - sum) ** 2`` over each row; None where a 64-bit number can't hold it."""
        size = np.abs(self.centred(x)).max(initial=0) * self.n + 1
        kind = np.int64 if size ** 2 * x.shape[1] < 2 ** 62 and self.n * np.abs(x).max(initial=0) < 2 ** 62 else object
        out = ((x.astype(kind) * self.n - np.array(self.sums, dtype=kind)) ** 2).sum(axis=1).tolist()
        return [v if v < 2 ** 63 else None for v in out]


def centre(rows: DataFrame, vector: str) -> Centre | None:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = whole_numbers(batch.column(0))
                # Two parts keep the sums of any batch within 64 bits.
                parts = [(x >> 26).sum(axis=0), (x & (1 << 26) - 1).sum(axis=0)]
                yield pa.record_batch([pa.array(range(x.shape[1]), pa.int32()), *map(pa.array, parts),
                                       pa.array([batch.num_rows] * x.shape[1])], ["dim", "high", "low", "n"])

    total = (rows.select(vector).mapInArrow(sums, "dim int, high long, low long, n long").groupBy("dim")
             .agg(F.sum(F.col("high").cast("decimal(38,0)")), F.sum(F.col("low").cast("decimal(38,0)")), F.sum("n"))
             .orderBy("dim").collect())
    return Centre(total[0][3], [(int(high) << 26) + int(low) for _, high, low, _ in total]) if total else None


def covariance(rows: DataFrame, vector: str, mean: Centre, turn: np.ndarray | None = None) -> np.ndarray:
    """Covariance (divisor n) of the centred vectors, or of what ``turn`` makes of them.

    Each task sends its own sum of products, one row for each dimension; rows of a dimension are added up
    as they stream into one task, so no task holds more than a few dimensions of all of them.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                c = mean.centred(whole_numbers(batch.column(0)))
                c = c if turn is None else c @ turn
                total = total + c.T @ c
        if not np.isscalar(total):
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["dim", "row"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for dim, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[dim] = total.get(dim, 0) + row.values.to_numpy()
        yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.list_(pa.float64()))], ["dim", "row"])

    schema = "dim int, row array<double>"
    sums = rows.select(vector).mapInArrow(products, schema).repartition("dim").mapInArrow(added, schema).collect()
    total = np.array([r["row"] for r in sorted(sums)]) / mean.n
    return (total + total.T) / 2


# ---- eigenvectors -------------------------------------------------------------------------------

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared side diagonal of a tridiagonal matrix with the inertia of ``matrix`` at every shift."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        v[0] += np.copysign(length, v[0])
        if length == 0 or not v @ v:
            continue
        v *= np.sqrt(2 / (v @ v))
        rest = a[k + 1:, k + 1:]
        w = rest @ v
        w -= v * (v @ w) / 2
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k] = length
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def below(tri: tuple[np.ndarray, np.ndarray], shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues are smaller than each shift: the negative pivots of the shifted matrix."""
    diagonal, side = tri
    tiny = np.finfo(float).tiny ** 0.5 + np.finfo(float).eps * side.max(initial=0) ** 0.5 * 1e-3
    pivot = diagonal[0] - shifts
    count = (pivot < 0).astype(int)
    for d, s in zip(diagonal[1:], side):
        pivot = d - shifts - s / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def slices(matrix: np.ndarray, k: int) -> list[tuple[float, float, int]]:
    """Intervals (low, high, number of eigenvalues in it) that together hold the ``k`` largest positive ones."""
    tri, n = tridiagonal(matrix), len(matrix)
    top = np.linalg.norm(matrix) * 1.01
    low, high = np.full(n, -top), np.full(n, top)
    for _ in range(50):  # bisection for all eigenvalues at once, the largest first
        middle = (low + high) / 2
        above = n - below(tri, middle) > np.arange(n)
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    near = low[low > top * n * np.finfo(float).eps * 4]
    if not len(near):
        return []
    ends = np.concatenate([[top], (near[:-1] + near[1:]) / 2, [near[-1] / 2]])
    gaps = np.concatenate([[0], (near[:-1] - near[1:]) / near[:-1], [1]])
    out, start = [], 0
    while start < min(k, len(near)):
        ahead = np.arange(start + 1, min(start + SLICE, len(near)) + 1)
        end = int(ahead[np.argmax(gaps[ahead])])
        while gaps[end] < 1e-6:  # equal eigenvalues stay together
            end += 1
        out.append((float(ends[end]), float(ends[start]), int(np.subtract(*below(tri, ends[[start, end]])))))
        start = end
    return out


def contour(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high`` and their unit eigenvectors (columns)."""
    n, middle, radius = len(matrix), (low + high) / 2, (high - low) / 2
    turns = radius * np.exp(1j * np.pi * (np.arange(NODES) + 0.5) / NODES)
    block = np.random.default_rng(1).standard_normal((n, min(n, count + max(4, count // 2))))
    exact = np.linalg.norm(matrix) * np.finfo(float).eps * 8
    for step in range(1, 200):
        found = np.zeros_like(block)
        for turn in turns:
            found += (turn * np.linalg.solve((middle + turn) * np.eye(n) - matrix, block)).real / NODES
        basis = np.linalg.qr(found)[0]
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ inner
        inside = (values > low) & (values < high)
        wrong = np.linalg.norm(matrix @ block[:, inside] - block[:, inside] * values[inside], axis=0).max(initial=0)
        if inside.sum() == count and wrong <= exact * n ** 0.5:
            return values[inside], block[:, inside]
        if step % 20 == 0 and block.shape[1] < n:  # others crowd the slice's ends: take in more of them
            more = np.random.default_rng(step).standard_normal((n, min(n, 2 * block.shape[1]) - block.shape[1]))
            block = np.hstack([block, more])
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but {inside.sum()} were found")


def components(spark, matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest positive eigenvalues of a covariance, falling, and their unit eigenvectors (columns).

    Eigenvalues that rounding can't tell from zero are left out. Slices are solved as Spark tasks.
    """
    parts = slices(matrix, k)
    if not parts:
        return np.zeros(0), np.zeros((len(matrix), 0))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                values, vectors = contour(matrix, **part)
                yield pa.record_batch([pa.array(values), pa.array(list(vectors.T))], ["value", "vector"])

    found = (spark.createDataFrame(parts, "low double, high double, count int")
             .mapInArrow(solve, "value double, vector array<double>").collect())
    basis = np.linalg.qr(np.array([r["vector"] for r in sorted(found, reverse=True)]).T)[0]
    values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
    vectors = (basis @ inner)[:, ::-1][:, :k]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
    return values[::-1][:k], vectors * signs


# ---- whitening ------------------------------------------------------------------------------------

def whitened(rows: DataFrame, key: str, vector: str, k: int = COMPONENTS) -> DataFrame:
    """For each usable vector and component: ``key`` and the columns of ``RESULT_SCHEMA``.

    Vectors that are null or empty, hold null or non-finite entries, or have an uncommon length are dropped.
    Entries become whole numbers x, ``floor(64 * entry) + 1000000``. ``n`` is the number of vectors,
    ``deviation`` the exact sum of ``(n * x - sum) ** 2`` (null beyond 64 bits), ``whitened`` the centred
    vector along the component over its standard deviation, ``explained`` the component's share of all
    variance, ``identity_error`` how far the covariance of all whitened vectors is from the identity.
    Repeated rows each count. Without variance, or without vectors, there are no components and no rows.
    Other columns are ignored.
    """
    spark = rows.sparkSession
    kind = rows.schema[key].dataType.simpleString()
    schema = f"key {kind}, {RESULT_SCHEMA}"
    rows = stored(usable(rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector"), "vectors")
    mean = centre(rows, "vector")
    spread = covariance(rows, "vector", mean) if mean else np.zeros((0, 0))
    values, vectors = components(spark, spread, k) if mean else (np.zeros(0), spread)
    if not len(values):
        return spark.createDataFrame([], schema).withColumnRenamed("key", key)
    turn = vectors / np.sqrt(values)
    error = float(np.abs(covariance(rows, "vector", mean, turn) - np.eye(len(values))).max())
    shares = values / np.trace(spread)

    def output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = len(values)
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                x, m = whole_numbers(part.column("vector")), part.num_rows
                repeated = pa.array(np.repeat(np.arange(m), each))
                yield pa.record_batch([
                    part.column("key").take(repeated), pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), m)),
                    pa.array(np.full(m * each, mean.n)), pa.array(mean.deviations(x), pa.int64()).take(repeated),
                    pa.array((mean.centred(x) @ turn).ravel()), pa.array(np.tile(shares, m)),
                    pa.array(np.full(m * each, error))],
                    ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(output, schema).withColumnRenamed("key", key)


def whitened_embeddings(spark, sf_dir: str) -> DataFrame:
    """All embeddings along their 32 largest principal components."""
    return whitened(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding")

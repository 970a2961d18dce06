"""Whitening of embeddings: their strongest directions of variance, each scaled to variance one.

Numbers are scaled and rounded down to integers, so that all sums over rows are exact and don't depend on how the
table is partitioned.  Sums of products come from *bit slices*: each dimension is shifted to start at zero, and bit ``b``
of its values is packed across the rows into 64-bit words.  For two dimensions, the number of rows with both bits set is a
population count of ANDed words; weighted by the bits' values, these counts add up to the sum of products.  A worker turns
the vectors of its partition into one triangle of sums, which Spark adds up.

The sums are centred while they are still integers.  Only the finished covariance is rounded to double precision
and decomposed.  Copies count once, so a vector that fills a third of the table doesn't bend the directions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.tables import read, stored

COMPONENTS = 4
SCALE = 256
# Numbers of a partition that are sliced at a time.
BLOCK_NUMBERS = 1 << 22
# Sums are handed over in parts of so many bits, so that they never overflow however many rows there are.
PART_BITS, PARTS = 32, 7


def products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` for a matrix of 64-bit integers, as exact Python integers."""
    rows, dimensions = x.shape
    low = x.min(axis=0)
    shifted = x.view(np.uint64) - low.view(np.uint64)  # wraps around to the right number for any distance
    planes, owner, weights = [], [], []
    for d in range(dimensions):
        for bit in range(int(shifted[:, d].max()).bit_length()):
            packed = np.packbits((shifted[:, d] >> np.uint64(bit) & np.uint64(1)).astype(bool))
            planes.append(np.pad(packed, (0, -len(packed) % 8)).view(np.uint64))
            owner.append(d)
            weights.append(1 << bit)
    out = np.zeros((dimensions, dimensions), object)
    sums = np.zeros(dimensions, object)
    if planes:
        planes, owner, weights = np.array(planes), np.array(owner), np.array(weights, object)
        both = np.zeros((len(planes), len(planes)), np.int64)
        for i, plane in enumerate(planes):
            both[i, i:] = both[i:, i] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        weighted = np.add.reduceat(both.astype(object) * weights, starts, axis=1)
        varied = owner[starts]
        out[np.ix_(varied, varied)] = np.add.reduceat(weighted * weights[:, None], starts, axis=0)
        sums[varied] = np.add.reduceat(both.diagonal().astype(object) * weights, starts)
    shift = low.astype(object)
    return out + np.outer(sums, shift) + np.outer(shift, sums) + rows * np.outer(shift, shift)


def _matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The vectors of the column ``x``, those of one length at a time."""
    for batch in batches:
        column = batch.column("x")
        lengths = column.value_lengths().to_numpy()
        for length in np.unique(lengths[lengths > 0]):
            yield column.take(pa.array(np.flatnonzero(lengths == length))).flatten().to_numpy().reshape(-1, length)


def _partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    held: dict[int, list[np.ndarray]] = {}

    def add(length: int) -> None:
        # A column of ones gives the number of rows and the plain sums.
        x = np.concatenate(held.pop(length))
        totals[length] = totals.get(length, 0) + products(np.hstack([np.ones((len(x), 1), np.int64), x]))

    for x in _matrices(batches):
        length = x.shape[1]
        held.setdefault(length, []).append(x)
        if sum(map(len, held[length])) * length >= BLOCK_NUMBERS:
            add(length)
    for length in list(held):
        add(length)
    for length, sums in totals.items():
        i, j = np.triu_indices(length + 1)
        values = sums[i, j]
        parts = [values >> PART_BITS * k & (1 << PART_BITS) - 1 for k in range(PARTS - 1)]
        parts.append(values >> PART_BITS * (PARTS - 1))  # keeps the sign
        yield pa.RecordBatch.from_pydict({
            "length": pa.array(np.full(len(i), length, np.int32)), "i": pa.array(i.astype(np.int32)), "j": pa.array(j.astype(np.int32)),
            **{f"part{k}": pa.array(p.astype(np.int64)) for k, p in enumerate(parts)}})


@dataclass
class Space:
    """The directions fitted to the vectors of one length.  ``sums`` are those of the integers, over ``n`` vectors."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """[row, component]; NaN for a component without variance."""
        mean = np.array([s / self.n for s in self.sums])
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, (x - mean) @ self.directions.T / np.sqrt(self.variances), np.nan)

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """For each row, the sum over dimensions of ``(n * x - sums) ** 2``, as an exact Python integer."""
        largest = max(1, abs(int(x.min())), abs(int(x.max())))
        fits = max(largest, *map(abs, self.sums)) * largest * x.shape[1] < 1 << 63
        x = x if fits else x.astype(object)
        sums = np.array(self.sums, np.int64 if fits else object)
        squares, mixed = (x * x).sum(axis=1).astype(object), (x * sums).sum(axis=1).astype(object)
        return self.n**2 * squares - 2 * self.n * mixed + sum(s * s for s in self.sums)


def decompose(sums: np.ndarray, components: int) -> Space:
    """The strongest directions, given the exact products of a column of ones and the dimensions."""
    n, dimensions = int(sums[0, 0]), len(sums) - 1
    centred = n * sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
    covariance = np.array([[int(c) / n**2 for c in row] for row in centred]).reshape(dimensions, dimensions)
    values, vectors = np.linalg.eigh(covariance)
    k, total = min(components, dimensions), float(np.trace(covariance))
    top = values[::-1][:k]
    top = np.where(top > total * dimensions * np.finfo(float).eps, top, 0.0)  # the rest is rounding
    return Space(n, [int(s) for s in sums[0, 1:]], vectors.T[::-1][:k].copy(), top, top / total if total else np.zeros(k))


def integers(vector: Column | str, scale: int = SCALE) -> Column:
    """The numbers times ``scale``, rounded down.  Null for a vector that is null or holds null or non-finite numbers.
    Numbers beyond 64 bits count as the largest or smallest one."""
    v = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    finite = F.forall(v, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(v, lambda c: F.floor(c * scale)))


def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS, scale: int = SCALE) -> dict[int, Space]:
    """For each length of vector in the table, the directions fitted to its distinct vectors.

    Nothing but sums reaches the driver: for vectors of ``d`` numbers, about ``d * d / 2``."""
    distinct = stored(vectors.select(integers(vector, scale).alias("x")).where("size(x) > 0").distinct(), "distinct-vectors")
    parts = [f"part{k}" for k in range(PARTS)]
    partial = distinct.mapInArrow(_partial_sums, "length int, i int, j int, " + ", ".join(f"{p} long" for p in parts))
    added = partial.groupBy("length", "i", "j").agg(*(F.sum(p).alias(p) for p in parts)).collect()
    sums: dict[int, np.ndarray] = {}
    for row in added:
        square = sums.setdefault(row.length, np.zeros((row.length + 1, row.length + 1), object))
        square[row.i, row.j] = square[row.j, row.i] = sum(row[p] << PART_BITS * k for k, p in enumerate(parts))
    spaces = {length: decompose(square, components) for length, square in sums.items()}
    for length, error in _identity_errors(distinct, spaces, components).items():
        spaces[length].identity_error = error
    return spaces


def _identity_errors(distinct: DataFrame, spaces: dict[int, Space], components: int) -> dict[int, float]:
    """By how much the covariance of the whitened vectors, as measured over them all, misses the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    white = distinct.select(F.size("x").alias("length"), whitened("x", spaces).whitened.alias("w"))
    entries = [F.covar_pop(F.get("w", F.lit(i)), F.get("w", F.lit(j))).alias(f"c{i}_{j}") for i, j in pairs]
    return {row.length: max((abs(row[f"c{i}_{j}"] - (i == j)) for i, j in pairs if row[f"c{i}_{j}"] is not None), default=0.0)
            for row in white.groupBy("length").agg(*entries).collect()}


def whitened(x: str, spaces: dict[int, Space]) -> Column:
    """For integer vectors in the column ``x``: a struct of ``n``, ``deviation``, ``whitened``, ``explained`` and
    ``identity_error``.

    ``deviation`` is the exact squared distance from the mean, times the square of ``n``; null beyond 38 digits.
    ``whitened`` and ``explained`` have an entry for each component, null and 0 where nothing varies."""
    schema = "n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"

    @F.arrow_udf(schema)
    def apply(column: pa.Array) -> pa.Array:
        out: list = [None] * len(column)
        lengths = column.value_lengths().fill_null(0).to_numpy()
        for length in np.unique(lengths[lengths > 0]):
            own, space = np.flatnonzero(lengths == length), spaces[int(length)]
            rows = column.take(pa.array(own)).flatten().to_numpy().reshape(-1, length)
            explained = space.explained.tolist()
            for i, deviation, white in zip(own, space.deviations(rows), space.whiten(rows).tolist(), strict=True):
                out[i] = {"n": space.n, "deviation": int(deviation) if deviation < 10**38 else None,
                          "whitened": [None if w != w else w for w in white], "explained": explained, "identity_error": space.identity_error}
        return pa.array(out, pa.struct({"n": pa.int64(), "deviation": pa.decimal128(38, 0), "whitened": pa.list_(pa.float64()),
                                        "explained": pa.list_(pa.float64()), "identity_error": pa.float64()}))

    return apply(F.col(x))


def whiten(vectors: DataFrame, vector: str = "embedding", result: str = "white", components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vectors`` with a column ``result``, as :func:`whitened` describes it; a column of that name is replaced.

    It is null where the vector is null, empty or holds null or non-finite numbers.  Vectors of different lengths have
    nothing in common, so each length is fitted by itself."""
    spaces = fit(vectors, vector, components, scale)
    return vectors.withColumn(result, integers(vector, scale)).withColumn(result, whitened(result, spaces))


def run_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first components of every usable embedding, a row for each."""
    white = whiten(read(spark, data_dir, "embeddings", "vec_id", "embedding")).where("white is not null")
    each = white.select("vec_id", "white", F.posexplode("white.whitened").alias("at", "whitened"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), "white.n", F.expr("try_cast(white.deviation as long)").alias("deviation"),
        "whitened", F.get("white.explained", F.col("at")).alias("explained"), "white.identity_error")

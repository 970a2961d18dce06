"""Near-duplicate embeddings, found through spherical-cap filters.

A filter is a direction; the vectors that lie closest to it share its cap.  Directions come from a random
product code: one of many random unit vectors for the first half of the dimensions, joined with one for the
second half, which gives a million directions from a few thousand short vectors.  List decoding picks out the
directions whose caps a vector lies deepest in from the scores of the halves, without trying them all.  Near
vectors share a direction with high probability; those that do are compared by their true cosine.

Equal vectors are merged before that.  Links are counted where they are found, each under the first filter that both
ends share, so pairs are never written out.  A filter with very many vectors is split into blocks, and
each pair of blocks is compared by itself.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.tables import read, small_batches, stored
from kindred.operators.components import connected_components

MIN_COSINE = 0.9
# Independent codes, random vectors in each half of a code, and filters that a vector takes from each code.
# With 64 dimensions, more than 99 of 100 pairs at a cosine of 0.9 share a filter.
CODES, HALF_VECTORS, FILTERS = 2, 1024, 16
# Vectors of one filter that are compared in one block.
BLOCK_VECTORS = 4096


@lru_cache(maxsize=16)
def _code(dimensions: int, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation and the unit vectors of both halves; the same in every process."""
    rng = np.random.default_rng([dimensions, number])
    rotation, _ = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
    halves = [rng.standard_normal((HALF_VECTORS, n)) for n in (dimensions // 2, dimensions - dimensions // 2)]
    return rotation, *(h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-300) for h in halves)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one in double precision."""
    v = vectors.astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _packed(values: np.ndarray) -> list[bytes]:
    """Each row as bytes, in single precision where that loses nothing."""
    with np.errstate(over="ignore"):
        single = values.astype(np.float32)
    return [(s if same else v).tobytes() for v, s, same in zip(values, single, (single == values).all(1), strict=True)]


def _unpacked(rows: list[bytes], dimensions: int) -> np.ndarray:
    return np.array([np.frombuffer(r, np.float32 if len(r) == 4 * dimensions else np.float64) for r in rows], np.float64)


def cap_filters(vectors: np.ndarray) -> np.ndarray:
    """[vector, filter]: the numbers of the filters of each unit vector, in order."""
    out = []
    for number in range(CODES):
        rotation, first, second = _code(vectors.shape[1], number)
        turned = vectors @ rotation.T
        half = vectors.shape[1] // 2
        # A direction among the best has both halves among the best.
        scores = [turned[:, :half] @ first.T, turned[:, half:] @ second.T]
        best = [np.argpartition(-s, FILTERS - 1, axis=1)[:, :FILTERS] for s in scores]
        a, b = (np.take_along_axis(s, i, 1) for s, i in zip(scores, best, strict=True))
        top = np.argpartition(-(a[:, :, None] + b[:, None, :]).reshape(len(vectors), -1), FILTERS - 1, axis=1)[:, :FILTERS]
        pair = [np.take_along_axis(best[0], top // FILTERS, 1), np.take_along_axis(best[1], top % FILTERS, 1)]
        out.append((number * HALF_VECTORS + pair[0]) * HALF_VECTORS + pair[1])
    return np.sort(np.hstack(out), axis=1).astype(np.int32)


def _whole_runs(batches, *keys: str):
    """The rows of ``batches``, in tables that never end between two rows with equal ``keys``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0))
        if held and any(held[-1].column(k)[-1].as_py() != batch.column(k)[0].as_py() for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        if len(changes):
            cut = int(changes[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _links(table: pa.Table, min_cosine: float) -> pa.RecordBatch:
    """Of vectors that are sorted by filter: how many others each is linked to, and links that connect them."""
    column = lambda name: table.column(name).combine_chunks().to_numpy(zero_copy_only=False)
    key, cell, block, ids, copies = (column(c) for c in ("filter", "cell", "block", "id", "copies"))
    rows = np.arange(len(ids))
    starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (cell[1:] != cell[:-1])]))
    ends = np.append(starts[1:], len(ids))[np.searchsorted(starts, rows, side="right") - 1]
    size = np.array(table.column("size").to_pylist())
    filters = np.frombuffer(b"".join(table.column("filters").to_pylist()), np.int32).reshape(len(ids), -1)
    raw = table.column("vector").to_pylist()
    links, parent = np.zeros(len(ids), np.int64), list(range(len(ids)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    joined = []
    for dimensions in np.unique(size):
        own = np.flatnonzero(size == dimensions)
        vectors = np.zeros((len(ids), dimensions))
        vectors[own] = unit(_unpacked([raw[i] for i in own], dimensions))
        i, step = own, 1
        while (i := i[i + step < ends[i]]).size:
            j = i + step
            # In a cell of two blocks, only vectors of different blocks are compared.
            right = (size[j] == dimensions) & ((block[i] != block[j]) | (cell[i] % BLOCKS == cell[i] // BLOCKS))
            a, b = i[right], j[right]
            near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= min_cosine
            a, b = a[near], b[near]
            shared = (filters[a][:, :, None] == filters[b][:, None, :]).any(2)
            first = filters[a, shared.argmax(1)] == key[a]
            a, b = a[first], b[first]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            for x, y in zip(a.tolist(), b.tolist(), strict=True):
                x, y = root(x), root(y)
                if x != y:
                    parent[y] = x
                    joined.append((ids[x], ids[y]))
            step += 1
    counted = np.flatnonzero(links)
    others = [None] * len(counted) + [y for _, y in joined]
    return pa.RecordBatch.from_pydict({
        "id": pa.array([*ids[counted].tolist(), *(x for x, _ in joined)], pa.int64()), "other": pa.array(others, pa.int64()),
        "links": pa.array([*links[counted].tolist(), *[0] * len(joined)], pa.int64())})


# Blocks of one filter at most; a cell is numbered by its two blocks.
BLOCKS = 1 << 20


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """For every row of ``vectors`` (``vec_id``, ``embedding``): ``vec_id, n_links, component_id``.

    Two vectors are linked if they have the same number of dimensions and a cosine of ``min_cosine`` or more;
    ``component_id`` is the smallest id that links lead to.  Vectors that are null, empty, zero or hold null or
    non-finite numbers are linked with nothing."""
    small_batches()
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = stored(rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")

    def decode(batches):
        for batch in batches:
            ids, copies = batch.column("id"), batch.column("copies")
            column = batch.column("vector")
            sizes = column.value_lengths().to_numpy()
            for n in np.unique(sizes):
                own = np.flatnonzero(sizes == n)
                take = pa.array(own)
                values = column.take(take).flatten().to_numpy().reshape(len(own), n)
                filters = cap_filters(unit(values))
                yield pa.RecordBatch.from_pydict({
                    "id": ids.take(take), "copies": copies.take(take), "size": pa.array(np.full(len(own), n, np.int32)),
                    "vector": pa.array(_packed(values), pa.binary()),
                    "filters": pa.array([f.tobytes() for f in filters], pa.binary()), "filter": pa.array(filters.tolist(), pa.list_(pa.int32()))})

    schema = "id long, copies long, size int, vector binary, filters binary, filter array<int>"
    filed = stored(distinct.where("id is not null").mapInArrow(decode, schema), "filed-vectors")
    counts = filed.select(F.explode("filter").alias("filter")).groupBy("filter").agg(F.count("*").alias("n"))
    crowded = counts.where(F.col("n") > block_vectors).select("filter", F.ceil(F.col("n") / block_vectors).cast("int").alias("blocks"))
    blocked = filed.withColumn("filter", F.explode("filter")).join(crowded, "filter", "left").withColumn(
        "blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1))
    cells = blocked.withColumn("with", other).withColumn(
        "cell", F.least("block", "with") * BLOCKS + F.greatest("block", "with")).drop("with", "blocks")
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = cells.repartition(partitions, "filter", "cell").sortWithinPartitions("filter", "cell")

    def compare(batches):
        for table in _whole_runs(batches, "filter", "cell"):
            yield _links(table, min_cosine)

    found = stored(grouped.mapInArrow(compare, "id long, other long, links long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    merged = connected_components(found.where("other is not null"), "id", "other")
    groups = distinct.join(links, "id", "left").join(merged, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(groups, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def run_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding; one of each group is kept."""
    found = near_vectors(read(spark, data_dir, "embeddings", "vec_id", "embedding"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

"""A stored index of vectors in cells, which takes in new vectors without being built anew.

The index is two tables that only ever grow:

* ``rows``: every vector with its cell and the time from which it may be found.
* ``centres``: every cell with its centre, and later the note that it was split.

New vectors go to the cell with the nearest centre.  A cell that holds too many is split: centres for its parts come from a bounded sample
of it, its vectors are filed anew under the parts, and one small file adds the parts and retires the cell at the same moment.
So a job that dies halfway leaves vectors of cells that nobody knows of, which readers pass over, and can be run again.  An index starts as a
single cell and gets its shape by the same splits.

A search scores the vectors of the nearest cells exactly.  A cell of copies can't be split; it is searched in blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.config import DEFAULT_K
from kindred.functions.vectors import as_double, is_usable
from kindred.operators.knn import BLOCK_BYTES, rank_block_pairs_as_of
from kindred.sources import store

# Vectors of a cell that its parts are worked out from, for each part, and parts of one split at most.
SAMPLE, MAX_PARTS = 32, 256
# Share of the cells that a search looks into, and how many these are at least.
PROBED_SHARE, MIN_PROBES = 1 / 8, 8


def _unit(column: pa.Array, dim: int) -> np.ndarray:
    rows = column.flatten().to_numpy().reshape(-1, dim)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cell_centres(sample: np.ndarray, parts: int, rounds: int = 10) -> np.ndarray:
    """Centres of up to ``parts`` groups of unit vectors; a single one if all are equal."""
    centres = np.unique(sample.round(12), axis=0)
    centres = centres[np.random.default_rng(len(sample)).permutation(len(centres))[:parts]]
    for _ in range(rounds):
        own = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        lengths = np.linalg.norm(sums, axis=1)
        centres = sums[lengths > 1e-9] / lengths[lengths > 1e-9, None]
    return centres


@dataclass(frozen=True)
class CellIndex:
    """The index stored at ``location``; its cells aim at no more than ``max_rows`` vectors of ``dim`` numbers."""

    spark: SparkSession
    location: str
    dim: int
    max_rows: int

    @classmethod
    def create(cls, vectors: DataFrame, location: str, *, dim: int, max_rows: int | None = None) -> CellIndex:
        """A new index at ``location``, which must be free, with ``vectors`` in it (see :meth:`add`)."""
        spark = vectors.sparkSession
        if store.path_exists(spark, location):
            raise store.UnsafeWrite(f"there is something at {location} already")
        max_rows = max_rows or max(64, 2 * math.isqrt(vectors.count()))
        spark.createDataFrame([(dim, max_rows)], "dim int, max_rows long").coalesce(1).write.json(f"{location}/settings")
        index = cls(spark, location, dim, max_rows)
        index._record([(0, [1.0] + [0.0] * (dim - 1), False)])
        index.add(vectors)
        return index

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> CellIndex:
        settings = spark.read.schema("dim int, max_rows long").json(f"{location}/settings").first()
        return cls(spark, location, settings["dim"], settings["max_rows"])

    def _record(self, cells: list[tuple]) -> None:
        # One file appears at once or not at all.
        self.spark.createDataFrame(cells, "cell int, centre array<double>, retired boolean").coalesce(1).write.mode("append").parquet(
            f"{self.location}/centres")

    def cells(self) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and centres of the cells in use.  They grow more slowly than the vectors and fit on any machine."""
        events = self.spark.read.schema("cell int, centre array<double>, retired boolean").parquet(f"{self.location}/centres").collect()
        retired = {r["cell"] for r in events if r["retired"]}
        used = sorted((r["cell"], r["centre"]) for r in events if r["cell"] not in retired)
        return np.array([c for c, _ in used], np.int32), np.array([c for _, c in used])

    def _stored(self) -> DataFrame:
        return self.spark.read.schema("cell int, id bigint, embedding array<double>, since timestamp").parquet(f"{self.location}/rows")

    def rows(self, cells: np.ndarray | None = None) -> DataFrame:
        """``cell, id, embedding, since`` for every vector in the index; ``cells`` may give the numbers of the cells in use."""
        used = self.cells()[0] if cells is None else cells
        return self._stored().where(F.col("cell").isin(used.tolist()))

    def _file(self, rows: DataFrame) -> None:
        rows.select("cell", "id", "embedding", "since").sortWithinPartitions("cell").write.mode("append").parquet(f"{self.location}/rows")

    def add(self, vectors: DataFrame) -> None:
        """Take in ``vectors`` (``id, embedding, since``).  Ids that are in the index already and unusable vectors add nothing.

        Only cells that are too full now are read; nothing else is trained or moved."""
        numbers, centres = self.cells()
        dim = self.dim

        @F.arrow_udf("int")
        def nearest(column: pa.Array) -> pa.Array:
            return pa.array(numbers[(_unit(column, dim) @ centres.T).argmax(axis=1)])

        new = vectors.where(is_usable("embedding", dim)).select("id", as_double("embedding").alias("embedding"), "since").dropDuplicates(["id"])
        if store.path_exists(self.spark, f"{self.location}/rows"):
            new = new.join(self.rows(numbers).select("id"), "id", "left_anti")
        self._file(new.withColumn("cell", nearest("embedding")))
        whole: set[int] = set()
        while full := [(r["cell"], r["n"]) for r in self.rows().groupBy("cell").agg(F.count("*").alias("n")).where(
                F.col("n") > self.max_rows).collect() if r["cell"] not in whole]:
            whole |= self._split(dict(full))

    def _split(self, sizes: dict[int, int]) -> set[int]:
        """Split the cells in ``sizes``; returns those that hold nothing but copies of a vector."""
        dim = self.dim
        parts = {cell: min(MAX_PARTS, -(-2 * n // self.max_rows)) for cell, n in sizes.items()}
        table = self.spark.createDataFrame([(c, n, SAMPLE * parts[c] / n) for c, n in sizes.items()], "cell int, n long, share double")
        crowded = self.rows().join(F.broadcast(table), "cell")
        # A hash of the id picks the sample, so that a repeated task picks the same one.
        drawn = crowded.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.col("share") * (1 << 30)).select("cell", "embedding")

        def work_out(key: tuple, sample: pa.Table) -> pa.Table:
            cell = key[0].as_py()
            found = cell_centres(_unit(sample.column("embedding").combine_chunks(), dim), parts[cell])
            return pa.table({"cell": pa.array([cell] * len(found), pa.int32()), "centre": pa.array(found.tolist(), pa.list_(pa.float64()))})

        found: dict[int, list] = {}
        for row in drawn.groupBy("cell").applyInArrow(work_out, "cell int, centre array<double>").collect():
            found.setdefault(row["cell"], []).append(row["centre"])
        # Numbers that an unfinished split has used stay unused.
        free = self._stored().agg(F.max("cell")).first()[0] + 1
        targets, events = {}, []
        for cell, centres in sorted(found.items()):
            if len(centres) > 1:
                numbers = np.arange(free, free + len(centres), dtype=np.int32)
                targets[cell] = numbers, np.array(centres)
                events += [(int(n), c, False) for n, c in zip(numbers, centres, strict=True)] + [(cell, None, True)]
                free += len(centres)
        if targets:

            @F.arrow_udf("int")
            def part(cells: pa.Array, column: pa.Array) -> pa.Array:
                unit, own = _unit(column, dim), cells.to_numpy()
                out = np.zeros(len(own), np.int32)
                for cell in np.unique(own):
                    numbers, centres = targets[int(cell)]
                    out[own == cell] = numbers[(unit[own == cell] @ centres.T).argmax(axis=1)]
                return pa.array(out)

            self._file(crowded.where(F.col("cell").isin(list(targets))).withColumn("cell", part("cell", "embedding")))
            self._record(events)
        return sizes.keys() - targets.keys()

    def search(self, requests: DataFrame, k: int = DEFAULT_K, probed_share: float = PROBED_SHARE) -> DataFrame:
        """``request_id, rank, id, distance``: for each of ``requests`` (``request_id, embedding, at``), the nearest vectors of the probed cells
        among those with an earlier ``since``.  Distances are exact; a near vector in another cell is missed."""
        numbers, centres = self.cells()
        dim, probes = self.dim, min(len(numbers), max(MIN_PROBES, math.ceil(probed_share * len(numbers))))

        @F.arrow_udf("array<int>")
        def probed(column: pa.Array) -> pa.Array:
            best = np.argpartition(-(_unit(column, dim) @ centres.T), probes - 1, axis=1)[:, :probes]
            return pa.ListArray.from_arrays(np.arange(0, best.size + 1, probes, dtype=np.int32), numbers[best.ravel()])

        micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
        q = requests.where(is_usable("embedding", dim)).select(
            F.col("request_id").alias("_qk"), as_double("embedding").alias("_v"), micros("at").alias("_at"))
        q = q.withColumn("_cell", F.explode(probed("_v")))
        c = self.rows(numbers).select(F.col("cell").alias("_cell"), F.col("id").alias("_ck"), F.col("embedding").alias("_v"), micros("since").alias("_since"))
        # One row for each cell: into how many blocks its vectors and the requests for it are dealt.
        blocks = lambda side, name: side.groupBy("_cell").agg(F.ceil(F.count("*") / (BLOCK_BYTES // (8 * dim))).cast("int").alias(name))
        splits = F.broadcast(blocks(q, "_qs").join(blocks(c, "_cs"), "_cell"))

        def dealt(side: DataFrame, key: str, mine: str, other: str, own: str, across: str) -> DataFrame:
            return side.join(splits, "_cell").withColumn(own, F.pmod(F.xxhash64(key), F.col(mine)).cast("int")).withColumn(
                across, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

        return rank_block_pairs_as_of(
            dealt(q, "_qk", "_qs", "_cs", "_qb", "_cb"), dealt(c, "_ck", "_cs", "_qs", "_cb", "_qb"), ["_cell", "_qb", "_cb"], k,
            dim=dim, query_key="request_id", neighbour_key="id")

"""Joins of near tickets against a comparison of all pairs: pruned by references, and as of a point in time."""

import datetime as dt

import numpy as np
import pytest

from kindred import schemas
from kindred.config import new_workspace
from kindred.operators import knn
from kindred.plans import  search
from kindred.sources import store


def clustered(rng, rows: int, dim: int = 16) -> np.ndarray:
    """Vectors around a few centres, many of them close together."""
    centres = rng.standard_normal((12, dim))
    own = centres[rng.integers(0, 12, rows)] + 0.15 * rng.standard_normal((rows, dim))
    own[::3] = own[rng.integers(0, 9, len(own[::3])) * 3] + 0.02 * rng.standard_normal((len(own[::3]), dim))
    return own


@pytest.mark.parametrize("threshold", [0.0005, 0.02, 0.3, 1.2])
def test_pruned_pairs_and_minima(spark, monkeypatch, threshold):
    monkeypatch.setattr(knn, "REFERENCE_ROWS", 30)
    monkeypatch.setattr(knn, "BLOCK_BYTES", 8 * 16 * 50)  # crowded blocks are split
    vectors = clustered(np.random.default_rng(2), 600)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = 1 - unit @ unit.T <= threshold
    np.fill_diagonal(near, True)
    df = spark.createDataFrame([(i, v.tolist(), None if i % 5 else 1000 - i) for i, v in enumerate(vectors)], "id long, embedding array<double>, n long")
    found = sorted((r.id_a, r.id_b) for r in knn.pairs_within(df, threshold, dim=16).collect())
    assert found == [(i, j) for i, j in zip(*np.nonzero(np.triu(near, 1)), strict=True)]
    least = {r.id: r.n for r in knn.minima_within(df, ("n",), threshold, dim=16).collect()}
    expected = {i: min((1000 - int(j) for j in np.flatnonzero(near[i]) if j % 5 == 0), default=None) for i in range(600)}
    assert {i: least.get(i) for i in expected} == expected
    left, right = knn.self_block_pairs(df, threshold, dim=16)
    blocks = left.select("_i").union(right.select("_j")).distinct().count()
    compared = left.select("_i", "_j").intersect(right.select("_i", "_j")).count()
    if threshold <= 0.02:
        assert compared < blocks * (blocks + 1) / 4  # most pairs of blocks are ruled out
    else:
        assert compared <= blocks * (blocks + 1) / 2


def test_crowded_vectors_are_sent_to_few_blocks(spark, monkeypatch):
    """Around each of eight centres, vectors point in so many directions that no plane keeps them apart."""
    monkeypatch.setattr(knn, "REFERENCE_ROWS", 32)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((8, 64))
    vectors = centres[rng.integers(0, 8, 6000)] + 0.7 * rng.standard_normal((6000, 64))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, embedding array<double>")
    left, right = knn.self_block_pairs(df, 0.02, dim=64)
    assert left.count() + right.count() < 3 * 6000


def test_as_of_join_without_anything_to_see(spark):
    now = dt.datetime(2025, 1, 1)
    q = spark.createDataFrame([("a", [1.0, 0.0], now), ("b", [1.0, 0.0], None)], "request_id string, embedding array<double>, at timestamp")
    c = spark.createDataFrame([(1, [1.0, 0.0], now), (2, [0.0, 1.0], None)], "id long, embedding array<double>, since timestamp")
    assert knn.knn_join_as_of(q, c, dim=2).count() == 0
    assert knn.knn_join_as_of(q, c.withColumn("since", c.since - dt.timedelta(seconds=1)), dim=2).count() == 1
    assert knn.knn_join_as_of(q, c.limit(0), dim=2).count() == 0


@pytest.mark.parametrize("query", ["select * from {other} where id < (select count(*) from {t})", "select * from {other} where id in (select id from {t})",
                                   "select * from {other} where exists (select 1 from {t} where id = 3)",
                                   "with x as (select max(id) m from {t}) select * from {other} where id = (select m from x)"])
def test_a_table_read_in_a_subquery_is_not_replaced(spark, tmp_path, query):
    folder, other = str(tmp_path / "t"), str(tmp_path / "other")
    spark.range(5).write.parquet(folder)
    spark.range(9).write.parquet(other)
    df = spark.sql(query.format(t=f"parquet.`{folder}`", other=f"parquet.`{other}`"))
    with pytest.raises(store.UnsafeWrite):
        store.replace_table(df, folder)
    assert spark.read.parquet(folder).count() == 5


def test_a_table_is_replaced_only_when_the_new_one_is_complete(spark, tmp_path):
    """An RDD doesn't tell that it reads the table."""
    folder = new_workspace(spark, "read-by-an-rdd")
    spark.range(5).write.parquet(folder)
    hidden = spark.createDataFrame(spark.read.parquet(folder).rdd.map(lambda r: (r.id + 1,)), "id long")
    assert sorted(r.id for r in store.replace_table(hidden, folder).collect()) == [1, 2, 3, 4, 5]

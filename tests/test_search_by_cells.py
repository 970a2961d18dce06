"""Large blocks of vectors are searched by cells: the same nearest rows, from few comparisons."""

import numpy as np
import pyarrow as pa
import pytest

from kindred.operators import knn

DIM, K = 64, 5


def vectors(rng, centres, rows):
    """Made-up vectors that crowd around the centres, some of them copies of others."""
    found = centres[rng.integers(0, len(centres), rows)] + rng.normal(size=(rows, DIM)) * 0.09
    found[::50] = found[1::50]
    return found * rng.uniform(0.5, 2, (rows, 1))


def as_arrow(matrix):
    return pa.ListArray.from_arrays(np.arange(0, matrix.size + 1, DIM, dtype=np.int32), pa.array(matrix.ravel()))


@pytest.mark.parametrize("growing", [False, True])
def test_few_pairs_are_compared_and_none_of_the_nearest_is_missed(monkeypatch, growing):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, DIM))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    q, c = vectors(rng, centres, 1000), vectors(rng, centres, 30000)
    ids = rng.permutation(len(c))
    seen = rng.integers(0, len(c), len(q)) if growing else None
    compared, cosines = [], knn._cosines
    monkeypatch.setattr(knn, "_cosines", lambda a, b, out=None: compared.append(len(a) * len(b)) or cosines(a, b, out))

    rows, columns, distance = knn._nearest(as_arrow(q), as_arrow(c), ids, K, DIM, seen=seen)

    order = np.lexsort((ids[columns], np.round(distance, 9), rows))
    rows, columns = rows[order], columns[order]
    first = knn.places(rows) < K
    exact = 1 - (q / np.linalg.norm(q, axis=1)[:, None]) @ (c / np.linalg.norm(c, axis=1)[:, None]).T
    for i in range(len(q)):
        visible = len(c) if seen is None else seen[i]
        expected = np.lexsort((ids[:visible], np.round(exact[i, :visible], 9)))[:K]
        assert columns[first & (rows == i)].tolist() == expected.tolist()
    assert sum(compared) < len(q) * len(c) / 2


def test_sparse_whole_numbers_travel_as_floats(spark):
    rng = np.random.default_rng(5)
    counts = np.where(rng.random((60, 32)) < 0.2, rng.integers(1, 9, (60, 32)) * 1.0, 0.0)
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(counts.tolist())], "id long, embedding array<double>")
    found = [knn.knn_join(rows, rows, K, dim=32, query_key="id", neighbour_key="near", integer_valued=True, sparse=sparse)
             for sparse in (False, True)]
    assert "array<float>" in found[1]._jdf.queryExecution().analyzed().toString()
    assert sorted(map(tuple, found[0].collect())) == sorted(map(tuple, found[1].collect()))

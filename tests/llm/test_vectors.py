"""Near-duplicate vectors against a comparison of all pairs."""

import math

import numpy as np
import pytest

from kindred.llm import vectors


@pytest.mark.parametrize("block", [vectors.BLOCK_VECTORS, 3])
def test_links_and_groups(spark, block):
    """With small blocks, crowded filters are compared block by block."""
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 16))
    rows = [(centres[i % 20] + 0.1 * rng.standard_normal(16)).astype(np.float32).tolist() for i in range(120)]
    rows += [rows[0], [2 * x for x in rows[1]]]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None] * 16, rows[2][:5]]
    df = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<float>")
    unit = vectors.unit(np.array(rows))
    near = unit @ unit.T >= 0.9
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in np.flatnonzero(near[i])) for i in range(len(rows))]
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(df, block_vectors=block).collect()}
    assert found == {i: (int(near[i].sum()) - 1, group[i]) for i in range(len(rows))} | {
        i: (0, i) for i in range(len(rows), len(rows) + len(odd))}
    assert vectors.near_vectors(df.limit(0)).count() == 0

"""Wide sparse vectors, such as hashed texts: few bytes to copy, and few pairs to compare in full."""

import numpy as np
import pyarrow as pa

from kindred.functions.vectors import unpack_sparse
from kindred.operators import knn

DIM, K = 1024, 5


def texts(rng, topics, rows):
    """Made-up texts as weighted places: most are those of a topic, some common to all and some of their own."""
    weights = np.random.default_rng(1).uniform(0.5, 6, DIM)
    found = np.zeros((rows, DIM))
    for row, topic in zip(found, rng.integers(0, len(topics), rows), strict=True):
        row[np.concatenate([rng.choice(topics[topic], 25), rng.integers(0, 20, 10), rng.integers(0, DIM, 4)])] = 1
    found[::50] = found[1::50]
    return found * weights


def as_arrow(matrix):
    """The vectors as they travel: the place and value of each entry that is not zero."""
    rows, places = np.nonzero(matrix)
    ends = np.cumsum(2 * np.bincount(rows, minlength=len(matrix)))
    pairs = np.column_stack([places, matrix[rows, places]]).ravel()
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(pairs))


def test_fractions_travel_in_ten_bytes_an_entry_and_stay_exact(spark):
    rng = np.random.default_rng(5)
    made = texts(rng, rng.integers(0, DIM, (6, 50)), 80)
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(made.tolist())], "id long, embedding array<double>")
    packed = rows.select(knn.pack_sparse_bytes("embedding", DIM).alias("v")).toArrow().column("v").combine_chunks()
    assert packed.nbytes < 11 * np.count_nonzero(made)
    assert np.array_equal(unpack_sparse(packed, DIM), made)
    assert np.array_equal(unpack_sparse(packed.slice(7, 20), DIM), made[7:27])
    found = [knn.knn_join(rows, rows, K, dim=DIM, query_key="id", neighbour_key="near", sparse=sparse) for sparse in (False, True)]
    nearest = [{(r["id"], r["rank"]): (r["near"], round(r["distance"], 9)) for r in f.collect()} for f in found]
    assert nearest[0] == nearest[1] and len(nearest[0]) == 80 * K


def test_fractions_are_copied_to_as_few_blocks_as_whole_numbers():
    queries, corpus = knn._block_counts(1_000_000, 1_000_000, DIM // knn.SPARSE_PART, 12)
    assert queries + corpus <= 16


def test_most_pairs_are_ruled_out_by_bounds_and_none_of_the_nearest_is_missed(monkeypatch):
    rng = np.random.default_rng(3)
    topics = rng.integers(0, DIM, (30, 60))
    q, c = texts(rng, topics, 300), texts(rng, topics, 24000)
    ids = rng.permutation(len(c))
    work, cosines = [], knn._cosines
    monkeypatch.setattr(knn, "_cosines", lambda a, b, out=None: work.append(a.size * len(b)) or cosines(a, b, out))

    rows, columns, distance = knn._nearest(as_arrow(q), as_arrow(c), ids, K, DIM, sparse=True)

    order = np.lexsort((ids[columns], np.round(distance, 9), rows))
    rows, columns = rows[order], columns[order]
    first = knn.places(rows) < K
    exact = 1 - (q / np.linalg.norm(q, axis=1)[:, None]) @ (c / np.linalg.norm(c, axis=1)[:, None]).T
    for i in range(len(q)):
        assert columns[first & (rows == i)].tolist() == np.lexsort((ids, np.round(exact[i], 9)))[:K].tolist()
    assert sum(work) < q.shape[0] * c.size / 2


def test_crowds_of_equally_near_texts_are_ranked_by_id():
    """Made-up texts of one word or two: thousands are equally near."""
    rng = np.random.default_rng(4)
    q, c = np.zeros((300, DIM)), np.zeros((9000, DIM))
    q[np.arange(300), rng.integers(0, 4, 300)] = 1
    c[np.arange(9000), rng.integers(0, 4, 9000)] = 1
    c[np.arange(9000), rng.integers(4, DIM, 9000)] = 1
    ids = rng.permutation(len(c))
    rows, columns, distance = knn._nearest(as_arrow(q), as_arrow(c), ids, K, DIM, sparse=True)
    order = np.lexsort((ids[columns], np.round(distance, 9), rows))
    first = knn.places(rows[order]) < K
    exact = 1 - q @ (c / np.linalg.norm(c, axis=1)[:, None]).T
    expected = [np.lexsort((ids, np.round(e, 9)))[:K].tolist() for e in exact]
    assert columns[order][first].reshape(-1, K).tolist() == expected

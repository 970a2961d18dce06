"""Relational operators against brute-force versions on rows built here."""

import itertools
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kindred.operators import knn
from kindred.operators.answers import accepted_answers, attach_answers, distinct_answer_ids
from kindred.operators.components import connected_components
from kindred.operators.knn import knn_join, pairs_within
from kindred.operators.versions import latest_by
from kindred.plans.search import top_k_single

TOY = [
    (1, [1.0, 0.0, 0.0]), (2, [2.0, 0.0, 0.0]), (3, [1.0, 1.0, 0.0]), (4, [3.0, 4.0, 0.0]), (5, [0.0, 1.0, 0.0]),
    (6, [0.0, 0.0, 1.0]), (7, [-1.0, 0.0, 0.0]), (8, [0.0, 0.0, 0.0]), (9, None), (10, [1.0, 0.0]), (11, []),
    (12, [float("nan"), 0.0, 0.0]),
]


def toy_corpus(spark):
    return spark.createDataFrame(TOY, "id bigint, embedding array<double>")


def test_top_k_on_toy_corpus(spark):
    got = [(r["rank"], r["id"], round(r["distance"], 6)) for r in top_k_single(toy_corpus(spark), [1, 0, 0]).collect()]
    assert sorted(got) == [(1, 1, 0.0), (2, 2, 0.0), (3, 3, 0.292893), (4, 4, 0.4), (5, 5, 1.0)]


def test_top_k_twenty_returns_only_usable(spark):
    got = sorted((r["rank"], r["id"]) for r in top_k_single(toy_corpus(spark), [1, 0, 0], k=20).collect())
    assert got == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7)]


def test_empty_corpus_and_zero_query_give_nothing(spark):
    empty = spark.createDataFrame([], "id bigint, embedding array<double>")
    assert top_k_single(empty, [1, 0, 0]).count() == 0
    assert top_k_single(toy_corpus(spark), [0, 0, 0]).count() == 0


def brute_force(queries, corpus, k):
    out = {}
    cids = np.array([c[0] for c in corpus])
    cm = np.array([c[1] for c in corpus], dtype=np.float64)
    cm = cm / np.linalg.norm(cm, axis=1)[:, None]
    for qid, qv in queries:
        q = np.asarray(qv, dtype=np.float64)
        d = 1 - cm @ (q / np.linalg.norm(q))
        order = np.lexsort((cids, np.round(d, 9)))[:k]
        out[qid] = [int(cids[i]) for i in order]
    return out


def random_vectors(rng, n, dim, start=0, dup_of=None, dups=0):
    rows = [(start + i, rng.normal(size=dim).tolist()) for i in range(n)]
    if dup_of is not None:
        rows += [(start + n + j, list(dup_of)) for j in range(dups)]
    return rows


def as_df(spark, rows, key="id"):
    kt = "string" if isinstance(rows[0][0], str) else "bigint"
    return spark.createDataFrame(rows, f"{key} {kt}, embedding array<double>")


def test_knn_matches_brute_force_with_a_hot_duplicate_group(spark):
    rng = np.random.default_rng(3)
    hot = rng.normal(size=8).tolist()
    # A third of the corpus is one identical vector, so ties at the cut are common.
    corpus = random_vectors(rng, 200, 8, dup_of=hot, dups=100)
    queries = [(f"q{i}", rng.normal(size=8).tolist()) for i in range(40)] + [("qhot", hot)]
    got = knn_join(as_df(spark, queries, "request_id"), as_df(spark, corpus), 7, dim=8).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["request_id"], []).append((r["rank"], r["id"]))
    expected = brute_force(queries, corpus, 7)
    for qid, ids in expected.items():
        assert [i for _, i in sorted(by_q[qid])] == ids
    assert [i for _, i in sorted(by_q["qhot"])] == list(range(200, 207))


def test_knn_prefix_scaling_and_partitioning(spark):
    rng = np.random.default_rng(5)
    corpus = random_vectors(rng, 300, 6)
    queries = [(f"q{i}", rng.normal(size=6).tolist()) for i in range(30)]
    q_df, c_df = as_df(spark, queries, "request_id"), as_df(spark, corpus)

    def ranked(df):
        return sorted((r["request_id"], r["rank"], r["id"]) for r in df.collect())

    top4, top5 = ranked(knn_join(q_df, c_df, 4, dim=6)), ranked(knn_join(q_df, c_df, 5, dim=6))
    assert top4 == [r for r in top5 if r[1] <= 4]
    scaled = c_df.withColumn("embedding", F.transform("embedding", lambda x: x * 3.5))
    assert ranked(knn_join(q_df, scaled, 5, dim=6)) == top5
    assert ranked(knn_join(q_df.repartition(7), c_df.repartition(13), 5, dim=6)) == top5


def test_pairs_within_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    base = random_vectors(rng, 60, 4)
    near = [(1000 + i, (np.asarray(v) + rng.normal(scale=0.05, size=4)).tolist()) for i, (_, v) in enumerate(base[:20])]
    rows = base + near
    got = {(r["id_a"], r["id_b"]) for r in pairs_within(as_df(spark, rows), 0.05, dim=4).collect()}
    m = np.array([v for _, v in rows])
    m = m / np.linalg.norm(m, axis=1)[:, None]
    ids = [i for i, _ in rows]
    expected = set()
    for (i, a), (j, b) in itertools.combinations(enumerate(ids), 2):
        if 1 - m[i] @ m[j] <= 0.05:
            expected.add((min(a, b), max(a, b)))
    assert got == expected and len(expected) > 0


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (10, 11), (3, 4), (20, 21), (21, 22), (22, 20), (30, 31), (31, 32), (32, 33), (33, 34),
             (34, 35), (35, 36), (36, 37), (4, 1)]
    got = {r["id"]: r["component"] for r in
           connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {v: find(v) for v in parent}
    assert got == expected


def test_answer_joins(spark):
    answers = spark.createDataFrame([(10, "<p>Clear the cache.</p>"), (11, "<p>Unused.</p>"), (12, None)],
                                    "id bigint, body string")
    questions = spark.createDataFrame([(1, "t1", 10), (2, "t2", 10), (3, "t3", None), (4, "t4", 99), (5, "t5", 12)],
                                      "id bigint, title string, accepted_answer_id bigint")
    ids = sorted((r[0] is None, r[0]) for r in distinct_answer_ids(questions).collect())
    assert ids == [(False, 10), (False, 12), (False, 99), (True, None)]
    assert sorted(r["id"] for r in accepted_answers(answers, questions).collect()) == [10, 12]
    joined = {r["id"]: (r["accepted_answer_id"], r["clean_answer_body"]) for r in
              attach_answers(questions, answers).collect()}
    assert joined == {1: (10, "Clear the cache."), 2: (10, "Clear the cache."), 3: (None, None), 4: (99, None),
                      5: (12, None)}


def test_latest_by_keeps_newest_version(spark):
    df = spark.createDataFrame(
        [(1, "old", 1), (1, "new", 3), (1, "mid", 2), (2, "only", 5), (2, "only", 5)], "id bigint, title string, v int")
    got = sorted((r["id"], r["title"], r["v"]) for r in latest_by(df, "id", "v").collect())
    assert got == [(1, "new", 3), (2, "only", 5)]


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    from kindred.operators.skew import salted_join

    big = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(999, None)],
                                "id bigint, key string")
    small = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3)], "key string, w int")
    for how in ("inner", "left"):
        plain = sorted(tuple(r) for r in big.join(small, ["key"], how).select("id", "key", "w").collect())
        salted = sorted(tuple(r) for r in salted_join(big, small, ["key"], how, salts=5, spread_by=["id"])
                        .select("id", "key", "w").collect())
        assert salted == plain


def test_sharing_identical_queries_changes_nothing(spark):
    rng = np.random.default_rng(13)
    corpus = random_vectors(rng, 150, 6)
    trending = rng.normal(size=6).tolist()
    queries = [(f"q{i}", rng.normal(size=6).tolist()) for i in range(20)] + [(f"t{i}", trending) for i in range(40)]
    q_df, c_df = as_df(spark, queries, "request_id"), as_df(spark, corpus)

    def ranked(df):
        return sorted((r["request_id"], r["rank"], r["id"], round(r["distance"], 12)) for r in df.collect())

    assert ranked(knn_join(q_df, c_df, 5, dim=6, share_identical_queries=True)) == ranked(knn_join(q_df, c_df, 5, dim=6))


def test_connected_components_of_a_long_chain(spark):
    """The smallest id stands at the far end of the chain."""
    chain = list(range(2, 201)) + [1]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src bigint, dst bigint")
    found = connected_components(edges).collect()
    assert len(found) == 200
    assert {r.component for r in found} == {1}


def test_likely_largest_misses_none_and_looks_at_few():
    rng = np.random.default_rng(3)
    for rows, k in ((5000, 5), (4097, 1), (300, 5), (100, 40), (3, 5)):
        s = rng.standard_normal((rows, 20)).astype(np.float32)
        s[:, 0] = -np.inf
        found = set(zip(*(x.tolist() for x in knn.likely_largest(s, k, np.full(20, -np.inf, np.float32), 1e-5)), strict=True))
        assert {(q, int(c)) for q in range(1, 20) for c in np.argsort(-s[:, q])[:k]} <= found
        assert all(q for q, _ in found) and len(found) <= 19 * 3 * k


def test_copies_of_a_search_stay_few():
    """Every row is copied to each block of the other side, so blocks must be large: here for a million of rows on both sides."""
    for dim, most in ((64, 10), (1024 // knn.SPARSE_PART, 40)):
        queries, corpus = knn._block_counts(1_000_000, 1_000_000, dim, 12)
        assert queries + corpus <= most


def test_grouping_a_crowd_takes_little_memory():
    """All 16 million pairs of these vectors are near; a task holds a tile of them at a time."""
    v = 1 + 1e-3 * np.random.default_rng(4).standard_normal((4000, 16))
    side = pa.table({"_ck": np.arange(4000), "_v": pa.array(list(v), pa.list_(pa.float64()))})
    group = knn._forest_blocks(16, 0.1, pa.schema([("id_a", pa.int64()), ("id_b", pa.int64())]))
    tracemalloc.start()
    links = group((0, 0), side, side)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(links["id_a"].to_pylist()) == {0} and len(links) == 3999
    assert peak < 250e6

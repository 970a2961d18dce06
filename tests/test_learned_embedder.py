"""The text embedder that is learned from stored vectors."""

import numpy as np
from pyspark.sql import functions as F

from kindred.config import new_workspace
from kindred.plans import learned_embedder as learned
from tests.helpers import data_dir, duck


def test_learned_vectors_come_close_to_the_remote_ones(spark):
    folder = data_dir("sf0.01")
    found = {r.request_id: np.array(r.embedding) for r in learned.run_learn_text_embedder(spark, folder).collect()}
    assert all(v.shape == (64,) and np.isfinite(v).all() and v.any() for v in found.values())
    usable = """model = 'embed-a' AND len(embedding) = 64 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
        AND list_bool_or(list_transform(embedding, lambda x: x <> 0))"""
    con = duck(folder)
    mean = np.mean([r[0] for r in con.execute(f"SELECT embedding FROM ticket_vectors WHERE {usable}").fetchall()], axis=0)
    true = {i: np.array(v) for i, v in con.execute(f"SELECT request_id, embedding FROM request_vectors WHERE {usable}").fetchall() if i in found}
    distance = lambda a, b: 1 - a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    reached = np.mean([distance(found[i], v) for i, v in true.items()])
    plain = np.mean([distance(mean, v) for v in true.values()])
    assert len(true) > 300 and reached < 0.55 * plain


def test_equal_texts_get_equal_vectors_and_odd_ones_are_defined(spark):
    """The texts and vectors are made up for the test."""
    rng = np.random.default_rng(1)
    words = [f"word{i}" for i in range(30)]
    rows = [(" ".join(rng.choice(words, 8)), rng.normal(size=3).tolist()) for _ in range(40)] + [(None, [1.0, 0.0, 0.0]), ("?!", [0.0, 1.0, 0.0])]
    texts = spark.createDataFrame(rows, "content string, embedding array<double>")
    model = learned.LearnedEmbedder.load(learned.learn_embedder(texts, new_workspace(spark, "made-up-embedder"), dim=3))
    asked = ["word1 word2", None, "", "?!", "never seen", "word3 " * 5000] + [f"word{i % 30} word{i % 7}" for i in range(300)] + ["word1 word2"]
    embed = lambda texts, parts: [r.v for r in spark.createDataFrame(list(enumerate(texts)), "i int, t string").repartition(parts).select(
        "i", model.embed(F.col("t")).alias("v")).orderBy("i").collect()]
    found = embed(asked, 3)
    assert found[0] == found[-1] == embed(asked[:1], 1)[0]
    assert found[1:4] == [None] * 3 and all(abs(np.linalg.norm(v) - 1) < 1e-9 for v in found[4:])
    empty = learned.learn_embedder(texts.limit(0), new_workspace(spark, "empty-embedder"), dim=3)
    log = spark.createDataFrame([("a", None, '{"title": "a", "description": "b"}')], "request_id string, received_at timestamp, body string")
    assert learned.embed_requests(log, empty).count() == 0


def test_the_fit_equals_a_direct_ridge_regression(spark):
    """The sums of all tasks together give the weights that one matrix of all rows gives."""
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(60, learned.FEATURES)), rng.normal(size=(60, 4)) + 1
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    z = np.hstack([x, y, np.ones((60, 1))])
    mean, weights = learned._solve(z.T @ z, 4)
    direct = [np.linalg.solve(x.T @ x + p * np.eye(learned.FEATURES), x.T @ (y - y.mean(0))) for p in learned.PENALTIES]
    assert np.allclose(mean, y.mean(0)) and any(np.allclose(weights, w, atol=1e-8) for w in direct)

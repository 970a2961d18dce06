"""Jobs without a SQL statement of their result, checked against NumPy brute force on whole tables."""

import numpy as np

from kindred.config import new_workspace
from kindred.functions.text import query_text
from kindred.operators.models import HashingEmbeddingModel
from kindred.plans.corpus import build_default_corpus
from kindred.plans.ingest import parse_search_requests
from kindred.plans.search import search_text
from kindred.sources import tables
from tests.helpers import data_dir


def ranked_top(queries: dict, corpus_ids: np.ndarray, corpus: np.ndarray, k: int = 5) -> dict:
    unit = corpus / np.linalg.norm(corpus, axis=1)[:, None]
    out = {}
    for key, vec in queries.items():
        d = 1 - unit @ (vec / np.linalg.norm(vec))
        order = np.lexsort((corpus_ids, np.round(d, 9)))[:k]
        out[key] = [int(corpus_ids[i]) for i in order]
    return out


def default_corpus(spark, folder):
    return build_default_corpus(tables.questions(spark, folder), tables.answers(spark, folder),
                                new_workspace(spark, "bf-corpus"))


def test_text_search_matches_brute_force(spark):
    folder = data_dir("sf0.001")
    corpus = default_corpus(spark, folder)
    log = tables.search_log(spark, folder)
    got = {}
    for r in search_text(log, corpus).collect():
        got.setdefault(r["request_id"], []).append((r["rank"], r["id"]))
    rows = corpus.where("embedding IS NOT NULL").select("id", "embedding").collect()
    ids = np.array([r["id"] for r in rows])
    mat = np.array([r["embedding"] for r in rows])
    requests, _ = parse_search_requests(log)
    texts = {r["request_id"]: r["t"] for r in requests.select("request_id", query_text("title", "description").alias("t")).collect()}
    model = HashingEmbeddingModel()
    queries = {}
    for rid, text in texts.items():
        try:
            queries[rid] = np.asarray(model([text])[0])
        except ValueError:
            continue
    expected = ranked_top(queries, ids, mat)
    assert {rid: [i for _, i in sorted(v)] for rid, v in got.items()} == expected

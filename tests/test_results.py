"""Results of small jobs on rows built here."""

import datetime as dt

from kindred import schemas
from kindred.plans.corpus import attach_enrichments
from kindred.plans.prepare import prepare_tickets, project_tickets
from kindred.plans.search import answer_coverage, order_matches, run_validate_requests

T0 = dt.datetime(2025, 1, 1, 12, 0)


def tickets(spark):
    questions = [(1, "one", "<p>a</p>", 10, "p", None, T0, T0), (2, None, "b", None, "p", None, T0, T0)]
    return prepare_tickets(spark.createDataFrame(questions, schemas.QUESTIONS),
                           spark.createDataFrame([(10, 1, "<b>yes</b>", None, T0, 0)], schemas.ANSWERS))


def test_projected_tickets_have_the_corpus_columns(spark):
    got = project_tickets(tickets(spark))
    assert got.columns == schemas.CORPUS_COLUMNS
    assert sorted(map(tuple, got.collect())) == [(1, "one", "a", 10, "yes", None, None), (2, None, "b", None, None, None, None)]


def test_enrichments_need_a_title(spark):
    summaries = spark.createDataFrame([(1, "s1"), (2, "s2"), (3, "s3")], "id bigint, summary string")
    vectors = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "id bigint, embedding array<double>")
    got = {r["id"]: (r["summary"], r["embedding"]) for r in attach_enrichments(tickets(spark), summaries, vectors).collect()}
    assert got == {1: ("s1", [1.0]), 2: (None, None)}


def test_requests_are_judged_with_a_reason(spark, tmp_path):
    # Made-up request bodies.
    bodies = {"ok": '{"title": "a", "description": "b"}', "no_title": '{"description": "b"}',
              "no_text": '{"title": "a", "description": ""}', "broken": '{"title": '}
    log = spark.createDataFrame([(r, T0, body) for r, body in bodies.items()], schemas.SEARCH_LOG)
    log.write.parquet(str(tmp_path / "search_log.parquet"))
    got = {r["request_id"]: (r["accepted"], r["reason"]) for r in run_validate_requests(spark, str(tmp_path)).collect()}
    assert got == {"ok": (True, None), "no_title": (False, "empty_title"), "no_text": (False, "empty_description"),
                   "broken": (False, "malformed")}


def test_matches_are_ordered_and_their_answers_counted(spark):
    rows = [("r2", 1, 5, "t", "q", None, 0.3), ("r1", 2, 7, "t", "q", "a", 0.2), ("r1", 1, 9, "t", "q", None, 0.1)]
    matches = spark.createDataFrame(rows, schemas.MATCHES)
    assert [(r["request_id"], r["rank"]) for r in order_matches(matches).collect()] == [("r1", 1), ("r1", 2), ("r2", 1)]
    assert sorted(map(tuple, answer_coverage(matches).collect())) == [("r1", 2, 1, 0.1), ("r2", 1, 0, 0.3)]

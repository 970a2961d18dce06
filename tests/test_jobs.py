"""Jobs on rows built here: storage safety, feedback rules, streams and supplied models."""

import datetime as dt
import itertools
import os
import tempfile
import weakref

import numpy as np
import pytest
from pyspark.sql import functions as F

from kindred import schemas
from kindred.config import new_workspace
from kindred.operators.models import HashingEmbeddingModel, apply_embedding_model, apply_text_model
from kindred.plans import corpus
from kindred.plans.corpus import build_default_corpus
from kindred.plans.prepare import prepare_tickets
from kindred.plans.reports import exact_duplicates, feedback_outcome_daily
from kindred.plans.search import search_text
from kindred.sources import store
from kindred.sources.tables import SchemaMismatch
from tests.helpers import data_dir

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def small_corpus(spark):
    questions = spark.createDataFrame(
        [(1, "Cache error", "<p>Build fails. Clear it?</p>", 10, "p|x", 7, T0, T0),
         (2, "Slow start", "<p>Startup takes ages.</p>", None, "p", 7, T0, T0)],
        schemas.QUESTIONS)
    answers = spark.createDataFrame([(10, 1, "<p>Clear the cache.</p>", 8, T0, 3)], schemas.ANSWERS)
    location = new_workspace(spark, "test-corpus")
    build_default_corpus(questions, answers, location)
    return location


def test_replace_table_refuses_its_own_input(spark):
    location = new_workspace(spark, "self-overwrite")
    spark.range(5).write.parquet(location)
    df = spark.read.parquet(location).withColumn("x", F.col("id") * 2)
    with pytest.raises(store.UnsafeWrite):
        store.replace_table(df, location)
    assert spark.read.parquet(location).count() == 5


def test_replace_table_replaces_earlier_content(spark):
    location = new_workspace(spark, "replace")
    store.replace_table(spark.range(3), location)
    assert sorted(r["id"] for r in store.replace_table(spark.range(10, 12), location).collect()) == [10, 11]


def test_scan_corpus_checks_schema_and_widens_floats(spark):
    location = new_workspace(spark, "scan")
    rows = [(1, "t", "b", None, None, "s", [1.0, 2.0])]
    spark.createDataFrame(rows, "id bigint, title string, clean_question_body string, accepted_answer_id bigint, "
                                "clean_answer_body string, summary string, embedding array<float>").write.parquet(location)
    got = store.scan_corpus(spark, location)
    assert got.schema["embedding"].dataType.simpleString() == "array<double>"
    bad = new_workspace(spark, "scan-bad")
    spark.createDataFrame([(1, "t")], "id string, title string").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        store.scan_corpus(spark, bad)


def test_embedder_mismatch_is_refused(spark):
    location = small_corpus(spark)
    assert store.read_embedder(spark, location) == ("hashed-1024", 1024)
    with pytest.raises(store.EmbedderMismatch):
        store.check_embedder(spark, location, "embed-a", 64)
    rows = spark.createDataFrame([(5, "t", "b", None, None, "s", [1.0] * 64)], schemas.CORPUS)
    with pytest.raises(store.EmbedderMismatch):
        store.append_rows(rows, location, "embed-a", 64)


def feedback_rows(spark):
    # Made-up feedback submissions covering every helpfulness rule.
    def body(helpful, title="Build broken", description="List<String> fails it's'); --"):
        parts = []
        if helpful is not None:
            parts.append(f'"helpful": {helpful}')
        if title is not None:
            parts.append(f'"title": "{title}"')
        if description is not None:
            parts.append(f'"description": "{description}"')
        return "{" + ", ".join(parts) + "}"

    rows = [
        ("e1", at(0), at(1), body("true")),
        ("e2", at(0), at(1), body("false")),
        ("e2", at(0), at(9), body("false")),
        ("e3", at(0), at(1), body(None)),
        ("e4a", at(0), at(1), body("null")), ("e4b", at(0), at(1), body("0")), ("e4c", at(0), at(1), body('""')),
        ("e4d", at(0), at(1), body("[]")), ("e4e", at(0), at(1), body("{}")),
        ("e5", at(0), at(1), body('"false"')),
        ("e6", at(0), at(1), body("false", title=None)),
        ("e7", at(0), at(1), "not json"),
        ("e8", None, at(2), body("false")), ("e8", None, at(3), body("true")),
    ]
    return spark.createDataFrame(rows, schemas.FEEDBACK_LOG)


def test_text_search_finds_the_right_ticket(spark):
    location = small_corpus(spark)
    corpus = store.scan_corpus(spark, location)
    log = spark.createDataFrame(
        [("r1", at(0), '{"title": "cache error", "description": "build fails, clear it?"}'),
         ("r2", at(0), '{"title": "", "description": ""}'), ("r3", at(0), "[1]")], schemas.SEARCH_LOG)
    got = search_text(log, corpus).collect()
    assert {r["request_id"] for r in got} == {"r1"}
    best = [r for r in got if r["rank"] == 1][0]
    assert best["id"] == 1 and best["clean_answer_body"] == "Clear the cache."


class FlakyUpper:
    """Made-up text model that fails on inputs containing 'boom'."""

    def __call__(self, texts):
        if any("boom" in t for t in texts):
            raise RuntimeError("model failure")
        return [t.upper() for t in texts]


def test_supplied_text_model_keeps_failed_rows(spark):
    df = spark.createDataFrame([(i, f"text {i}" if i != 3 else "boom") for i in range(10)] + [(99, None)],
                               "id bigint, content string")
    got = {r["id"]: (r["summary"], r["summary_error"]) for r in
           apply_text_model(df, "content", FlakyUpper, batch_size=4).collect()}
    assert got[3][0] is None and "model failure" in got[3][1]
    assert got[0] == ("TEXT 0", None) and got[99] == (None, None)
    assert len(got) == 11


def test_supplied_embedding_model_matches_builtin(spark):
    from kindred.functions.vectors import hashed_embedding

    df = spark.createDataFrame([(1, "Alpha beta"), (2, "!!!"), (3, "Gamma delta 42")], "id bigint, text string")
    got = {r["id"]: (r["embedding"], r["embedding_error"]) for r in
           apply_embedding_model(df, "text", HashingEmbeddingModel, 1024).collect()}
    builtin = {r["id"]: r["e"] for r in df.select("id", hashed_embedding("text").alias("e")).collect()}
    assert got[1][0] == builtin[1] and got[3][0] == builtin[3]
    assert got[2][0] is None and "no tokens" in got[2][1]


def test_exact_duplicates_groups(spark):
    q = spark.createDataFrame(
        [(1, "Hello  World", "<b>x</b>", None, "p", None, T0, T0), (2, "hello world", "x ", None, "p", None, T0, T0),
         (3, "other", "y", None, "p", None, T0, T0), (4, None, "x", None, "p", None, T0, T0),
         (5, " HELLO WORLD", "<i>x</i>", None, "p", None, T0, T0)], schemas.QUESTIONS)
    got = sorted((r["id"], r["group_id"], r["group_size"]) for r in exact_duplicates(q).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (5, 1, 3)]


def test_daily_outcomes_count_each_submission_once(spark):
    got = {(r["outcome"], r["n"]) for r in feedback_outcome_daily(feedback_rows(spark)).collect()}
    assert got == {("helpful", 3), ("unhelpful", 8), ("no_vote", 1), ("not_json", 1)}


def test_jobs_run_on_the_smallest_tables(spark):
    from kindred.plans.search import stored_vector_matches

    got = stored_vector_matches(spark, data_dir("sf0.001"))
    assert got.columns == schemas.MATCH_COLUMNS
    counts = got.groupBy("request_id").count().collect()
    assert counts and all(1 <= r["count"] <= 5 for r in counts)


def test_a_model_task_holds_few_vectors_at_a_time(spark):
    def counting():
        class Vector(list):
            """A vector that can be counted while it is in memory."""

        held, numbers = weakref.WeakValueDictionary(), itertools.count()

        def model(texts):
            out = [Vector([0.0]) for _ in texts]
            held.update(zip(numbers, out))
            for vector in out:
                vector[0] = float(len(held))
            return out

        return model

    texts = spark.range(8000).repartition(1).select(F.col("id").cast("string").alias("text"))
    rows = apply_embedding_model(texts, "text", counting, 1).agg(F.count("embedding"), F.max(F.col("embedding")[0])).first()
    assert rows[0] == 8000 and rows[1] < 4000


def test_supplied_models_reproduce_the_offline_corpus_and_search(spark):
    from kindred.operators.models import LeadSentenceModel
    from kindred.plans.prepare import prepare_tickets
    from kindred.plans.search import search_text
    from kindred.plans.supplied import build_corpus_with_models, find_similar_with_model
    from kindred.sources import tables

    folder = data_dir("sf0.001")
    q, a = tables.questions(spark, folder), tables.answers(spark, folder)
    default_location, supplied_location = new_workspace(spark, "dc"), new_workspace(spark, "sc")
    default = build_default_corpus(q, a, default_location)
    supplied = build_corpus_with_models(prepare_tickets(q, a), LeadSentenceModel, HashingEmbeddingModel,
                                        "hashed-1024", 1024, supplied_location)
    assert sorted(map(tuple, supplied.collect())) == sorted(map(tuple, default.collect()))
    log = tables.search_log(spark, folder)
    from kindred.plans.ingest import parse_search_requests

    requests, _ = parse_search_requests(log)
    ours = find_similar_with_model(supplied_location, requests, HashingEmbeddingModel, "hashed-1024", 1024)
    key = lambda df: sorted((r["request_id"], r["rank"], r["id"]) for r in df.collect())
    assert key(ours) == key(search_text(log, default))
    with pytest.raises(store.EmbedderMismatch):
        find_similar_with_model(supplied_location, requests, HashingEmbeddingModel, "embed-a", 64)


def test_refresh_rewrites_only_touched_buckets(spark):
    import glob

    from kindred.plans.corpus import refresh_corpus

    questions = spark.createDataFrame(
        [(i, f"title {i}", f"<p>body {i}</p>", None, "p", None, T0, T0) for i in range(1, 41)], schemas.QUESTIONS)
    answers = spark.createDataFrame([], schemas.ANSWERS)
    replies = spark.createDataFrame([], schemas.SUMMARY_REPLIES)
    vectors = spark.createDataFrame([], schemas.TICKET_VECTORS)
    location = new_workspace(spark, "refresh")
    store.store_corpus(corpus.enrich_with_stored_models(prepare_tickets(questions, answers), replies, vectors),
                       location, "embed-a", 64, buckets=8)
    before = {p: os.path.getmtime(p) for p in glob.glob(location.replace("file:", "") + "/bucket=*/*.parquet")}
    edited = questions.withColumn("title", F.when(F.col("id") == 7, F.lit("new title")).otherwise(F.col("title")))
    edited = edited.unionByName(spark.createDataFrame([(99, "added", "<p>x</p>", None, "p", None, T0, T0)], schemas.QUESTIONS))
    _, changed = refresh_corpus(location, edited, answers, replies, vectors)
    assert changed == 2
    after = {p: os.path.getmtime(p) for p in glob.glob(location.replace("file:", "") + "/bucket=*/*.parquet")}
    assert len(set(before) & set(after)) >= len(before) - 2
    got = {r["id"]: r["title"] for r in store.scan_corpus(spark, location).collect()}
    assert len(got) == 41 and got[7] == "new title" and got[99] == "added" and got[8] == "title 8"
    assert refresh_corpus(location, edited, answers, replies, vectors)[1] == 0


def test_search_stream_answers_each_request_once(spark):
    from kindred.plans.search import search
    from kindred.streaming.search import read_stream_matches, start_search_stream

    rng = np.random.default_rng(4)
    tickets = spark.createDataFrame(
        [(i, f"t{i}", f"q{i}", None) for i in range(30)], "id bigint, title string, clean_question_body string, clean_answer_body string")
    corpus_vectors = spark.createDataFrame([(i, rng.normal(size=64).tolist()) for i in range(30)], "id bigint, embedding array<double>")
    request_vectors = spark.createDataFrame([(f"r{i}", rng.normal(size=64).tolist()) for i in range(7)],
                                            "request_id string, embedding array<double>")
    # Made-up search log: r1 is retried in a later file, r7 has no vector row.
    files = [[("r0", at(0), "{}"), ("r1", at(1), "{}")], [("r1", at(2), "{}"), ("r2", at(3), "{}")],
             [("r3", at(4), "{}"), ("r7", at(5), "{}"), ("r1", at(6), "{}")]]
    folder = tempfile.mkdtemp(prefix="kindred-search-files-")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schemas.SEARCH_LOG).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    workspace = new_workspace(spark, "search-stream")
    for per_trigger in (1, None):
        q = start_search_stream(spark, os.path.join(folder, "part*"), request_vectors, corpus_vectors, tickets,
                                f"{workspace}/out", f"{workspace}/cp", max_files_per_trigger=per_trigger)
        q.awaitTermination()
    streamed = sorted((r["request_id"], r["rank"], r["id"]) for r in read_stream_matches(spark, f"{workspace}/out").collect())
    wanted = request_vectors.where(F.col("request_id").isin("r0", "r1", "r2", "r3"))
    batch = sorted((r["request_id"], r["rank"], r["id"]) for r in search(wanted, corpus_vectors, tickets, dim=64).collect())
    assert streamed == batch and len(batch) == 20
    # Another file brings a retry and a new request: answered ids come from the state, not from a table of all of them.
    spark.createDataFrame([("r0", at(7), "{}"), ("r5", at(8), "{}")], schemas.SEARCH_LOG).coalesce(1).write.parquet(os.path.join(folder, "part3"))
    q = start_search_stream(spark, os.path.join(folder, "part*"), request_vectors, corpus_vectors, tickets, f"{workspace}/out", f"{workspace}/cp")
    q.awaitTermination()
    (state,) = q.lastProgress["stateOperators"]
    assert state["numRowsTotal"] == 6 and sorted(os.listdir(f"{workspace}/out".removeprefix("file:"))) == ["matches", "pending"]
    later = [r["request_id"] for r in read_stream_matches(spark, f"{workspace}/out").collect()]
    assert len(later) == 25 and later.count("r5") == later.count("r0") == 5
    # The same files with ids that may be let go after two days.
    q = start_search_stream(spark, os.path.join(folder, "part*"), request_vectors, corpus_vectors, tickets, f"{workspace}/short",
                            f"{workspace}/short-cp", retries_within="2 days")
    q.awaitTermination()
    assert sorted(r["request_id"] for r in read_stream_matches(spark, f"{workspace}/short").collect()) == sorted(later)


def test_question_versions_merge(spark):
    from kindred.plans.ingest import read_questions_table, store_questions, upsert_questions

    def q(i, title, minutes):
        return (i, title, "b", None, "p", None, T0, at(minutes))

    location = new_workspace(spark, "questions")
    store_questions(spark.createDataFrame([q(1, "one", 0), q(2, "two", 0), q(2, "two old", -5)], schemas.QUESTIONS), location)
    batch = spark.createDataFrame([q(1, "one newer", 10), q(1, "one newer", 10), q(2, "two older", -9),
                                   q(2, "two same time", 0), q(3, "three", 1)], schemas.QUESTIONS)
    assert upsert_questions(location, batch) == 2
    assert upsert_questions(location, batch) == 0
    got = {r["id"]: r["title"] for r in read_questions_table(spark, location).collect()}
    assert got == {1: "one newer", 2: "two", 3: "three"}


def test_raw_reader_rejects_a_changed_export(spark):
    from kindred.sources.tables import read_raw

    folder = tempfile.mkdtemp(prefix="kindred-export-")
    spark.createDataFrame([("1", "t")], "id string, title string").write.parquet(os.path.join(folder, "questions.parquet"))
    with pytest.raises(SchemaMismatch):
        read_raw(spark, folder, "questions")


def test_match_lines_keep_nulls(spark):
    import json

    from kindred.plans.search import write_match_lines

    matches = spark.createDataFrame([("r", 1, 2 ** 62 + 7, None, "q", None, 0.0)], schemas.MATCHES)
    location = new_workspace(spark, "lines")
    write_match_lines(matches, location)
    lines = [json.loads(r["value"]) for r in spark.read.text(location).collect()]
    assert lines == [{"request_id": "r", "rank": 1, "id": 2 ** 62 + 7, "title": None, "clean_question_body": "q",
                      "clean_answer_body": None, "distance": 0.0}]


def test_vote_counts_drop_votes_later_than_the_limit(spark):
    from kindred.streaming.feedback import read_vote_counts, start_vote_counts

    def vote(minutes, helpful):
        return ("v", at(minutes), at(minutes + 1), '{"helpful": %s}' % helpful)

    # Made-up votes: the last file holds one vote sent three hours before the newest one seen.
    files = [[vote(0, "true"), vote(10, "false"), vote(180, "true")], [vote(185, "false")], [vote(5, "false")]]
    folder = tempfile.mkdtemp(prefix="kindred-vote-files-")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schemas.FEEDBACK_LOG).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    workspace = new_workspace(spark, "votes")
    q = start_vote_counts(spark, os.path.join(folder, "part*"), f"{workspace}/out", f"{workspace}/cp",
                          lateness="1 hour", max_files_per_trigger=1)
    q.awaitTermination()
    got = {r["window_start"]: (r["helpful"], r["unhelpful"]) for r in read_vote_counts(spark, f"{workspace}/out").collect()}
    assert got == {dt.datetime(2025, 1, 1, 12, 0): (1, 1), dt.datetime(2025, 1, 1, 15, 0): (1, 1)}


def test_drop_staging_leaves_other_tables(spark):
    root = new_workspace(spark, "drop")
    store.replace_table(spark.range(3), f"{root}/corpus")
    store.replace_table(spark.range(2), f"{root}/corpus-staging")
    assert store.drop_table(spark, f"{root}/corpus-staging") is True
    assert store.drop_table(spark, f"{root}/corpus-staging") is False
    assert not store.path_exists(spark, f"{root}/corpus-staging")
    assert spark.read.parquet(f"{root}/corpus").count() == 3

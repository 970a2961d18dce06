"""Refreshing a stored corpus, switching its vectors, and growing it with its own models."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from kindred import schemas
from kindred.config import new_workspace
from kindred.functions.text import SUMMARY_INSTRUCTION
from kindred.plans import corpus
from kindred.plans.search import search_corpus
from kindred.sources import store

T0 = dt.datetime(2025, 1, 1, 12, 0)


def unit(position):
    return [1.0 if i == position else 0.0 for i in range(64)]


def reply(text):
    return json.dumps({"candidates": [{"content": {"parts": [{"text": text}]}}]})


def sources(spark, answer="yes", summary="short", vector=3, title="title 5", added=False):
    """Made-up tables of six questions, one with an answer; the arguments change what one of them is made of."""
    questions = [(i, title if i == 5 else f"title {i}", f"<p>body {i}</p>", 100 if i == 1 else None, "p", None, T0, T0)
                 for i in range(1, 8 if added else 7)]
    vectors = [(i, "embed-a", unit(vector if i == 3 else i)) for i in range(1, 7)] + [(1, "embed-b", unit(9))]
    return (spark.createDataFrame(questions, schemas.QUESTIONS),
            spark.createDataFrame([(100, 1, f"<b>{answer}</b>", None, T0, 0), (101, 2, "unused", None, T0, 0)], schemas.ANSWERS),
            spark.createDataFrame([(2, "m", reply(summary), T0), (4, "m", reply("same"), T0)], schemas.SUMMARY_REPLIES),
            spark.createDataFrame(vectors, schemas.TICKET_VECTORS))


def test_refresh_rebuilds_only_tickets_with_changed_sources(spark):
    location = new_workspace(spark, "refresh")
    corpus.build_ticket_corpus(*sources(spark), location)
    # The stored rows are marked, so every row that the refresh rebuilds loses its mark.
    marked = store.scan_corpus(spark, location).withColumn("clean_question_body", F.lit("stored"))
    store.replace_buckets(spark, location, store.replace_table(marked, new_workspace(spark, "marked")), new_workspace(spark, "b"))
    assert corpus.refresh_corpus(location, *sources(spark))[1] == 0

    changed = sources(spark, answer="no", summary="new", vector=30, title="new", added=True)
    assert corpus.refresh_corpus(location, *changed)[1] == 5
    got = {r["id"]: r for r in store.scan_corpus(spark, location).collect()}
    assert {i for i, r in got.items() if r["clean_question_body"] == "stored"} == {4, 6}
    assert got[1]["clean_answer_body"] == "no" and got[2]["summary"] == "new" and got[3]["embedding"] == unit(30)
    assert got[5]["title"] == "new" and got[7]["clean_question_body"] == "body 7"
    assert corpus.refresh_corpus(location, *changed)[1] == 0


def test_refresh_sees_a_change_of_a_vector_that_is_stored_twice(spark):
    def twice(position):
        *others, vectors = sources(spark, vector=position)
        return *others, vectors.unionByName(vectors)

    location = new_workspace(spark, "twice")
    corpus.build_ticket_corpus(*twice(3), location)
    assert corpus.refresh_corpus(location, *twice(30))[1] == 1
    assert {r["id"]: r["embedding"] for r in store.scan_corpus(spark, location).collect()}[3] == unit(30)


def test_a_reembedded_corpus_refuses_vectors_of_the_old_model(spark):
    old, new = new_workspace(spark, "old"), new_workspace(spark, "new")
    raw = sources(spark)
    corpus.build_ticket_corpus(*raw, old)
    got = {r["id"]: r["embedding"] for r in corpus.reembed(old, raw[3], new).collect()}
    assert got == {1: unit(9)} | dict.fromkeys(range(2, 7))
    requests = spark.createDataFrame([("r", unit(9))], "request_id string, embedding array<double>")
    assert [r["id"] for r in search_corpus(new, requests, "embed-b", 64).collect()] == [1]
    with pytest.raises(store.EmbedderMismatch):
        search_corpus(new, requests, "embed-a", 64)


class PromptedModel:
    """Made-up generative model: repeats the ticket of its prompt in a JSON reply, and blocks some."""

    def __call__(self, prompts):
        assert all(p.startswith(SUMMARY_INSTRUCTION) for p in prompts)
        return ['{"candidates": []}' if "blocked" in p else reply(p.removeprefix(SUMMARY_INSTRUCTION)) for p in prompts]

"""Declared schemas of the raw exports and of the tables the jobs store.

Reading with a declared schema turns a changed export into an error at read time instead of a
silent cast later in the plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

QUESTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("accepted_answer_id", T.LongType()),
    T.StructField("tags", T.StringType()),
    T.StructField("owner_user_id", T.LongType()),
    T.StructField("creation_date", T.TimestampType()),
    T.StructField("last_activity_date", T.TimestampType()),
])

ANSWERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("owner_user_id", T.LongType()),
    T.StructField("creation_date", T.TimestampType()),
    T.StructField("score", T.IntegerType()),
])

SUMMARY_REPLIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("replied_at", T.TimestampType()),
])

TICKET_VECTORS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

SEARCH_LOG = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

REQUEST_VECTORS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

FEEDBACK_LOG = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

CONVERSATIONS = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("turn", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("text", T.StringType()),
])

RAW_TABLES = {
    "questions": QUESTIONS,
    "answers": ANSWERS,
    "summary_replies": SUMMARY_REPLIES,
    "ticket_vectors": TICKET_VECTORS,
    "search_log": SEARCH_LOG,
    "request_vectors": REQUEST_VECTORS,
    "feedback_log": FEEDBACK_LOG,
    "embeddings": EMBEDDINGS,
    "pages": PAGES,
    "documents": DOCUMENTS,
    "conversations": CONVERSATIONS,
}

# Staging tickets: cleaned questions with their content text and accepted answer.
TICKETS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("clean_question_body", T.StringType()),
    T.StructField("accepted_answer_id", T.LongType()),
    T.StructField("content", T.StringType()),
    T.StructField("clean_answer_body", T.StringType()),
])

# The searchable corpus, in its fixed column order.
CORPUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("clean_question_body", T.StringType()),
    T.StructField("accepted_answer_id", T.LongType()),
    T.StructField("clean_answer_body", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.DoubleType())),
])
CORPUS_COLUMNS = [f.name for f in CORPUS.fields]

# Search results, one row per (request, rank).
MATCHES = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("clean_question_body", T.StringType()),
    T.StructField("clean_answer_body", T.StringType()),
    T.StructField("distance", T.DoubleType()),
])
MATCH_COLUMNS = [f.name for f in MATCHES.fields]

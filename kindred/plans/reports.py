"""Monitoring reports over the logs and the corpus.

All of them are grouped aggregations with map-side partial aggregation, so a hot key (the trending
issue, the import account) is combined inside each input partition before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.config import MODEL_A, STORED_DIM
from kindred.functions import json_fields as J
from kindred.functions.text import normalise_key, query_text, strip_html, ticket_content
from kindred.functions.vectors import is_usable
from kindred.operators.skew import salted_join
from kindred.operators.versions import current_questions, one_per_key
from kindred.plans.ingest import dedupe_replays, parse_search_requests
from kindred.sources import tables

# Expected-result SQL (DuckDB): request texts searched by two or more request ids.
REPEATED_REQUESTS_SQL = """
WITH first_arrival AS (
  SELECT request_id, received_at, body FROM search_log
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, body) = 1
), parsed AS (
  SELECT request_id, received_at,
    CASE WHEN json_extract(body, '$.title') IS NULL OR json_type(body, '$.title') = 'NULL' THEN ''
         WHEN json_type(body, '$.title') = 'VARCHAR' THEN json_extract_string(body, '$.title')
         ELSE CAST(json_extract(body, '$.title') AS VARCHAR) END AS title,
    CASE WHEN json_extract(body, '$.description') IS NULL OR json_type(body, '$.description') = 'NULL' THEN ''
         WHEN json_type(body, '$.description') = 'VARCHAR' THEN json_extract_string(body, '$.description')
         ELSE CAST(json_extract(body, '$.description') AS VARCHAR) END AS description
  FROM first_arrival WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), keyed AS (
  SELECT request_id, received_at,
         regexp_replace(trim(lower(title || ' ' || description), ' \t\n\r\x0b\x0c'), '\\s+', ' ', 'g') AS query_key
  FROM parsed
)
SELECT query_key, count(*) AS requests, min(received_at) AS first_received, max(received_at) AS last_received
FROM keyed GROUP BY query_key HAVING count(*) >= 2
"""


def outcome_of(body_variant) -> F.Column:
    """'not_json', 'no_vote', 'unhelpful' or 'helpful' for one parsed feedback body."""
    helpful = J.member(body_variant, "helpful")
    return (
        F.when(~J.is_object(body_variant), F.lit("not_json"))
        .when(helpful.isNull(), F.lit("no_vote"))
        .when(~J.truthy_member(body_variant, "helpful"), F.lit("unhelpful"))
        .otherwise(F.lit("helpful"))
    )


def feedback_outcome_daily(feedback_log: DataFrame) -> DataFrame:
    """Daily counts of feedback outcomes (UTC day of arrival), replays counted once."""
    subs = dedupe_replays(feedback_log)
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    return (
        subs.select(day.alias("day"), outcome_of(J.parse_body("body")).alias("outcome"))
        .groupBy("day", "outcome")
        .agg(F.count("*").alias("n"))
    )


def repeated_requests(search_log: DataFrame) -> DataFrame:
    """Query texts searched by at least two request ids, with their count and first and last arrival."""
    accepted, _ = parse_search_requests(search_log)
    keyed = accepted.select("received_at", normalise_key(query_text("title", "description")).alias("query_key"))
    return (
        keyed.groupBy("query_key")
        .agg(F.count("*").alias("requests"), F.min("received_at").alias("first_received"),
             F.max("received_at").alias("last_received"))
        .where(F.col("requests") >= 2)
    )


def exact_duplicates(questions: DataFrame) -> DataFrame:
    """Questions whose normalised content equals another question's: ``id, group_id, group_size``.

    The group is found by one aggregation on the key (count and smallest id), joined back to the
    members with a salted join; no group is ever collected into a list, and a key shared by a third
    of the questions is split over many tasks.
    """
    current = current_questions(questions, "title", "body")
    keyed = current.select("id", normalise_key(ticket_content("title", strip_html("body"))).alias("key")).where(
        F.col("key").isNotNull()
    )
    groups = keyed.groupBy("key").agg(F.min("id").alias("group_id"), F.count("*").alias("group_size")).where(
        F.col("group_size") >= 2
    )
    return salted_join(keyed, groups, ["key"], spread_by=["id"]).select("id", "group_id", "group_size")


def tickets_needing_refresh(questions: DataFrame, replies: DataFrame, vectors: DataFrame) -> DataFrame:
    """Questions to re-summarise and re-embed, with the first reason that applies:
    'no_summary', 'stale_summary' (latest reply older than the latest edit) or 'no_vector'."""
    current = current_questions(questions, "last_activity_date")
    latest = replies.groupBy("id").agg(F.max("replied_at").alias("_replied"))
    usable = (
        one_per_key(vectors.where(F.col("model") == MODEL_A), ["id", "model"])
        .where(is_usable("embedding", STORED_DIM)).select("id").withColumn("_vec", F.lit(True))
    )
    joined = current.join(latest, "id", "left").join(usable, "id", "left")
    reason = (
        F.when(F.col("_replied").isNull(), F.lit("no_summary"))
        .when(F.col("_replied") < F.col("last_activity_date"), F.lit("stale_summary"))
        .when(F.col("_vec").isNull(), F.lit("no_vector"))
    )
    return joined.select("id", reason.alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder


def run_feedback_outcome_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedback_outcome_daily(tables.feedback_log(spark, data_dir))


def run_repeated_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_requests(tables.search_log(spark, data_dir))


def run_exact_duplicate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_duplicates(tables.questions(spark, data_dir))


def run_tickets_needing_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return tickets_needing_refresh(tables.questions(spark, data_dir), tables.summary_replies(spark, data_dir),
                                   tables.ticket_vectors(spark, data_dir))

"""Ingest the raw exports: typed, de-duplicated tables and quarantined bodies.

* Questions keep their current version (latest ``last_activity_date``) per id; answers one row
  per id.  Both are map-side-combined aggregations, so a hot key never gathers in one task.
* A later export of questions is merged into a stored questions table by appending only the rows
  that are new or newer (:func:`merge_question_versions`); readers resolve the newest version.
* Search request and feedback bodies are parsed once as VARIANT; bodies that are not JSON objects
  go to a rejected output with their raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred import schemas
from kindred.config import new_workspace
from kindred.functions import json_fields as J
from kindred.operators.versions import current_questions, distinct_answers
from kindred.sources import store, tables

# Expected-result SQL (DuckDB, tables as views under their names): the current version of each question.
CURRENT_QUESTIONS_SQL = """
SELECT id, title, body, accepted_answer_id, tags, owner_user_id, creation_date, last_activity_date
FROM questions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
"""

# Expected-result SQL: one row per answer id.
DISTINCT_ANSWERS_SQL = """
SELECT id, parent_id, body, owner_user_id, creation_date, score
FROM answers
QUALIFY row_number() OVER (PARTITION BY id ORDER BY body NULLS LAST) = 1
"""

# Expected-result SQL: parsed search requests, one per request id at its earliest arrival.
SEARCH_REQUESTS_SQL = """
WITH first_arrival AS (
  SELECT request_id, received_at, body
  FROM search_log
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, body) = 1
), parsed AS (
  SELECT request_id, received_at,
    CASE WHEN json_extract(body, '$.title') IS NULL OR json_type(body, '$.title') = 'NULL' THEN ''
         WHEN json_type(body, '$.title') = 'VARCHAR' THEN json_extract_string(body, '$.title')
         ELSE CAST(json_extract(body, '$.title') AS VARCHAR) END AS title,
    CASE WHEN json_extract(body, '$.description') IS NULL OR json_type(body, '$.description') = 'NULL' THEN ''
         WHEN json_type(body, '$.description') = 'VARCHAR' THEN json_extract_string(body, '$.description')
         ELSE CAST(json_extract(body, '$.description') AS VARCHAR) END AS description
  FROM first_arrival
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT request_id, received_at, title, description,
       length(title) > 0 AND length(description) > 0 AS valid
FROM parsed
"""

# Expected-result SQL: feedback replays dropped, first arrival kept.
DEDUPED_FEEDBACK_SQL = """
SELECT request_id, sent_at, received_at, body
FROM feedback_log
QUALIFY row_number() OVER (PARTITION BY request_id, body ORDER BY received_at, sent_at NULLS LAST) = 1
"""


# ---------------------------------------------------------------------------------------------
# Questions and answers


def merge_question_versions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` that change a stored questions table: ids not stored yet, or a strictly
    later ``last_activity_date`` than the newest stored version.  Appending them (and reading the
    table through :func:`current_questions`) merges the batch; merging it again appends nothing."""
    incoming = current_questions(batch)
    newest = stored.groupBy("id").agg(F.max("last_activity_date").alias("_stored_at"))
    joined = incoming.join(newest, "id", "left")
    changed = joined.where(F.col("_stored_at").isNull() | (F.col("last_activity_date") > F.col("_stored_at")))
    return changed.select(*incoming.columns)


def store_questions(df: DataFrame, location: str) -> DataFrame:
    """Store questions (any number of versions per id) and return the current version per id."""
    store.replace_table(df, location)
    return read_questions_table(df.sparkSession, location)


def read_questions_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a stored questions table as one current row per id."""
    return current_questions(tables.read_declared(spark, location, schemas.QUESTIONS, "stored questions"))


def upsert_questions(stored_location: str, batch: DataFrame) -> int:
    """Merge a later export into the stored questions table at ``stored_location`` by appending the
    changed rows.  Returns the number of rows appended (0 when the batch was merged before)."""
    spark = batch.sparkSession
    stored = tables.read_declared(spark, stored_location, schemas.QUESTIONS, "stored questions")
    # Materialise the delta first: appending to the folder the delta reads would change its input.
    delta_location = new_workspace(spark, "questions-delta")
    delta = store.replace_table(merge_question_versions(stored, batch), delta_location)
    added = delta.count()
    if added:
        delta.write.mode("append").parquet(stored_location)
    store.drop_table(spark, delta_location)
    return added


def run_ingest_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the questions export with its declared schema, keep each id's current version and store it."""
    current = current_questions(tables.questions(spark, data_dir))
    return store.replace_table(current, new_workspace(spark, "questions"))


def run_ingest_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the answers export with its declared schema, keep one row per id and store it."""
    one = distinct_answers(tables.answers(spark, data_dir))
    return store.replace_table(one, new_workspace(spark, "answers"))


# ---------------------------------------------------------------------------------------------
# Search requests


def first_arrivals(search_log: DataFrame) -> DataFrame:
    """One row per request id: its earliest arrival (ties: the smallest body)."""
    first = search_log.groupBy("request_id").agg(F.min(F.struct("received_at", "body")).alias("_f"))
    return first.select("request_id", F.col("_f.received_at").alias("received_at"), F.col("_f.body").alias("body"))


def parse_search_requests(search_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse request bodies: ``(accepted, rejected)``.

    ``accepted`` has one row per request id whose earliest body is a JSON object:
    ``request_id, received_at, title, description, valid``; absent or null members give '' and
    other non-string members their compact JSON text.  ``rejected`` keeps
    ``request_id, received_at, body`` of the others.
    """
    first = first_arrivals(search_log).withColumn("_v", J.parse_body("body"))
    ok = J.is_object(F.col("_v"))
    accepted = first.where(ok).select(
        "request_id",
        "received_at",
        J.member_text(F.col("_v"), "title", F.lit(""), "body").alias("title"),
        J.member_text(F.col("_v"), "description", F.lit(""), "body").alias("description"),
    ).withColumn("valid", (F.length("title") > 0) & (F.length("description") > 0))
    rejected = first.where(~ok).select("request_id", "received_at", "body")
    return accepted, rejected


def run_ingest_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the search log into typed requests; store the rejected bodies in a quarantine table."""
    accepted, rejected = parse_search_requests(tables.search_log(spark, data_dir))
    store.replace_table(rejected, new_workspace(spark, "search-requests-rejected"))
    return accepted


# ---------------------------------------------------------------------------------------------
# Feedback


def parse_feedback(feedback_log: DataFrame, *kept: str) -> tuple[DataFrame, DataFrame]:
    """Parse every feedback row: ``(votes, rejected)``.

    ``votes``: ``request_id, sent_at, received_at, helpful, title, description`` for bodies that are
    JSON objects.  ``helpful`` is true when absent, false for JSON false, null, numeric zero, '',
    [] and {}, true otherwise.  Title and description are NULL when absent or null.  Columns named in ``kept`` follow.
    ``rejected``: the other rows with their raw body.
    """
    parsed = feedback_log.withColumn("_v", J.parse_body("body"))
    ok = J.is_object(F.col("_v"))
    none = F.lit(None).cast("string")
    votes = parsed.where(ok).select(
        "request_id",
        "sent_at",
        "received_at",
        J.truthy_member(F.col("_v"), "helpful", absent=True).alias("helpful"),
        J.member_text(F.col("_v"), "title", none, "body").alias("title"),
        J.member_text(F.col("_v"), "description", none, "body").alias("description"),
        *kept,
    )
    rejected = parsed.where(~ok).select("request_id", "sent_at", "received_at", "body")
    return votes, rejected


def judge_feedback(feedback_log: DataFrame) -> DataFrame:
    """Every feedback row with its ``outcome``: ``not_json``, ``helpful``, ``empty_title``, ``empty_description`` or ``addable``.

    The same rules as :func:`parse_feedback`, in one pass over the log; ``title`` and ``description`` follow, and the raw ``body``."""
    none = F.lit(None).cast("string")
    text = lambda name: F.when(F.col("_ok"), J.member_text(F.col("_v"), name, none, "body"))
    parsed = feedback_log.withColumn("_v", J.parse_body("body")).withColumn("_ok", J.is_object(F.col("_v")))
    parsed = parsed.withColumns({"title": text("title"), "description": text("description")})
    empty = lambda name: F.coalesce(F.length(name), F.lit(0)) == 0
    outcome = (
        F.when(~F.col("_ok"), "not_json").when(J.truthy_member(F.col("_v"), "helpful", absent=True), "helpful")
        .when(empty("title"), "empty_title").when(empty("description"), "empty_description").otherwise("addable"))
    return parsed.select("request_id", "sent_at", "received_at", "title", "description", "body", outcome.alias("outcome"))


def run_ingest_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feedback log into typed votes; store the rejected bodies in a quarantine table."""
    votes, rejected = parse_feedback(tables.feedback_log(spark, data_dir))
    store.replace_table(rejected, new_workspace(spark, "feedback-rejected"))
    return votes


def dedupe_replays(feedback_log: DataFrame) -> DataFrame:
    """One row per submission (equal ``request_id`` and ``body``, byte for byte): the earliest
    arrival, ties broken by the earliest ``sent_at`` with NULL last.  A changed vote is a new body
    and stays."""
    first = feedback_log.groupBy("request_id", "body").agg(
        F.min(F.struct("received_at", F.col("sent_at").isNull().alias("_late"), "sent_at")).alias("_f")
    )
    return first.select(
        "request_id", F.col("_f.sent_at").alias("sent_at"), F.col("_f.received_at").alias("received_at"), "body"
    )


def run_dedupe_feedback_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop replayed feedback submissions, keeping each one's first arrival."""
    return dedupe_replays(tables.feedback_log(spark, data_dir))

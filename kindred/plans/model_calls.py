"""Paid model calls with stored output: a text is sent once, however often and wherever it comes up again.

The output of a model is kept in a table with the model's name and the SHA-256 of the text.  Texts that are in the table
are answered from there.  Of the others each different one is sent once, and its answer is added.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.config import HASHED_MODEL_NAME, new_workspace
from kindred.functions.text import lead_sentences, query_text, strip_html, ticket_content
from kindred.functions.vectors import hashed_embedding
from kindred.operators.skew import salted_join
from kindred.plans.ingest import parse_search_requests
from kindred.sources import store, tables

# A model as a step: gets a table of different texts (``key, text``) and adds their ``output``.
ModelStep = Callable[[DataFrame], DataFrame]


def text_key(text: str = "text"):
    """Equal for texts that are equal byte for byte."""
    return F.sha2(text, 256)


def send_new_texts(texts: DataFrame, model: str, call: ModelStep, location: str) -> int:
    """Send the texts (column ``text``) that have no stored output of ``model`` yet, each different one once, and add their output to the
    table at ``location``.  Returns how many were sent.  Null texts need no output.

    The output is stored before it is added, so a job that fails sends no text twice but those of the task that failed."""
    spark = texts.sparkSession
    wanted = texts.where("text is not null").groupBy(text_key().alias("key")).agg(F.first("text").alias("text"))
    if store.path_exists(spark, location):
        known = spark.read.parquet(location).where(F.col("model") == model).select("key")
        wanted = wanted.join(known, "key", "left_anti")
    # Stored first: the model must not be called again when the rows are counted or written.
    answered = store.replace_table(call(wanted).select("key", "output"), new_workspace(spark, "model-output"))
    sent = answered.count()
    if sent:
        answered.withColumn("model", F.lit(model)).write.mode("append").partitionBy("model").parquet(location)
    return sent


def with_output(df: DataFrame, model: str, location: str, text: str = "text", output: str = "output") -> DataFrame:
    """``df`` with the stored output of ``model`` for the column ``text``; null where there is none."""
    found = df.sparkSession.read.parquet(location).where(F.col("model") == model).select(F.col("key").alias("_key"), F.col("output").alias(output))
    return salted_join(df.withColumn("_key", text_key(text)), found, ["_key"], "left").drop("_key")


def calls_by_month(needs: DataFrame) -> DataFrame:
    """``month, step, needed, sent, reused`` from ``step, text, at``: how many outputs each step needed in a month, and how many texts it had to send for
    the first time."""
    monthly = needs.groupBy("step", text_key().alias("key"), F.trunc("at", "month").alias("month")).agg(F.count("*").alias("n"))
    by_text = monthly.groupBy("step", "key").agg(F.min("month").alias("month")).groupBy("step", "month").agg(F.count("*").alias("sent"))
    needed = monthly.groupBy("step", "month").agg(F.sum("n").alias("needed"))
    sent = F.coalesce("sent", F.lit(0).cast("long"))
    return needed.join(by_text, ["step", "month"], "left").select("month", "step", "needed", sent.alias("sent"), (F.col("needed") - sent).alias("reused"))


def model_needs(questions: DataFrame, search_log: DataFrame) -> DataFrame:
    """``step, text, at``: every version of a question needs a summary of its content, every search request a vector of its text."""
    versions = questions.select("id", "last_activity_date", ticket_content("title", strip_html("body")).alias("text")).dropDuplicates(
        ["id", "last_activity_date"]).where("text is not null")
    requests, _ = parse_search_requests(search_log)
    return versions.select(F.lit("summarize").alias("step"), "text", F.col("last_activity_date").alias("at")).unionByName(
        requests.select(F.lit("embed").alias("step"), query_text("title", "description").alias("text"), F.col("received_at").alias("at")))


def run_model_calls_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both model steps with stored output, by the offline models, and the calls they made and saved each month.  A second run is checked to send nothing."""
    needs = store.replace_table(model_needs(tables.questions(spark, data_dir), tables.search_log(spark, data_dir)), new_workspace(spark, "model-needs"))
    steps = [("summarize", "lead-sentences", lambda t: t.withColumn("output", lead_sentences("text"))),
             ("embed", HASHED_MODEL_NAME, lambda t: t.withColumn("output", hashed_embedding("text")))]
    for step, model, call in steps:
        location, texts = new_workspace(spark, f"{step}-output"), needs.where(F.col("step") == step)
        send_new_texts(texts, model, call, location)
        if send_new_texts(texts, model, call, location):
            raise RuntimeError(f"a second run of {step} sent texts again")
    return calls_by_month(needs)


# Expected-result SQL (DuckDB): model calls needed and made per month.  Requests come from a view of the parsed search log.
MODEL_CALLS_SQL = """
WITH needs AS (
  SELECT 'summarize' AS step, title || ' ' || regexp_replace(body, '<[^>]+>', '', 'g') AS text, last_activity_date AS needed_at
  FROM (SELECT DISTINCT id, last_activity_date, title, body FROM questions) WHERE title IS NOT NULL AND body IS NOT NULL
  UNION ALL SELECT 'embed', title || ' ' || description, received_at FROM requests
), firsts AS (
  SELECT *, date_trunc('month', needed_at) AS month, row_number() OVER (PARTITION BY step, text ORDER BY needed_at) = 1 AS new FROM needs
)
SELECT CAST(month AS DATE), step, count(*), count(*) FILTER (new), count(*) FILTER (NOT new) FROM firsts GROUP BY month, step
"""

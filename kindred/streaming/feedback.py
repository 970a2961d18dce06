"""Feedback as a stream.

:func:`start_feedback_to_corpus` runs the batch feedback job (:func:`kindred.plans.feedback.apply_feedback`)
on every micro-batch through ``foreachBatch``.  The stream's checkpoint records which files were
consumed; the stable ticket ids and the anti join against stored ids make a re-run of a
micro-batch after a failure, or a restart, add nothing twice.  No streaming state store is used,
so the state cannot grow with the number of requests.

:func:`start_vote_counts` counts helpful and unhelpful votes per hour of the client's send time.
The watermark bounds how late a vote may arrive and still be counted, and so bounds the state.
Each micro-batch writes the windows it updated into its own ``epoch=N`` folder (replaced when the
batch is re-run), and :func:`read_vote_counts` reads the newest value of every window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kindred import schemas
from kindred.config import new_workspace, table_glob
from kindred.functions import json_fields as J
from kindred.operators.models import CorpusModels
from kindred.plans.corpus import build_default_corpus
from kindred.plans.feedback import added_ticket_ids, apply_feedback
from kindred.sources import store, tables


def read_feedback_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw feedback rows from Parquet files arriving at ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(schemas.FEEDBACK_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_feedback_to_corpus(
    spark: SparkSession,
    source: str,
    corpus_location: str,
    checkpoint_location: str,
    workspace: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    models: CorpusModels | None = None,
) -> StreamingQuery:
    """Start the streaming feedback job; each micro-batch appends its addable unhelpful issues, with the
    ``models`` that the corpus was built with (the offline ones by default)."""

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        apply_feedback(batch, corpus_location, f"{workspace}/epoch={epoch_id}", models)

    writer = (
        read_feedback_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def vote_counts(feedback: DataFrame, lateness: str = "1 hour", window: str = "1 hour") -> DataFrame:
    """Helpful and unhelpful votes per ``window`` of send time; bodies that are not JSON objects and
    rows without a send time are not counted, nor are votes that arrived more than ``lateness`` after they
    were sent, however the rows are dealt into micro-batches."""
    v = J.parse_body("body")
    in_time = F.col("received_at") <= F.col("sent_at") + F.expr(f"INTERVAL {lateness}")
    votes = feedback.where(F.col("sent_at").isNotNull() & F.coalesce(in_time, F.lit(True))).withColumn("_v", v).where(J.is_object(F.col("_v")))
    helpful = J.truthy_member(F.col("_v"), "helpful", absent=True)
    votes = votes.select("sent_at", helpful.alias("helpful"))
    return (
        votes.withWatermark("sent_at", lateness)
        .groupBy(F.window("sent_at", window).alias("w"))
        .agg(
            F.count(F.when(F.col("helpful"), 1)).alias("helpful"),
            F.count(F.when(~F.col("helpful"), 1)).alias("unhelpful"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "helpful", "unhelpful")
    )


def start_vote_counts(
    spark: SparkSession,
    source: str,
    output_location: str,
    checkpoint_location: str,
    lateness: str = "1 hour",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the windowed vote count; every micro-batch stores the windows it updated.

    The watermark trails the latest send time by ``lateness``.  Once a window ends before the
    watermark its count is final and its state is released; votes for it that arrive in later
    micro-batches are dropped, never counted into a fresh partial window."""

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite").parquet(
            f"{output_location}/epoch={epoch_id}"
        )

    writer = (
        vote_counts(read_feedback_stream(spark, source, max_files_per_trigger), lateness)
        .writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_vote_counts(spark: SparkSession, output_location: str) -> DataFrame:
    """The newest count of every window written by :func:`start_vote_counts`."""
    written = spark.read.schema(
        "window_start timestamp, window_end timestamp, helpful bigint, unhelpful bigint, epoch bigint"
    ).parquet(f"{output_location}/epoch=*")
    newest = written.groupBy("window_start", "window_end").agg(
        F.max_by(F.struct("helpful", "unhelpful"), "epoch").alias("_n")
    )
    return newest.select("window_start", "window_end", "_n.helpful", "_n.unhelpful")


def run_stream_feedback_to_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feedback log into the offline-model corpus, stop, restart on the same checkpoint,
    and return the tickets the stream added (the restart must add nothing)."""
    workspace = new_workspace(spark, "feedback-stream")
    corpus_location = f"{workspace}/corpus"
    build_default_corpus(tables.questions(spark, data_dir), tables.answers(spark, data_dir), corpus_location)
    for _ in range(2):
        query = start_feedback_to_corpus(spark, table_glob(data_dir, "feedback_log"), corpus_location,
                                         f"{workspace}/checkpoint", f"{workspace}/batches")
        query.awaitTermination()
    return added_ticket_ids(store.scan_corpus(spark, corpus_location))


def run_stream_feedback_counts_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly helpful and unhelpful vote counts by send time from the feedback stream."""
    workspace = new_workspace(spark, "vote-counts")
    query = start_vote_counts(spark, table_glob(data_dir, "feedback_log"), f"{workspace}/out", f"{workspace}/checkpoint")
    query.awaitTermination()
    return read_vote_counts(spark, f"{workspace}/out")

"""Search requests as a stream: every request id is answered once, on its first arrival.

Spark's state store holds the ids that were answered, spread over the tasks by request id, so a micro-batch looks up
its own ids and its cost doesn't grow with the history.  Requests that are new are searched against the whole corpus
and their matches written into an ``epoch=N`` folder.  A micro-batch that is re-run after a failure starts from
the same state and replaces its own folder, so the output is the same whatever the batch sizes, stops and restarts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kindred import schemas
from kindred.config import DEFAULT_K, MODEL_A, STORED_DIM, new_workspace, table_glob
from kindred.operators.versions import one_per_key
from kindred.plans.corpus import usable_vectors
from kindred.plans.prepare import prepare_tickets
from kindred.plans.search import search
from kindred.sources import store, tables


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, outside the executors' heap.  A stream copies the
    session's settings when it starts, so the session gets its own one back."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def start_search_stream(
    spark: SparkSession,
    source: str,
    request_vectors: DataFrame,
    corpus_vectors: DataFrame,
    tickets: DataFrame,
    output_location: str,
    checkpoint_location: str,
    k: int = DEFAULT_K,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    retries_within: str | None = None,
) -> StreamingQuery:
    """Start the streaming search over search-log files arriving at ``source``.

    ``request_vectors``: ``request_id, embedding``; ``corpus_vectors``: ``id, embedding``;
    ``tickets``: the ticket text.  Every micro-batch reads the last two, so they should be stored tables.
    Matches go to ``<output>/matches/epoch=N``.

    Answered ids are kept for good.  Where clients are known to retry only within some time, ``retries_within`` (such as
    ``"2 days"``) lets ids go that are older, by time of arrival, and so bounds the state.
    """

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        fresh = store.replace_table(batch, f"{output_location}/pending/epoch={epoch_id}")
        requests = one_per_key(request_vectors.join(fresh, "request_id", "left_semi"), "request_id")
        matches = search(requests, corpus_vectors, tickets, dim=STORED_DIM, k=k, share_identical_queries=True)
        matches.write.mode("overwrite").parquet(f"{output_location}/matches/epoch={epoch_id}")

    reader = spark.readStream.schema(schemas.SEARCH_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = reader.parquet(source)
    if retries_within is None:
        fresh = arrivals.select("request_id").dropDuplicates(["request_id"])
    else:
        fresh = arrivals.select("request_id", "received_at").withWatermark("received_at", retries_within)
        fresh = fresh.dropDuplicatesWithinWatermark(["request_id"]).select("request_id")
    writer = fresh.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with _state_on_disk(spark):
        return writer.start()


def read_stream_matches(spark: SparkSession, output_location: str) -> DataFrame:
    """All matches written by :func:`start_search_stream`."""
    path = f"{output_location}/matches"
    if not store.path_exists(spark, path):
        return spark.createDataFrame([], schemas.MATCHES)
    return spark.read.schema(schemas.MATCHES).parquet(f"{path}/epoch=*").select(*schemas.MATCH_COLUMNS)


def run_stream_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the prepared tickets and their vectors, stream the search log through the streaming search,
    stop, restart it on the same checkpoint (the restart must answer nothing again) and return every
    match written."""
    workspace = new_workspace(spark, "search-stream")
    source = table_glob(data_dir, "search_log")
    request_vectors = tables.request_vectors(spark, data_dir).where(F.col("model") == MODEL_A)
    corpus_vectors = store.replace_table(usable_vectors(tables.ticket_vectors(spark, data_dir)), f"{workspace}/vectors")
    tickets = store.replace_table(prepare_tickets(tables.questions(spark, data_dir), tables.answers(spark, data_dir)),
                                  f"{workspace}/tickets")
    for _ in range(2):
        query = start_search_stream(spark, source, request_vectors.select("request_id", "embedding"),
                                    corpus_vectors, tickets, f"{workspace}/out", f"{workspace}/checkpoint")
        query.awaitTermination()
    return read_stream_matches(spark, f"{workspace}/out")

"""Exact deduplication on an extendible-hash index of the texts.

The index is a table in the shared folder.  A directory maps the leading bits of a text's hash to
buckets: starting from one bucket, the directory doubles, and a bucket that holds too many rows splits
in two, until all fit.  Each bucket owns one range of hashes, and one task owns all of a bucket: texts are sent to
it by bucket alone.  There, texts with the same hash form a chain and are told apart by comparing their bytes.

Only built-in expressions run.  Copies of a text with very many are combined before they are sent to the owner, so a text that
fills a third of the table costs it one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.tables import read, stored, whole_text
from kindred.operators.skew import salted_join, salts_by_count

# The directory never has more than 2 to this power slots, so it is small enough to send to every task.
MAX_DEPTH = 16
# Buckets per shuffle partition that the directory aims at.
BUCKETS_PER_PARTITION = 4


def _slot(key: Column, depth: int) -> Column:
    """The leading ``depth`` bits of a 64-bit key as a number; shifting by 64 bits would be no shift."""
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 1), 63 - depth)


def directory(keys: DataFrame, capacity: int, max_depth: int = MAX_DEPTH) -> DataFrame:
    """``slot, bucket, depth``: the bucket of each slot of the doubled directory.

    ``keys`` holds one row per distinct ``key`` with the number of ``rows`` that it brings.  A bucket is written as the first
    slot that it owns; it has split ``depth`` times, which is the least that leaves at most ``capacity`` rows in it.  A bucket
    at ``max_depth`` keeps what it has."""
    slots = keys.sparkSession.range(1 << max_depth).withColumnRenamed("id", "slot")
    loads = keys.groupBy(_slot(F.col("key"), max_depth).alias("slot")).agg(F.sum("rows").alias("load"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth")
    first = F.expr(f"shiftleft(shiftright(slot, {max_depth} - depth), {max_depth} - depth)").alias("bucket")
    splits = loads.select("slot", "load", levels).groupBy("depth", first).agg(F.sum("load").alias("load"))
    full = splits.where((F.col("load") > capacity) & (F.col("depth") < max_depth)).select("depth", "bucket")
    # A slot's bucket splits at every depth at which it is full; loads only shrink on the way down.
    depth = slots.select("slot", levels).select("slot", "depth", first).join(full, ["depth", "bucket"]).groupBy("slot").agg(
        (F.max("depth") + 1).alias("depth"))
    return slots.join(depth, "slot", "left").select("slot", F.coalesce("depth", F.lit(0)).alias("depth")).select(
        "slot", first, "depth")


def text_classes(docs: DataFrame, key: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """``entries`` (``doc_id, key, text_sha256``, a row for each of ``docs``) and ``index`` (``bucket, key,
    text_sha256, keep_id, group_size``, a row for each distinct text).

    ``key`` is the 64-bit hash of the column ``text``; a poorer one gives longer chains and the same
    result.  Null texts count as empty.  Of equal texts the largest ``doc_id`` stays; ids that are null
    stay only where no copy has an id."""
    spark = docs.sparkSession
    key = F.xxhash64("text") if key is None else key
    keyed = docs.select("doc_id", whole_text().alias("text")).select("doc_id", "text", key.alias("key"))
    entries = stored(keyed.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), "text-entries")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = BUCKETS_PER_PARTITION * partitions
    depth = min(MAX_DEPTH, buckets.bit_length() + 2)
    capacity = max(1, entries.count() // buckets)
    counts = stored(entries.groupBy("key").agg(F.count("*").alias("rows")), "text-keys")
    # A key with more rows than a bucket takes; there are at most twice as many of these as buckets.
    hot = F.col("rows") > capacity
    slots = F.broadcast(directory(counts.withColumn("rows", F.when(hot, 1).otherwise(F.col("rows"))), capacity, depth).select("slot", "bucket"))
    often = F.broadcast(counts.where(hot).select("key"))
    same = ["bucket", "key", "text"]

    def placed(how: str) -> DataFrame:
        return keyed.join(often, "key", how).withColumn("slot", _slot(F.col("key"), depth)).join(slots, "slot")

    copies = placed("left_semi").groupBy(*same).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    others = placed("left_anti").select(*same, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    owned = copies.unionByName(others).repartition(partitions, "bucket")
    chains = owned.groupBy(*same).agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    index = chains.select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    return entries, stored(index, "text-index")


def exact_duplicates(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``doc_id, keep_id, group_size, kept, text_sha256``.

    Rows that share both text and id are told apart by nothing, so all of them are marked as kept; an
    empty table gives an empty result."""
    entries, index = text_classes(docs, key)
    (salts,) = salts_by_count(index, entries.count(), "text_sha256", count="group_size")
    return salted_join(entries.drop("key"), index, ["text_sha256"], salts=salts).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_duplicates(read(spark, data_dir, "documents", "doc_id", "text"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

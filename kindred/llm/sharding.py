"""Shards of nearly equal size, by range partitioning at sampled splitters.

Records are ordered by a key.  A sample in which a record's chance grows with its size gives the
splitters: keys at equal steps of the sampled weight.  They cut the records into many small ranges,
whose true sizes are then added up.  A key too heavy for one range shows as a repeated splitter and is
subdivided by record.  A record's place in the running total of all sizes decides its shard, its place
in the running count its slot; each range works these out for itself, so none of them is large.

Records with the same key stay together unless their key is subdivided.  Only built-in expressions run.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.llm.tables import read, stored, whole_text

# Keys are whole numbers below 2 to this power, which doubles hold exactly.
KEY_BITS = 52
# Ranges per shard, and per shuffle partition, at least; and the most ranges of all.
RANGES_PER_SHARD = 128
RANGES_PER_PARTITION = 4
MAX_RANGES = 4096
# Sampled records per range, about.
SAMPLES_PER_RANGE = 40


def splitters(records: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys at equal steps of the size-weighted sample of ``records`` (``record, key, size``); a key
    heavier than a step is there more than once.  The draw is a hash of the record, so it can be repeated."""
    expected = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / total)
    draw = F.pmod(F.xxhash64("record", "key"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    times = F.floor(expected + draw).cast("int")  # large records are drawn more than once
    sample = records.select("key", times.alias("times")).where("times > 0").select("key", F.explode(F.sequence(F.lit(1), "times")))
    steps = [i / ranges for i in range(1, ranges)]
    return sample.agg(F.percentile_approx("key", steps, F.lit(20 * ranges)).alias("cuts")).first()["cuts"] or []


def _ranges(records: DataFrame, cuts: list[int]) -> DataFrame:
    """Adds ``range`` (how many cuts lie below the key, by binary search) and ``part`` of that range."""
    heavy = {k: n for k, n in Counter(cuts).items() if n > 1}
    ends = sorted({*cuts, *(k - 1 for k in heavy)})
    steps = [1 << i for i in reversed(range(len(ends).bit_length()))] or [1]
    table = F.array(*map(F.lit, ends + [1 << KEY_BITS] * (2 * steps[0] - len(ends))))
    below = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda low, step: low + F.when(
        table[low + step - 1] < F.col("key"), step).otherwise(0))
    out = records.withColumn("range", below)
    parts = F.array(*(F.lit(2 * heavy.get(k, 0) or 1) for k in [*ends, None]))
    return out.withColumn("part", F.pmod(F.xxhash64("record"), parts[F.col("range")]).cast("int"))


def shard_by_size(records: DataFrame, shards: int) -> DataFrame:
    """``records`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    ``records`` holds ``record`` (an id), ``key`` (a whole number of ``KEY_BITS`` bits) and ``size`` (over 0);
    its other columns are kept, whatever their names, but for ``shard`` and ``slot``, which are replaced.  An empty
    table stays empty."""
    spark = records.sparkSession
    total = records.agg(F.sum("size")).first()[0] or 1
    ranges = min(MAX_RANGES, max(RANGES_PER_SHARD * shards, RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    # The caller's other columns travel in one of their own, so that none is taken for a column made here.
    others = [F.col(c) for c in records.columns if c.lower() not in ("record", "key", "size", "shard", "slot")]
    carried = F.struct(*others) if others else F.lit(None)
    narrow = records.select("record", "key", "size", carried.alias("others"))
    ranged = _ranges(narrow, splitters(records, total, ranges))
    loads = ranged.groupBy("range", "part").agg(F.sum("size").alias("load"), F.count("*").alias("rows"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range and part: a few thousand at most, whatever the size of the table.
    offsets = loads.select("range", "part", F.coalesce(F.sum("load").over(before), F.lit(0)).alias("size_before"),
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    own = Window.partitionBy("range", "part")
    same = Window.partitionBy("range", "part", "key")
    placed = (
        ranged.join(F.broadcast(offsets), ["range", "part"])
        .withColumn("place", F.col("rows_before") + F.row_number().over(own.orderBy("key", "record")) - 1)
        .withColumn("middle", F.col("size_before") + F.sum("size").over(own.orderBy("key")) - F.sum("size").over(same) / 2)
        .withColumn("shard", F.least(F.floor(F.col("middle") * shards / total), F.lit(shards - 1)).cast("int"))
    )
    kept = ["record", "key", "size", *(["others"] if others else [])]
    placed = stored(placed.select(*kept, "place", "shard"), "sharded-records")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "record", "key", "size", *(["others.*"] if others else []), "shard", (F.col("place") - F.col("first")).alias("slot"))


def document_records(docs: DataFrame) -> DataFrame:
    """``record, key, size, text_crc32`` of ``docs`` (``doc_id``, ``text``): the key is a hash of the text, so
    copies of a text lie side by side; the size is its length in bytes and 1 for the record."""
    text = whole_text()
    return docs.select(
        F.col("doc_id").alias("record"), F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS).alias("key"),
        (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))


def run_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, with shards of nearly equal bytes."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    placed = shard_by_size(stored(document_records(docs), "shard-records"), shards)
    return placed.select(F.col("record").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))

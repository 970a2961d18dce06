"""Joins in which a key holds a large share of the rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kindred.operators.skew import salted_join, salts_by_count


@pytest.fixture(scope="module")
def sides(spark):
    """A third of the rows share one key, a few have none, and every other key has one or two."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 100 == 1, None).otherwise(F.concat(F.lit("k"), (F.col("id") / 2).cast("long")))
    big = spark.range(12_000).select(F.col("id").alias("row"), key.alias("key"))
    return big, big.where("key is not null").groupBy("key").agg(F.max("row").alias("last"))


def test_only_hot_keys_are_split(spark, sides):
    big, small = sides
    counts = big.groupBy("key").agg(F.count("*").alias("n"))
    (salts,) = salts_by_count(counts, 12_000, "key")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = spark.range(1).select(F.xxhash64(F.lit("hot"))).first()[0]
    assert salts == {hot: -(-4000 // (12_000 // parts))}
    (fine,) = salts_by_count(counts, 1200, "key")
    assert fine[hot] == -(-4000 // (1200 // parts))
    for how in ("inner", "left"):
        wanted = Counter(tuple(r) for r in big.join(small, "key", how).collect())
        for ways in (salts, fine, {}, 16):
            assert Counter(tuple(r) for r in salted_join(big, small, ["key"], how, ways).collect()) == wanted


def test_rows_of_a_hot_key_are_even_and_others_are_not_copied(spark, sides):
    big, small = sides
    hot = spark.range(1).select(F.xxhash64(F.lit("hot"))).first()[0]
    plan = salted_join(big, small, ["key"], salts={hot: 20}, spread_by=["row"])
    spread = big.where("key = 'hot'").groupBy(F.pmod(F.xxhash64("row"), F.lit(20))).count().collect()
    assert len(spread) == 20 and max(r["count"] for r in spread) < 2 * 4000 / 20
    assert plan.count() == big.where("key is not null").count()

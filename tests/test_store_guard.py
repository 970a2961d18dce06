"""Overwriting never destroys the data being written, and large buckets are written by several tasks."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from kindred.functions.json_fields import member_text, parse_body
from kindred.functions.replies import extract_summary
from kindred.sources import store


@pytest.mark.parametrize("spelling", ["plain", "relative", "dots", "scheme"])
def test_a_table_is_not_replaced_by_itself(spark, tmp_path, spelling):
    folder = str(tmp_path / "my table")
    spark.range(5).write.parquet(folder)
    location = {
        "plain": folder, "relative": os.path.relpath(folder), "dots": f"{tmp_path}/x/../my table", "scheme": f"file://{folder}",
    }[spelling]
    with pytest.raises(store.UnsafeWrite):
        store.replace_table(spark.read.parquet(folder), location)
    assert spark.read.parquet(folder).count() == 5


def test_a_neighbour_with_the_same_beginning_may_be_replaced(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "a"))
    assert store.replace_table(spark.read.parquet(str(tmp_path / "a")), str(tmp_path / "ab")).count() == 5


def test_a_large_bucket_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(20_000).select("id", *(
        F.sha2(F.concat(F.col("id").cast("string"), F.lit(c)), 512).alias(c)
        for c in ("title", "clean_question_body", "clean_answer_body")))
    for field in store.schemas.CORPUS.fields:
        if field.name not in rows.columns:
            rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "256k")
    try:
        store.store_corpus(rows, str(tmp_path / "corpus"), "m", 1, buckets=2)
    finally:
        spark.conf.unset(size)
    assert len(glob.glob(str(tmp_path / "corpus/bucket=*/*.parquet"))) > 2


def test_bodies_are_one_json_value(spark):
    """The bodies are made up for the test."""
    bodies = ['{"a": 1}', '{"a": 1} more', '{"a": 1}] x', '{"a": 1}} x', '{"a": 1}, 2', '{"a": 1}, "b": 2', "", None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in df.select(parse_body("body").isNotNull()).collect()] == [True] + [False] * 7


def test_members_keep_their_order_and_spelling(spark):
    df = spark.createDataFrame([('{"t": {"b": 1, "a": 2}}',), ('{"t": 1.0}',)], "body string")
    assert [r[0] for r in df.select(member_text(parse_body("body"), "t", F.lit(""), "body")).collect()] == ['{"b":1,"a":2}', "1.0"]


def test_a_reply_with_text_after_it_has_no_summary(spark):
    reply = '{"candidates": [{"content": {"parts": [{"text": "made up"}]}}]}'
    df = spark.createDataFrame([(reply,), (reply + " xx",)], "response string")
    assert [r[0] for r in df.select(extract_summary("response")).collect()] == ["made up", None]

"""An index that takes in new vectors, and model output that is stored by text."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from kindred.config import new_workspace
from kindred.operators.index import CellIndex
from kindred.plans import  ingest, model_calls
from kindred.sources import tables
from tests.helpers import assert_same_rows, data_dir, duck


def test_cells_split_when_overfull(spark):
    """A third of the vectors are copies; repeated ones and unusable ones add nothing."""
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((900, 8))
    vectors[::3] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([*rows, (900, None), (901, [0.0] * 8)], "id long, embedding array<double>").withColumn("since", F.lit("2025-01-01").cast("timestamp"))
    index = CellIndex.create(df.where("id < 300"), new_workspace(spark, "index"), dim=8, max_rows=60)
    before = len(index.cells()[0])
    index.add(df)
    kept = index.rows().groupBy("cell").agg(F.count("*").alias("n"), F.count_distinct("embedding").alias("different")).collect()
    assert sum(r.n for r in kept) == 900 and len(kept) > before
    assert all(r.n <= 60 or r.different == 1 for r in kept)
    requests = df.select(F.col("id").alias("request_id"), "embedding", F.lit("2025-01-02").cast("timestamp").alias("at"))
    best = {r.request_id: r.id for r in index.search(requests, 1, probed_share=0.5).collect()}
    assert best == {i: i if i % 3 else 0 for i in range(900)}
    empty = CellIndex.create(df.limit(0), new_workspace(spark, "index"), dim=8)
    assert empty.search(requests).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_model_calls_by_month(spark, scale):
    con = duck(data_dir(scale))
    con.execute(f"CREATE VIEW requests AS {ingest.SEARCH_REQUESTS_SQL}")
    assert_same_rows(model_calls.run_model_calls_monthly(spark, data_dir(scale)).collect(), con.execute(model_calls.MODEL_CALLS_SQL).fetchall())


def test_equal_texts_are_sent_once(spark):
    sent = spark.sparkContext.accumulator(0)

    def model(texts):
        def shout(batches):
            for b in batches:
                sent.add(len(b))
                yield b.assign(output=b["text"].str.upper())[["key", "output"]]
        return texts.mapInPandas(shout, "key string, output string")

    location = new_workspace(spark, "outputs")
    df = spark.createDataFrame([("a",), ("a",), ("A",), ("",), (None,), ("b ",)], "text string")
    assert model_calls.send_new_texts(df.where("text = 'a'"), "m", model, location) == 1
    assert model_calls.send_new_texts(df, "m", model, location) == 3
    assert model_calls.send_new_texts(df, "m", model, location) == 0 and sent.value == 4
    assert model_calls.send_new_texts(df, "other", model, location) == 4
    outputs = model_calls.with_output(df, "m", location).collect()
    assert sorted(map(tuple, outputs), key=str) == sorted([("a", "A"), ("a", "A"), ("A", "A"), ("", ""), (None, None), ("b ", "B ")], key=str)

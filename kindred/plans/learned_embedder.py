"""A text embedder learned from stored vectors of a remote model, for when that model is out of reach.

Ticket texts become sparse feature vectors: every distinct token adds its sign to one of ``FEATURES`` buckets,
weighted by how rare the bucket is among the tickets, and the result is scaled to unit length.  A ridge
regression from these features to the stored vectors is fitted in one pass: each task adds up its own products,
in matrices whose size depends on the number of features alone, and blocks of their rows are summed after one
shuffle.  How strongly weights are held back is chosen by generalised cross-validation, which needs the sums only.

The model is a small stored table, one row for each feature.  Embedding a text reads nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.config import DEFAULT_K, STORED_DIM, new_workspace
from kindred.functions.text import query_text, strip_html, ticket_content
from kindred.functions.vectors import TOKEN_PATTERN
from kindred.operators.versions import current_questions
from kindred.plans.corpus import usable_vectors
from kindred.plans.ingest import parse_search_requests
from kindred.plans.prepare import prepare_tickets
from kindred.plans.search import search
from kindred.sources import store, tables

FEATURES = 2048
# Rows of the product matrix that are summed together, and texts whose dense features are held at a time.
BLOCK = 128
# How strongly weights are held back, as multiples of a text's squared length.
PENALTIES = (0.03, 0.1, 0.3, 1.0, 3.0, 10.0, 30.0)

MODEL_SCHEMA = "feature int, rarity double, weights array<double>"
# The row of the model that holds the mean of the learned vectors.
MEAN = -1


def feature_codes(text: Column) -> Column:
    """For each distinct lower-cased token, its bucket times two, plus one if its sign is negative."""
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0))
    return F.transform(tokens, lambda t: F.xxhash64(t).bitwiseAND(2 * FEATURES - 1).cast("int"))


def _features(codes: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """The dense unit-length features of a few texts; a text without tokens has none."""
    lengths = codes.value_lengths().to_numpy(zero_copy_only=False)
    flat = codes.flatten().to_numpy(zero_copy_only=False)
    at = np.repeat(np.arange(len(codes)), lengths) * FEATURES + (flat >> 1)
    x = np.bincount(at, (1 - 2 * (flat & 1)) * rarity[flat >> 1], len(codes) * FEATURES).reshape(-1, FEATURES)
    length = np.sqrt((x * x).sum(1, keepdims=True))
    return x / np.where(length == 0, 1, length)


def _rarity(codes: DataFrame, texts: int) -> np.ndarray:
    """The logarithm of how many texts there are for each one with a token in the bucket."""
    buckets = F.array_distinct(F.transform("codes", lambda c: F.shiftright(c, 1)))
    held = codes.select(F.explode(buckets).alias("feature")).groupBy("feature").agg(F.count("*").alias("n"))
    counts = np.zeros(FEATURES)
    for r in held.collect():  # at most one row for each feature
        counts[r["feature"]] = r["n"]
    return np.log((texts + 1) / (counts + 1))


def _sums(codes: DataFrame, rarity: np.ndarray, dim: int) -> np.ndarray:
    """The matrix Z'Z over all rows, where a row of Z holds a text's features, its vector and a one."""
    width = FEATURES + dim + 1

    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                y = part.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
                z = np.hstack([_features(part.column("codes"), rarity), y, np.ones((len(y), 1))])
                total += z.T @ z
        for first in range(0, width, BLOCK):
            yield pa.RecordBatch.from_pydict({"first": pa.array([first], pa.int32()), "sums": pa.array([total[first:first + BLOCK].tobytes()])})

    def added(batches):
        blocks = {}
        for batch in batches:
            for first, sums in zip(batch.column("first").to_pylist(), batch.column("sums"), strict=True):
                blocks[first] = blocks.get(first, 0) + np.frombuffer(sums.as_buffer())
        for first, sums in blocks.items():
            yield pa.RecordBatch.from_pydict({"first": pa.array([first], pa.int32()), "sums": pa.array([sums.tobytes()])})

    schema = "first int, sums binary"
    blocks = codes.mapInArrow(products, schema).repartition(-(-width // BLOCK), "first").mapInArrow(added, schema).collect()
    return np.concatenate([np.frombuffer(r["sums"]) for r in sorted(blocks, key=lambda r: r["first"])]).reshape(width, width)


def _solve(sums: np.ndarray, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean vector and the weights [feature, dim] with the least cross-validated error."""
    n, mean = sums[-1, -1], sums[-1, FEATURES:-1] / sums[-1, -1]
    xx, xy = sums[:FEATURES, :FEATURES], sums[:FEATURES, FEATURES:-1] - np.outer(sums[:FEATURES, -1], mean)
    yy = np.trace(sums[FEATURES:-1, FEATURES:-1]) - n * mean @ mean
    values, axes = np.linalg.eigh(xx)
    values, turned = np.maximum(values, 0), axes.T @ xy
    energy = (turned * turned).sum(1)

    def error(penalty: float) -> float:
        shrunk = 1 / (values + penalty)
        rest = yy - 2 * energy @ shrunk + (energy * values) @ (shrunk * shrunk)
        free = 1 - (values @ shrunk + 1) / (n + 1)
        return rest / (free * free)

    return mean, axes @ (turned / (values + min(PENALTIES, key=error))[:, None])


def learn_embedder(texts: DataFrame, location: str, dim: int = STORED_DIM) -> DataFrame:
    """Learn from ``texts`` (``content``, ``embedding``: ``dim`` finite numbers) and store the model at ``location``.

    Texts that are NULL are left out.  Without any text the model is an empty table."""
    spark = texts.sparkSession
    rows = texts.where(F.col("content").isNotNull()).select(feature_codes(F.col("content")).alias("codes"), "embedding")
    codes = store.replace_table(rows, f"{location.rstrip('/')}-codes")
    model, n = [], codes.count()
    if n:
        rarity = _rarity(codes, n)
        mean, weights = _solve(_sums(codes, rarity, dim), dim)
        model = [(MEAN, None, mean.tolist()), *zip(range(FEATURES), rarity.tolist(), weights.tolist(), strict=True)]
    stored = store.replace_table(spark.createDataFrame(model, MODEL_SCHEMA).coalesce(1), location)
    store.drop_table(spark, f"{location.rstrip('/')}-codes")
    return stored


@dataclass(frozen=True)
class LearnedEmbedder:
    """A stored model, ready to embed texts."""

    mean: np.ndarray
    rarity: np.ndarray
    weights: np.ndarray

    @classmethod
    def load(cls, model: DataFrame) -> LearnedEmbedder | None:
        """The model in a table written by :func:`learn_embedder`, or None if it learned from nothing."""
        rows = {r["feature"]: r for r in model.collect()}  # one row for each feature
        if not rows:
            return None
        features = [rows[i] for i in range(FEATURES)]
        return cls(np.array(rows[MEAN]["weights"]), np.array([r["rarity"] for r in features]), np.array([r["weights"] for r in features]))

    def vectors(self, codes: pa.Array) -> np.ndarray:
        """A unit vector for each text.  Every row is summed by itself, so it doesn't depend on its neighbours."""
        out = np.tile(self.mean, (len(codes), 1))
        for first in range(0, len(codes), BLOCK):
            for i, x in enumerate(_features(codes.slice(first, BLOCK), self.rarity), first):
                used = np.flatnonzero(x)
                out[i] += (x[used, None] * self.weights[used]).sum(0)
        length = np.sqrt((out * out).sum(1, keepdims=True))
        out[length[:, 0] == 0, 0] = 1.0  # nothing is known of such a text, and a vector must point somewhere
        return out / np.where(length == 0, 1, length)

    def embed(self, text: Column) -> Column:
        """The embedding of a text column; NULL for texts without a letter or digit."""

        @F.arrow_udf("array<double>")
        def embedded(codes: pa.Array) -> pa.Array:
            found = self.vectors(codes)
            offsets = np.arange(0, found.size + 1, len(self.mean), dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))

        codes = F.coalesce(feature_codes(text), F.array().cast("array<int>"))
        return F.when(text.rlike(TOKEN_PATTERN), embedded.asNondeterministic()(codes))


def embed_requests(search_log: DataFrame, model: DataFrame) -> DataFrame:
    """``request_id, embedding`` for every logged request whose text holds a letter or digit."""
    embedder = LearnedEmbedder.load(model)
    if embedder is None:
        return search_log.sparkSession.createDataFrame([], "request_id string, embedding array<double>")
    accepted, _ = parse_search_requests(search_log)
    texts = accepted.select("request_id", query_text("title", "description").alias("text")).where(F.col("text").rlike(TOKEN_PATTERN))
    return texts.select("request_id", embedder.embed(F.col("text")).alias("embedding"))


def _learned(spark: SparkSession, data_dir: str) -> DataFrame:
    questions = current_questions(tables.questions(spark, data_dir), "title", "body")
    texts = questions.select("id", ticket_content("title", strip_html("body")).alias("content"))
    return learn_embedder(texts.join(usable_vectors(tables.ticket_vectors(spark, data_dir)), "id"), new_workspace(spark, "text-embedder"))


def run_learn_text_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the remote model's vectors from the tickets and embed every logged request with the stored result."""
    return embed_requests(tables.search_log(spark, data_dir), _learned(spark, data_dir))


def run_search_with_learned_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest tickets of every logged request, found among the stored vectors by its text alone."""
    requests = store.replace_table(run_learn_text_embedder(spark, data_dir), new_workspace(spark, "learned-requests"))
    tickets = prepare_tickets(tables.questions(spark, data_dir), tables.answers(spark, data_dir))
    return search(requests, usable_vectors(tables.ticket_vectors(spark, data_dir)), tickets, dim=STORED_DIM, k=DEFAULT_K,
                  share_identical_queries=True)

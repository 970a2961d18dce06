"""Summaries and vectors from supplied models, applied in batches on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.config import new_workspace
from kindred.functions.text import query_text
from kindred.operators.models import (
    CorpusModels,
    HashingEmbeddingModel,
    LeadSentenceModel,
    ModelFactory,
    apply_embedding_model,
    apply_text_model,
    require_model,
    summarize_with,
)
from kindred.plans.corpus import build_default_corpus
from kindred.plans.ingest import parse_search_requests
from kindred.plans.prepare import prepare_tickets
from kindred.plans.search import search_corpus
from kindred.sources import store, tables


def summarize_tickets(tickets: DataFrame, factory: ModelFactory, batch_size: int = 64,
                      instruction: str | None = None) -> DataFrame:
    """``id, summary, summary_error`` for every ticket, from a supplied text model over its content, or over a
    prompt that begins with ``instruction``.  Failed rows are kept with a NULL summary and their error."""
    asked = tickets.select("id", "title", "clean_question_body")
    return summarize_with(asked, factory, instruction, batch_size).select("id", "summary", "summary_error")


def embed_texts(
    df: DataFrame,
    text_col: str,
    factory: ModelFactory,
    model_name: str,
    dim: int,
    corpus_location: str | None = None,
    batch_size: int = 64,
) -> DataFrame:
    """Vectors of ``text_col`` from a supplied embedding model, refusing a model other than the one
    recorded with the corpus at ``corpus_location``."""
    if corpus_location is not None:
        require_model(store.read_embedder(df.sparkSession, corpus_location), model_name, dim)
    return apply_embedding_model(df, text_col, factory, dim, "embedding", batch_size)


def build_corpus_with_models(
    tickets: DataFrame,
    summarizer: ModelFactory,
    embedder: ModelFactory,
    model_name: str,
    dim: int,
    location: str,
    batch_size: int = 64,
    instruction: str | None = None,
) -> DataFrame:
    """Build a corpus with supplied models: summarise each ticket, store the summaries, embed the
    stored summaries, and store the corpus with the embedder recorded.  Rows whose model
    call failed keep NULL output; their errors are stored beside the corpus.

    A generative text model takes an ``instruction`` (see :class:`kindred.operators.models.CorpusModels`)."""
    spark = tickets.sparkSession
    staging_location = f"{location.rstrip('/')}-staging"
    summarised = summarize_with(tickets, summarizer, instruction, batch_size)
    staged = store.replace_table(summarised, staging_location)
    embedded = apply_embedding_model(staged, "summary", embedder, dim, "embedding", batch_size)
    embedded = store.replace_table(embedded, f"{location.rstrip('/')}-with-errors")
    errors = embedded.where(F.col("summary_error").isNotNull() | F.col("embedding_error").isNotNull()).select(
        "id", "summary_error", "embedding_error")
    store.replace_table(errors, f"{location.rstrip('/')}-model-errors")
    stored = store.store_corpus(embedded, location, model_name, dim)
    store.drop_table(spark, staging_location)
    store.drop_table(spark, f"{location.rstrip('/')}-with-errors")
    return stored


def build_corpus(tickets: DataFrame, models: CorpusModels, location: str) -> DataFrame:
    """:func:`build_corpus_with_models` for models kept together, to grow the same corpus with them later."""
    return build_corpus_with_models(tickets, models.summarizer, models.embedder, models.name, models.dim, location,
                                    models.batch_size, models.instruction)


def find_similar_with_model(
    corpus_location: str,
    requests: DataFrame,
    embedder: ModelFactory,
    model_name: str,
    dim: int,
    k: int = 5,
    summarizer: ModelFactory | None = None,
) -> DataFrame:
    """Search a stored corpus with request texts embedded by a supplied model (optionally
    summarised first).  ``requests``: ``request_id, title, description``.  The model must be the
    one recorded with the corpus."""
    spark = requests.sparkSession
    require_model(store.read_embedder(spark, corpus_location), model_name, dim)
    texts = requests.select("request_id", query_text("title", "description").alias("text"))
    if summarizer is not None:
        texts = apply_text_model(texts, "text", summarizer, "summary").select("request_id", F.col("summary").alias("text"))
    vectors = apply_embedding_model(texts, "text", embedder, dim).select("request_id", "embedding")
    return search_corpus(corpus_location, vectors, model_name, dim, k)


def run_summarize_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of every ticket's content from a supplied text model (here the offline
    lead-sentence model run in Python), with per-row errors."""
    tickets = prepare_tickets(tables.questions(spark, data_dir), tables.answers(spark, data_dir))
    return summarize_tickets(tickets, LeadSentenceModel)


def run_embed_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of every search request's text from a supplied embedding model (here the offline
    hashing model run in Python), checked against the model recorded with the corpus."""
    corpus_location = new_workspace(spark, "default-corpus")
    build_default_corpus(tables.questions(spark, data_dir), tables.answers(spark, data_dir), corpus_location)
    accepted, _ = parse_search_requests(tables.search_log(spark, data_dir))
    texts = accepted.select("request_id", query_text("title", "description").alias("text"))
    return embed_texts(texts, "text", HashingEmbeddingModel, HashingEmbeddingModel.name, HashingEmbeddingModel.dim,
                       corpus_location).select("request_id", "embedding", F.col("embedding_error").alias("error"))

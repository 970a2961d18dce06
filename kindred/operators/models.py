"""Apply supplied text and embedding models to whole tables in batches.

A model is given as a picklable *factory*: a callable with no arguments that returns a batch
callable (``list[str] -> list[result]``).  The factory runs once per task on the executors, so a
model is loaded once per partition, never on the driver.  Rows go to the model in batches of at
most ``batch_size``; a failing batch is retried up to ``retries`` times and then split row by row,
so one bad input fails only its own row.  Failed rows are kept with a NULL result and their error.

Two offline models are included; they reproduce the built-in summariser and hashed embedder in
Python, so the batching path can run (and be checked) without a network.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.config import HASHED_DIM, HASHED_MODEL_NAME
from kindred.functions.replies import extract_summary, reply_failure
from kindred.functions.text import SENTENCE_PATTERN, summary_prompt, ticket_content
from kindred.functions.vectors import TOKEN_PATTERN
from kindred.sources.store import EmbedderMismatch

BatchModel = Callable[[list[str]], list]
ModelFactory = Callable[[], BatchModel]

# Calls of a model whose results a task holds at a time: a thousand texts with vectors of 1,024 numbers take some 70 MB.
CALLS_HELD = 16


@dataclass(frozen=True)
class CorpusModels:
    """The supplied models that a corpus is built and grown with.

    ``name`` and ``dim`` are recorded with the corpus.  With an ``instruction`` the text model is a
    generative one: it gets a prompt for each ticket and answers with a JSON reply that holds the summary.
    Without one it gets the ticket's content and returns the summary itself."""

    summarizer: ModelFactory
    embedder: ModelFactory
    name: str
    dim: int
    instruction: str | None = None
    batch_size: int = 64


def _parts(batches: Iterator[pd.DataFrame], batch_size: int) -> Iterator[pd.DataFrame]:
    """The rows in parts small enough to hold their results in memory."""
    for pdf in batches:
        for start in range(0, len(pdf), CALLS_HELD * batch_size):
            yield pdf.iloc[start:start + CALLS_HELD * batch_size]


def _run_batches(texts: list, model: BatchModel, batch_size: int, retries: int) -> tuple[list, list]:
    results: list = [None] * len(texts)
    errors: list = [None] * len(texts)
    todo = [i for i, t in enumerate(texts) if t is not None]
    for start in range(0, len(todo), batch_size):
        idx = todo[start:start + batch_size]
        batch = [texts[i] for i in idx]
        out = None
        for _ in range(retries + 1):
            try:
                out = list(model(batch))
                if len(out) != len(batch):
                    raise ValueError(f"model returned {len(out)} results for {len(batch)} inputs")
                break
            except Exception:
                out = None
        if out is not None:
            for i, r in zip(idx, out):
                results[i] = r
            continue
        # The batch keeps failing: run its rows one by one so only the bad rows fail.
        for i in idx:
            try:
                results[i] = list(model([texts[i]]))[0]
            except Exception as exc:
                errors[i] = f"{type(exc).__name__}: {exc}"
    return results, errors


def apply_text_model(
    df: DataFrame,
    text_col: str,
    factory: ModelFactory,
    output_col: str = "summary",
    batch_size: int = 64,
    retries: int = 2,
) -> DataFrame:
    """Add ``output_col`` (string) and ``<output_col>_error`` from a supplied text model.

    NULL inputs give NULL without calling the model; a non-string result is an error."""
    schema = T.StructType(df.schema.fields + [
        T.StructField(output_col, T.StringType()), T.StructField(f"{output_col}_error", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = factory()
        for pdf in _parts(batches, batch_size):
            texts = [None if pd.isna(t) else str(t) for t in pdf[text_col]]
            results, errors = _run_batches(texts, model, batch_size, retries)
            for i, r in enumerate(results):
                if r is not None and not isinstance(r, str):
                    results[i], errors[i] = None, f"TypeError: model returned {type(r).__name__}"
            yield pdf.assign(**{output_col: results, f"{output_col}_error": errors})

    return df.mapInPandas(run, schema)


def summarize_with(df: DataFrame, factory: ModelFactory, instruction: str | None = None, batch_size: int = 64) -> DataFrame:
    """Add ``summary`` and ``summary_error`` to rows with ``title`` and ``clean_question_body``.

    ``instruction`` is as in :class:`CorpusModels`; a reply without a summary is an error that says why."""
    if instruction is None:
        asked = ticket_content("title", "clean_question_body")
    else:
        asked = summary_prompt("title", "clean_question_body", instruction)
    answered = apply_text_model(df.withColumn("_asked", asked), "_asked", factory, "summary", batch_size).drop("_asked")
    if instruction is None:
        return answered
    failure = F.when(F.col("summary").isNotNull(), reply_failure("summary"))
    return answered.withColumns({"summary": extract_summary("summary"), "summary_error": F.coalesce("summary_error", failure)})


def apply_embedding_model(
    df: DataFrame,
    text_col: str,
    factory: ModelFactory,
    dim: int,
    output_col: str = "embedding",
    batch_size: int = 64,
    retries: int = 2,
) -> DataFrame:
    """Add ``output_col`` (array<double>, one vector per row) and ``<output_col>_error`` from a
    supplied embedding model.  A vector of another width than ``dim`` is an error."""
    schema = T.StructType(df.schema.fields + [
        T.StructField(output_col, T.ArrayType(T.DoubleType())), T.StructField(f"{output_col}_error", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = factory()
        for pdf in _parts(batches, batch_size):
            texts = [None if pd.isna(t) else str(t) for t in pdf[text_col]]
            results, errors = _run_batches(texts, model, batch_size, retries)
            vectors = []
            for i, r in enumerate(results):
                if r is None:
                    vectors.append(None)
                    continue
                v = np.asarray(r, dtype=np.float64)
                if v.shape != (dim,):
                    vectors.append(None)
                    errors[i] = f"ValueError: vector of shape {v.shape}, expected ({dim},)"
                else:
                    vectors.append(v.tolist())
            yield pdf.assign(**{output_col: vectors, f"{output_col}_error": errors})

    return df.mapInPandas(run, schema)


def require_model(recorded: tuple[str, int] | None, model: str, dim: int) -> None:
    """Refuse an embedding model other than the one recorded with the corpus."""
    if recorded is not None and recorded != (model, dim):
        raise EmbedderMismatch(f"corpus vectors come from {recorded[0]} ({recorded[1]}), not {model} ({dim})")


# ---------------------------------------------------------------------------------------------
# Offline models with the same results as the built-in expressions


class LeadSentenceModel:
    """Text model: the first five sentences of each text (the offline summariser, in Python)."""

    def __init__(self, sentences: int = 5):
        self._pattern = regex.compile(SENTENCE_PATTERN.replace(r"\z", r"\Z"))
        self._n = sentences

    def __call__(self, texts: list[str]) -> list[str]:
        out = []
        for t in texts:
            found = [m.group(0).strip() for m in self._pattern.finditer(t)]
            out.append(" ".join(found[: self._n]))
        return out


class HashingEmbeddingModel:
    """Embedding model: signed feature hashing of distinct lower-cased tokens (the offline
    embedder, in Python).  Texts without tokens raise, as a remote model refuses empty input."""

    name = HASHED_MODEL_NAME
    dim = HASHED_DIM

    def __init__(self):
        self._tokens = regex.compile(TOKEN_PATTERN)

    def __call__(self, texts: list[str]) -> list[list[float]]:
        out = []
        for t in texts:
            toks = set(self._tokens.findall(t.lower()))
            if not toks:
                raise ValueError("text has no tokens")
            v = np.zeros(HASHED_DIM)
            for tok in toks:
                h = int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:15], 16)
                v[h % HASHED_DIM] += 1 - 2 * ((h >> 59) % 2)
            out.append(v.tolist())
        return out

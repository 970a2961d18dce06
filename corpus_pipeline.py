"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before it kept.  All but the
last return documents with the columns of the input table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm import exact, language, packing, secrets, simhash
from kindred.llm.tables import free_name, read, stored, whole_text

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# A raw byte takes 8 bits: what the best language model can't code in less is not text of a known language.
MOST_BITS_PER_BYTE = 8.0


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts without letters and those that no known language explains."""
    name = free_name(docs, "_found")
    found = docs.withColumn(name, language.identify(language.train_on(docs), F.col("text")))
    kept = (F.col(name)["lang"] != language.UNKNOWN) & (F.col(name)["bits_per_byte"] < MOST_BITS_PER_BYTE)
    return found.where(kept).select(*docs.columns)


def _name(doc_id: str, text_sha256: Column) -> Column:
    """What a row is found by: ids may be missing or repeated, so its text is part of it."""
    return F.struct(F.col(doc_id).alias("doc_id"), text_sha256.alias("text_sha256"))


def _named_once(docs: DataFrame, names: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``name`` in ``chosen``; ``names`` holds those of all rows."""
    name = free_name(docs, "_name")
    named = docs.withColumn(name, _name("doc_id", F.sha2(whole_text(), 256)))
    kept = named.join(chosen.select(F.col("name").alias(name)), name, "left_semi")
    # Only a table with repeated rows pays for another shuffle of its texts.
    if names.groupBy("name").count().where("count > 1").take(1):
        kept = kept.dropDuplicates([name])
    return kept.select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    entries, index = exact.text_classes(docs)
    return _named_once(docs, entries.select(_name("doc_id", F.col("text_sha256")).alias("name")),
                       index.select(_name("keep_id", F.col("text_sha256")).alias("name")))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    # Groups are formed by row number, which no two documents share.
    rows = docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", _name("doc_id", F.sha2(whole_text(), 256)).alias("name"))
    found = simhash.near_duplicates(rows, "name")
    first = F.min(F.struct(F.col("name.doc_id").isNull().alias("no_id"), "name")).alias("first")
    chosen = found.groupBy("component_id").agg(first).select("first.name")
    return _named_once(docs, found, chosen)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks secrets in the texts and keeps every document."""
    text = secrets.mask_secrets(F.col("text"), secrets.train(secrets.labelled_strings(docs)))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of fixed length: a row for each piece, with its tokens."""
    pieces = packing.tokenize(docs, os.environ["TOKENIZER_DIR"]).withColumn("_piece", F.monotonically_increasing_id())
    pieces = stored(pieces, "tokens")
    return packing.pack(pieces.drop("ids")).join(pieces.select("_piece", "ids"), "_piece").drop("_piece")


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_documents),
    ("secrets", without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored before the next stage reads it."""
    docs = read(spark, data_dir, "documents", *COLUMNS)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)

"""Licence notices in documents, by a positional index of rare licence words.

Each notice has a key phrase that must be there word for word.  The words of all key phrases are looked up
in the documents: how many documents hold a word gives its rarity, and a document is worth a closer look
only if it holds the rarest word of some phrase.  There, every licence word votes for the
places at which each phrase could begin, its own position less its position in the phrase.  The places on which
all words of a phrase agree, the rarest first, are where it stands.

Only built-in expressions run, and apart from counting the words nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.tables import read, whole_text


@dataclass(frozen=True)
class Notice:
    """``phrase`` must be there; ``text``, which holds it, tells how complete the notice is."""

    label: str
    phrase: str
    text: str


# Phrases that name a licence.
NAMES = (
    Notice("mit", "mit license", "released under the mit license"),
    Notice("apache", "apache license", "licensed under the apache license version 2 0"),
    Notice("gpl", "general public license", "licensed under the gnu general public license version 3"),
)
# Openings of well-known licence texts, and licences known by their initials.
TEXTS = (
    Notice("cc-by", "under cc by", "licensed under cc by 4 0"),
    Notice("bsd-text", "redistribution and use in source and binary forms",
           "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("mit-text", "permission is hereby granted free of charge",
           "permission is hereby granted free of charge to any person obtaining a copy of this software"),
)
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A word is a run of ASCII letters and digits and of any other characters beyond ASCII.
LETTER = r"0-9A-Za-z\x{80}-\x{10FFFF}"


def _one_of(words: list[str]) -> str:
    return rf"(?i)(?<![{LETTER}])(?:{'|'.join(words)})(?![{LETTER}])"


def _small(text: Column) -> Column:
    return F.translate(text, CAPITALS, SMALL)


def word_rarity(docs: DataFrame, notices: tuple[Notice, ...]) -> dict[str, int]:
    """In how many of ``docs`` each word of the key phrases stands."""
    words = sorted({w for n in notices for w in n.phrase.split()})
    found = F.regexp_extract_all(whole_text(), F.lit(_one_of(words)), F.lit(0))
    held = docs.select(F.explode(F.array_distinct(F.transform(found, _small))).alias("word"))
    return dict.fromkeys(words, 0) | {r["word"]: r["n"] for r in held.groupBy("word").agg(F.count("*").alias("n")).collect()}


def _places(hits: Column, phrase: str, rarity: dict[str, int]) -> Column:
    """Where the phrase begins: the places for which all of its words vote."""

    def votes(position: int, word: str) -> Column:
        return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - position)

    words = sorted(enumerate(phrase.split()), key=lambda x: rarity[x[1]])
    return reduce(F.array_intersect, (votes(i, w) for i, w in words))


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NAMES + TEXTS) -> DataFrame:
    """``docs`` with ``n_words`` and ``notices``: ``label``, ``starts`` (numbers of the words at which the key phrase
    begins, from 0, in order) and ``complete`` (the largest share of the notice's words found in place, 0 to 1).

    Null and empty texts have no words.  Columns of these names are replaced, all others are kept."""
    rarity = word_rarity(docs, notices)
    rarest = sorted({min(n.phrase.split(), key=lambda w: (rarity[w], w)) for n in notices})
    phrase_words = sorted({w for n in notices for w in n.phrase.split()})
    text = whole_text()
    words = F.when(text.rlike(_one_of(rarest)), F.regexp_extract_all(_small(text), F.lit(f"[{LETTER}]+"), F.lit(0)))
    hits = F.filter(F.transform("_words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda h: h["word"].isin(phrase_words))

    def found(notice: Notice) -> Column:
        every, phrase = notice.text.split(), notice.phrase.split()
        skipped = next(i for i in range(len(every)) if every[i:i + len(phrase)] == phrase)

        def complete(start: Column) -> Column:
            same = [F.coalesce((F.get("_words", start - skipped + i) == w).cast("int"), F.lit(0)) for i, w in enumerate(every)]
            return reduce(lambda a, b: a + b, same) / len(every)

        starts = F.array_sort(_places(F.col("_hits"), notice.phrase, rarity))
        return F.struct(F.lit(notice.label).alias("label"), starts.alias("starts"),
                        F.array_max(F.transform(starts, complete)).alias("complete"))

    none = F.expr("cast(array() as array<struct<label: string, starts: array<int>, complete: double>>)")
    noticed = F.filter(F.array(*map(found, notices)), lambda n: F.size(n["starts"]) > 0)
    return (
        docs.withColumn("_words", words).withColumn("_hits", hits)
        .withColumn("n_words", F.regexp_count(text, F.lit(f"[{LETTER}]+")).cast("long"))
        .withColumn("notices", F.when(F.size("_hits") > 0, noticed).otherwise(none)).drop("_words", "_hits")
    )


def run_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes, and where it names them."""
    found = scan_licenses(read(spark, data_dir, "documents", "doc_id", "text"))
    named = F.filter("notices", lambda n: n["label"].isin([n.label for n in NAMES]))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    starts = F.flatten(F.transform(named, lambda n: n["starts"]))
    return found.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"), labels(named).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["complete"])), F.lit(0.0)).alias("score"))

"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to ``max_order`` bytes.  A byte is coded in the
longest context in which its language has seen it; every longer context that is known but has never
been followed by that byte costs an escape (PPM method C).  The counts are frozen after training, so
a text's code length is a plain sum over its bytes, and the language with the shortest code wins.

The trees of all languages share their nodes: a node holds one code length per language, worked out
once when the model is built.  Scoring a byte is then one step down a table per context length, done
for a whole batch of texts at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.tables import read, small_batches

# Longest context in bytes.
MAX_ORDER = 3
# Training texts drawn from each language, about; languages with fewer give all they have.
DOCUMENTS_PER_LANGUAGE = 600
# Code lengths are kept as whole numbers of 1/1024 bit, so sums don't depend on their order.
UNITS = 1024
# Bytes scored at a time.
CHUNK = 1 << 20
UNKNOWN = "und"

RESULT = "struct<lang: string, score: double, bits_per_byte: double>"


@dataclass(frozen=True)
class Level:
    """The nodes of one depth: row 0 stands for "not in the tree"."""

    child: np.ndarray  # [parent node, byte] -> node
    cost: np.ndarray  # [node, language] -> code length of its last byte in its context
    escape: np.ndarray  # [node, language] -> cost of leaving this node as a context


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    grams: tuple[np.ndarray, ...]  # by depth: sorted byte strings as numbers
    counts: tuple[np.ndarray, ...]  # by depth: [gram, language]

    def __hash__(self) -> int:
        return hash((self.languages, tuple(g.tobytes() for g in self.grams), tuple(c.tobytes() for c in self.counts)))

    def __eq__(self, other: object) -> bool:
        return isinstance(other, LanguageModel) and hash(self) == hash(other)


def _padded(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array of bytes, each after ``order`` zero bytes, and where each begins."""
    pad = b"\0" * order
    joined = np.frombuffer(pad + pad.join(texts), np.uint8)
    starts = np.cumsum([0] + [len(t) + order for t in texts[:-1]])
    return joined, starts.astype(np.int64)


def _count_grams(batches, order: int):
    """Counts of the byte strings of 1 to ``order`` + 1 bytes in each batch, by language."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for lang in sorted(set(langs)):
            data, _ = _padded([t for t, x in zip(texts, langs, strict=True) if x == lang], order)
            real = np.flatnonzero(data)
            code = np.zeros(len(real), np.int64)
            for depth in range(1, order + 2):
                code += data[real - depth + 1].astype(np.int64) << (8 * (depth - 1))
                grams, counts = np.unique(code, return_counts=True)
                n = len(grams)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * n, pa.string()), "depth": pa.array(np.full(n, depth, np.int32)),
                    "gram": pa.array(grams), "n": pa.array(counts.astype(np.int64))})


def train(labelled: DataFrame, max_order: int = MAX_ORDER, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """A model from ``labelled`` (``text``, ``lang``); rows with a null in either are left out.

    About ``per_language`` different texts of each language are used, picked by a hash of the text, and copies
    count once; byte strings seen once in all are forgotten.  Only their counts come to the driver."""
    rows = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    texts = rows.select("lang", F.xxhash64("text").alias("hash")).distinct()
    share = texts.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("text", "lang").distinct()
    small_batches()
    counted = sample.mapInArrow(lambda b: _count_grams(b, max_order), "lang string, depth int, gram long, n long")
    table = (counted.groupBy("lang", "depth", "gram").agg(F.sum("n").alias("n"))).toArrow()
    names = table.column("lang").to_pylist()
    languages = tuple(sorted(set(names)))
    place = {x: i for i, x in enumerate(languages)}
    lang = np.array([place[x] for x in names], np.int64)
    depth, gram, n = (table.column(c).to_numpy() for c in ("depth", "gram", "n"))
    grams, counts = [], []
    for d in range(1, max_order + 2):
        at = depth == d
        codes, row = np.unique(gram[at], return_inverse=True)
        c = np.zeros((len(codes), len(languages)), np.int64)
        np.add.at(c, (row, lang[at]), n[at])
        seen = c.sum(1) > (d > 1)
        grams.append(codes[seen])
        counts.append(c[seen])
    return LanguageModel(languages, tuple(grams), tuple(counts))


@lru_cache(maxsize=2)
def _levels(model: LanguageModel) -> tuple[Level, ...]:
    """The shared tree with every node's code lengths."""
    width = len(model.languages)
    parent_grams = np.zeros(1, np.int64)
    parent_cost = np.full((1, width), 8.0)  # a byte no context knows: one of 256
    levels = []
    for depth, (grams, counts) in enumerate(zip(model.grams, model.counts, strict=True), 1):
        context = np.searchsorted(parent_grams, grams >> 8) if depth > 1 else np.zeros(len(grams), np.int64)
        total, kinds = (np.zeros((len(parent_grams), width)) for _ in range(2))
        np.add.at(total, context, counts)
        np.add.at(kinds, context, counts > 0)
        escape = np.where(total > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0.0)
        shorter = parent_cost[np.searchsorted(parent_grams, grams & ((1 << 8 * (depth - 1)) - 1))] if depth > 1 else parent_cost
        seen = np.log2(np.maximum(total + kinds, 1)[context] / np.maximum(counts, 1))
        cost = np.where(counts > 0, seen, escape[context] + shorter)
        child = np.zeros((len(parent_grams) + (depth > 1), 256), np.int32)
        child[context + (depth > 1), grams & 255] = np.arange(1, len(grams) + 1)
        first = escape + 8.0 if depth == 1 else np.zeros((1, width))
        whole = lambda x: np.rint(x * UNITS).astype(np.int32)
        levels.append(Level(child, whole(np.vstack([first, cost])),
                            whole(escape if depth == 1 else np.vstack([np.zeros((1, width)), escape]))))
        parent_grams, parent_cost = grams, cost
    return tuple(levels)


def _byte_costs(levels: tuple[Level, ...], data: np.ndarray) -> np.ndarray:
    """[byte, language]: the code length of every byte after the ones before it."""
    node = levels[0].child[0][data]
    cost = levels[0].cost[node]
    for level in levels[1:]:
        context = np.concatenate([np.zeros(1, node.dtype), node[:-1]])
        node = level.child[context, data]
        known = node > 0
        cost = np.where(known[:, None], level.cost[node], cost + level.escape[context])
    cost[data == 0] = 0
    return cost


def code_lengths(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """[text, language]: bits that each language's frozen statistics need for each text."""
    order, levels = len(model.grams) - 1, _levels(model)
    out = np.zeros((len(texts), len(model.languages)), np.int64)
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= CHUNK):
            size += len(texts[last])
            last += 1
        data, starts = _padded(texts[first:last], order)
        if len(data) <= 2 * CHUNK:
            out[first:last] = np.add.reduceat(_byte_costs(levels, data), starts, axis=0, dtype=np.int64)
        else:  # one very long text: in pieces, each with the bytes before it as context
            for at in range(order, len(data), CHUNK):
                out[first] += _byte_costs(levels, data[at - order:at + CHUNK])[order:].sum(0, dtype=np.int64)
        first = last
    return out / UNITS


def identify(model: LanguageModel, text: Column) -> Column:
    """``lang``, ``score`` (its share of the probability, 0 to 1) and ``bits_per_byte`` of a text column.

    A text that is null or has no letter gets ``und`` and score 0, as does every text if the model was
    trained on nothing.  Ties go to the language that comes first in the alphabet."""
    small_batches()

    @F.arrow_udf(RESULT)
    def best(column: pa.Array) -> pa.Array:
        texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
        if not model.languages:
            return pa.array([{"lang": UNKNOWN, "score": 0.0, "bits_per_byte": 0.0}] * len(texts), pa.struct(
                [("lang", pa.string()), ("score", pa.float64()), ("bits_per_byte", pa.float64())]))
        bits = code_lengths(model, texts)
        least = bits.min(1)
        score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
        names = pa.array(model.languages).take(pa.array(bits.argmin(1)))
        size = np.maximum([len(t) for t in texts], 1)
        return pa.StructArray.from_arrays([names, pa.array(score), pa.array(least / size)],
                                          ["lang", "score", "bits_per_byte"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits_per_byte"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), best.asNondeterministic()(text)).otherwise(nothing)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, decided by its id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train_on(docs: DataFrame) -> LanguageModel:
    """A model from the documents that are not held out."""
    return train(docs.where(~held_out(F.col("doc_id"))))


def run_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read(spark, data_dir, "documents", "doc_id", "text", "lang")
    found = docs.select("doc_id", identify(train_on(docs), F.col("text")).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"), F.col("found.bits_per_byte").alias("bits_per_byte"))

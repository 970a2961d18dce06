"""Long passages that stand in more than one place, found in a suffix tree of all words.

The tree of all suffixes is cut off below a window of ``WINDOW_WORDS`` words and built from the top, one level
after the other, by Spark.  A node is the hash of the words that lead to it, so the nodes of a level can be
spread over any number of tasks, and a subtree goes on only below nodes that two or more suffixes
reach:

1. The first level takes prefixes of ``PREFIX_WORDS`` words.  Of the prefixes that a window holds only the one with
   the smallest hash is filed, which is the same wherever the window stands, so few suffixes are filed.
2. Below the prefixes that occur again, suffixes go on to the depth of a whole window.  An inner node there
   is a repeated window, and the windows that follow each other in a document make up a maximal repeat.

Tasks read the nodes in order and keep one row at a time.  A node that branches within one batch of documents is
known to be an inner one, so only one of its suffixes goes on to the others and the rest are spread
by document: a passage in very many documents burdens no task.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.tables import read, small_batches, whole_text

WINDOW_WORDS = 35
PREFIX_WORDS = 8
# Odd multiplier of the rolling hash over the hashes of words.
WORD_FACTOR = 0xD1342543DE82EF95

KEPT = "struct<n_words: long, n_removed: long, text: string>"


@lru_cache(maxsize=8)
def _powers(factor: int, bits: int) -> tuple[np.ndarray, ...]:
    """The first 2 to the ``bits`` powers of an odd factor and of its inverse, modulo 2 to the 64."""
    out = []
    for base in (factor, pow(factor, -1, 1 << 64)):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return tuple(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _stretches(values: np.ndarray, factor: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``values[start:end]`` for each start and end."""
    up, down = _powers(factor, len(values).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)], dtype=np.uint64)])
    return _mixed((sums[ends] - sums[starts]) * down[starts])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _nodes(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a text with one window or more: the prefix that stands for each window, the window's own node, and the
    filed prefixes, each as often as it is filed."""
    split = text.split()
    if len(split) < window:
        return (np.zeros(0, np.uint64),) * 3
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    at, depth = np.arange(len(words)), min(PREFIX_WORDS, window)
    prefixes = _stretches(words, WORD_FACTOR, at[:len(at) - depth + 1], at[:len(at) - depth + 1] + depth)
    width = window - depth + 1
    chosen = _least(prefixes, width)
    # A prefix is filed if it is the smallest in one of the windows that hold it.
    most = ~_least(~np.concatenate([np.zeros(width - 1, np.uint64), chosen, np.zeros(width - 1, np.uint64)]), width)
    whole = at[:len(at) - window + 1]
    return chosen, _stretches(words, WORD_FACTOR, whole, whole + window), prefixes[most == prefixes]


SUFFIXES = "node long, document long, value long, known boolean"


def _suffixes(nodes: list[np.ndarray], documents: list[int], values: list[np.ndarray], runs: bool):
    """One row for each suffix of a batch, given its node, document and value.  ``runs``: values are words in a row,
    written as the first one and, in the low 32 bits, how many follow each other."""
    if not nodes:
        return
    node, value = np.concatenate(nodes).view(np.int64), np.concatenate(values).astype(np.int64)
    document = np.repeat(np.array(documents, np.int64), [len(n) for n in nodes])
    _, first, inverse, counts = np.unique(node, return_index=True, return_inverse=True, return_counts=True)
    known = counts[inverse] > 1
    sent = ~known
    sent[first] = True
    own, at = document[known], value[known]
    if runs and len(at):
        begins = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (at[1:] != at[:-1] + 1)]))
        own, at = own[begins], at[begins] << 32 | np.diff(np.append(begins, len(at)))
    single = value[sent] << 32 | 1 if runs else value[sent]
    yield pa.RecordBatch.from_pydict({
        "node": pa.array(np.concatenate([node[sent], _mixed(own.view(np.uint64)).view(np.int64)])),
        "document": pa.array(np.concatenate([document[sent], own])), "value": pa.array(np.concatenate([single, at])),
        "known": pa.array(np.repeat([False, True], [len(single), len(at)]))})


def _inner(batches):
    """Of rows in order of ``node``: ``document`` and ``value`` of those whose node the row before or after has too, and
    of those known to have an inner node."""
    held, matched = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch])
        node = rows.column("node").to_numpy()
        same = node[1:] == node[:-1]
        keep = np.concatenate([[matched], same]) | np.concatenate([same, [False]]) | rows.column("known").to_numpy()
        matched = bool(keep[-1])
        keep[-1] = False
        held = batch.slice(batch.num_rows - 1)
        yield from rows.filter(pa.array(keep)).select(["document", "value"]).to_batches()
    if matched:
        yield held.select(["document", "value"])


def _shared(suffixes: DataFrame) -> DataFrame:
    """``document`` and the list of its ``values`` whose node has two or more suffixes."""
    partitions = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = suffixes.repartition(partitions, "node").sortWithinPartitions("node")
    inner = ordered.mapInArrow(_inner, "document long, value long")
    return inner.groupBy("document").agg(F.collect_set("value").alias("values"))


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``document, starts``: where windows begin in a document that also stand elsewhere, as runs of words: the number
    of the first one, and in the low 32 bits how many follow each other.

    ``docs`` holds ``document``, a number that only rows with the same text share, ``text``, and any other columns."""

    def file_prefixes(batches):
        for batch in batches:
            filed, documents = [], []
            for document, text in zip(batch.column("document").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
                filed.append(_nodes(text.as_py(), window)[2])
                documents.append(document)
            yield from _suffixes(filed, documents, [f.view(np.int64) for f in filed], runs=False)

    def file_windows(batches):
        for batch in batches:
            nodes, documents, starts = [], [], []
            for document, text, prefixes in zip(batch.column("document").to_pylist(), batch.column("text").cast(pa.binary()),
                                                batch.column("values"), strict=True):
                chosen, whole, _ = _nodes(text.as_py(), window)
                starts.append(np.flatnonzero(np.isin(chosen.view(np.int64), prefixes.values.to_numpy())))
                nodes.append(whole[starts[-1]])
                documents.append(document)
            yield from _suffixes(nodes, documents, starts, runs=True)

    prefixes = _shared(docs.select("document", "text").mapInArrow(file_prefixes, SUFFIXES))
    # All columns go along, so that a later join of the same rows by document can use the same shuffle.
    windows = docs.join(prefixes, "document").mapInArrow(file_windows, SUFFIXES)
    return _shared(windows).withColumnRenamed("values", "starts")


def without_windows(text: Column, starts: Column, window: int = WINDOW_WORDS) -> Column:
    """``n_words``, ``n_removed`` and the ``text`` of the words, joined by one space, that no window from ``starts`` covers."""

    @F.arrow_udf(KEPT)
    def kept(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.cast(pa.binary()), lists, strict=True):
            words = text.as_py().split()
            n = len(words)
            if own.is_valid:
                change = np.zeros(n + 1, np.int64)
                runs = own.values.to_numpy()
                np.add.at(change, runs >> 32, 1)
                np.add.at(change, (runs >> 32) + (runs & 0xFFFFFFFF) - 1 + window, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            out.append((n, n - len(words), b" ".join(words)))
        n, removed, rest = zip(*out, strict=True) if out else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(rest, pa.binary()).cast(pa.string())],
            ["n_words", "n_removed", "text"])

    return kept.asNondeterministic()(text, starts)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``doc_id`` and ``kept`` (``n_words``, ``n_removed``, ``text``).

    Every word goes that a window of ``window`` words covers which also stands anywhere else, in the same document or
    another; words are parted by ASCII white space.  Null texts have no words.  Rows that share id and text
    count as two places."""
    small_batches()
    keyed = docs.select("doc_id", whole_text().alias("text")).withColumn("document", F.xxhash64("doc_id", "text"))
    found = keyed.join(repeated_windows(keyed, window), "document", "left")
    return found.select("doc_id", without_windows(F.col("text"), F.col("starts"), window).alias("kept"))


def run_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that stand elsewhere too."""
    found = remove_repeats(read(spark, data_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))

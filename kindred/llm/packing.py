"""Packing token sequences into windows of fixed length with little padding.

A document longer than the window is cut into full windows and a rest; nothing else is cut.  How the pieces
share windows is decided on the histogram of their lengths, in steps of a few tokens:

1. All combinations of up to three lengths that fill a window are enumerated.
2. Non-negative least squares finds how often to repeat each so that together they use the histogram.
3. The counts are rounded down, and what is left over is packed greedily, longest first.

The plan is a short list of combinations however many pieces there are.  Every piece has a number
among those of its length, and that number alone says which window it goes to.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.llm.tables import read, small_batches, stored, whole_text

WINDOW = 2048
# Lengths are told apart in steps of so many tokens.
STEP = 16
END_TOKEN = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts are split before their bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A text that holds this name has the token itself there.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
# The splitting pattern overflows its stack on a run of about a million spaces, so long runs are cut out first.
LONG_RUN = 100_000
SPACES = re.compile(rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{LONG_RUN},}}")
UNSPLIT = r"[\s\S]+"

PIECES = "array<struct<start: long, ids: binary>>"


@lru_cache(maxsize=4)
def _encoding(path: str, split: str = SPLIT):
    import base64

    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=split, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str, path: str) -> list[int]:
    """The tokens of a text by the vocabulary at ``path``."""
    encode, ids = _encoding(path).encode_ordinary, []
    for number, part in enumerate(text.split(END_OF_TEXT)):
        if number:
            ids.append(END_OF_TEXT_ID)
        at = 0
        for run in SPACES.finditer(part) if len(part) >= LONG_RUN else ():
            # The last space of a run belongs to the word after it.
            end = run.end() - (run.end() < len(part))
            ids += encode(part[at:run.start()])
            ids += _encoding(path, UNSPLIT).encode_ordinary(part[run.start():end])
            at = end
        ids += encode(part[at:])
    return ids


def token_pieces(text: Column, tokenizer_dir: str, window: int = WINDOW) -> Column:
    """A text's tokens and the end token, cut every ``window`` tokens: ``start`` (tokens before the piece) and ``ids``
    (little-endian unsigned 32-bit numbers)."""
    path = os.path.join(tokenizer_dir, VOCABULARY)
    small_batches()

    @F.arrow_udf(PIECES)
    def pieces(column: pa.Array) -> pa.Array:
        starts, ids, offsets = [], [], [0]
        for value in column:
            data = np.array([*token_ids(value.as_py() or "", path), END_TOKEN], "<u4").tobytes()
            for at in range(0, len(data), 4 * window):
                starts.append(at // 4)
                ids.append(data[at:at + 4 * window])
            offsets.append(len(ids))
        items = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["start", "ids"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)

    return pieces.asNondeterministic()(text)


def tokenize(docs: DataFrame, tokenizer_dir: str, window: int = WINDOW) -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids``: the pieces of every row of ``docs`` (``doc_id``, ``text``).

    A null or empty text is one piece that holds the end token alone."""
    cut = docs.select("doc_id", token_pieces(whole_text(), tokenizer_dir, window).alias("pieces"))
    last = F.element_at("pieces", -1)
    total = (last["start"] + F.octet_length(last["ids"]) / 4).cast("long").alias("doc_tokens")
    each = cut.select("doc_id", total, F.explode("pieces").alias("piece"))
    return each.select("doc_id", F.col("piece.start").alias("start"), (F.octet_length("piece.ids") / 4).cast("long").alias("length"),
                       "doc_tokens", F.col("piece.ids").alias("ids"))


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b``, by the active-set method of Lawson and Hanson."""
    n = a.shape[1]
    x, free = np.zeros(n), np.zeros(n, bool)
    for _ in range(3 * n):
        gain = a.T @ (b - a @ x)
        gain[free] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        free[best] = True
        while True:
            trial = np.zeros(n)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            below = free & (trial <= 0)
            if not below.any():
                break
            share = (x[below] / np.maximum(x[below] - trial[below], 1e-300)).min()
            x += share * (trial - x)
            free &= x > 1e-12
            x[~free] = 0
        x = trial
    return x


def plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths with their repeats, which use up ``histogram`` exactly.

    Entry i counts the pieces of length i, in steps; the last entry's length is the window's."""
    left = histogram.astype(np.int64).copy()
    full = len(left) - 1
    shallow = [(full,)] + [(a, full - a) for a in range((full + 1) // 2, full)] + [
        (a, b, full - a - b) for a in range(1, full) for b in range(1, a + 1) if 1 <= full - a - b <= b]
    shallow = [c for c in shallow if all(left[i] for i in c)]
    out = []
    if shallow:
        uses = np.zeros((full + 1, len(shallow)))
        for column, lengths in enumerate(shallow):
            np.add.at(uses[:, column], list(lengths), 1)
        repeats = non_negative_least_squares(uses, left / left.max()) * left.max()
        for column in np.argsort(-repeats, kind="stable"):
            need = uses[:, column].astype(np.int64)
            times = min(int(repeats[column] + 1e-6), int((left[need > 0] // need[need > 0]).min()))
            if times > 0:
                out.append((shallow[column], times))
                left -= times * need
    while left.any():  # the longest left, and again and again the longest that still fits
        lengths, room = [], full
        taken = np.zeros_like(left)
        while (fits := np.flatnonzero((left - taken)[:room + 1])).size:
            lengths.append(int(fits[-1]))
            taken[fits[-1]] += 1
            room -= lengths[-1]
        times = int((left[taken > 0] // taken[taken > 0]).min())
        out.append((tuple(lengths), times))
        left -= times * taken
    return out


def pack(pieces: DataFrame, window: int = WINDOW, step: int = STEP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of its first token there.

    ``pieces`` holds ``doc_id``, ``start`` and ``length`` (1 to ``window``); its other columns are kept.  It is read
    twice, so it should be stored."""
    partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bins = pieces.withColumn("_bin", F.ceil(F.col("length") / step).cast("int"))
    # Pieces of one length are numbered in as many parts as there are shuffle partitions.
    parts = bins.withColumn("_part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(partitions)).cast("int"))
    counts = stored(parts.groupBy("_bin", "_part").agg(F.count("*").alias("_count")), "piece-counts")
    histogram = np.zeros(-(-window // step) + 1, np.int64)
    for row in counts.groupBy("_bin").agg(F.sum("_count").alias("n")).collect():
        histogram[row["_bin"]] = row["n"]
    # Pieces are numbered by length; a slot takes a run of numbers, one for each repeat of its combination.
    number = np.concatenate([[0], np.cumsum(histogram)])
    sequence, slots = 0, []
    at = number[:-1].copy()
    for lengths, times in plan(histogram):
        for place, length in enumerate(lengths):
            slots.append((at[length], sequence, place))
            at[length] += times
        sequence += times
    slots = np.array(sorted(slots), np.int64).reshape(-1, 3)
    first_of = F.array(*(F.lit(int(n)) for n in number))

    @F.arrow_udf("struct<sequence: long, place: int>")
    def slot(numbers: pa.Array) -> pa.Array:
        n = numbers.to_numpy(zero_copy_only=False)
        found = slots[np.searchsorted(slots[:, 0], n, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(found[:, 1] + n - found[:, 0]), pa.array(found[:, 2].astype(np.int32))],
                                          ["sequence", "place"])

    before = Window.partitionBy("_bin").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bin", "_part", (first_of[F.col("_bin")] + F.coalesce(F.sum("_count").over(before), F.lit(0))).alias("_first"))
    within = F.row_number().over(Window.partitionBy("_bin", "_part").orderBy("doc_id", "start")) - 1
    numbered = parts.withColumn("_within", within).join(offsets, ["_bin", "_part"])
    placed = numbered.withColumn("_slot", slot(F.col("_first") + F.col("_within"))).withColumn("sequence_id", F.col("_slot.sequence"))
    earlier = Window.partitionBy("sequence_id").orderBy("_slot.place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))


def run_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its tokens."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    pieces = tokenize(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    narrow = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(stored(narrow, "token-pieces"))

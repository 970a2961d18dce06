"""Spelling variants: words of a corpus that differ from a far more frequent word by one letter.

Words with one edit between them are found through an index of *grams*, pieces of a word of varying length.  A word is
read in a circle, with a mark at its end, so a gram starts at every letter and may run past the end.  The gram at a place is
the shortest of 4, 8 or 16 letters that few places of the vocabulary have; frequent ones are pruned from the dictionary
and replaced by longer ones.  Where all are frequent, the gram covers the whole word but for its last letter or two.  No gram
is then shared by many words, and the lists of the index stay short however large the vocabulary grows.

What a gram is depends on nothing but its own letters.  So an edit changes only the grams that cover it, and each word
knows how many these can be at most.  If that bound is ``m``, one of any ``m + 1`` grams survives.  Each word is listed under its
``m + 1`` rarest grams, and two words with one edit between them always meet in a list: the rarest gram that both have is among them for
either.  Words that meet are compared letter by letter.

Two words are near only if their lengths differ by one at most.  Gram lengths are capped by the length of the shorter one, so
a word is listed twice: as the shorter one of a pair, and as the longer one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.llm.tables import small_batches, stored

# Latin letters with and without marks.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 6, 5
# A word is a variant of one that is at least so many times as frequent.
MIN_RATIO = 5
GRAM_SIZES = (4, 8, 16)
# Places of the vocabulary that share a gram at most; beyond that it is pruned.
MAX_PLACES = 30
# Letters from which on a word is compared in a way that suits long ones.
LONG_WORD = 48
# Different words that a worker counts before it hands them over.
COUNTED_WORDS = 1 << 19


def count_words(texts: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for the words that are long and frequent enough.  A-Z count as a-z; other letters stay as they are."""
    small_batches()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(WORD_PATTERN).findall, Counter()

        def handed_over() -> pa.RecordBatch:
            long = [(w, n) for w, n in counts.items() if len(w) >= min_length]
            counts.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in long], pa.string()), "n": pa.array([n for _, n in long], pa.int64())})

        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                # Only A-Z change in bytes.
                counts.update(find((value.as_py() or b"").lower().decode("utf-8", "replace")))
                if len(counts) >= COUNTED_WORDS:
                    yield handed_over()
        yield handed_over()

    counted = texts.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of word: which words have it, and their letters with the mark at the end, [word, letter]."""
    texts = words.to_pylist()
    lengths = np.array([len(t) for t in texts])
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        letters = np.frombuffer("".join(f"{texts[i]}\0" for i in own).encode("utf-32-le"), np.uint32)
        yield own, letters.reshape(len(own), length + 1).astype(np.uint64)


def gram_codes(letters: np.ndarray, size: int) -> np.ndarray:
    """A number for the ``size`` letters from each place on, read in a circle.  Equal letters have equal numbers."""
    # Pieces of 1, 2, 4, ... letters are put together from two halves.
    piece = (letters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    piece ^= piece >> np.uint64(29)
    factor, have, out = 0xD6E8FEB86659FD93, 0, np.zeros_like(piece)
    for bit in range(size.bit_length()):
        if size >> bit & 1:
            out = out * np.uint64(factor) + np.roll(piece, -have, axis=1)
            have += 1 << bit
        piece = piece * np.uint64(factor) + np.roll(piece, -(1 << bit), axis=1)
        factor = factor * factor % (1 << 64)
    return out


def list_keys(letters: np.ndarray, places: np.ndarray, max_places: int) -> list[np.ndarray]:
    """The index lists of words of one length.  ``places`` [word, size, place] says how frequent each gram is."""
    words, circle = letters.shape
    out: list[list[np.ndarray]] = [[] for _ in range(words)]
    for shorter in {max(circle - 2, 1), circle - 1}:
        code = gram_codes(letters, shorter)
        size, rank = np.full((words, circle), shorter), np.zeros((words, circle), np.int64)
        for k in reversed(range(places.shape[1])):
            if GRAM_SIZES[k] < shorter:
                rare = places[:, k] <= max_places
                code, rank = np.where(rare, gram_codes(letters, GRAM_SIZES[k]), code), np.where(rare, places[:, k], rank)
                size = np.where(rare, GRAM_SIZES[k], size)
        # Grams that cover each letter: they begin at one place and end before another.
        cover = np.zeros((words, 2 * circle + 1), np.int64)
        row, at = np.indices(size.shape)
        np.add.at(cover, (row, at), 1)
        np.add.at(cover, (row, at + size), -1)
        cover = cover.cumsum(axis=1)
        affected = (cover[:, :circle] + cover[:, circle:2 * circle]).max(axis=1)
        order = np.lexsort((code, rank), axis=1)
        keys = np.take_along_axis(code, order, 1) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(shorter)
        for i in range(words):
            out[i].append(np.unique(keys[i, : affected[i] + 1]))
    return [np.concatenate(keys) for keys in out]


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.uint64), *values]).view(np.int64))


def one_edit(a: Column, b: Column) -> Column:
    """Whether one letter makes the difference between two different words."""
    # Edit distance takes the square of the length.  In long words, the letters after the first difference are compared.
    same = F.aggregate(F.array(*(F.lit(1 << k) for k in reversed(range(31)))), F.lit(0), lambda found, step: F.when(
        F.substring(a, F.lit(1), found + step) == F.substring(b, F.lit(1), found + step), found + step).otherwise(found))
    after = [F.substring(x, same + 1 + (F.length(x) >= F.length(y)).cast("int"), F.length(x)) for x, y in ((a, b), (b, a))]
    long = F.greatest(F.length(a), F.length(b)) > LONG_WORD
    return (F.abs(F.length(a) - F.length(b)) <= 1) & F.when(long, after[0] == after[1]).otherwise(F.levenshtein(a, b) == 1)


def near_words(words: DataFrame, max_places: int = MAX_PLACES) -> DataFrame:
    """``id_a, id_b`` for all words with exactly one letter inserted, deleted or replaced between them, each pair once.

    ``words`` has a row for each different ``word`` with its ``id``, and is read more than once."""

    @F.arrow_udf("array<long>")
    def grams_of(column: pa.Array) -> pa.Array:
        # All grams that may be in the dictionary, by size and place.
        out: list = [None] * len(column)
        for own, letters in _by_length(column):
            sizes = [s for s in GRAM_SIZES if s < letters.shape[1] - 1]
            codes = np.hstack([np.empty((len(own), 0), np.uint64), *(gram_codes(letters, s) for s in sizes)])
            for i, row in zip(own, codes, strict=True):
                out[i] = row
        return _lists(out)

    @F.arrow_udf("array<long>")
    def keys(column: pa.Array, places: pa.Array) -> pa.Array:
        out: list = [None] * len(column)
        for own, letters in _by_length(column):
            sizes = sum(s < letters.shape[1] - 1 for s in GRAM_SIZES)
            known = places.take(pa.array(own)).flatten().to_numpy() if sizes else np.empty(0, np.int64)
            for i, found in zip(own, list_keys(letters, known.reshape(len(own), sizes, letters.shape[1]), max_places), strict=True):
                out[i] = found
        return _lists(out)

    grams = words.select("id", F.posexplode(grams_of("word")).alias("slot", "gram"))
    places = grams.groupBy("gram").agg(F.count("*").alias("places"))
    known = grams.join(places, "gram").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("slot", "places"))).alias("grams"))
    frequent = words.join(known, "id", "left").select(
        "id", "word", F.coalesce(F.col("grams.places"), F.array().cast("array<long>")).alias("places"))
    index = stored(frequent.select("id", "word", F.explode(keys("word", "places")).alias("key")), "gram-index")
    a, b = (index.select("key", F.col("id").alias(f"id_{x}"), F.col("word").alias(x)) for x in "ab")
    return a.join(b, "key").where((F.col("id_a") < F.col("id_b")) & one_edit(F.col("a"), F.col("b"))).select("id_a", "id_b").distinct()


def spelling_variants(texts: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      min_ratio: int = MIN_RATIO, max_places: int = MAX_PLACES) -> DataFrame:
    """For every word of ``texts`` that is long and frequent enough: ``word, n, n_near, form, form_n, root``.

    ``n_near`` is how many words are one letter away.  ``form`` is the most frequent of them (of equal ones, the first in
    code-point order) if it is at least ``min_ratio`` times as frequent as the word; else it is null.  ``root`` is where forms
    lead in the end, or the word itself.  Null and empty texts have no words."""
    words = stored(count_words(texts, text, min_length, min_count).withColumn("id", F.monotonically_increasing_id()), "words")
    near = stored(near_words(words, max_places), "near-words")
    both = near.unionByName(near.select(F.col("id_b").alias("id_a"), F.col("id_a").alias("id_b")))
    other = words.select(F.col("id").alias("id_b"), F.struct((-F.col("n")).alias("less"), F.col("word").alias("form"), F.col("id").alias("next")).alias("other"))
    best = both.join(other, "id_b").groupBy(F.col("id_a").alias("id")).agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    enough = -F.col("best.less") >= F.lit(min_ratio) * F.col("n")
    formed = stored(words.join(best, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.form")).alias("form"),
        F.when(enough, -F.col("best.less")).alias("form_n"), F.when(enough, F.col("best.next")).alias("next")), "word-forms")
    roots = _roots(formed.where("next is not null").select("id", "next"))
    named = roots.join(words.select(F.col("id").alias("next"), F.col("word").alias("root")), "next").select("id", "root")
    return formed.join(named, "id", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def _roots(steps: DataFrame) -> DataFrame:
    """``id, next`` with ``next`` at the end of its chain.  Each round doubles the steps taken; words on the way grow more
    frequent by a factor, so chains are short."""
    while True:
        further = steps.join(steps.select(F.col("id").alias("next"), F.col("next").alias("after")), "next", "left")
        further = stored(further.select("id", F.coalesce("after", "next").alias("next"), F.col("after").isNotNull().alias("moved")), "word-roots")
        steps = further.select("id", "next")
        if not further.where("moved").take(1):
            return steps

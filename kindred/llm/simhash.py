"""Near-duplicate documents by SimHash fingerprints, found through Golay codes.

A fingerprint has 64 bits, cut into three segments.  The binary Golay code has a codeword within three
bits of every 23-bit word, so a segment decodes to the number of one codeword.  A segment's *near*
codewords are those of all words at most one bit away, six as a rule: if two segments differ in one
bit at most, the codeword of one is among the near ones of the other.

Two fingerprints that differ in at most three bits are alike in one of two ways.  Either no segment differs in more than
one bit: then the first two segments have near codewords, and one half of the third is equal.  Or a segment differs in two bits or more:
then of the other two, one is equal and one has a near codeword.  Each fingerprint is filed under its near codewords for all of
these cases and looked up under its own ones, and the pairs that meet are verified by their true distance.  No link is
missed, and as a key holds 31 bits or more, fingerprints that are not alike seldom meet, also among billions.

Documents with equal fingerprints are merged before that, so copies never meet as pairs.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, islice, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.tables import read, small_batches, stored
from kindred.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Keys under which a fingerprint is looked up: two for the halves of the last segment, six for ordered pairs of segments.
KEYS = 8
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code.
GENERATOR = 0b101011100011
# Shingles whose bits are counted at a time.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, in which A-Z count as a-z; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(n)), strict=False)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    ones, total = np.zeros(64, np.int64), len(words) - n + 1
    for _ in range(0, total, BLOCK):
        hashes = np.array([digest(join(s), HASH_SEED) for s in islice(shingles, BLOCK)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


@lru_cache(maxsize=1)
def _tables() -> tuple[list[np.ndarray], np.ndarray]:
    """Syndromes of each byte of a 23-bit word, and the errors that each syndrome stands for."""

    def syndrome(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    parts = [np.array([syndrome(b << s & 0x7FFFFF) for b in range(256)], np.int32) for s in (0, 8, 16)]
    errors = np.zeros(1 << 11, np.int32)
    for weight in range(1, 4):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            errors[syndrome(word)] = word
    return parts, errors


def codewords(words: np.ndarray) -> np.ndarray:
    """The 12-bit number of the codeword nearest to each 23-bit word."""
    (low, middle, high), errors = _tables()
    return (words ^ errors[low[words & 255] ^ middle[words >> 8 & 255] ^ high[words >> 16]]) >> 11


def _near(word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The near codewords of each segment, its own one first, and which of them are no repeats."""
    ball = codewords(word[:, None] ^ np.array([0, *(1 << b for b in range(width))], np.int32)).astype(np.int64)
    order = np.argsort(ball, axis=1, kind="stable")
    ordered = np.take_along_axis(ball, order, 1)
    fresh = np.ones(ball.shape, bool)
    np.put_along_axis(fresh, order[:, 1:], ordered[:, 1:] != ordered[:, :-1], 1)
    front = np.argsort(~fresh, axis=1, kind="stable")[:, :fresh.sum(1).max(initial=1)]  # few columns are left
    return np.take_along_axis(ball, front, 1), np.take_along_axis(fresh, front, 1)


def _keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``own`` [fingerprint, KEYS]; ``near`` keys one after another, and how many each fingerprint has."""
    words = [(fingerprints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int32) for first, width in SEGMENTS]
    near = [_near(word, width) for word, (_, width) in zip(words, SEGMENTS, strict=True)]
    own, filed, real = [], [], []

    def add(exact: np.ndarray, codes: np.ndarray, fresh: np.ndarray) -> None:
        """Files an equal part together with codes, of which the first column is looked up."""
        keys = len(own) << 48 | exact[:, None].astype(np.int64) << 24 | codes
        own.append(keys[:, 0])
        filed.append(keys)
        real.append(fresh)

    both = [part.reshape(len(fingerprints), -1) for part in (
        near[0][0][:, :, None] << 12 | near[1][0][:, None, :], near[0][1][:, :, None] & near[1][1][:, None, :])]
    for half in (words[2] & 0x3FF, words[2] >> 10):
        add(half, *both)
    for i, j in permutations(range(3), 2):
        add(words[i], *near[j])
    real = np.hstack(real)
    return np.stack(own, 1), np.hstack(filed)[real], real.sum(1)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """``id_a, id_b`` for the fingerprints that differ in 1 to ``MAX_DISTANCE`` bits; some pairs come
    more than once.  ``prints`` holds one row per distinct ``fingerprint`` with its ``id``."""

    @F.arrow_udf("array<long>")
    def own_keys(column: pa.Array) -> pa.Array:
        own, _, _ = _keys(column.to_numpy(zero_copy_only=False).view(np.uint64))
        return pa.ListArray.from_arrays(np.arange(0, own.size + 1, KEYS, dtype=np.int32), own.ravel())

    @F.arrow_udf("array<long>")
    def near_keys(column: pa.Array) -> pa.Array:
        _, near, counts = _keys(column.to_numpy(zero_copy_only=False).view(np.uint64))
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), near)

    looked_up = prints.select(F.explode(own_keys("fingerprint")).alias("key"), F.col("fingerprint").alias("a"), F.col("id").alias("id_a"))
    filed = prints.select(F.explode(near_keys("fingerprint")).alias("key"), F.col("fingerprint").alias("b"), F.col("id").alias("id_b"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Spark takes both sides to be as small as the fingerprints that they come from, and would gather one of them on the driver.
    return looked_up.join(filed.hint("merge"), "key").where((F.col("a") != F.col("b")) & (distance <= MAX_DISTANCE)).select("id_a", "id_b")


def near_duplicates(docs: DataFrame, *others: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``doc_id, fingerprint`` (a signed 64-bit number) and
    ``component_id``, the smallest id among the documents it is linked to, directly or through others.  The columns
    named in ``others`` are kept.

    Null and empty texts have fingerprint 0 and are linked with each other.  Ids that are null never lead a group unless
    it has no other."""
    small_batches()

    @F.arrow_udf("long")
    def prints(column: pa.Array) -> pa.Array:
        found = [fingerprint(t or b"", shingle_words) for t in column.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    each = stored(docs.select("doc_id", *others, prints(F.col("text")).alias("fingerprint")), "fingerprints")
    distinct = stored(each.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    merged = connected_components(fingerprint_links(distinct), "id_a", "id_b")
    groups = distinct.join(merged, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return each.join(groups, "fingerprint").select("doc_id", *others, "fingerprint", "component_id")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read(spark, data_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

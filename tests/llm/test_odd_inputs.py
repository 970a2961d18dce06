"""Repeats, fingerprints and shards on inputs that are made up to mislead them."""

import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from kindred.llm import sharding, simhash, substrings


def test_words_that_weak_hashes_mix_up_are_told_apart(spark):
    """The words follow the Thue-Morse sequence, for which polynomial hashes modulo a power of two collide."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    other = word.translate(str.maketrans("ab", "ba"))
    around = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"{around[:60]} {word} {around}x"), (2, f"{around[:60]} {other} {around}y")], "doc_id long, text string")
    texts = {r.doc_id: r.text.split() for r in docs.collect()}
    seen = Counter(tuple(w[k:k + 35]) for w in texts.values() for k in range(len(w) - 34))
    for r in substrings.remove_repeats(docs).collect():
        words = texts[r.doc_id]
        gone = {k + j for k in range(len(words) - 34) if seen[tuple(words[k:k + 35])] > 1 for j in range(35)}
        assert gone and r.kept.n_removed == len(gone)
        assert r.kept.text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_fingerprints_follow_their_definition():
    rng = random.Random(7)
    texts = ["", " \n", "One", "one TWO", "É é É", "a b c", " ".join(rng.choice("ab cd Ef gh".split()) for _ in range(500))]
    for text in texts:
        words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in text.split()]
        n = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)] if words else []
        wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode()) == wanted


def test_unlike_fingerprints_seldom_share_a_key():
    """Every fingerprint within three bits shares a key with the first one; of the others next to none does."""
    rng = np.random.default_rng(8)
    prints = rng.integers(0, 1 << 64, 20_000, np.uint64)
    own, near, counts = simhash._keys(prints)
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(prints)), counts)
    order = np.argsort(near, kind="stable")
    first, last = (np.searchsorted(near[order], own.ravel(), side) for side in ("left", "right"))
    met = (last - first).sum() - own.size  # each fingerprint meets itself once under each key
    assert ends[-1] == len(owner) and 0 <= met < 100
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 4), replace=False)) for _ in prints[:2000]]
    _, near, counts = simhash._keys(prints[:2000] ^ np.array(flips, np.uint64))
    parts = np.split(near, np.cumsum(counts)[:-1])
    assert all(np.isin(mine, theirs).any() for mine, theirs in zip(own[:2000], parts, strict=True))


def test_columns_of_the_caller_survive(spark):
    rows = [(i, i * 7919 % 1000, 1 + i % 9, -i, f"p{i}", i / 2, [i]) for i in range(500)]
    records = spark.createDataFrame(rows, "record long, key long, size long, range long, part string, middle double, place array<long>")
    found = sharding.shard_by_size(records, 4)
    assert found.columns == [*records.columns, "shard", "slot"]
    assert sorted(tuple(r)[:-2] for r in found.collect()) == rows


def test_stages_keep_columns_with_clashing_names(spark):
    """The documents are made up for the test."""
    docs = spark.createDataFrame([(i, f"some plain words of text {i // 2}", "en", "s", 1, i, f"n{i}") for i in range(6)],
                                 "doc_id long, text string, lang string, source string, n_chars long, _found int, _name string")
    kept = corpus_pipeline.distinct_texts(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r["_found"], r["_name"]) for r in kept.collect()) == [(1, 1, "n1"), (3, 3, "n3"), (5, 5, "n5")]
    known = corpus_pipeline.known_language(spark, docs.withColumn("_found", F.lit(7)), "")
    assert known.columns == docs.columns and {r["_found"] for r in known.collect()} == {7}

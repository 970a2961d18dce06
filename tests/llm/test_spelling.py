"""Spelling variants against a comparison of all words with each other."""

import random

import pytest

from kindred.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    form, near = {}, {}
    for word, n in counts.items():
        others = sorted((-m, w) for w, m in counts.items() if one_edit(w, word))
        near[word] = len(others)
        if others and -others[0][0] >= 5 * n:
            form[word] = others[0][1]
    out = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out[word] = (n, near[word], form.get(word), counts.get(form.get(word)), root)
    return out


@pytest.mark.parametrize("letters, max_places", [("ab", 1), ("ab", 30), ("abcdé", 2)])
def test_variants(spark, letters, max_places):
    """With two letters nearly all grams are frequent, so those that span the whole word are used."""
    rng = random.Random(letters)
    counts = {}
    for _ in range(250):
        word = "".join(rng.choice(letters) for _ in range(rng.choice([6, 7, 8, 9, 10, 18, 19, 48, 70])))
        for _ in range(3):
            counts[word] = rng.choice([5, 6, 30, 31, 200])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", rng.choice(letters), word[at] + rng.choice(letters)]) + word[at + 1:]
            if len(word) < 6:
                break
    texts = [(f"{w.upper() if w.isascii() else w} " * n,) for w, n in counts.items()]
    # Too short, too rare, no words at all.
    df = spark.createDataFrame([*texts, ("short " * 9,), ("rarely found",), ("",), (None,), ("12 _ 34",)], "text string")
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(df, max_places=max_places).collect()}
    assert found == expected(counts)


def test_long_words_and_empty_tables(spark):
    """A text without spaces is one word."""
    rng = random.Random(1)
    word = "".join(rng.choice("abcdefgh") for _ in range(200_000))
    df = spark.createDataFrame([(word,)] * 30 + [(word[:999] + word[1000:],)] * 5, "text string")
    assert {(r.n, r.form_n, r.root == word) for r in spelling.spelling_variants(df).collect()} == {(30, None, True), (5, 30, True)}
    assert spelling.spelling_variants(df.limit(0)).count() == 0

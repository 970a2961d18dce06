"""Secrets in documents: fixed patterns, and random-looking strings told apart by Markov models.

The patterns find values that are assigned to a secret's name, access keys and long hex strings.  Any
other long string is scored by two Markov models of its characters, one of random strings and one of
ordinary identifiers and words: it counts as a secret if the first explains it better by a wide margin.
Both are trained on labelled strings.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.tables import read, small_batches, whole_text

# A name, an assignment and the value; letters count in either case.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNED_LENGTH = 6
# 20 characters or more, and 24 or more.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")
# What the models judge.
STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
MODEL_KIND = "random"
# The log-likelihood ratio, in bits, from which a string counts as random.
MARGIN = 24.0

SPANS = "array<struct<kind: string, start: long, end: long>>"


def _codes(string: str) -> np.ndarray:
    """The characters after a leading 0; a string in capitals counts as written small."""
    return np.frombuffer(b"\0" + (string.lower() if string.isupper() else string).encode("ascii"), np.uint8)


@dataclass(frozen=True)
class StringModel:
    """Bits by which each pair of neighbouring characters speaks for a random string."""

    ratio: np.ndarray  # [character, next character]; character 0 stands before the first

    def score(self, string: str) -> float:
        codes = _codes(string)
        return float(self.ratio[codes[:-1], codes[1:]].sum())


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of what the fixed patterns find, in order of start, then of ``KINDS``."""
    found = [(m.start(), m.end(), 0) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    found += [(m.start(), m.end(), 1) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda x: (x[0], x[2]))]


def other_strings(text: str, spans: list[tuple[int, int, str]]) -> list[re.Match]:
    """The long strings of a text that touch none of ``spans``, which come in order of start."""
    out, at, covered = [], 0, 0
    for m in STRING.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            covered = max(covered, spans[at][1])
            at += 1
        if covered <= m.start():
            out.append(m)
    return out


def secret_values(text: str) -> list[str]:
    """The long strings in what the patterns find, without the names that values are assigned to."""
    values = [m[2] for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    values += [m[0] for pattern in (ACCESS_KEY, HEX) for m in pattern.finditer(text)]
    return [m[0] for value in values for m in STRING.finditer(value)]


def train(labelled: DataFrame) -> StringModel | None:
    """Models from ``labelled`` (``string``, ``secret``), or None if either label is missing.

    Only the counts of character pairs come to the driver; nulls and characters beyond ASCII are left out."""
    rows = labelled.where(F.col("secret").isNotNull() & F.col("string").rlike(r"^[\x01-\x7f]+$"))

    def pairs(batches):
        for batch in batches:
            table = np.zeros((2, 128, 128), np.int64)
            for string, secret in zip(batch.column("string").to_pylist(), batch.column("secret").to_pylist(), strict=True):
                codes = _codes(string)
                np.add.at(table[int(secret)], (codes[:-1], codes[1:]), 1)
            at = np.flatnonzero(table)
            yield pa.RecordBatch.from_pydict({"pair": pa.array(at), "n": pa.array(table.ravel()[at])})

    counts = rows.select("string", "secret").mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(2 * 128 * 128)
    table[counts.column("pair").to_numpy()] = counts.column("n").to_numpy()
    table = table.reshape(2, 128, 128)
    if not table.sum((1, 2)).all():
        return None
    # A pair is expected by how common its second character is, as if that had been seen ten times more.
    common = table.sum(1) + 1
    smooth = table + 10 * (common / common.sum(1, keepdims=True))[:, None, :]
    ordinary, random = np.log2(smooth / smooth.sum(2, keepdims=True))
    return StringModel(random - ordinary)


def labelled_strings(docs: DataFrame) -> DataFrame:
    """``string, secret`` from all texts, as secrets may be rare: values that the patterns find are secrets, and
    all other long strings are not."""

    def label(batches):
        for batch in batches:
            strings, secret = [], []
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text)
                values = secret_values(text) if spans else []
                rest = [m[0] for m in other_strings(text, spans)]
                strings += values + rest
                secret += [True] * len(values) + [False] * len(rest)
            yield pa.RecordBatch.from_pydict({"string": pa.array(strings, pa.string()), "secret": pa.array(secret, pa.bool_())})

    small_batches()
    return docs.select(whole_text().alias("text")).mapInArrow(label, "string string, secret boolean")


def all_spans(text: str, model: StringModel | None, margin: float = MARGIN) -> list[tuple[int, int, str]]:
    """What the patterns find and the strings that the model takes for random, in order of start."""
    found = pattern_spans(text)
    if model is not None:
        found += [(m.start(), m.end(), MODEL_KIND) for m in other_strings(text, found) if model.score(m[0]) >= margin]
        found.sort(key=lambda x: x[0])
    return found


def masked(text: str, spans: list[tuple[int, int, str]], mask: str) -> str:
    """The text with each stretch that the spans cover replaced by ``mask``."""
    at, parts = 0, []
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_secrets(text: Column, model: StringModel | None) -> Column:
    """Every secret of a text column as ``kind, start, end``: code points from 0, the end not included.

    Null texts count as empty and give an empty list."""
    small_batches()

    @F.arrow_udf(SPANS)
    def spans(column: pa.Array) -> pa.Array:
        kinds, starts, ends, offsets = [], [], [], [0]
        for value in column:
            for a, b, kind in all_spans(value.as_py() or "", model):
                kinds.append(kind)
                starts.append(a)
                ends.append(b)
            offsets.append(len(kinds))
        items = pa.StructArray.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)

    return spans.asNondeterministic()(text)


def mask_secrets(text: Column, model: StringModel | None, mask: str = "[secret]") -> Column:
    """A text column with its secrets replaced by ``mask``; null stays null."""
    small_batches()

    @F.arrow_udf("string")
    def clean(column: pa.Array) -> pa.Array:
        return pa.array([x and masked(x, all_spans(x, model), mask) for x in column.to_pylist()], pa.string())

    return clean.asNondeterministic()(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts by pattern, a digest of those spans, and all spans."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    found = docs.select("doc_id", find_secrets(F.col("text"), train(labelled_strings(docs))).alias("found"))
    fixed = F.filter("found", lambda s: s["kind"] != MODEL_KIND)
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS), F.sha2(_joined(fixed), 256).alias("base_sha256"),
                        _joined(F.col("found")).alias("spans"))

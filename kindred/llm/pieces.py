"""Encoding text with a SentencePiece vocabulary: the best segmentations into pieces, and back.

A text's lattice has a node between any two characters and an edge for every vocabulary piece.  The forward
Viterbi pass gives each node the score of its best path from the start.  A backward A* search from the end uses
these scores as heuristics; as they are exact, complete paths come out in order of their score.

No piece holds a space after another character, or a letter and then a punctuation mark, so the lattice falls apart
into words.  Each word is searched by itself, once for many of its occurrences, and the best segmentations of a text
differ from the very best one in the words where that costs least.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.tables import read, small_batches, whole_text

MODEL = "piece_bpe_32k.model"
INF = float("inf")
# Segmentations of each text.
BEST = 3
SPACE = "▁"
# Stands for a SPACE that the text itself holds; it is in no piece.
LITERAL = "￾"
MARKS = ".,;:!?"
WORD = re.compile(rf" *[^\W\d_]+(?=[{MARKS}])| *[^ ]+| +")
# Words that a worker remembers before it lets go of those not met for as long.
REMEMBERED = 400_000

RESULT = "struct<ids: array<int>, scores: array<double>, changes: array<array<struct<word: int, ids: array<int>>>>, exact: boolean>"
CHANGES = pa.list_(pa.list_(pa.struct([("word", pa.int32()), ("ids", pa.list_(pa.int32()))])))


class Vocabulary:
    """The pieces of a model file.  The file ranks its pieces by how early they were merged; by Zipf's law a
    piece's probability falls with its rank, so its cost is the logarithm of the rank."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.texts = [model.id_to_piece(i) for i in range(len(model))]
        self.bytes = {int(t[3:5], 16): i for i, t in enumerate(self.texts) if model.is_byte(i)}
        plain = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.edges = {self.texts[i]: (i, float(np.log(3.0 - model.get_score(i)))) for i in plain}
        self.longest = max(map(len, self.edges))
        # Every beginning of a piece, with the piece if it is one itself.
        self.starts = {t[:i]: () for t in self.edges for i in range(1, len(t))} | self.edges
        if any(t[i].isalpha() and t[i + 1] in MARKS or t[i] != SPACE == t[i + 1] for t in self.edges for i in range(len(t) - 1)):
            raise ValueError("the vocabulary has pieces that reach from one word into the next")
        self.raw = [t.replace(SPACE, " ").encode() for t in self.texts]
        for byte, i in self.bytes.items():
            self.raw[i] = bytes([byte])
        self.byte_cost = float(np.log(3.0 + len(model)))
        self.words: dict[str, tuple[bytes, float, float, bool]] = {}
        self.older: dict[str, tuple[bytes, float, float, bool]] = {}

    def _spelled(self, character: str) -> tuple[float, tuple[int, ...]]:
        """Cost and ids of a character in bytes."""
        raw = character.replace(LITERAL, SPACE).encode()
        return self.byte_cost * len(raw), tuple(self.bytes[b] for b in raw)

    def segmentations(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word as ``(cost, ids)``, the best first.

        A character without a piece of its own is spelled in bytes."""
        text = word.replace(SPACE, LITERAL).replace(" ", SPACE)
        edges, longest = self.edges, self.longest
        costs, into = [0.0], [()]
        for end in range(1, len(text) + 1):
            here = []
            for start in range(end - longest if end > longest else 0, end):
                edge = edges.get(text[start:end])
                if edge is not None:
                    here.append((costs[start] + edge[1], start, edge[1], edge[0]))
            if text[end - 1] not in edges:
                cost, ids = self._spelled(text[end - 1])
                here.append((costs[end - 1] + cost, end - 1, cost, ids))
            here.sort(key=lambda edge: edge[0])
            costs.append(here[0][0])
            into.append(here)
        found, waiting, order = [], [(costs[-1], 0, len(text), 0.0, ())], 0
        while waiting and len(found) < n:
            total, _, end, behind, path = heappop(waiting)
            while end:  # the best edge keeps the total, so it is next in any case
                for forward, start, cost, ids in into[end][1:]:
                    order += 1
                    heappush(waiting, (forward + behind, order, start, behind + cost, (ids, path)))
                _, end, cost, ids = into[end][0]
                behind += cost
                path = (ids, path)
            ids = []
            while path:
                piece, path = path
                ids.extend(piece if isinstance(piece, tuple) else (piece,))
            found.append((total, tuple(ids)))
        return found

    def word(self, word: str) -> tuple[bytes, float, float, bool]:
        """Ids and cost of a word's best segmentation, how much more the second best costs, and whether the ids decode to the
        very word; remembered.

        The second best leaves the best path where the forward scores of two edges are closest, so the
        forward pass alone tells what it costs."""
        entry = self.older.get(word)
        if entry is None:
            text = word.replace(SPACE, LITERAL).replace(" ", SPACE)
            size, get, edges = len(text), self.starts.get, self.edges
            costs, seconds = [0.0] + [INF] * size, [INF] * (size + 1)
            back, into = [0] * (size + 1), [None] * (size + 1)
            for start in range(size):
                behind = costs[start]
                if text[start] not in edges:
                    cost, piece = self._spelled(text[start])
                    ends = ((start + 1, (piece, cost)),)
                else:
                    ends, end = [], start + 1
                    # Beyond the longest beginning that the vocabulary knows, there is no piece.
                    while end <= size and (piece := get(text[start:end])) is not None:
                        if piece:
                            ends.append((end, piece))
                        end += 1
                for end, (piece, cost) in ends:
                    cost += behind
                    if cost < costs[end]:
                        seconds[end] = costs[end]
                        costs[end], back[end], into[end] = cost, start, piece
                    elif cost < seconds[end]:
                        seconds[end] = cost
            ids, extra, end = [], INF, size
            while end:
                if seconds[end] - costs[end] < extra:
                    extra = seconds[end] - costs[end]
                piece = into[end]
                if type(piece) is tuple:
                    ids.extend(reversed(piece))
                else:
                    ids.append(piece)
                end = back[end]
            ids.reverse()
            entry = (array("i", ids).tobytes(), costs[size], extra, b"".join([self.raw[i] for i in ids]) == word.encode())
        if len(self.words) >= REMEMBERED:
            self.older, self.words = self.words, {}
        self.words[word] = entry
        return entry

    def encode(self, text: str, n: int) -> tuple[np.ndarray, list[float], list[list[dict]], bool]:
        """The ids of a text's best segmentation, the scores of the ``n`` best, how each of the others differs from the best
        (the words, by number, that are cut in another way), and whether the ids decode to the very text."""
        get, add = self.words.get, self.word
        texts = WORD.findall(" " + text) if text else []
        words = [get(w) or add(w) for w in texts]
        ids = np.frombuffer(b"".join([w[0] for w in words]), np.int32)
        total = sum([w[1] for w in words])
        extra = np.array([w[2] for w in words])
        near = np.argsort(extra, kind="stable")[:n - 1] if len(extra) < n else np.argpartition(extra, n - 1)[:n - 1]
        # Only the n - 1 cheapest changes of single words can take part.
        single = sorted((cost - words[i][1], int(i), other) for i in near if extra[i] < np.inf
                        for cost, other in self.segmentations(texts[i], n)[1:])[:n - 1]
        scores, changes = [-total], []
        waiting = [(single[0][0], (0,))] if single else []
        while waiting and len(scores) < n:
            cost, chosen = heappop(waiting)
            last = chosen[-1]
            if len({single[c][1] for c in chosen}) == len(chosen):
                scores.append(-total - cost)
                changes.append([{"word": single[c][1], "ids": single[c][2]} for c in chosen])
            if last + 1 < len(single):
                heappush(waiting, (cost + single[last + 1][0], (*chosen, last + 1)))
                heappush(waiting, (cost + single[last + 1][0] - single[last][0], (*chosen[:-1], last + 1)))
        exact = all([w[3] for w in words]) and sum(map(len, texts)) == len(text) + bool(text)
        return ids, scores, changes, exact

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation; bytes that make no character become replacement characters."""
        raw = self.raw
        return b"".join([raw[i] for i in ids])[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode(text: Column, tokenizer_dir: str, n: int = BEST) -> Column:
    """``ids`` of a text's best segmentation, ``scores`` of the ``n`` best (fewer if there are no more), ``changes`` of the
    others against the best, and whether the ids decode to the very text (``exact``).

    Null texts count as empty; an empty text has no ids."""
    path = os.path.join(tokenizer_dir, MODEL)
    small_batches()

    @F.arrow_udf(RESULT)
    def encoded(column: pa.Array) -> pa.Array:
        model, ids, scores, changes, exact = vocabulary(path), [], [], [], []
        for value in column:
            text = value.as_py() or ""
            own, best, other, same = model.encode(text, n)
            ids.append(own)
            scores.append(best)
            changes.append(other)
            exact.append(same)
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids])), pa.array(scores, pa.list_(pa.float64())),
             pa.array(changes, CHANGES), pa.array(exact, pa.bool_())], ["ids", "scores", "changes", "exact"])

    return encoded.asNondeterministic()(text)


def decode(ids: Column, tokenizer_dir: str) -> Column:
    """The texts that lists of ``ids`` stand for.  No ids give an empty text, null gives null; so does a list with a null or an unknown id."""
    path = os.path.join(tokenizer_dir, MODEL)

    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        model = vocabulary(path)
        known = lambda own: own is not None and all(i is not None and 0 <= i < len(model.raw) for i in own)
        return pa.array([model.decode(own) if known(own) else None for own in column.to_pylist()], pa.string())

    return decoded(ids)


def run_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of every document, and its next best segmentations."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    found = docs.select("doc_id", encode(whole_text(), tokenizer_dir or os.environ["TOKENIZER_DIR"]).alias("found"))
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_pieces"), "found.*")

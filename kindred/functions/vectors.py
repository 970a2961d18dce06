"""Vector column expressions: usability checks, cosine distance and the offline hashed embedder.

The checks are built-in higher-order functions, linear in the vector width.  The hashed embedder
does its tokenising and MD5 hashing with built-in functions as well; only the last step, adding
the signed token codes into a dense vector, runs in an Arrow UDF (one NumPy ``bincount`` per
batch, no per-row Python objects), because Spark has no built-in scatter-add into an array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.config import HASHED_DIM

# Tokens of the hashed embedder: maximal runs of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Reasons a vector is unusable, in the order they are tested.
REASONS = ("null", "empty", "length", "non_finite", "zero")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _non_finite(x: Column) -> Column:
    return x.isNull() | F.isnan(x) | (x == float("inf")) | (x == float("-inf"))


def vector_problem(vec: Column | str, dim: int | Column) -> Column:
    """The first reason ``vec`` is unusable ('null', 'empty', 'length', 'non_finite', 'zero'),
    or NULL for a usable vector: ``dim`` finite entries, at least one of them non-zero."""
    v = _col(vec)
    d = dim if isinstance(dim, Column) else F.lit(dim)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.size(v) == 0, F.lit("empty"))
        .when(F.size(v) != d, F.lit("length"))
        .when(F.exists(v, _non_finite), F.lit("non_finite"))
        .when(F.forall(v, lambda x: x == 0), F.lit("zero"))
    )


def is_usable(vec: Column | str, dim: int | Column) -> Column:
    """True for a vector of ``dim`` finite entries that are not all zero (never NULL)."""
    return vector_problem(vec, dim).isNull()


def as_double(vec: Column | str) -> Column:
    """Widen a float vector to doubles (exact)."""
    return _col(vec).cast(T.ArrayType(T.DoubleType()))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine_distance(a: Column | str, b: Column | str) -> Column:
    """``1 - a.b / (|a| |b|)`` in double precision, NULL unless both vectors are usable and of equal
    length.  Tiny negative rounding (a vector against itself) is lifted to 0."""
    va, vb = _col(a), _col(b)
    ok = is_usable(va, F.size(va)) & is_usable(vb, F.size(vb)) & (F.size(va) == F.size(vb))
    dist = F.lit(1.0) - dot(va, vb) / (norm(va) * norm(vb))
    return F.when(ok, F.greatest(dist, F.lit(0.0)))


def token_codes(text: Column | str) -> Column:
    """Signed bucket codes of the distinct lower-cased tokens of ``text``.

    For each token, h is the first 15 hex digits of the MD5 of its UTF-8 bytes read as an integer;
    the code is ``bucket * 2 + sign_bit`` with ``bucket = h mod 1024`` and ``sign_bit = (h >> 59) mod 2``.
    """
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0))
    hashes = F.transform(tokens, lambda t: F.conv(F.substring(F.md5(t), 1, 15), 16, 10).cast("long"))
    return F.transform(
        hashes,
        lambda h: ((h.bitwiseAND(HASHED_DIM - 1)) * 2 + F.shiftright(h, 59).bitwiseAND(1)).cast("int"),
    )


def _scatter(codes: pa.Array, weights: pa.Array | None) -> tuple[np.ndarray, np.ndarray]:
    """Add signed (and optionally weighted) token codes into one dense row per list."""
    n = len(codes)
    lengths = pc.fill_null(pc.list_value_length(codes), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.list_flatten(codes).to_numpy(zero_copy_only=False).astype(np.int64)
    signs = 1.0 - 2.0 * (flat & 1)
    if weights is not None:
        signs = signs * pc.list_flatten(weights).to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.repeat(np.arange(n, dtype=np.int64), lengths)
    dense = np.bincount(rows * HASHED_DIM + (flat >> 1), weights=signs, minlength=n * HASHED_DIM)
    return dense.reshape(n, HASHED_DIM), lengths


def _as_list_array(dense: np.ndarray, valid: np.ndarray) -> pa.Array:
    n = dense.shape[0]
    offsets = pa.array(np.arange(0, (n + 1) * HASHED_DIM, HASHED_DIM, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(dense.ravel()), mask=pa.array(~valid))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _dense_from_codes(codes: pa.Array) -> pa.Array:
    """Scatter-add signed token codes into 1024-entry vectors; no codes gives NULL."""
    dense, lengths = _scatter(codes, None)
    return _as_list_array(dense, lengths > 0)


# Declared nondeterministic only so that the optimizer evaluates it once: a filter on its result
# would otherwise be pushed below the projection and run the whole UDF a second time.
_dense_from_codes = _dense_from_codes.asNondeterministic()


def hashed_embedding(text: Column | str) -> Column:
    """Offline default embedding: signed feature hashing of the distinct lower-cased tokens of
    ``text`` into 1024 dimensions.  NULL text, or text without tokens, gives NULL.  It has no fitted
    state, so vectors stored earlier stay valid as the corpus grows."""
    return _dense_from_codes(token_codes(text))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _weighted_dense(codes: pa.Array, weights: pa.Array) -> pa.Array:
    """Scatter-add signed, weighted token codes; NULL when there are no tokens or all entries are 0."""
    dense, _ = _scatter(codes, weights)
    return _as_list_array(dense, np.any(dense != 0.0, axis=1))


_weighted_dense = _weighted_dense.asNondeterministic()


def weighted_hashed_embedding(codes: Column, weights: Column) -> Column:
    """Dense vector from parallel arrays of token codes and per-token weights (for IDF weighting)."""
    return _weighted_dense(codes, weights)


def _entries(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place and value of all entries that are not zero, and where those of each vector begin and end."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    at = np.flatnonzero(flat)
    ends = np.cumsum(lengths)
    row = np.searchsorted(ends, at, side="right")
    return at - (ends - lengths)[row], flat[at], np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(lengths)))])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _packed(vectors: pa.Array) -> pa.Array:
    places, values, bounds = _entries(vectors)
    return pa.ListArray.from_arrays(pa.array((2 * bounds).astype(np.int32)), pa.array(np.column_stack([places, values]).ravel()))


def pack_sparse(vec: Column | str) -> Column:
    """The entries that are not zero, each as its place and its value.  A hashed text of fifty tokens shrinks from 1,024 numbers
    to a hundred."""
    return _packed(_col(vec))


def _entry_type(dim: int) -> np.dtype:
    return np.dtype([("place", "<u2" if dim <= 1 << 16 else "<u4"), ("value", "<f8")])


def pack_sparse_bytes(vec: Column | str, dim: int) -> Column:
    """As :func:`pack_sparse`, in ten bytes for each entry instead of sixteen."""
    @F.arrow_udf(T.BinaryType())
    def packed(vectors: pa.Array) -> pa.Array:
        places, values, bounds = _entries(vectors)
        entries = np.empty(len(places), _entry_type(dim))
        entries["place"], entries["value"] = places, values
        offsets = (entries.itemsize * bounds).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(vectors), [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())])

    return packed(_col(vec))


def unpack_sparse(packed: pa.Array, dim: int) -> np.ndarray:
    """The vectors behind :func:`pack_sparse` or :func:`pack_sparse_bytes` as the rows of a matrix."""
    dense = np.zeros((len(packed), dim))
    if pa.types.is_list(packed.type):
        counts = pc.list_value_length(packed).to_numpy(zero_copy_only=False) // 2
        places, values = packed.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2).T
    elif len(packed):
        kind = _entry_type(dim)
        counts = pc.binary_length(packed).to_numpy(zero_copy_only=False) // kind.itemsize
        _, offsets, data = packed.cast(pa.binary()).buffers()
        first = int(np.frombuffer(offsets, np.int32)[packed.offset])
        entries = np.frombuffer(data, kind, int(counts.sum()), first)
        places, values = entries["place"], entries["value"]
    else:
        return dense
    dense[np.repeat(np.arange(len(packed)), counts), places.astype(np.int64)] = values
    return dense

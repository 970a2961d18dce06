"""Exact cosine nearest-neighbour joins over whole tables of vectors.

Spark has no vector join, and scoring every (query, ticket) pair with array expressions costs
about ten times more than a matrix product.  The joins here are therefore *blocked*:

1. Both sides are reduced to ``(key, vector)`` and hashed into blocks whose size is bounded by a
   byte budget, so no group ever holds more than one block of each side in memory.
2. Each query block is paired with each corpus block through an equi-join on the block pair
   ``(qb, cb)``: a query row is copied to every corpus block and a corpus row to every query
   block.  With a few thousand queries there is one query block, so the corpus is shuffled once
   and only the small query side is copied.
3. ``cogroup(...).applyInArrow`` scores a block pair tile by tile with matrix products in single precision, whose
   error is bounded, computes the few distances that may count in double precision and keeps, per
   query, a small candidate set that provably contains its top k (see ``_nearest``).  In large blocks of dense
   vectors, most pairs are ruled out by the cells that they lie in (see ``_by_cells``), in those of wide sparse ones by short vectors
   that bound their cosines (see ``_by_bounds``).
   Identical corpus vectors are collapsed first, each keeping its k smallest ids, so a group of
   copies holding a third of the corpus costs one vector per block.
4. Spark ranks the candidates with ``row_number`` over the query key; the optimizer runs that
   limit on both sides of the shuffle (``WindowGroupLimit``), so only about k rows per query and
   corpus block cross the network.

Ranking follows one rule everywhere: ascending distance rounded to 9 decimals, then ascending
ticket id.  No threshold, no self-exclusion.  Unusable vectors (wrong length, non-finite entries,
all zero, NULL) take no part on either side.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindred.config import DEFAULT_K, RANK_DECIMALS
from kindred.functions.vectors import as_double, is_usable, pack_sparse, pack_sparse_bytes, unpack_sparse
from kindred.operators.skew import salted_join, salts_by_count

# Memory budget of one block of vectors inside a task (bytes, as float64).
BLOCK_BYTES = 32 << 20
# Entries of one distance tile computed at a time inside a task.
TILE_ENTRIES = 1 << 21
# Rows of both sides whose cosines are computed at a time in a search, groups that their columns are dealt into, and pairs compared in
# double precision at a time.
QUERY_TILE, CORPUS_TILE, GROUPS, PAIRS = 256, 4096, 64, 1 << 13
# Corpus rows from which on a block is searched by cells, most cells and mean rows of one, rows looked at to place a centre, and rounds of that.
SEARCHED_BY_CELLS, MAX_CELLS, CELL_ROWS, CENTRE_ROWS, CENTRE_ROUNDS = 8192, 128, 1024, 128, 6
# Memory budget of one block of a search (bytes, as float64).  Blocks are read where they arrived and only tiles of them are widened.
SEARCH_BYTES = 128 << 20
# What part of its length a sparse vector counts for in the size of a block.
SPARSE_PART = 8
# What stands for a wide vector while its cosines are bounded: coordinates along so many directions, and lengths within so many groups of places.
DIRECTIONS, PARTS = 192, 64
# Pairs that a bound leaves are compared one by one, this many at a time, unless they are more than one in so many of a query's.
LEFT_PAIRS, FEW = 1 << 10, 8
# Corpus rows that are wide in memory at a time while pairs are bounded.
WIDENED = 4 * CORPUS_TILE
# Most reference vectors of a self join, rows of the table for each of them, and rows looked at to place them.
MAX_REFERENCES, REFERENCE_ROWS, REFERENCE_SAMPLE = 1024, 256, 8192
# Comparisons that cost as much as sending a vector to one more block.
COPY_COST = 5000
# Distances that differ by more than this always round to different 9-decimal values.
ROUNDING_BAND = 2e-9


def _matrix(col: pa.ChunkedArray | pa.Array, dim: int, sparse: bool = False) -> np.ndarray:
    arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    if sparse:
        return unpack_sparse(arr, dim)
    flat = np.asarray(arr.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
    return flat.reshape(len(arr), dim)


def _unit_rows(m: np.ndarray) -> np.ndarray:
    return m / np.sqrt(np.einsum("ij,ij->i", m, m))[:, None]


def _candidates(dist: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column indices of a candidate set per row that contains the row's top ``k`` under
    the order (distance rounded to 9 decimals, id).

    Every entry within ``ROUNDING_BAND`` of the row's k-th smallest distance is kept, since two
    distances closer than that may round to the same value and then the id decides.  Entries with
    an identical distance beyond the ``k`` smallest ids can never win, so a row with a large tie
    is cut back to ``k`` ids per distinct distance, which is exact.
    """
    m, n = dist.shape
    if n <= k:
        rows = np.repeat(np.arange(m), n)
        cols = np.tile(np.arange(n), m)
        return rows, cols
    kth = np.partition(dist, k - 1, axis=1)[:, k - 1]
    rows, cols = np.nonzero(dist <= (kth + ROUNDING_BAND)[:, None])
    if len(rows) <= 4 * k * m:
        return rows, cols
    # Large ties: order by (row, distance, id) and keep the first k of every (row, distance) run.
    vals = dist[rows, cols]
    order = np.lexsort((ids[cols], vals, rows))
    r, v = rows[order], vals[order]
    keep = order[places(r, v) < k]
    return rows[keep], cols[keep]


def _distinct_vectors(vectors: pa.Array, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Identical corpus vectors collapsed: ``(first_rows, member_ids, member_of)``.

    Identical vectors have identical distances to every query, so only their ``k`` smallest ids
    can ever be ranked; those are kept (``member_ids``, with ``member_of`` giving the index of
    their vector in ``first_rows``).  A group of a million copies costs one vector and ``k`` ids."""
    if pa.types.is_list(vectors.type):
        flat = vectors.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.list_value_length(vectors).to_numpy(zero_copy_only=False)).tolist()
        contents = (flat[a:b].tobytes() for a, b in zip([0, *ends], ends, strict=False))
    else:
        contents = (v.as_py() for v in vectors)
    first_of: dict[bytes, int] = {}
    of = np.fromiter((first_of.setdefault(v, len(first_of)) for v in contents), dtype=np.int64, count=len(ids))
    firsts = np.full(len(first_of), len(ids), dtype=np.int64)
    np.minimum.at(firsts, of, np.arange(len(ids)))
    order = np.lexsort((ids, of))
    keep = order[places(of[order]) < k]
    return firsts, ids[keep], of[keep]


def places(*ordered: np.ndarray) -> np.ndarray:
    """The place of each row, from 0, in its run of equal values."""
    if not len(ordered[0]):
        return np.empty(0, np.int64)
    fresh = np.ones(len(ordered[0]), dtype=bool)
    fresh[1:] = np.any([x[1:] != x[:-1] for x in ordered], axis=0)
    starts = np.flatnonzero(fresh)
    return np.arange(len(fresh)) - np.repeat(starts, np.diff(np.append(starts, len(fresh))))


def likely_largest(s: np.ndarray, k: int, limit: np.ndarray, slack: float | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column and row of every entry of ``s`` that is at most ``slack`` below the ``k`` largest of its column, and of few others.
    Entries of minus infinity don't count.

    ``limit`` holds what the ``k`` largest entries of each column are known to reach, from other tiles too, and is raised.  The rows are dealt
    into groups.  The ``k``-th largest of their maxima is such a limit, and only groups that reach it are looked into."""
    if len(s) < 4 * GROUPS or 4 * k > GROUPS:
        if len(s) >= k:
            np.maximum(limit, np.partition(s, -k, axis=0)[-k], out=limit)
        rows, columns = np.nonzero(s >= limit - slack)
    else:
        if rest := -len(s) % GROUPS:
            s = np.pad(s, ((0, rest), (0, 0)), constant_values=-np.inf)
        dealt = s.reshape(-1, GROUPS, s.shape[1])
        most = dealt.max(axis=0)
        np.maximum(limit, np.partition(most, -k, axis=0)[-k], out=limit)
        group, columns = np.nonzero(most >= limit - slack)
        place, found = np.nonzero(dealt[:, group, columns] >= (limit - slack)[columns])
        rows, columns = place * GROUPS + group[found], columns[found]
    real = s[rows, columns] > -np.inf
    return columns[real], rows[real]


def _centres(unit: np.ndarray, count: int | None = None) -> np.ndarray:
    """Directions that the unit vectors crowd around, ``count`` of them or as many as suit a block.

    They come from some rounds of k-means on a part of the vectors, so they set the cost of a search but not its result."""
    rng = np.random.default_rng(0)
    count = count or max(1, min(MAX_CELLS, len(unit) // CELL_ROWS))
    part = unit[rng.choice(len(unit), min(len(unit), CENTRE_ROWS * count), replace=False)]
    centres = part[:count].copy()
    for left in range(CENTRE_ROUNDS, 0, -1):
        home, cosine = _homes(part, centres)
        order = np.argsort(home, kind="stable")
        kept, starts = np.unique(home[order], return_index=True)
        sums = np.add.reduceat(part[order], starts)
        length = np.sqrt(np.einsum("ij,ij->i", sums, sums))
        centres[kept[length > 0]] = sums[length > 0] / length[length > 0][:, None]
        if left > 2:  # centres of few vectors move to those that are far from all centres
            few = np.argsort(np.bincount(home, minlength=count), kind="stable")[:count // 8]
            far = np.argsort(cosine, kind="stable")[:max(len(few), len(part) // 20)]
            centres[few] = part[rng.choice(far, len(few), replace=False)]
    return centres


def _homes(unit: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each vector, and the cosine with it."""
    home, cosine = np.empty(len(unit), np.int64), np.empty(len(unit), np.float32)
    for lo in range(0, len(unit), CORPUS_TILE):
        dots = unit[lo:lo + CORPUS_TILE] @ centres.T
        home[lo:lo + CORPUS_TILE] = dots.argmax(axis=1)
        cosine[lo:lo + CORPUS_TILE] = dots.max(axis=1)
    return home, cosine


def _single(vectors: pa.Array, dim: int) -> np.ndarray:
    """Unit vectors in single precision."""
    out = np.empty((len(vectors), dim), np.float32)
    for lo in range(0, len(vectors), CORPUS_TILE):
        out[lo:lo + CORPUS_TILE] = _unit_rows(_matrix(vectors.slice(lo, CORPUS_TILE), dim))
    return out


def _cosines(c: np.ndarray, q: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Cosines of every row of ``c`` with every row of ``q``, both of unit length."""
    return np.matmul(c, q.T, out=out)


def _exact(q: np.ndarray, c: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Distances of pairs of rows of two matrices, in double precision."""
    return np.concatenate([np.empty(0), *(1.0 - np.einsum("ij,ij->i", _unit_rows(q[rows[i:i + PAIRS]]), _unit_rows(c[columns[i:i + PAIRS]]))
                                          for i in range(0, len(rows), PAIRS))])


def _by_cells(q: pa.Array, c: pa.Array, ids: np.ndarray, k: int, dim: int, seen: np.ndarray | None):
    """Parts of the result of :func:`_nearest`, for large blocks of dense vectors.

    Both sides are put into cells around a few centres.  The queries of a cell are compared with the nearest cells first, which
    tells how near their ``k`` nearest are at least.  With a query ``q = u a + r`` and a vector ``c = v b + s``, where ``a`` and ``b`` are the
    centres of their cells and ``r`` and ``s`` are at right angles to them, ``q.c = u a.c + v r.b + r.s``, and ``r.s`` is at most ``|r| |s|``.  Of
    the other cells, only vectors that can be near enough by that are compared."""
    error = np.float32((dim + 8) * 2.0 ** -24)
    slack = np.float32(2 * error + ROUNDING_BAND)
    whole_q, whole_c = _matrix(q, dim), _matrix(c, dim)
    single, asked = _single(c, dim), _single(q, dim)
    centres = _centres(single)
    home, v = _homes(single, centres)
    order = np.argsort(home, kind="stable")
    single, v = single[order], v[order]
    cells, starts = np.unique(home[order], return_index=True)
    ends = np.append(starts[1:], len(order))
    centres = centres[cells]
    s = np.sqrt(np.maximum(1 - v * v, 0) + 4 * error)
    (v_least, v_most), (s_least, s_most) = ((np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts)) for x in (v, s))
    q_home, _ = _homes(asked, centres)
    q_order = np.argsort(q_home, kind="stable")

    def compare(own: np.ndarray, at: np.ndarray, limit: np.ndarray, first: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place in ``own``, corpus row and cosine of the pairs that may count."""
        cosine = _cosines(single[at], asked[own])
        columns = order[at]
        hidden = None if seen is None else columns[:, None] >= seen[own]
        if hidden is not None:
            cosine[hidden] = -np.inf
        if first or limit.min() == -np.inf:
            rows, places_at = likely_largest(cosine, k, limit, slack)
        else:
            places_at, rows = np.divmod(np.flatnonzero(cosine >= limit - slack), len(own))
        if len(rows) > max(cosine.size // 16, 4 * k * len(own)):  # a crowd that single precision can't tell apart
            every = 1.0 - _unit_rows(whole_q[own]) @ _unit_rows(whole_c[columns]).T
            if hidden is not None:
                every[hidden.T] = np.inf
            rows, places_at = _candidates(every, ids[columns], min(k, len(columns)))
            real = np.isfinite(every[rows, places_at])
            rows, places_at = rows[real], places_at[real]
        return rows, columns[places_at], cosine[places_at, rows]

    for mine in np.split(q_order, np.flatnonzero(np.diff(q_home[q_order])) + 1):
        a = centres[q_home[mine[0]]]
        nearest = np.argsort(-(centres @ a), kind="stable")
        count = int(np.searchsorted(np.cumsum((ends - starts)[nearest]), CORPUS_TILE)) + 1
        near = np.concatenate([np.arange(starts[j], ends[j]) for j in nearest[:count]])
        limit, found = np.full(len(mine), -np.inf, np.float32), []
        for lo in range(0, len(mine), QUERY_TILE):
            for at in range(0, len(near), CORPUS_TILE):
                rows, columns, cosine = compare(mine[lo:lo + QUERY_TILE], near[at:at + CORPUS_TILE], limit[lo:lo + QUERY_TILE], True)
                found.append((rows + lo, columns, cosine))
        u = asked[mine] @ a
        r = asked[mine] - u[:, None] * a
        upright = r @ centres.T
        r = np.sqrt(np.einsum("ij,ij->i", r, r))
        # The bound of a pair is that of the vector and a mean query, and what this query differs from the mean by at most.
        u_mean, r_mean = u.mean(), r.mean()
        dots = single @ a
        reach = u_mean * dots + r_mean * s
        u, r = u - u_mean, r - r_mean
        for j in nearest[count:]:
            part = slice(starts[j], ends[j])
            least, most = dots[part].min(), dots[part].max()
            missing = (limit - slack - 16 * error - np.maximum(upright[:, j] * v_least[j], upright[:, j] * v_most[j])
                       - np.maximum(u * least, u * most) - np.maximum(r * s_least[j], r * s_most[j]))
            falling = np.argsort(-reach[part])
            needed = np.searchsorted(-reach[part][falling], -missing, side="right")
            some = np.argsort(-needed)[:np.count_nonzero(needed)]
            for lo in range(0, len(some), QUERY_TILE):
                own = some[lo:lo + QUERY_TILE]
                for at in range(0, needed[own[0]], CORPUS_TILE):
                    known = limit[own]
                    rows, columns, cosine = compare(mine[own], starts[j] + falling[at:min(at + CORPUS_TILE, needed[own[0]])], known, False)
                    limit[own] = known
                    found.append((own[rows], columns, cosine))
        rows, columns, cosine = (np.concatenate(x) for x in zip(*found, strict=True))
        falling = np.lexsort((-cosine, rows))
        last = falling[places(rows[falling]) == k - 1]
        limit[rows[last]] = np.maximum(limit[rows[last]], cosine[last])
        keep = cosine >= limit[rows] - slack
        rows, columns = mine[rows[keep]], columns[keep]
        yield rows, columns, _exact(whole_q, whole_c, rows, columns)


def _shortening(sample: np.ndarray):
    """A map of unit vectors to short ones, whose products are at least those of the vectors themselves.

    A short vector holds the coordinates along the directions in which the sample is largest, and the lengths of what remains within groups of
    places.  The product of two remainders is at most that of these lengths, group by group.  That holds for any directions at right angles,
    so the sample sets the cost of a search but not its result."""
    directions = np.linalg.eigh(sample.T @ sample)[1][:, -DIRECTIONS:]
    remains = sample - sample @ directions @ directions.T
    falling = np.argsort(-np.einsum("ij,ij->j", remains, remains), kind="stable")
    member = np.zeros((len(falling), PARTS))
    member[falling, np.arange(len(falling)) % PARTS] = 1

    def shorten(unit: np.ndarray) -> np.ndarray:
        along = unit @ directions
        remains = unit - along @ directions.T
        return np.hstack([along, np.sqrt(np.square(remains, out=remains) @ member)]).astype(np.float32)

    return shorten


def _by_bounds(q: pa.Array, c: pa.Array, ids: np.ndarray, k: int, dim: int):
    """Parts of the result of :func:`_nearest`, for large blocks of wide sparse vectors.

    Short vectors tell how large the cosine of a pair can be at most (see :func:`_shortening`).  Only pairs that may be among the ``k`` nearest by
    that are compared in full."""
    slack = np.float32(2 * (dim + 8) * 2.0 ** -24 + ROUNDING_BAND)
    unit = lambda side: _unit_rows(unpack_sparse(side, dim))
    shorten = _shortening(unit(c.take(pa.array(np.arange(0, len(c), -(-len(c) // CORPUS_TILE))))))
    short = np.concatenate([shorten(unit(q.slice(lo, CORPUS_TILE))) for lo in range(0, len(q), CORPUS_TILE)])
    best = np.full((len(q), k), -np.inf, np.float32)
    found = []

    def compare(asked: np.ndarray, single: np.ndarray, bound: np.ndarray, top: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, corpus row and cosine of the pairs that may count.  ``top`` holds the largest cosines of each query and is raised."""
        limit = top.min(axis=1)
        left = bound >= limit - slack
        many = np.count_nonzero(left, axis=0) * FEW > len(single)
        left[:, many] = False
        columns, rows = np.divmod(np.flatnonzero(left), len(asked))
        cosine = np.concatenate([np.empty(0, np.float32), *(
            np.einsum("ij,ij->i", asked[rows[i:i + LEFT_PAIRS]], single[columns[i:i + LEFT_PAIRS]]) for i in range(0, len(rows), LEFT_PAIRS))])
        if many.any():
            every = _cosines(single, asked[many])
            among, near = likely_largest(every, k, limit[many], slack)
            rows, columns = np.append(rows, np.flatnonzero(many)[among]), np.append(columns, near)
            cosine = np.append(cosine, every[near, among])
        falling = np.lexsort((-cosine, rows))
        place = places(rows[falling])
        falling, place = falling[place < k], place[place < k]
        largest = np.full(top.shape, -np.inf, np.float32)
        largest[rows[falling], place] = cosine[falling]
        top[:] = np.partition(np.hstack([top, largest]), k, axis=1)[:, k:]
        keep = cosine >= top.min(axis=1)[rows] - slack
        return rows[keep], columns[keep], cosine[keep]

    for start in range(0, len(c), WIDENED):
        tiles = []
        for at in range(start, min(start + WIDENED, len(c)), CORPUS_TILE):
            cs = unit(c.slice(at, min(CORPUS_TILE, start + WIDENED - at)))
            tiles.append((at, cs.astype(np.float32), shorten(cs)))
        for lo in range(0, len(q), QUERY_TILE):
            asked = unit(q.slice(lo, QUERY_TILE)).astype(np.float32)
            for at, single, short_c in tiles:
                rows, columns, cosine = compare(asked, single, _cosines(short_c, short[lo:lo + QUERY_TILE]), best[lo:lo + QUERY_TILE])
                if len(rows) * 16 <= len(single) * len(asked):
                    found.append((rows + lo, columns + at, cosine))
                else:  # a crowd that single precision can't tell apart
                    every = 1.0 - unit(q.slice(lo, QUERY_TILE)) @ unit(c.slice(at, len(single))).T
                    rows, columns = _candidates(every, ids[at:at + len(single)], min(k, len(single)))
                    yield rows + lo, columns + at, every[rows, columns]
    rows, columns, cosine = (np.concatenate(x) for x in zip((np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)), *found, strict=True))
    keep = cosine >= best.min(axis=1)[rows] - slack
    rows, columns = rows[keep], columns[keep]
    for i in range(0, len(rows), LEFT_PAIRS):
        some, others = rows[i:i + LEFT_PAIRS], columns[i:i + LEFT_PAIRS]
        yield some, others, 1.0 - np.einsum("ij,ij->i", unit(q.take(pa.array(some))), unit(c.take(pa.array(others))))


def _by_tiles(q: pa.Array, c: pa.Array, ids: np.ndarray, k: int, dim: int, sparse: bool, seen: np.ndarray | None):
    """Parts of the result of :func:`_nearest`, from all pairs."""
    # Sums of products of unit vectors, each of them rounded: at most this far from the true cosine.
    error = (dim + 8) * 2.0 ** -24
    limit = np.full(len(q), -np.inf, np.float32)
    tile = np.empty(QUERY_TILE * min(CORPUS_TILE, len(c)), np.float32)
    for at in range(0, len(c), CORPUS_TILE):
        cs = _unit_rows(_matrix(c.slice(at, CORPUS_TILE), dim, sparse))
        single = cs.astype(np.float32)
        for lo in range(0, len(q), QUERY_TILE):
            own = slice(lo, lo + QUERY_TILE)
            if seen is not None and seen[own].max() <= at:
                continue
            qs = _unit_rows(_matrix(q.slice(lo, QUERY_TILE), dim, sparse))
            cosine = _cosines(single, qs.astype(np.float32), tile[:len(cs) * len(qs)].reshape(len(cs), len(qs)))
            hidden = None if seen is None or seen[own].min() >= at + len(cs) else np.arange(at, at + len(cs))[:, None] >= seen[own]
            if hidden is not None:
                cosine[hidden] = -np.inf
            rows, columns = likely_largest(cosine, k, limit[own], 2 * error + ROUNDING_BAND)
            if len(rows) * 16 <= cosine.size:
                distance = np.concatenate([np.empty(0), *(1.0 - np.einsum("ij,ij->i", qs[rows[i:i + PAIRS]], cs[columns[i:i + PAIRS]])
                                                          for i in range(0, len(rows), PAIRS))])
            else:  # a crowd that single precision can't tell apart, or a small table
                every = 1.0 - qs @ cs.T
                if hidden is not None:
                    every[hidden.T] = np.inf
                rows, columns = _candidates(every, ids[at:at + len(cs)], min(k, len(cs)))
                distance = every[rows, columns]
                real = np.isfinite(distance)
                rows, columns, distance = rows[real], columns[real], distance[real]
            yield rows + lo, columns + at, distance


def _nearest(q: pa.Array, c: pa.Array, ids: np.ndarray, k: int, dim: int, sparse: bool = False,
             seen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, corpus row and distance of a candidate set that holds the ``k`` nearest corpus rows of each query (see
    :func:`_candidates`).  With ``seen``, a query counts only that many leading corpus rows.

    Pairs are compared in single precision, whose error is bounded; distances of those that remain are computed in double precision."""
    large = len(c) >= SEARCHED_BY_CELLS and len(q) >= QUERY_TILE
    if large and not sparse:
        parts = _by_cells(q, c, ids, k, dim, seen)
    elif large and seen is None and dim > 2 * (DIRECTIONS + PARTS):
        parts = _by_bounds(q, c, ids, k, dim)
    else:
        parts = _by_tiles(q, c, ids, k, dim, sparse, seen)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)), *parts]
    rows, columns, distance = (np.concatenate(part) for part in zip(*found, strict=True))
    # Over all tiles, the k-th smallest distance of a query rules out more.
    order = np.lexsort((ids[columns], distance, rows))
    rows, columns, distance = rows[order], columns[order], distance[order]
    kth = np.full(len(q), np.inf)
    last = places(rows) == k - 1
    kth[rows[last]] = distance[last]
    keep = (distance <= kth[rows] + ROUNDING_BAND) & (places(rows, distance) < k)
    return rows[keep], columns[keep], distance[keep]


def _vectors(side: pa.Table) -> pa.Array:
    column = side.column("_v").combine_chunks()
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _score_blocks(dim: int, k: int, out_schema: pa.Schema, sparse: bool = False):
    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return out_schema.empty_table()
        c = _vectors(right)
        firsts, member_ids, member_of = _distinct_vectors(c, right.column("_ck").to_numpy(), k)
        if len(firsts) < len(c):
            c = c.take(pa.array(firsts))
        # Each distinct vector is represented by its smallest id while candidates are chosen.  Members are in order of their vectors.
        starts = np.searchsorted(member_of, np.arange(len(firsts) + 1))
        qi, ui, di = _nearest(_vectors(left), c, member_ids[starts[:-1]], k, dim, sparse)
        # Expand every chosen vector to its kept member ids (all at the same distance).
        counts = starts[ui + 1] - starts[ui]
        pick = np.repeat(starts[ui], counts) + (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
        qi, di = np.repeat(qi, counts), np.repeat(di, counts)
        return pa.table([left.column("_qk").take(pa.array(qi)), pa.array(member_ids[pick]), pa.array(di)], schema=out_schema)

    return score


def _block_of(key: str, blocks: int):
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _blocks(rows: int, dim: int) -> int:
    per_block = max(1, SEARCH_BYTES // (8 * dim))
    return max(1, math.ceil(rows / per_block))


def _block_counts(n_q: int, n_c: int, dim: int, parallelism: int) -> tuple[int, int]:
    """Query and corpus block counts: each block fits the memory budget, there are at least as
    many block pairs as task slots (where the data allows), and the rows copied across blocks,
    ``n_q * bc + n_c * bq``, are as few as possible."""
    bq_min, bc_min = _blocks(n_q, dim), _blocks(n_c, dim)
    bq_cap, bc_cap = max(bq_min, n_q // 64, 1), max(bc_min, n_c // 64, 1)
    best = None
    for bq in range(bq_min, min(bq_cap, bq_min + parallelism) + 1):
        bc = min(max(bc_min, math.ceil(parallelism / bq)), bc_cap)
        cost = n_q * bc + n_c * bq
        if best is None or cost < best[0]:
            best = (cost, bq, bc)
    return best[1], best[2]


def knn_join(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = DEFAULT_K,
    *,
    dim: int,
    query_key: str = "request_id",
    corpus_key: str = "id",
    query_vector: str = "embedding",
    corpus_vector: str = "embedding",
    neighbour_key: str | None = None,
    integer_valued: bool = False,
    row_counts: tuple[int, int] | None = None,
    share_identical_queries: bool = False,
    sparse: bool = False,
) -> DataFrame:
    """For every usable query vector, its ``k`` nearest usable corpus vectors by cosine distance.

    Keys must be unique on each side.  Returns ``(query_key, rank, neighbour_key, distance)`` with
    ``rank`` 1..k (fewer when the corpus is smaller) and ``distance = 1 - a.b / (|a| |b|)`` in double
    precision, with tiny negative rounding lifted to 0.

    ``integer_valued`` declares that all vector entries are integers below 2^24 (hashed token
    counts): they then travel as floats, exactly, at half the bytes.  ``row_counts`` may give
    known (or upper-bound) row counts of both sides instead of counting them.

    ``sparse`` declares that most entries are zero: only the others travel, and each task fills them in again.

    With ``share_identical_queries`` each distinct query vector is scored once (under its smallest
    key) and its neighbours are copied to every query with that vector, through salted joins, so
    a vector shared by a third of the queries costs one query's work and no single task.
    """
    out_key = neighbour_key or corpus_key
    wire = "array<float>" if integer_valued and not sparse else None
    q = queries.select(F.col(query_key).alias("_qk"), F.col(query_vector).alias("_v"))
    c = corpus.select(F.col(corpus_key).cast("long").alias("_ck"), F.col(corpus_vector).alias("_v"))
    spark = queries.sparkSession
    qk_type = queries.schema[query_key].dataType
    # Row counts size the blocks.  They are taken before the vectors are checked, so a vector
    # computed on the fly (an embedding UDF) is not evaluated for them; an upper bound suffices.
    n_q, n_c = (q.count(), c.count()) if row_counts is None else row_counts
    if n_q == 0 or n_c == 0 or k <= 0:
        return spark.createDataFrame([], f"{query_key} {qk_type.simpleString()}, rank int, {out_key} bigint, distance double")
    q = q.where(is_usable("_v", dim))
    c = c.where(is_usable("_v", dim))
    if wire:
        q = q.withColumn("_v", F.col("_v").cast(wire))
        c = c.withColumn("_v", F.col("_v").cast(wire))
    bq, bc = _block_counts(n_q, n_c, max(1, dim // SPARSE_PART) if sparse else dim, spark.sparkContext.defaultParallelism)

    if share_identical_queries:
        return _share_identical(q, c, k, dim=dim, query_key=query_key, qk_type=qk_type.simpleString(),
                                out_key=out_key, integer_valued=integer_valued, row_counts=(n_q, n_c), sparse=sparse)
    if sparse:
        # Places and whole numbers are exact as floats too, at half the bytes.
        packed = pack_sparse(as_double("_v")).cast("array<float>") if integer_valued else pack_sparse_bytes(as_double("_v"), dim)
        q, c = (side.withColumn("_v", packed) for side in (q, c))

    # Block ids are ints on both sides: the two sides of a cogroup must hash equal keys alike.
    q_rep = q.withColumn("_qb", _block_of("_qk", bq)).withColumn("_cb", F.explode(F.sequence(F.lit(0), F.lit(bc - 1))))
    c_rep = c.withColumn("_cb", _block_of("_ck", bc)).withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(bq - 1))))
    return rank_block_pairs(q_rep, c_rep, ["_qb", "_cb"], k, dim=dim, query_key=query_key,
                            query_key_type=qk_type.simpleString(), neighbour_key=out_key, sparse=sparse)


def _share_identical(q: DataFrame, c: DataFrame, k: int, *, dim: int, query_key: str, qk_type: str, out_key: str,
                     integer_valued: bool, row_counts: tuple[int, int], sparse: bool) -> DataFrame:
    # One representative key per distinct vector; arrays are valid grouping and join keys.
    groups = q.groupBy("_v").agg(F.min("_qk").alias("_rep"), F.count("*").alias("n"))
    by_vector, by_rep = salts_by_count(groups, row_counts[0], "_v", "_rep")
    reps = groups.drop("n")
    members = salted_join(q, reps, ["_v"], salts=by_vector, spread_by=["_qk"]).select("_qk", "_rep")
    found = knn_join(reps.select(F.col("_rep").alias("_qk"), "_v"), c.select(F.col("_ck").alias("_ck"), "_v"), k,
                     dim=dim, query_key="_qk", corpus_key="_ck", query_vector="_v", corpus_vector="_v",
                     neighbour_key="_nk", integer_valued=integer_valued, row_counts=row_counts, sparse=sparse)
    found = found.select(F.col("_qk").alias("_rep"), "rank", "_nk", "distance")
    out = salted_join(members, found, ["_rep"], salts=by_rep, spread_by=["_qk"])
    return out.select(F.col("_qk").alias(query_key), "rank", F.col("_nk").alias(out_key), "distance")


def rank_block_pairs(
    q_keyed: DataFrame,
    c_keyed: DataFrame,
    group_cols: list[str],
    k: int,
    *,
    dim: int,
    query_key: str,
    query_key_type: str,
    neighbour_key: str,
    sparse: bool = False,
) -> DataFrame:
    """Score query rows ``(_qk, _v, group...)`` against corpus rows ``(_ck, _v, group...)`` that share
    the same group key, and keep each query's ``k`` best over all its groups.

    Each (query, corpus row) pair must meet in at most one group.  The group columns must have
    the same types on both sides.
    """
    arrow_key = pa.string() if query_key_type == "string" else pa.int64()
    out_schema = pa.schema([("_qk", arrow_key), ("_ck", pa.int64()), ("_d", pa.float64())])
    spark_schema = f"_qk {query_key_type}, _ck bigint, _d double"
    scored = (
        q_keyed.select("_qk", "_v", *group_cols).groupBy(*group_cols)
        .cogroup(c_keyed.select("_ck", "_v", *group_cols).groupBy(*group_cols))
        .applyInArrow(_score_blocks(dim, k, out_schema, sparse), spark_schema)
    )
    return rank_candidates(scored, k, query_key=query_key, neighbour_key=neighbour_key)


def rank_candidates(scored: DataFrame, k: int, *, query_key: str, neighbour_key: str) -> DataFrame:
    """The ``k`` best of the candidates ``_qk, _ck, _d`` of each query, by distance, then key."""
    dist = F.least(F.greatest(F.col("_d"), F.lit(0.0)), F.lit(2.0))
    ranked = scored.withColumn("_d", dist).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("_qk").orderBy(F.round("_d", RANK_DECIMALS), F.col("_ck"))),
    )
    return ranked.where(F.col("rank") <= k).select(
        F.col("_qk").alias(query_key),
        F.col("rank").cast("int").alias("rank"),
        F.col("_ck").alias(neighbour_key),
        F.col("_d").alias("distance"),
    )


def _score_as_of(dim: int, k: int, out_schema: pa.Schema):
    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return out_schema.empty_table()
        # In order of time, what a query may see is a leading part of the corpus block.
        left, right = left.sort_by("_at"), right.sort_by("_since")
        ids = right.column("_ck").to_numpy()
        seen = np.searchsorted(right.column("_since").to_numpy(), left.column("_at").to_numpy())
        qi, ci, di = _nearest(_vectors(left), _vectors(right), ids, k, dim, seen=seen)
        return pa.table([left.column("_qk").take(pa.array(qi)), pa.array(ids[ci]), pa.array(di)], schema=out_schema)

    return score


def knn_join_as_of(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = DEFAULT_K,
    *,
    dim: int,
    at: str = "at",
    since: str = "since",
    query_key: str = "request_id",
    corpus_key: str = "id",
    vector: str = "embedding",
) -> DataFrame:
    """Like :func:`knn_join` over a corpus that grows: a corpus row counts only for queries whose time ``at`` is later
    than its time ``since``.  Rows without a time take no part.

    Both sides are hashed into blocks, so a busy hour never gathers in one task; inside a block pair both are put in order of time."""
    micros = lambda column: F.unix_micros(F.col(column).cast("timestamp"))
    q = queries.select(F.col(query_key).alias("_qk"), F.col(vector).alias("_v"), micros(at).alias("_at"))
    c = corpus.select(F.col(corpus_key).cast("long").alias("_ck"), F.col(vector).alias("_v"), micros(since).alias("_since"))
    bq, bc = _block_counts(max(1, q.count()), max(1, c.count()), dim, queries.sparkSession.sparkContext.defaultParallelism)
    q = q.withColumn("_qb", _block_of("_qk", bq)).withColumn("_cb", F.explode(F.sequence(F.lit(0), F.lit(bc - 1))))
    c = c.withColumn("_cb", _block_of("_ck", bc)).withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(bq - 1))))
    return rank_block_pairs_as_of(q, c, ["_qb", "_cb"], k, dim=dim, query_key=query_key, neighbour_key=corpus_key)


def rank_block_pairs_as_of(q_keyed: DataFrame, c_keyed: DataFrame, group_cols: list[str], k: int, *, dim: int, query_key: str,
                           neighbour_key: str) -> DataFrame:
    """Like :func:`rank_block_pairs`, with times ``_at`` and ``_since`` in microseconds: a corpus row counts for later queries only."""
    key_type = q_keyed.schema["_qk"].dataType.simpleString()
    out_schema = pa.schema([("_qk", pa.string() if key_type == "string" else pa.int64()), ("_ck", pa.int64()), ("_d", pa.float64())])
    q = q_keyed.where(is_usable("_v", dim) & F.col("_at").isNotNull()).select("_qk", "_v", "_at", *group_cols)
    c = c_keyed.where(is_usable("_v", dim) & F.col("_since").isNotNull()).select("_ck", "_v", "_since", *group_cols)
    scored = q.groupBy(*group_cols).cogroup(c.groupBy(*group_cols)).applyInArrow(
        _score_as_of(dim, k, out_schema), f"_qk {key_type}, _ck bigint, _d double")
    return rank_candidates(scored, k, query_key=query_key, neighbour_key=neighbour_key)


def _close(a: np.ndarray, b: np.ndarray, threshold: float):
    """Row of ``a``, row of ``b`` and distance of all pairs of unit vectors within ``threshold``, some rows of ``a`` at a time.

    Pairs are compared in single precision first, whose error is bounded."""
    single = b.astype(np.float32)
    least = np.float32(1 - threshold - 2 * (a.shape[1] + 8) * 2.0 ** -24)
    step = max(1, TILE_ENTRIES // len(b))
    for lo in range(0, len(a), step):
        own = a[lo:lo + step]
        rows, columns = np.divmod(np.flatnonzero(own.astype(np.float32) @ single.T >= least), len(b))
        if len(rows) * 16 <= len(own) * len(b):
            distance = _exact(own, b, rows, columns)
            near = distance <= threshold
            yield rows[near] + lo, columns[near], distance[near]
        else:  # a crowd
            every = 1.0 - own @ b.T
            rows, columns = np.nonzero(every <= threshold)
            yield rows + lo, columns, every[rows, columns]


def _pair_blocks(dim: int, threshold: float, out_schema: pa.Schema):
    def pairs(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return out_schema.empty_table()
        same_block = key[0] == key[1]
        a = _unit_rows(_matrix(left.column("_v"), dim))
        b = _unit_rows(_matrix(right.column("_v"), dim))
        aid = np.asarray(left.column("_ck").to_numpy(), dtype=np.int64)
        bid = np.asarray(right.column("_ck").to_numpy(), dtype=np.int64)
        outs_a, outs_b, outs_d = [], [], []
        for rows, cols, dist in _close(a, b, threshold):
            ia, ib = aid[rows], bid[cols]
            once = ia < ib if same_block else slice(None)
            outs_a.append(np.minimum(ia, ib)[once])
            outs_b.append(np.maximum(ia, ib)[once])
            outs_d.append(np.maximum(dist, 0.0)[once])
        return pa.table(
            [pa.array(np.concatenate(outs_a)), pa.array(np.concatenate(outs_b)), pa.array(np.concatenate(outs_d))],
            schema=out_schema,
        )

    return pairs


def pairs_within(
    vectors: DataFrame,
    threshold: float,
    *,
    dim: int,
    key: str = "id",
    vector: str = "embedding",
) -> DataFrame:
    """Every unordered pair of distinct keys whose vectors lie within cosine ``threshold``.

    Only block pairs that may hold such a pair are scored, each once (see :func:`self_block_pairs`), and no key pairs
    with itself.  Returns
    ``(id_a, id_b, distance)`` with ``id_a < id_b``.  Keys must be unique.
    """
    left, right = self_block_pairs(vectors, threshold, dim=dim, key=key, vector=vector)
    if left is None:
        return vectors.sparkSession.createDataFrame([], "id_a bigint, id_b bigint, distance double")
    out_schema = pa.schema([("id_a", pa.int64()), ("id_b", pa.int64()), ("distance", pa.float64())])
    return (
        left.groupBy("_i", "_j")
        .cogroup(right.groupBy("_i", "_j"))
        .applyInArrow(_pair_blocks(dim, threshold, out_schema), "id_a bigint, id_b bigint, distance double")
    )


def _reach(unit: np.ndarray, references: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest reference of each vector, and for every other one whether vectors within ``threshold`` may be nearest to it."""
    apart = np.sqrt(np.maximum(2.0 - 2.0 * references @ references.T, 0.0))
    # Sine of the angle of the threshold; from a right angle on, nothing is ruled out.
    width = math.sqrt(1.0 - (1.0 - threshold) ** 2) if threshold < 1 else math.inf
    dots = unit @ references.T
    home = dots.argmax(axis=1)
    rows = np.arange(len(home))
    near = dots[rows, home][:, None] - dots <= width * apart[home] + 1e-9
    near[rows, home] = False
    return home, near


def _references(sample: np.ndarray, n: int, threshold: float, per_block: int) -> np.ndarray:
    """Centres of the sample, as many as make the self join of ``n`` such vectors cheapest.

    More of them leave fewer pairs to compare, but inside a crowd each vector is then sent to nearly all of the crowd's blocks."""
    best, least = None, math.inf
    count = 1
    while count <= max(1, min(MAX_REFERENCES, n // REFERENCE_ROWS, len(sample))):
        references = _centres(sample, count)
        home, near = _reach(sample, references, threshold)
        near[np.arange(len(home)), home] = True
        splits = np.ceil(np.bincount(home, minlength=count) * (n / len(sample) / per_block))
        sent = np.zeros((count, count))
        np.add.at(sent, home, near)
        cost = COPY_COST * n * (near @ splits).mean() + (n / len(sample)) ** 2 * (sent * sent.T).sum() / 2
        if cost < least:
            best, least = references, cost
        count *= 2
    return best


def self_block_pairs(vectors: DataFrame, threshold: float, *, dim: int, key: str = "id", vector: str = "embedding",
                     carried: tuple[str, ...] = ()) -> tuple[DataFrame | None, DataFrame | None]:
    """Both sides of a self join by block pairs ``(_i, _j)`` with ``_i <= _j``, in which every two rows within ``threshold``
    meet exactly once.  ``(None, None)`` for an empty table.

    A block holds the vectors that are nearest to one of a few *reference* vectors.  The plane between two references
    separates their blocks, so a vector that is further from it than the threshold has no partner beyond and isn't sent there.
    Block pairs that no vector is sent to are never compared.  The references come from a sample, which sets the cost but not the result."""
    v = vectors.select(F.col(key).cast("long").alias("_ck"), F.col(vector).alias("_v"), *carried).where(is_usable("_v", dim))
    n = v.count()
    if n == 0:
        return None, None
    # A bounded number of vectors: 512 bytes each with 64 dimensions.
    sample = v.orderBy(F.xxhash64("_ck")).limit(REFERENCE_SAMPLE).select("_v").toArrow()
    per_block = max(1, BLOCK_BYTES // (8 * dim))
    references = _references(_unit_rows(_matrix(sample.column("_v"), dim)), n, threshold, per_block)

    @F.arrow_udf("array<int>")
    def reach(column: pa.Array) -> pa.Array:
        home, near = _reach(_unit_rows(_matrix(column, dim)), references, threshold)
        # The own block comes first.
        return pa.array([[h, *np.flatnonzero(r)] for h, r in zip(home.tolist(), near, strict=True)], pa.list_(pa.int32()))

    placed = v.withColumn("_reach", reach("_v"))
    sizes = dict(placed.groupBy(F.col("_reach")[0].alias("home")).agg(F.count("*").alias("n")).collect())
    splits = [math.ceil(sizes.get(i, 0) / per_block) or 1 for i in range(len(references))]
    first = F.array(*(F.lit(int(x)) for x in np.cumsum([0, *splits])))
    home = F.col("_reach")[0]
    block = (F.get(first, home) + F.pmod(F.xxhash64("_ck"), (F.get(first, home + 1) - F.get(first, home)).cast("long"))).cast("int")
    others = F.flatten(F.transform("_reach", lambda i: F.sequence(F.get(first, i), F.get(first, i + 1) - 1)))
    placed = placed.select("_ck", "_v", *carried, block.alias("_own"), others.alias("_others"))
    # Each side gets its own column aliases: the optimizer must not mix up the two uses of a table.
    names = ["_ck", "_v", *carried]
    sides = [placed.select(*(F.col(c).alias(c) for c in names), F.col("_own").alias(mine), F.explode("_others").alias(other))
             for mine, other in (("_i", "_j"), ("_j", "_i"))]
    return tuple(side.where("_i <= _j").select(*names, "_i", "_j") for side in sides)


def _minima_blocks(dim: int, threshold: float, values: tuple[str, ...], out_schema: pa.Schema):
    none = np.iinfo(np.int64).max

    def minima(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return out_schema.empty_table()
        a, b = (_unit_rows(_matrix(side.column("_v"), dim)) for side in (left, right))
        of_a, of_b = (np.array([side.column(c).to_numpy() for c in values]) for side in (left, right))
        for_a, for_b = np.full(of_a.shape, none), np.full(of_b.shape, none)
        for rows, cols, _ in _close(a, b, threshold):
            for i in range(len(values)):
                np.minimum.at(for_a[i], rows, of_b[i][cols])
                np.minimum.at(for_b[i], cols, of_a[i][rows])
        keys = np.concatenate([left.column("_ck").to_numpy(), right.column("_ck").to_numpy()])
        found = np.hstack([for_a, for_b])
        some = (found < none).any(axis=0)
        return pa.table([pa.array(keys[some]), *(pa.array(f[some]) for f in found)], schema=out_schema)

    return minima


def minima_within(vectors: DataFrame, values: tuple[str, ...], threshold: float, *, dim: int, key: str = "id",
                  vector: str = "embedding") -> DataFrame:
    """For each key, the least of every column in ``values`` (numbers below 2^63 - 1) among the vectors within cosine ``threshold``, itself
    included; null where none of them has a number.  Pairs are never written out, so crowds of near vectors stay cheap.  Keys must be unique."""
    none = F.lit((1 << 63) - 1)
    filled = vectors.select(key, vector, *(F.coalesce(F.col(c).cast("long"), none).alias(c) for c in values))
    schema = f"{key} bigint, " + ", ".join(f"{c} bigint" for c in values)
    left, right = self_block_pairs(filled, threshold, dim=dim, key=key, vector=vector, carried=values)
    if left is None:
        return vectors.sparkSession.createDataFrame([], schema)
    out_schema = pa.schema([(c, pa.int64()) for c in (key, *values)])
    found = left.groupBy("_i", "_j").cogroup(right.groupBy("_i", "_j")).applyInArrow(
        _minima_blocks(dim, threshold, values, out_schema), schema)
    return found.groupBy(key).agg(*(F.nullif(F.min(c), none).alias(c) for c in values))


def _merge_links(label: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Union the node pairs ``(u, v)`` into the parent array ``label`` (roots point to themselves):
    roots are hooked onto the smaller root, then pointers are jumped until every node points at
    its root.  Repeats until the pairs add nothing."""
    while True:
        lu, lv = label[u], label[v]
        low = np.minimum(lu, lv)
        new = label.copy()
        np.minimum.at(new, lu, low)
        np.minimum.at(new, lv, low)
        while True:
            jumped = new[new]
            if np.array_equal(jumped, new):
                break
            new = jumped
        if np.array_equal(new, label):
            return label
        label = new


def _forest_blocks(dim: int, threshold: float, out_schema: pa.Schema):
    def links(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return out_schema.empty_table()
        same_block = key[0] == key[1]
        a = _unit_rows(_matrix(left.column("_v"), dim))
        b = _unit_rows(_matrix(right.column("_v"), dim))
        aid = np.asarray(left.column("_ck").to_numpy(), dtype=np.int64)
        bid = np.asarray(right.column("_ck").to_numpy(), dtype=np.int64)
        offset = 0 if same_block else len(aid)
        ids = aid if same_block else np.concatenate([aid, bid])
        label = np.arange(len(ids))
        for rows, cols, _ in _close(a, b, threshold):
            if len(rows):
                label = _merge_links(label, rows, cols + offset)
        linked = np.nonzero(label != np.arange(len(ids)))[0]
        x, y = ids[linked], ids[label[linked]]
        return pa.table([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], schema=out_schema)

    return links


def links_within(
    vectors: DataFrame,
    threshold: float,
    *,
    dim: int,
    key: str = "id",
    vector: str = "embedding",
) -> DataFrame:
    """Edges ``(id_a, id_b)`` whose connected components equal those of every pair within cosine
    ``threshold`` — without listing every pair.

    Each block pair keeps only a spanning forest of its close pairs (each member linked to the
    smallest member of its local group), so a group of n near-identical tickets yields about n
    edges instead of n²/2.  Every close pair lies in exactly one block pair, whose forest connects
    it, so the union of the forests has the same components.
    """
    left, right = self_block_pairs(vectors, threshold, dim=dim, key=key, vector=vector)
    if left is None:
        return vectors.sparkSession.createDataFrame([], "id_a bigint, id_b bigint")
    out_schema = pa.schema([("id_a", pa.int64()), ("id_b", pa.int64())])
    return (
        left.groupBy("_i", "_j")
        .cogroup(right.groupBy("_i", "_j"))
        .applyInArrow(_forest_blocks(dim, threshold, out_schema), "id_a bigint, id_b bigint")
        .distinct()
    )

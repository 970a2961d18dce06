"""Joins that stay balanced when one key holds a large share of the rows.

A many-to-one join (many rows per key on the large side, one row per key on the small side) sends
every row of a key to one task.  :func:`salted_join` spreads each key of the large side over
``salts`` tasks by a hash of the row, and copies each small-side row to every salt, so a key
holding a third of the rows is split ``salts`` ways.  The small side grows ``salts`` times, so it
is meant for compact small sides (a weight per token, a size per group).

Where the number of rows of each key is known, :func:`salts_by_count` gives every hot key as many salts as its share of
the rows needs.  All other keys keep a single one, so their small-side rows are not copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ways a hot key is split by default.
DEFAULT_SALTS = 16
# Keys that are counted as hot hold more than one part in this many of all rows, so there are fewer of them.
MOST_HOT_KEYS = 1000


def salts_by_count(groups: DataFrame, total: int, *names: str, count: str = "n") -> list[dict[int, int]]:
    """For each column of ``names``: the hash of every hot value, and how many ways its rows must be split.

    ``groups`` holds one row for each key with its number of rows, ``count``; each of ``names`` tells the keys apart.  A key is
    hot if it has more than an even share of ``total`` rows for each shuffle partition."""
    parts = min(MOST_HOT_KEYS, int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    share = max(1, -(-total // parts))
    hot = groups.where(F.col(count) > share).select(count, *(F.xxhash64(c) for c in names)).collect()
    return [{row[i]: -(-row[0] // share) for row in hot} for i in range(1, len(names) + 1)]


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "inner",
    salts: int | dict[int, int] = DEFAULT_SALTS,
    spread_by: list[str] | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` (one row per key) on ``keys``, splitting every key ``salts`` ways, or only those that
    :func:`salts_by_count` found, each in its own number of ways; the keys then need the same types on both sides.

    ``spread_by`` names the big-side columns whose hash picks the salt (all columns by default);
    the salt is a pure function of the row, so a retried task picks the same one."""
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    spread = [F.col(c) for c in (spread_by or big.columns)]
    if isinstance(salts, int):
        ways = F.lit(salts)
    elif salts:
        known = F.create_map(*(F.lit(x).cast("long") for pair in salts.items() for x in pair))
        ways = F.coalesce(F.try_element_at(known, F.xxhash64(*keys)), F.lit(1))
    else:
        return big.join(small, keys, how)
    b = big.withColumn("_salt", F.pmod(F.xxhash64(*spread), ways).cast("int"))
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), (ways - 1).cast("int"))))
    return b.join(s, keys + ["_salt"], how).drop("_salt")

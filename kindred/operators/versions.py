"""Keep one row per key: the newest version, or one of several identical copies.

Both are hash aggregations (``max_by`` / ``first``), so Spark combines rows map-side before the
shuffle: each key crosses the network at most once per input partition, and a key with many
versions or copies never gathers into one task as a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col`` (copies with the same key and
    order value are assumed identical).  Columns and their order are kept."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    out = df.groupBy(*keys).agg(F.max_by(packed, F.col(order_col)).alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def one_per_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per ``key`` when rows sharing a key are identical copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def current_questions(questions: DataFrame, *columns: str) -> DataFrame:
    """The current version of every question: the row with the latest ``last_activity_date``.

    With ``columns`` only ``id``, those columns and ``last_activity_date`` are kept.  Name them
    when a job needs few columns: the newest row is chosen by packing the other columns into one
    value, which the optimizer cannot prune afterwards, so projecting first keeps the Parquet scan
    to the columns the job reads."""
    if columns:
        keep = ["id"] + [c for c in columns if c not in ("id", "last_activity_date")] + ["last_activity_date"]
        questions = questions.select(*keep)
    return latest_by(questions, "id", "last_activity_date")


def distinct_answers(answers: DataFrame) -> DataFrame:
    """One row per answer id (repeated answer rows are identical copies)."""
    return one_per_key(answers, "id")

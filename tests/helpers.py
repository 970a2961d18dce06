"""Helpers shared by the tests: DuckDB views over the exported tables and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["questions", "answers", "summary_replies", "ticket_vectors", "search_log", "request_vectors",
          "feedback_log", "embeddings", "pages", "documents", "conversations", "events"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every exported table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return v


def normalise_rows(rows) -> list:
    """Rows as sorted tuples with timestamps in UTC and floats rounded to 6 places."""
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_rows, duck_rows, what: str = "") -> None:
    a, b = normalise_rows(spark_rows), normalise_rows(duck_rows)
    if a != b:
        only_a = [r for r in a if r not in b][:3]
        only_b = [r for r in b if r not in a][:3]
        raise AssertionError(f"{what}: {len(a)} rows vs {len(b)} expected rows; "
                             f"only ours: {only_a}; only expected: {only_b}")

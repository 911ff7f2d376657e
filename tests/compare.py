"""Row-set comparison between a Spark DataFrame and reference rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "block_headers",
    "block_stats",
    "hash_readings",
    "day_facts",
    "bar_days",
    "candle_lines",
    "ohlc_responses",
    "cutoffs",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with every table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        return v.item()
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual_df, expected_rows, columns, keys, rel: float = 1e-9):
    """Asserts the DataFrame holds exactly ``expected_rows`` (tuples in ``columns``
    order), matching rows by ``keys`` and floats within ``rel``."""
    assert list(actual_df.columns) == list(columns), (actual_df.columns, columns)
    actual = [tuple(_norm(v) for v in r) for r in actual_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected_rows]
    idx = [columns.index(k) for k in keys]
    a_keys = [tuple(r[i] for i in idx) for r in actual]
    assert len(set(a_keys)) == len(a_keys), "duplicate keys in result"
    assert len(actual) == len(expected), (len(actual), len(expected))
    exp_by_key = {tuple(r[i] for i in idx): r for r in expected}
    bad = []
    for r in actual:
        k = tuple(r[i] for i in idx)
        e = exp_by_key.get(k)
        if e is None or not all(_close(x, y, rel) for x, y in zip(r, e)):
            bad.append((r, e))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"

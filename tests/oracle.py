"""Compare a Spark DataFrame with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLE_NAMES = ["dispatch_request", "dispatch", "taxi_stands", "stand_weight_history",
               "weight_run_metrics", "request_export", "dispatch_export"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duckdb_rows(tables: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_matches(df, tables: str, sql: str) -> int:
    """Rows (as a bag, doubles to 6 places) of the Spark result equal those of the SQL."""
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(duckdb_rows(tables, sql))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[0]}"
    return len(got)

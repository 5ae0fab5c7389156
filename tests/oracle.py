"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["panel_results", "feature_splits", "model_runs", "model_scores",
          "search_trials", "sites", "mixture_components", "saved_networks"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, places):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def rows_of_spark(df, places=6):
    return sorted((tuple(_norm(x, places) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, places=6):
    return sorted((tuple(_norm(x, places) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql, places=6):
    a = rows_of_spark(df, places)
    b = rows_of_duck(con, sql, places)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference: spark {x} vs sql {y}"

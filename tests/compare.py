"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "indicator_history", "fund_registry", "rate_readings", "quote_payloads", "forecast_requests",
    "label_overrides", "label_synonyms", "segment_rules", "denied_funds", "watchlist_entries",
]


def norm(v, places: int = 9):
    """A hashable, order-free form of a value: floats rounded, NaN as None, maps sorted."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, (dt.datetime,)):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return ("map",) + tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    kinds = [str(d[1]).upper() for d in rel.description]
    rows = rel.fetchall()

    def structs(v):
        # DuckDB returns structs as dicts in field order; Spark returns them as rows.
        if isinstance(v, dict):
            return tuple(structs(x) for x in v.values())
        if isinstance(v, (list, tuple)):
            return tuple(structs(x) for x in v)
        return v

    def fix(v, kind):
        if kind.startswith("MAP") and isinstance(v, dict):
            return {k: structs(x) for k, x in v.items()}
        return structs(v)

    return cols, [tuple(norm(fix(x, k)) for x, k in zip(r, kinds)) for r in rows]


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only sql: {only_b}"

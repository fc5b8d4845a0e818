"""Result comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW_TABLES = ["fannie_acquisition", "fannie_performance", "freddie_origination",
              "freddie_performance", "harp_mapping", "market_rates",
              "house_price_quarters", "county_crosswalk", "servicer_registry"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table of ``folder``."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 4)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, rel=1e-6):
    """Both results hold the same rows (as multisets), floats within ``rel``."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    for a, b in zip(left, right):
        ok = all(_close(x, y, rel) for x, y in zip(a, b))
        assert ok, f"rows differ on {columns}:\n spark     {a}\n reference {b}"

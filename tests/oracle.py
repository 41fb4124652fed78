"""Compare a Spark result with the same result computed by DuckDB from SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["daily_quotes", "quote_lines", "loan_records", "admissions", "passengers",
          "predictions", "gdp_wide"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits + 6}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 6):
    """Rows with plain Python values, sorted on values rounded to ``digits`` significant digits."""
    exact = [tuple(_norm(v, 17) for v in row) for row in rows]
    return sorted(exact, key=lambda r: _key(tuple(_norm(v, digits) for v in r)))


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-12) -> int:
    """Assert equal column names and equal multisets of rows; returns the row count."""
    got_cols = spark_df.columns
    rel_ = con.sql(sql)
    assert [c.lower() for c in got_cols] == [c.lower() for c in rel_.columns], (got_cols, rel_.columns)
    got = normalise([tuple(r) for r in spark_df.collect()])
    want = normalise(rel_.fetchall())
    assert len(got) == len(want), f"rows: spark {len(got)} vs sql {len(want)}"
    for a, b in zip(got, want):
        assert _close(a, b, rel, abs_), f"first difference: spark {a} vs sql {b}"
    return len(got)

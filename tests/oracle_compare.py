"""Compare a Spark result with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "eligibility_cells", "timeliness_cells", "landing_files", "county_crosswalk",
    "caseload_reports", "processing_reports", "monitoring_results",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.timestamp()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def normalized_rows(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare(df, sql: str, data_dir: str, con=None) -> tuple[bool, str]:
    """Multiset comparison of the Spark DataFrame with the SQL result (columns by position)."""
    con = con or duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    if [c.lower() for c in names] != [c.lower() for c in df.columns]:
        return False, f"columns differ: spark={df.columns} sql={names}"
    a, b = normalized_rows(spark_rows(df)), normalized_rows(duck_rows)
    if a == b:
        return True, f"{sum(a.values())} rows agree"
    only_a, only_b = a - b, b - a
    return False, (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
        f"only in spark e.g. {list(only_a.items())[:3]}; only in sql e.g. {list(only_b.items())[:3]}"
    )

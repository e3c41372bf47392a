"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

SOURCE_TABLES = ["advertiser", "campaign", "campaign_updates", "ad_impressions", "ad_clicks"]


def canonical(value):
    """A comparable form of one value: floats to 10 significant digits, decimals exact."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if value != value:
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value != 0 else "0"
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if hasattr(value, "item"):
        return canonical(value.item())
    return value


def rows_of_spark(df):
    return [tuple(canonical(v) for v in row) for row in df.collect()]


def duckdb_rows(sql: str, source_dir: str):
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(source_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    rows = [tuple(canonical(v) for v in row) for row in result.fetchall()]
    con.close()
    return columns, rows


def compare(df, sql: str, source_dir: str) -> list[str]:
    """Differences between a Spark DataFrame and SQL results (empty when equal as multisets)."""
    columns, expected = duckdb_rows(sql, source_dir)
    problems = []
    if list(df.columns) != columns:
        problems.append(f"columns {df.columns} != {columns}")
    got = rows_of_spark(df)
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    if missing or extra:
        problems.append(f"{len(got)} rows vs {len(expected)} expected; "
                        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
    return problems

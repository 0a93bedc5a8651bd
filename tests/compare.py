"""Row-set comparison between a Spark DataFrame and a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "match_lines",
    "match_responses",
    "api_responses",
    "key_lines",
    "champion_catalog",
    "item_catalog",
    "ingest_ledger",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(spark_rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in spark_rows)


def diff(spark_df, con, sql: str, limit: int = 8) -> str:
    """Empty when the Spark rows equal the SQL rows as multisets; else a short report."""
    s = rows_of(spark_df.collect())
    d = rows_of(con.sql(sql).fetchall())
    if s == d:
        return ""
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return (
        f"spark rows {sum(s.values())}, sql rows {sum(d.values())}\n"
        f"only in spark: {only_s}\nonly in sql: {only_d}"
    )

"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("case_docs", "judge_mentions", "judge_crosswalk", "judge_bios", "court_directory",
          "pending_caseload", "study_scopes", "caseload_sheet", "case_files")


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duckdb_rows(root: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, Counter(tuple(normalize(v) for v in row) for row in result.fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in Spark: {only_left}\nonly in SQL: {only_right}"

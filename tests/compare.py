"""Helpers to compare a Spark result with a DuckDB statement of the same question."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

PROJECT_TABLES = ("file_listing", "bundle_files", "processed_files", "patients", "conditions",
                  "medications", "aggregated_conditions", "aggregated_medications", "gender_stats")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows):
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"rows differ: spark-only {only_a} duckdb-only {only_b} "
                             f"(sizes {len(spark_rows)} vs {len(duck_rows)})")

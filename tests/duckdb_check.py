"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import Row


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return ("struct", *((name, _norm(part)) for name, part in value.items()))
    if isinstance(value, list):
        return ("list", *map(_norm, value))
    if isinstance(value, decimal.Decimal):
        return ("dec", str(value.normalize()) if value == value.to_integral() else
                format(value, "f").rstrip("0"))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 9))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value)) if abs(value) < 2**53 else ("int", value)
    if isinstance(value, datetime.datetime):
        return ("ts", value.replace(tzinfo=None))
    return ("v", value)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(df, con, sql: str) -> None:
    """Same columns count and the same multiset of rows."""
    expected = con.execute(sql).fetchall()
    got = spark_rows(df)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    a, b = normalise(got), normalise(expected)
    if a != b:
        diff_a = [r for r in a if r not in b][:5]
        diff_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"rows differ; only in spark: {diff_a}; only in duckdb: {diff_b}")

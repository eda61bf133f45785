"""Compare a Spark result with the same question asked of DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from storelens.sources.tables import DDL, table_path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per store table found under ``root``."""
    import os

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in DDL:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("num", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", format(value, ".9g"))
    if isinstance(value, int):
        return ("num", str(value))
    if isinstance(value, dt.datetime):
        return ("ts", round(value.timestamp() * 1_000_000))
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normal(v) for v in value)
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(normal(v) for v in row) for row in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(normal(v) for v in row) for row in cur.fetchall())


def assert_same(df, con, sql: str, label: str = "") -> None:
    names, expected = rows_of_sql(con, sql)
    assert list(df.columns) == names, f"{label}: columns {df.columns} != {names}"
    got = rows_of_spark(df)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(
            f"{label}: {sum(got.values())} rows vs {sum(expected.values())} expected\n"
            f"missing: {missing}\nextra: {extra}"
        )

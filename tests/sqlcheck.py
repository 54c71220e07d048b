"""Compare a Spark result with a DuckDB statement over the same export tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from tessera.sources.raw import EXPORT_TABLES, SIDE_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in (*EXPORT_TABLES, *SIDE_TABLES):
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (dt.date, dt.time)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def bag(table) -> Counter:
    cols = table.column_names
    data = [table.column(c).to_pylist() for c in cols]
    return Counter(tuple(norm(col[i]) for col in data) for i in range(table.num_rows))


def diff_message(got: Counter, expected: Counter) -> str:
    missing = list((expected - got).items())[:3]
    extra = list((got - expected).items())[:3]
    return (
        f"{sum((expected - got).values())} rows missing, e.g. {missing}; "
        f"{sum((got - expected).values())} rows extra, e.g. {extra}"
    )


def assert_same(spark_df, sql: str, root: str) -> None:
    """Same column names in the same order and the same bag of rows."""
    expected = duck(root).sql(sql).arrow()
    if hasattr(expected, "read_all"):
        expected = expected.read_all()
    got = spark_df.toArrow()
    assert got.column_names == expected.column_names, (got.column_names, expected.column_names)
    g, e = bag(got), bag(expected)
    if g != e:
        ok, detail = close_bags(g, e)
        assert ok, detail or diff_message(g, e)


def _coarse(value):
    if isinstance(value, float):
        return ("f", float(f"{value:.5g}"))
    if value is None:
        return ("", 0)
    if isinstance(value, tuple):
        return ("t", tuple(_coarse(v) for v in value))
    return (type(value).__name__, value)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def close_bags(got: Counter, expected: Counter) -> tuple[bool, str]:
    """Equal bags up to floating-point summation order (relative 1e-9)."""
    g = sorted(got.elements(), key=_coarse)
    e = sorted(expected.elements(), key=_coarse)
    if len(g) != len(e):
        return False, ""
    bad = [(x, y) for x, y in zip(g, e) if not _close(x, y)]
    return not bad, f"{len(bad)} rows differ beyond rounding, e.g. got/expected {bad[:2]}"

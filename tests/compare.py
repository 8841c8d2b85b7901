"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("agents", "runs", "calls", "classifications", "dimension_glossary")


def duck_connection(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b, tol=1e-6):
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
                if x is None or y is None or abs(x - y) > tol * max(1.0, abs(x), abs(y)):
                    return False
            elif x != y:
                return False
    return True


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def _blank_to_none(rows):
    return [tuple(None if v == "" else v for v in r) for r in rows]


def assert_same(spark_df, con, sql, label="", empty_is_null=False):
    """Same columns and the same multiset of rows; floats within a relative 1e-6."""
    got_rows = spark_rows(spark_df)
    rel = con.sql(sql)
    want_rows = rel.fetchall()
    if empty_is_null:
        got_rows, want_rows = _blank_to_none(got_rows), _blank_to_none(want_rows)
    got = normalized(got_rows)
    want = normalized(want_rows)
    assert spark_df.columns == list(rel.columns), f"{label}: columns {spark_df.columns} != {rel.columns}"
    if not close(got, want):
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{label}: {len(got)} rows vs {len(want)}; missing {missing}; extra {extra}")

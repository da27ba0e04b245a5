"""Compare a Spark result with a DuckDB answer as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.quantize(Decimal("1e-12"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_answer(sql: str, data_dir: str, tables: list[str] | None = None,
                  views: dict | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(data_dir).glob("*.parquet")):
        if tables is None or p.stem in tables:
            con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    for name, frame in (views or {}).items():
        con.register(name, frame)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df: DataFrame, sql: str, data_dir: str, ordered: bool = False,
                views: dict | None = None) -> None:
    cols, expected = duckdb_answer(sql, data_dir, views=views)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = df.collect()
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == \
            [tuple(_norm(v) for v in r) for r in expected]
        return
    a, b = _rows(got), _rows(expected)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum((a - b).values())} rows only in Spark, e.g. {only_spark}\n"
            f"{sum((b - a).values())} rows only in DuckDB, e.g. {only_duck}")

"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duckdb_connection(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - _EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, Decimal):
        return float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = [F.unix_micros(F.col(f"`{f.name}`").cast("timestamp")).alias(f.name)
            if isinstance(f.dataType, (TimestampType, TimestampNTZType)) else F.col(f"`{f.name}`")
            for f in df.schema.fields]
    return [tuple(_norm(v) for v in row) for row in df.select(*cols).collect()]


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_connection(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def assert_same(df: DataFrame, folder: str, sql: str) -> None:
    names, expected = sql_rows(folder, sql)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    want_c, got_c = Counter(expected), Counter(got)
    missing = list((want_c - got_c).elements())[:5]
    extra = list((got_c - want_c).elements())[:5]
    assert not missing and not extra, f"rows {len(got)} vs {len(expected)}; missing {missing}; extra {extra}"

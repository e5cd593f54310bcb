"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (int, bool)):
        return int(v)
    return v


def _spark_plain(df):
    """Dates and timestamps as epoch days and microseconds: the calendar of
    Python stops at year 9999, parsed event times need not."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in _spark_plain(df).collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    exprs = []
    for name, typ in zip(rel.columns, rel.types):
        t = str(typ).upper()
        q = '"' + name + '"'
        if t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            exprs.append(f"CAST({q} - DATE '1970-01-01' AS BIGINT) AS {q}")
        else:
            exprs.append(q)
    res = con.execute(f"SELECT {', '.join(exprs)} FROM ({sql})")
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df, con, sql: str, columns: list[str] | None = None):
    cols, expected = rows_of_duck(con, sql)
    if columns is None:
        columns = cols
    got = rows_of_spark(df.select(*columns))
    expected = [tuple(r[cols.index(c)] for c in columns) for r in expected]
    got.sort(key=_key)
    expected.sort(key=_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert g == e, f"row differs:\n got {g}\n exp {e}"

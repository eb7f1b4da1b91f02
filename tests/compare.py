"""Compare a Spark result with rows from DuckDB, independent of row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["painel", "painel_linhas", "painel_mensagens", "municipios", "estados"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6) if abs(f) < 1e12 else float(f"{f:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return str(v)


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), "" if x is None else x) for x in row)


def canon_rows(rows):
    return sorted([tuple(canon(v) for v in r) for r in rows], key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df, con, sql, check_columns=True):
    cols, rows = duck_rows(con, sql)
    if check_columns:
        assert df.columns == cols, (df.columns, cols)
    got, want = canon_rows(spark_rows(df)), canon_rows(rows)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:5]

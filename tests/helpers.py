"""Comparison helpers shared by the tests."""

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ["eth_history", "btc_history", "eth_messages", "btc_messages", "rule_thresholds"]


def norm(v):
    if isinstance(v, Decimal):
        return str(int(v)) if v == v.to_integral_value() else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def duck(warehouse: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{warehouse}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=repr)

"""Comparing a Spark result with expected-result SQL run in DuckDB."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("run_events", "run_payloads", "loaded_runs", "apps", "scenarios", "app_changes",
          "metric_history")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _rows(records, columns, digits):
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, columns=None, digits: int = 9):
    columns = columns or df.columns
    return _rows([r.asDict() for r in df.collect()], columns, digits)


def duckdb_rows(con, sql: str, columns, digits: int = 9):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return _rows([dict(zip(names, row)) for row in cur.fetchall()], columns, digits)


def assert_same(df, con, sql: str, columns=None, digits: int = 9):
    columns = columns or df.columns
    got = spark_rows(df, columns, digits)
    want = duckdb_rows(con, sql, columns, digits)
    assert len(got) == len(want), f"{len(got)} rows, the expected result has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n spark     {g}\n expected  {w}"

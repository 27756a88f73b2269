"""Order-insensitive comparison of query results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

LEDGER_TABLES = ("bank_transactions", "accounts", "ledger_accounts")


def _canon(value):
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value else "nan"
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", str(v)) for v in row)


def canonical_rows(rows) -> list[tuple]:
    return sorted((tuple(_canon(v) for v in row) for row in rows), key=_sort_key)


def duckdb_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LEDGER_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, base: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, base)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)}, duckdb {len(d_rows)}"
    left, right = canonical_rows(s_rows), canonical_rows(d_rows)
    if left != right:
        diff_l = [r for r in left if r not in set(right)][:5]
        diff_r = [r for r in right if r not in set(left)][:5]
        raise AssertionError(f"rows differ; only in spark: {diff_l}; only in duckdb: {diff_r}")

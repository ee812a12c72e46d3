"""Run a job's DuckDB reference SQL over the same parquet tables and compare rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["sales_messages", "expense_messages", "employee_messages", "region_messages",
          "sale_updates", "sale_ledger", "ledger_feed", "progress_marks", "profile_docs"]


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, sql: str, root: str) -> None:
    """Assert the DataFrame equals the SQL result as a multiset of rows, columns in order."""
    cols, expected = duckdb_rows(sql, root)
    assert list(spark_df.columns) == cols, f"columns {spark_df.columns} != {cols}"
    got = bag(tuple(r) for r in spark_df.collect())
    want = bag(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")

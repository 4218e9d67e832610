"""Compare a query's rows with its reference SQL run on an embedded engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "financial_ledger", "ledger_topic", "ref_channels", "ref_transaction_types", "atms", "branches",
    "sales_transactions", "marketing_events", "product_catalog", "sales_invoice", "sales_invoice_item",
    "item_price", "item", "item_supplier", "bin", "ref_gl_accounts", "customer", "supplier", "part", "orders", "lineitem", "nation", "region",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def rows_of(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def assert_matches_sql(df, base: str, sql: str):
    cols, expected = sql_rows(base, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    actual = rows_of(df)
    missing = list((expected - actual).items())[:3]
    extra = list((actual - expected).items())[:3]
    assert actual == expected, f"missing={missing} extra={extra}"

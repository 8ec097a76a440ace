"""Row-set comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pandas as pd

# Columns whose values depend on the clock or are declared unfixed.
UNFIXED = {"bronze_load_ts", "silver_load_ts", "gold_load_ts", "last_load_ts", "order_item_id"}

TABLES = [
    "order_files", "shop_customers", "products", "product_subcategories", "product_categories", "employees",
    "job_history", "card_customers", "card_transactions", "service_contacts", "loan_applications", "houses",
]


def duckdb_rows(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, (pd.Timestamp, datetime)):
        t = pd.Timestamp(v)
        t = t.tz_convert(None) if t.tzinfo else t
        return t.date().isoformat() if t == t.normalize() else t.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    return v


def normalized(df: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    rows = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm(x, digits) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, sql: str, source_dir: str, digits: int = 6) -> None:
    expected = duckdb_rows(sql, source_dir)
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = [c for c in actual.columns if c not in UNFIXED]
    a, e = normalized(actual, cols, digits), normalized(expected, cols, digits)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    diffs = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"

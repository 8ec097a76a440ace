"""Gold sales: the windowed sales fact, true daily totals, reconciliation and
star-schema reports, plus the maintenance statements run against the fact.

The fact is keyed by UTC day, customer, product and a half-open 5-minute
window.  Money is summed as decimals so totals are exact and reconcile to the
cent.  Every aggregate here is a ``groupBy`` with map-side partial
aggregation, so a customer holding a large share of orders costs one partial
row per task rather than a hot reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meridian.functions.scalars import (
    AMOUNT_TYPE,
    ITEMS_TOTAL_TYPE,
    QUANTITY_TYPE,
    day_key,
    normalize_date_key,
    read_date_key,
    read_decimal,
    surrogate_key,
)
from meridian.operators.relational import stamp_audit
from meridian.plans.orders import PROCESS_ID

FACT_COLUMNS = [
    "surrogate_key", "customer_id", "date_id", "window_start", "window_end", "product_id",
    "items_sold", "sales_amount", "process_id", "gold_load_ts",
]
DEFAULT_WIDTH = "5 minutes"


def windowed_sales(items: DataFrame, keys: Sequence[str], ts: str, width: str = DEFAULT_WIDTH) -> DataFrame:
    """``items_sold`` and ``sales_amount`` per key and half-open time bucket.

    Buckets are aligned to multiples of ``width`` since the epoch (UTC).
    ``items`` needs ``quantity`` (text) and ``line_total`` (decimal).
    """
    return (
        items.groupBy(*keys, F.window(ts, width).alias("window"))
        .agg(
            F.sum(read_decimal("quantity", QUANTITY_TYPE)).cast(ITEMS_TOTAL_TYPE).alias("items_sold"),
            F.sum("line_total").cast(AMOUNT_TYPE).alias("sales_amount"),
        )
        .select(*keys, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "items_sold", "sales_amount")
    )


def _fact_key_ok() -> Column:
    return F.col("order_timestamp").isNotNull() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()


def sales_fact_from_items(items: DataFrame, width: str = DEFAULT_WIDTH, process_id: str = PROCESS_ID,
                          load_ts: datetime | None = None) -> DataFrame:
    """The keyed fact from item rows that already carry ``customer_id``.

    Items with a NULL timestamp, customer or product are not counted; see
    :func:`fact_rejects`.
    """
    keyed = items.filter(_fact_key_ok()).withColumn("date_id", day_key("order_timestamp"))
    agg = windowed_sales(keyed, ["date_id", "customer_id", "product_id"], "order_timestamp", width)
    fact = agg.withColumn(
        "surrogate_key",
        surrogate_key("date_id", "window_start", "window_end", "customer_id", "product_id"),
    )
    return stamp_audit(fact, "gold", process_id, load_ts).select(*FACT_COLUMNS)


def fact_rejects(items: DataFrame) -> DataFrame:
    """Item rows left out of the fact, with every null part of its key as the reason."""
    parts = ["order_timestamp", "customer_id", "product_id"]
    reason = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in parts])
    return items.filter(~_fact_key_ok()).select(
        "order_id", "item_position", "customer_id", "product_id", "order_timestamp", "quantity", "line_total",
        reason.alias("reason"))


def sales_fact(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The fact from the silver header and item tables, joined on ``order_id``."""
    return sales_fact_from_items(items.join(orders.select("order_id", "customer_id"), "order_id"))


def rows_with_late_orders(items: DataFrame, late: Column) -> DataFrame:
    """The fact rows that hold an item of a late order, built from all their items, with ``late_orders``.

    Only the keys of late orders are looked at: they are few, and the items
    meet them before anything is summed.
    """
    keys = ["customer_id", "product_id", "window_start"]
    keyed = items.filter(_fact_key_ok()).withColumn("window_start", F.window("order_timestamp", DEFAULT_WIDTH)["start"])
    touched = keyed.filter(late).groupBy(*keys).agg(F.count_distinct("order_id").alias("late_orders"))
    fact = sales_fact_from_items(keyed.join(touched, keys, "left_semi").drop("window_start"))
    return fact.join(touched, keys)


def late_corrections(fact: DataFrame, affected: DataFrame) -> DataFrame:
    """Values of the affected rows in ``fact`` (null if it lacks the row) beside the right ones."""
    old = fact.select("surrogate_key", F.col("items_sold").alias("old_items"), F.col("sales_amount").alias("old_amount"))
    return affected.join(old, "surrogate_key", "left").select(
        "surrogate_key", "customer_id", "product_id", "window_start", "old_items", "old_amount",
        F.col("items_sold").alias("new_items"), F.col("sales_amount").alias("new_amount"), "late_orders")


def repaired_fact(fact: DataFrame, affected: DataFrame) -> DataFrame:
    """``fact`` with the affected rows replaced or added; repairing once more changes nothing."""
    kept = fact.join(affected.select("surrogate_key"), "surrogate_key", "left_anti")
    return kept.select(*FACT_COLUMNS).unionByName(affected.select(*FACT_COLUMNS))


def daily_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """True daily totals per customer, day ('yyyy-MM-dd') and product; NULLs group together."""
    joined = orders.select("order_id", "customer_id", "date_id").join(
        items.select("order_id", "product_id", "quantity", "line_total"), "order_id", "inner"
    )
    return joined.groupBy("customer_id", "date_id", "product_id").agg(
        F.sum(read_decimal("quantity", QUANTITY_TYPE)).cast(ITEMS_TOTAL_TYPE).alias("total_quantity"),
        F.sum("line_total").cast(AMOUNT_TYPE).alias("total_price"),
    )


def reconcile_sales(daily_totals: DataFrame, fact: DataFrame) -> DataFrame:
    """Silver totals beside the gold fact per day, with silver-minus-fact differences.

    Both sides are reduced to one row per day before the full outer join, so
    the join is over days, not rows.
    """
    silver = (
        daily_totals.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                            & F.col("date_id").isNotNull())
        .groupBy(read_date_key("date_id").alias("_day"))
        .agg(F.sum("total_quantity").cast(ITEMS_TOTAL_TYPE).alias("silver_items"),
             F.sum("total_price").cast(AMOUNT_TYPE).alias("silver_amount"))
        .select(day_key("_day").alias("date_id"), "silver_items", "silver_amount")
    )
    gold = fact.groupBy(F.col("date_id").cast("int").alias("date_id")).agg(
        F.sum("items_sold").cast(ITEMS_TOTAL_TYPE).alias("fact_items"),
        F.sum("sales_amount").cast(AMOUNT_TYPE).alias("fact_amount"),
    )
    return silver.join(gold, "date_id", "full_outer").select(
        "date_id", "silver_items", "silver_amount", "fact_items", "fact_amount",
        (F.col("silver_items") - F.col("fact_items")).cast(ITEMS_TOTAL_TYPE).alias("items_diff"),
        (F.col("silver_amount") - F.col("fact_amount")).cast(AMOUNT_TYPE).alias("amount_diff"),
    )


# -- reports over the star schema --------------------------------------------

def global_sales_totals(fact: DataFrame) -> DataFrame:
    """One row: items, sales, fact rows and average sales per row with a value."""
    return fact.agg(
        F.sum("items_sold").cast(ITEMS_TOTAL_TYPE).alias("total_items"),
        F.sum("sales_amount").cast(AMOUNT_TYPE).alias("total_sales"),
        F.count(F.lit(1)).alias("fact_rows"),
        (F.sum("sales_amount").cast("double") / F.count("sales_amount")).alias("avg_sales"),
    )


def top_customers_by_sales(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest sales, ranked; ties by customer id text.

    Per-customer totals are a partial aggregate; the final ranking is a
    top-k (``TakeOrderedAndProject``), so only ``n`` rows per task reach the
    final sort.
    """
    per_customer = fact.groupBy("customer_id").agg(
        F.sum("sales_amount").cast(AMOUNT_TYPE).alias("sales"),
        F.sum("items_sold").cast(ITEMS_TOTAL_TYPE).alias("items"),
    )
    top = per_customer.orderBy(F.col("sales").desc_nulls_last(), F.col("customer_id").asc()).limit(n)
    w = Window.orderBy(F.col("sales").desc_nulls_last(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "sales", "items")


def sales_by_category_month(fact: DataFrame, product_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Sales and items per calendar month and product category.

    The fact's product id text joins the dimension's id printed as decimal
    text.  Both dimensions are small next to the fact, so Spark broadcasts
    them when their measured size is under the broadcast threshold and falls
    back to a shuffle join otherwise.
    """
    products = product_dim.select(F.col("product_id").cast("string").alias("product_id"), "category_name")
    days = date_dim.select("date_id", "yyyy_mm")
    joined = fact.select("product_id", "date_id", "items_sold", "sales_amount") \
        .join(products, "product_id", "inner").join(days, "date_id", "inner")
    return joined.groupBy("yyyy_mm", "category_name").agg(
        F.sum("items_sold").cast(ITEMS_TOTAL_TYPE).alias("items_sold"),
        F.sum("sales_amount").cast(AMOUNT_TYPE).alias("sales_amount"),
    )


def weekend_sales_share(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Per month, sales made on weekends, all sales and the weekend share."""
    joined = fact.select("date_id", "sales_amount").join(
        date_dim.select("date_id", "yyyy_mm", "is_weekend"), "date_id", "inner"
    )
    out = joined.groupBy("yyyy_mm").agg(
        F.sum(F.when(F.col("is_weekend") == 1, F.col("sales_amount"))).alias("_weekend"),
        F.sum("sales_amount").cast(AMOUNT_TYPE).alias("total_sales"),
    )
    return out.select(
        "yyyy_mm",
        F.coalesce(F.col("_weekend"), F.lit(0)).cast(AMOUNT_TYPE).alias("weekend_sales"),
        "total_sales",
        F.when(F.col("total_sales") != 0, F.col("_weekend").cast("double") / F.col("total_sales").cast("double"))
        .alias("weekend_share"),
    )


# -- maintenance statements on the fact -----------------------------------------

def fact_with_text_date(fact: DataFrame) -> DataFrame:
    """The fact with ``date_id`` as text, the form the maintenance statements use."""
    return fact.withColumn("date_id", F.col("date_id").cast("string")).select(*FACT_COLUMNS)


def update_where(df: DataFrame, assignments: Mapping[str, Column], condition: Column | None = None) -> DataFrame:
    """``UPDATE t SET c = e WHERE cond`` as a projection; a NULL condition keeps the old value."""
    if condition is None:
        return df.withColumns(dict(assignments))
    cond = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(cond, e).otherwise(F.col(c)) for c, e in assignments.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """``DELETE FROM t WHERE cond`` as a filter; a NULL condition keeps the row."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def normalize_fact_date_keys(fact: DataFrame) -> DataFrame:
    """Rewrite 'yyyy-MM-dd' day keys as 'yyyyMMdd'; everything else passes through."""
    return update_where(fact, {"date_id": normalize_date_key("date_id")})


def retention_delete(fact: DataFrame, cutoff: date | str = "2024-06-01") -> DataFrame:
    """Drop rows whose day key, read in either format, is strictly before ``cutoff``.

    Unreadable or NULL keys are kept.  Keys are compared as dates, never as
    raw text ('2024-12-01' < '20240601' as text).
    """
    cut = F.lit(str(cutoff)).cast("date")
    return delete_where(fact, read_date_key("date_id") < cut)


DEFAULT_MONTH_MAP = {"202411": "202501", "202412": "202502"}


def clone_period(fact: DataFrame, month_map: Mapping[str, str] | None = None) -> DataFrame:
    """Copies of rows whose day key starts with a source month, moved to the target month.

    The two-digit day is kept, even when the target month lacks it.  Every
    other column, key and window bounds included, is copied unchanged.
    Returns only the copies; append them to the fact.
    """
    mapping = dict(month_map or DEFAULT_MONTH_MAP)
    key = F.col("date_id").cast("string")
    cond = None
    new_month = None
    for src, dst in mapping.items():
        c = key.startswith(src)
        cond = c if cond is None else (cond | c)
        new_month = F.when(c, F.lit(dst)) if new_month is None else new_month.when(c, F.lit(dst))
    copies = fact.filter(cond).withColumn("date_id", F.concat(new_month, F.substring(key, 7, 2)))
    return copies.select(*fact.columns)


def literal_rows(schema: StructType, rows: Sequence[Mapping[str, object]]) -> list[dict]:
    """Check literal rows name only known columns; returns them in schema order."""
    names = schema.fieldNames()
    out = []
    for r in rows:
        unknown = set(r) - set(names)
        if unknown:
            raise ValueError(f"unknown column(s) in literal row: {sorted(unknown)}")
        out.append({n: r.get(n) for n in names})
    return out


def insert_values(spark, schema: StructType, rows: Sequence[Mapping[str, object]]) -> DataFrame:
    """Literal rows cast to ``schema``, ready to append; unnamed columns are NULL.

    Values arrive as text (for example '2024-11-03 10:00:00' for a
    timestamp).  The whole insert is refused, before anything is written,
    when a row names an unknown column or a value cannot be cast.
    """
    ordered = literal_rows(schema, rows)
    names = schema.fieldNames()
    text = spark.createDataFrame(
        [tuple(None if r[n] is None else str(r[n]) for n in names) for r in ordered],
        ", ".join(f"`{n}` string" for n in names),
    )
    bad = None
    for f in schema.fields:
        c = F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
        bad = c if bad is None else (bad | c)
    checked = text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields],
                          (bad if bad is not None else F.lit(False)).alias("_bad"))
    if ordered and checked.filter("_bad").limit(1).count() > 0:
        raise ValueError("a literal value cannot be cast to its column type; nothing appended")
    return checked.drop("_bad")

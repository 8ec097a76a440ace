"""Order jobs in batch: silver headers, items and rejects; the gold sales fact
and the reports and maintenance statements built on it.

Every job starts from the landed order files, parses them in one narrow pass
and keeps one document per order with a single shuffle on ``order_id``.  The
fact is then one more partially aggregated shuffle on (day, customer,
product, window); no job joins the header and item tables back together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.jobs.common import is_current, keep_origin, lake_for, refreshed, source_state, source_table
from meridian.jobs.masters import stored_product_dim
from meridian.plans import dims
from meridian.plans import orders as order_plan
from meridian.plans import sales as sales_plan
from meridian.sources.lake import Lake

ORDER_FILES = "order_files"

# Days that the calendar holds in any case.
CALENDAR_START = "2024-01-01"
CALENDAR_END = "2025-12-31"


def landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed order files, one listing per path, payload named ``order_json`` as bronze stores it."""
    files = source_table(spark, source_dir, ORDER_FILES).withColumnRenamed("content", "order_json")
    return order_plan.first_listing_per_path(files)


def deduplicated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One parsed document per order id."""
    return order_plan.distinct_orders(order_plan.parse_orders(landed_files(spark, source_dir)))


def silver_orders(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write and return the silver order headers."""
    lake = lake_for(spark, source_dir, lake_root)
    return lake.overwrite(order_plan.silver_orders(deduplicated_orders(spark, source_dir)), "silver", "orders")


def silver_order_items(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write and return the silver order items."""
    lake = lake_for(spark, source_dir, lake_root)
    return lake.overwrite(order_plan.silver_order_items(deduplicated_orders(spark, source_dir)),
                          "silver", "order_items")


def silver_order_rejects(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write and return the landed files that yield no order."""
    lake = lake_for(spark, source_dir, lake_root)
    parsed = order_plan.parse_orders(landed_files(spark, source_dir))
    return lake.overwrite(order_plan.order_rejects(parsed), "silver", "order_rejects")


def fact_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item rows of the deduplicated orders, carrying customer and timestamp."""
    return order_plan.order_item_rows(deduplicated_orders(spark, source_dir))


def build_fact(spark: SparkSession, source_dir: str, width: str = sales_plan.DEFAULT_WIDTH) -> DataFrame:
    """The gold sales fact as a DataFrame (not stored)."""
    lake_for(spark, source_dir)
    return sales_plan.sales_fact_from_items(fact_items(spark, source_dir), width)


def daily_sales_fact(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                     width: str = sales_plan.DEFAULT_WIDTH) -> DataFrame:
    """Write the gold sales fact and its rejects; return the stored fact.

    The item rows feed two outputs, so they are persisted once (spilling to
    disk when needed) instead of parsing the files twice.
    """
    lake = lake_for(spark, source_dir, lake_root)
    origin = fact_origin(spark, source_dir, width)
    items = fact_items(spark, source_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lake.overwrite(sales_plan.fact_rejects(items), "gold", "daily_sales_fact_rejects")
        fact = lake.overwrite(sales_plan.sales_fact_from_items(items, width), "gold", "daily_sales_fact")
    finally:
        items.unpersist()
    keep_origin(lake, "gold", "daily_sales_fact", origin)
    return fact


def fact_origin(spark: SparkSession, source_dir: str, width: str = sales_plan.DEFAULT_WIDTH) -> str:
    """What a fact is built from: its window width and the state of the order files."""
    return f"{width} {source_state(spark, source_dir, ORDER_FILES)}"


def stored_fact(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The stored sales fact, built first when there is none or the order files have changed since."""
    lake = lake_for(spark, source_dir, lake_root)
    if is_current(lake, "gold", "daily_sales_fact", fact_origin(spark, source_dir)):
        return lake.read("gold", "daily_sales_fact")
    return daily_sales_fact(spark, source_dir, lake_root)


def stored_silver(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored silver headers and items, both written from one parse if the order files have changed since."""
    lake = lake_for(spark, source_dir, lake_root)

    def build() -> None:
        orders = deduplicated_orders(spark, source_dir).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lake.overwrite(order_plan.silver_orders(orders), "silver", "orders")
            lake.overwrite(order_plan.silver_order_items(orders), "silver", "order_items")
        finally:
            orders.unpersist()

    items = refreshed(lake, "silver", "order_items", source_state(spark, source_dir, ORDER_FILES), build)
    return lake.read("silver", "orders"), items


def calendar_days(spark: SparkSession, orders: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """The silver calendar: every day from ``start`` to ``end``, and of the whole time that ``orders`` cover."""
    first, last = orders.agg(F.min("date_id"), F.max("date_id")).first()
    return dims.date_dim(spark, min(start, first or start), max(end, last or end))


def gold_date_dim(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write the silver calendar and publish the gold one, which the reports join."""
    lake = lake_for(spark, source_dir, lake_root)
    orders, _ = stored_silver(spark, source_dir, lake_root)
    return lake.overwrite(dims.gold_date_dim(lake.overwrite(calendar_days(spark, orders), "silver", "dates")), "gold", "date_dim")


def stored_date_dim(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The stored calendar, published again if the order files have changed."""
    return refreshed(lake_for(spark, source_dir, lake_root), "gold", "date_dim", source_state(spark, source_dir, ORDER_FILES),
                     lambda: gold_date_dim(spark, source_dir, lake_root))


def daily_sales_totals(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """True daily totals per customer, day and product from the stored silver tables."""
    return sales_plan.daily_sales(*stored_silver(spark, source_dir, lake_root))


def sales_reconciliation(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Daily totals of the order items beside the stored fact, per day."""
    fact = stored_fact(spark, source_dir, lake_root)
    return sales_plan.reconcile_sales(daily_sales_totals(spark, source_dir, lake_root), fact)


def global_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_plan.global_sales_totals(stored_fact(spark, source_dir))


def top_customers_by_sales(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return sales_plan.top_customers_by_sales(stored_fact(spark, source_dir), n)


def sales_by_category_month(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Sales per month and category, from the stored fact, products and calendar."""
    return sales_plan.sales_by_category_month(
        stored_fact(spark, source_dir, lake_root), stored_product_dim(spark, source_dir, lake_root),
        stored_date_dim(spark, source_dir, lake_root))


def weekend_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_plan.weekend_sales_share(stored_fact(spark, source_dir), stored_date_dim(spark, source_dir))


# -- late sales -----------------------------------------------------------------

def repair_late_sales(spark: SparkSession, source_dir: str, streamed: DataFrame, lateness: str = "2 minutes",
                      lake_root: str | None = None) -> DataFrame:
    """Add the orders that came too late for a streamed fact; returns the fact rows that hold one.

    An order is late if its first file came more than ``lateness`` after its
    order time.  The repaired fact is stored as ``gold.daily_sales_fact_repaired``
    and the rows returned, with their values before and after, beside it.
    """
    lake = lake_for(spark, source_dir, lake_root)
    late = F.col("arrived") > F.col("order_timestamp") + F.expr(f"INTERVAL {lateness}")
    items = fact_items(spark, source_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        affected = lake.overwrite(sales_plan.rows_with_late_orders(items, late), "gold", "late_sales_rows")
    finally:
        items.unpersist()
    corrections = lake.overwrite(sales_plan.late_corrections(streamed, affected), "gold", "late_sales_corrections")
    lake.overwrite(sales_plan.repaired_fact(streamed, affected), "gold", "daily_sales_fact_repaired")
    return corrections


# -- maintenance statements -----------------------------------------------------

def _store_text_fact(lake: Lake, fact: DataFrame) -> None:
    lake.overwrite(sales_plan.fact_with_text_date(fact), "gold", "daily_sales_fact_text")


def normalize_date_keys(spark: SparkSession, source_dir: str, fact: DataFrame,
                        lake_root: str | None = None) -> DataFrame:
    """Store ``fact`` as the text-keyed fact table, then rewrite its day keys in place."""
    lake = lake_for(spark, source_dir, lake_root)
    lake.overwrite(fact, "gold", "daily_sales_fact_text")
    table = lake.read("gold", "daily_sales_fact_text")
    return lake.overwrite(sales_plan.normalize_fact_date_keys(table), "gold", "daily_sales_fact_text")


def apply_retention(spark: SparkSession, source_dir: str, fact: DataFrame, cutoff: date | str = "2024-06-01",
                    lake_root: str | None = None) -> DataFrame:
    """Store ``fact`` as the text-keyed fact table, then delete rows dated before ``cutoff``."""
    lake = lake_for(spark, source_dir, lake_root)
    lake.overwrite(fact, "gold", "daily_sales_fact_text")
    table = lake.read("gold", "daily_sales_fact_text")
    return lake.overwrite(sales_plan.retention_delete(table, cutoff), "gold", "daily_sales_fact_text")


def fact_clone_period(spark: SparkSession, source_dir: str, month_map: Mapping[str, str] | None = None,
                      lake_root: str | None = None) -> DataFrame:
    """Build the text-keyed fact, then append copies of Nov/Dec 2024 as Jan/Feb 2025."""
    lake = lake_for(spark, source_dir, lake_root)
    _store_text_fact(lake, stored_fact(spark, source_dir, lake_root))
    return append_period_copies(lake, month_map)


def append_period_copies(lake: Lake, month_map: Mapping[str, str] | None = None) -> DataFrame:
    """Append copies of some months to the text-keyed fact table, once more on every call."""
    table = lake.read("gold", "daily_sales_fact_text")
    copies = sales_plan.clone_period(table, month_map)
    # The copies read the table they are appended to, so stage them first.
    staged = lake.overwrite(copies, "gold", "_clone_staging")
    return lake.append(staged, "gold", "daily_sales_fact_text")


def append_fact_rows(spark: SparkSession, source_dir: str, fact: DataFrame, rows: Sequence[Mapping[str, object]],
                     lake_root: str | None = None) -> DataFrame:
    """Store ``fact`` as a table of its own, then append literal rows cast to its column types.

    Refuses the whole insert, before writing, if any value does not cast or a
    row names an unknown column.
    """
    lake = lake_for(spark, source_dir, lake_root)
    stored = lake.overwrite(fact, "gold", "daily_sales_fact_extended")
    new_rows = sales_plan.insert_values(spark, stored.schema, rows)
    return lake.append(new_rows, "gold", "daily_sales_fact_extended")


def fact_rows_for_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The batch fact with a text day key."""
    return sales_plan.fact_with_text_date(stored_fact(spark, source_dir)).select(*sales_plan.FACT_COLUMNS)


def daily_sales_fact_rejects(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The items that the sales fact leaves out, as written beside it."""
    stored_fact(spark, source_dir, lake_root)
    return lake_for(spark, source_dir, lake_root).read("gold", "daily_sales_fact_rejects")

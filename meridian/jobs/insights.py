"""Jobs that answer questions about orders from the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.jobs import sales
from meridian.jobs.common import source_table
from meridian.jobs.masters import stored_customer_dim, stored_product_dim
from meridian.plans import insights

ALLOWED_MINUTES = (0, 1, 2, 5, 10, 30, 60, 360, 1440, 4320)


def products_bought_together(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Pairs of products by the number of orders that hold both; items without an order id are in no order."""
    _, items = sales.stored_silver(spark, source_dir, lake_root)
    baskets = items.filter("order_id is not null").groupBy("order_id").agg(F.collect_set("product_id").alias("product_ids"))
    return insights.products_bought_together(baskets)


def customer_retention_by_cohort(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """How many customers of each first-order month come back, and what they spend."""
    return insights.customer_retention_by_cohort(*sales.stored_silver(spark, source_dir, lake_root))


def customer_rfm_scores(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Customers scored by recency, frequency and amount of their orders."""
    return insights.customer_rfm_scores(*sales.stored_silver(spark, source_dir, lake_root))


def product_demand_forecast(spark: SparkSession, source_dir: str, month: str = "2025-12", lake_root: str | None = None) -> DataFrame:
    """Items of each product expected in a month, from the orders before it."""
    _, items = sales.stored_silver(spark, source_dir, lake_root)
    return insights.product_demand_forecast(items, month)


def sales_missing_dimensions(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Customers and products that sell but have no dimension row, with the sales that reports lose."""
    return insights.sales_missing_dimensions(
        sales.stored_fact(spark, source_dir, lake_root), stored_customer_dim(spark, source_dir, lake_root),
        stored_product_dim(spark, source_dir, lake_root), source_table(spark, source_dir, "products"))


def sales_stream_lateness(spark: SparkSession, source_dir: str, allowed_minutes: Sequence[int] = ALLOWED_MINUTES) -> DataFrame:
    """What the streaming sales fact would lose at each allowed lateness, judged by the files that have arrived."""
    orders = sales.fact_items(spark, source_dir).groupBy("order_id", "order_timestamp", "arrived").agg(F.sum("line_total").alias("amount"))
    return insights.sales_stream_lateness(orders, allowed_minutes)

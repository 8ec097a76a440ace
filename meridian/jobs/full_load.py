"""Loading the whole order lake anew: bronze from the sources, silver from bronze, gold from silver."""

from __future__ import annotations

import functools

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.jobs import masters, sales
from meridian.jobs.common import lake_for, source_table
from meridian.operators.relational import stamp_audit
from meridian.plans import dims
from meridian.plans import orders as order_plan
from meridian.plans import sales as sales_plan
from meridian.streaming.flows import one_listing_per_path

TABLES = {
    "bronze": ["customers", "product", "product_subcategory", "product_category", "orders"],
    "silver": ["customers", "product", "product_subcategory", "product_category", "orders", "order_items", "dates"],
    "gold": ["customer_dim", "product_dim", "date_dim", "daily_sales_fact"],
}


def order_lake_full_load(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Replace every table of the order lake; returns one row per table with its rows and latest load time."""
    lake = lake_for(spark, source_dir, lake_root)

    for source, name in masters.MASTER_TABLES.items():
        lake.overwrite(dims.layer_snapshot(source_table(spark, source_dir, source), "bronze"), "bronze", name)
    files = source_table(spark, source_dir, sales.ORDER_FILES).withColumnRenamed("content", "order_json")
    lake.overwrite(stamp_audit(one_listing_per_path(files), "bronze", order_plan.PROCESS_ID), "bronze", "orders")

    for name in masters.MASTER_TABLES.values():
        lake.overwrite(dims.restamp(lake.read("bronze", name), "silver"), "silver", name)
    documents = order_plan.distinct_orders(order_plan.parse_orders(lake.read("bronze", "orders"))).persist(StorageLevel.MEMORY_AND_DISK)
    orders = lake.overwrite(order_plan.silver_orders(documents), "silver", "orders")
    items = lake.overwrite(order_plan.silver_order_items(documents), "silver", "order_items")
    documents.unpersist()
    dates = lake.overwrite(sales.calendar_days(spark, orders), "silver", "dates")

    lake.overwrite(dims.customer_dim(lake.read("silver", "customers")), "gold", "customer_dim")
    lake.overwrite(dims.product_dim(*(lake.read("silver", t) for t in ("product", "product_subcategory", "product_category"))), "gold", "product_dim")
    lake.overwrite(dims.gold_date_dim(dates), "gold", "date_dim")
    lake.overwrite(sales_plan.sales_fact(orders, items), "gold", "daily_sales_fact")

    return functools.reduce(DataFrame.unionByName, [
        lake.read(layer, name).agg(F.count("*").alias("row_count"), F.max(f"{layer}_load_ts").alias("last_load_ts"))
        .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count", F.lit(order_plan.PROCESS_ID).alias("process_id"),
                "last_load_ts", F.current_timezone().alias("time_zone"))
        for layer, names in TABLES.items() for name in names])

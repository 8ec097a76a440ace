"""Master-data jobs: bronze snapshots of the operational tables, their silver
refreshes, and the gold customer and product dimensions.

Each job replaces its layer table completely, so a rerun gives the same rows.
Silver reads bronze and gold reads silver; a missing lower layer is built
first.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.jobs.common import lake_for, refreshed, source_state, source_table
from meridian.plans.dims import CUSTOMER_HISTORY_SCHEMA, apply_customer_load, customer_dim, layer_snapshot, product_dim, restamp
from meridian.plans.orders import PROCESS_ID
from meridian.sources.lake import Lake

# Source tables of the operational database and the names of their layer tables.
MASTER_TABLES = {
    "shop_customers": "customers",
    "products": "product",
    "product_subcategories": "product_subcategory",
    "product_categories": "product_category",
}

CUSTOMER_HISTORY = "customer_dim_history"


def bronze_snapshot(spark: SparkSession, source_dir: str, source: str, lake_root: str | None = None,
                    process_id: str = PROCESS_ID, load_ts: datetime | None = None) -> DataFrame:
    """Full bronze snapshot of one source table: drop ``load_ts``, stamp, overwrite."""
    lake = lake_for(spark, source_dir, lake_root)
    snap = layer_snapshot(source_table(spark, source_dir, source), "bronze", ("load_ts",), process_id, load_ts)
    return lake.overwrite(snap, "bronze", MASTER_TABLES[source])


def silver_refresh(spark: SparkSession, source_dir: str, source: str, lake_root: str | None = None,
                   process_id: str = PROCESS_ID, load_ts: datetime | None = None) -> DataFrame:
    """Silver copy of a bronze snapshot with the stamp swapped; no cleaning."""
    lake = lake_for(spark, source_dir, lake_root)
    name = MASTER_TABLES[source]
    snapshot = bronze_snapshot(spark, source_dir, source, lake_root, process_id)
    return lake.overwrite(restamp(snapshot, "silver", process_id, load_ts), "silver", name)


def _silver(spark: SparkSession, source_dir: str, source: str, lake: Lake, lake_root: str | None) -> DataFrame:
    """The stored silver table, refreshed if its source has changed."""
    return refreshed(lake, "silver", MASTER_TABLES[source], source_state(spark, source_dir, source),
                     lambda: silver_refresh(spark, source_dir, source, lake_root))


def bronze_customers_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_snapshot(spark, source_dir, "shop_customers")


def bronze_products_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_snapshot(spark, source_dir, "products")


def bronze_subcategories_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_snapshot(spark, source_dir, "product_subcategories")


def bronze_categories_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_snapshot(spark, source_dir, "product_categories")


def silver_customers_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_refresh(spark, source_dir, "shop_customers")


def silver_products_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_refresh(spark, source_dir, "products")


def silver_subcategories_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_refresh(spark, source_dir, "product_subcategories")


def silver_categories_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_refresh(spark, source_dir, "product_categories")


def gold_customer_dim(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                      process_id: str = PROCESS_ID, load_ts: datetime | None = None) -> DataFrame:
    """Publish the customer dimension from the silver customers."""
    lake = lake_for(spark, source_dir, lake_root)
    customers = _silver(spark, source_dir, "shop_customers", lake, lake_root)
    return lake.overwrite(customer_dim(customers, process_id, load_ts), "gold", "customer_dim")


def product_dimension(spark: SparkSession, source_dir: str, lake: Lake, lake_root: str | None = None,
                      process_id: str = PROCESS_ID, load_ts: datetime | None = None) -> DataFrame:
    """The flattened product dimension from the silver master tables (not stored)."""
    return product_dim(
        _silver(spark, source_dir, "products", lake, lake_root),
        _silver(spark, source_dir, "product_subcategories", lake, lake_root),
        _silver(spark, source_dir, "product_categories", lake, lake_root),
        process_id, load_ts,
    )


def gold_product_dim(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                     process_id: str = PROCESS_ID, load_ts: datetime | None = None) -> DataFrame:
    """Publish the product dimension: product, subcategory and category in one row."""
    lake = lake_for(spark, source_dir, lake_root)
    return lake.overwrite(product_dimension(spark, source_dir, lake, lake_root, process_id, load_ts),
                          "gold", "product_dim")


def stored_product_dim(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The stored product dimension, published again if one of its sources has changed."""
    state = source_state(spark, source_dir, "products", "product_subcategories", "product_categories")
    return refreshed(lake_for(spark, source_dir, lake_root), "gold", "product_dim", state,
                     lambda: gold_product_dim(spark, source_dir, lake_root))


def stored_customer_dim(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The stored customer dimension, published again if its source has changed."""
    return refreshed(lake_for(spark, source_dir, lake_root), "gold", "customer_dim", source_state(spark, source_dir, "shop_customers"),
                     lambda: gold_customer_dim(spark, source_dir, lake_root))


def add_customer_load(spark: SparkSession, source_dir: str, customers: DataFrame, day: date | str, lake_root: str | None = None) -> DataFrame:
    """Apply the full customer load of ``day`` to the stored history, and return the history.

    A load older than the last change is refused, since later versions would rest on it.
    """
    lake = lake_for(spark, source_dir, lake_root)
    history = lake.read("gold", CUSTOMER_HISTORY) if lake.exists("gold", CUSTOMER_HISTORY) else spark.createDataFrame([], CUSTOMER_HISTORY_SCHEMA)
    last = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if last is not None and str(day) < str(last):
        raise ValueError(f"the customer history already holds changes of {last}; the load of {day} comes too late")
    return lake.overwrite(apply_customer_load(history, customers, day), "gold", CUSTOMER_HISTORY)


def customer_dim_history(spark: SparkSession, source_dir: str, loads: Sequence[tuple[str, DataFrame]], lake_root: str | None = None) -> DataFrame:
    """Build the customer history anew from full loads, each with its day, oldest first."""
    history = lake_for(spark, source_dir, lake_root).overwrite(spark.createDataFrame([], CUSTOMER_HISTORY_SCHEMA), "gold", CUSTOMER_HISTORY)
    for day, customers in loads:
        history = add_customer_load(spark, source_dir, customers, day, lake_root)
    return history

"""Master-data snapshots (bronze, silver) and the gold dimensions.

Snapshots copy a source table row for row, swap its load time for a layer
stamp and replace the layer table.  The product dimension flattens product ->
subcategory -> category with inner joins; the two parent tables are tiny and
fixed in size, so Spark broadcasts them and the product table is never
shuffled.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.scalars import day_key, flag_in
from meridian.operators.relational import flatten_hierarchy, stamp_audit
from meridian.plans.orders import PROCESS_ID


def layer_snapshot(source: DataFrame, layer: str, drop: tuple[str, ...] = ("load_ts",),
                   process_id: str = PROCESS_ID, load_ts: datetime | None = None) -> DataFrame:
    """Copy every row unchanged, drop the source stamps, add ``process_id`` and ``<layer>_load_ts``."""
    kept = source.drop(*[c for c in drop if c in source.columns])
    return stamp_audit(kept, layer, process_id, load_ts)


def restamp(bronze: DataFrame, to_layer: str, process_id: str = PROCESS_ID,
            load_ts: datetime | None = None) -> DataFrame:
    """A lower layer's snapshot with its layer stamp swapped for ``to_layer``'s; no cleaning."""
    stamps = [c for c in bronze.columns if c.endswith("_load_ts") or c == "process_id"]
    return layer_snapshot(bronze, to_layer, tuple(stamps), process_id, load_ts)


def customer_dim(customers: DataFrame, process_id: str = PROCESS_ID, load_ts: datetime | None = None) -> DataFrame:
    """Customer id, name and email, renamed from the customer master and stamped."""
    renamed = customers.select(
        "customer_id", F.col("customer_name").alias("name"), F.col("customer_email").alias("email")
    )
    return stamp_audit(renamed, "gold", process_id, load_ts)


CUSTOMER_HISTORY_SCHEMA = "customer_id bigint, version int, name string, email string, valid_from date, valid_to date, is_current boolean"


def apply_customer_load(history: DataFrame, customers: DataFrame, day: date | str) -> DataFrame:
    """The customer history after the full load of ``day``, which is not older than any before.

    A version holds from the load that brought it to the first later one in which
    the customer is missing or has another name or email.  Applying the load of a
    day again replaces what that day changed.  Of rows that share an id in a load,
    the smallest name and email count.
    """
    today = F.lit(str(day)).cast("date")
    kept = history.filter(F.col("valid_from") < today).withColumn("valid_to", F.when(F.col("valid_to") < today, F.col("valid_to")))
    load = customers.groupBy("customer_id").agg(F.min(F.struct(F.col("customer_name").alias("name"), F.col("customer_email").alias("email"))).alias("details"))
    rows = kept.drop("is_current").unionByName(load.select("customer_id", "details.*", today.alias("valid_from")), allowMissingColumns=True) \
        .withColumn("details", F.struct("name", "email"))
    by_day = Window.partitionBy("customer_id").orderBy("valid_from")
    around = rows.withColumns({"following": F.lead("details").over(by_day),
                               "previous": F.lag(F.struct("version", "valid_to", "details")).over(by_day)})
    loaded, current = F.col("version").isNull(), F.col("valid_to").isNull()
    unchanged = F.col("previous").isNotNull() & F.col("previous.valid_to").isNull() & F.col("previous.details").eqNullSafe(F.col("details"))
    ends = ~loaded & current & ~F.col("following").eqNullSafe(F.col("details"))
    return around.filter(~(loaded & unchanged)).select(
        "customer_id", F.coalesce("version", F.coalesce("previous.version", F.lit(0)) + 1).alias("version"), "name", "email", "valid_from",
        F.when(ends, today).otherwise(F.col("valid_to")).alias("valid_to"), (current & ~ends).alias("is_current"))


PRODUCT_DIM_COLUMNS = [
    "product_id", "product_name", "product_subcat_id", "subcategory_name", "category_id",
    "category_name", "category_desc",
]


def product_dim(product: DataFrame, subcategory: DataFrame, category: DataFrame,
                process_id: str = PROCESS_ID, load_ts: datetime | None = None) -> DataFrame:
    """One row per product whose subcategory and category both exist."""
    flat = flatten_hierarchy(
        product.select("product_id", "product_name", "product_subcat_id"),
        [
            (subcategory.select("product_subcat_id", "subcategory_name", "category_id"), "product_subcat_id"),
            (category.select("category_id", "category_name", "category_desc"), "category_id"),
        ],
    )
    return stamp_audit(flat.select(*PRODUCT_DIM_COLUMNS), "gold", process_id, load_ts)


def date_dim(spark: SparkSession, start: date | str, end: date | str, process_id: str = PROCESS_ID,
             load_ts: datetime | None = None, layer: str = "silver") -> DataFrame:
    """Every day of an inclusive range with its calendar attributes.

    ``date_id`` is yyyyMMdd; ``day_of_week`` counts Sunday as 1; ``month`` is
    two-digit text; ``is_weekend`` is 1 on Saturday and Sunday.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("date")
    )
    cal = days.select(
        "date",
        day_key("date").alias("date_id"),
        F.dayofweek("date").alias("day_of_week"),
        F.date_format("date", "MM").alias("month"),
        F.year("date").alias("year"),
        F.date_format("date", "yyyy-MM").alias("yyyy_mm"),
        F.quarter("date").alias("quarter"),
    ).withColumn("is_weekend", flag_in("day_of_week", [1, 7]))
    return stamp_audit(cal, layer, process_id, load_ts)


def gold_date_dim(silver_dates: DataFrame, process_id: str = PROCESS_ID, load_ts: datetime | None = None) -> DataFrame:
    """The silver calendar, its silver stamp kept, plus a gold stamp."""
    ts = F.lit(load_ts).cast("timestamp") if load_ts is not None else F.current_timestamp()
    return silver_dates.withColumns({"process_id": F.lit(process_id), "gold_load_ts": ts})

"""Global order over large tables: ranks and running values without a window in one task.

Rows are dealt into ranges of the order.  A window then runs within each range,
and one small row per range carries what the earlier ones hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import checkpoint_root


def in_ranges(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` with ``range_no``, which rises with the order; rows that tie in it share a range."""
    checkpoint_root(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *order).withColumn("range_no", F.spark_partition_id()).checkpoint()


def global_rank(df: DataFrame, *order: Column | str, rank: str = "rank") -> DataFrame:
    """Add ``rank``, from 1 without gaps, by an order in which no two rows tie."""
    ranged = in_ranges(df, *order)
    sizes = ranged.groupBy("range_no").count()
    before = F.sum("count").over(Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("range_no", F.coalesce(before, F.lit(0)).alias("earlier_rows"))
    place = F.row_number().over(Window.partitionBy("range_no").orderBy(*order))
    return ranged.join(offsets, "range_no").withColumn(rank, place + F.col("earlier_rows")).drop("range_no", "earlier_rows")


def largest_before(df: DataFrame, by: str, value: str, output: str) -> DataFrame:
    """Add the largest ``value`` among all rows with a strictly smaller ``by``, null if there is none."""
    per = in_ranges(df.groupBy(by).agg(F.max(value).alias("largest")), by)
    tops = per.groupBy("range_no").agg(F.max("largest").alias("top"))
    earlier = tops.select("range_no", F.max("top").over(Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)).alias("top"))
    inside = F.max("largest").over(Window.partitionBy("range_no").orderBy(by).rowsBetween(Window.unboundedPreceding, -1))
    before = per.withColumn("inside", inside).join(earlier, "range_no").select(by, F.greatest("inside", "top").alias(output))
    return df.join(before, by)


def count_before(df: DataFrame, by: str, output: str) -> DataFrame:
    """Add how many rows have a strictly smaller ``by``; rows with a null ``by`` are left out.

    Equal values are counted together first, so a value that many rows share is one row in its range.
    """
    per = in_ranges(df.filter(F.col(by).isNotNull()).groupBy(by).agg(F.count("*").alias("alike")), by)
    running = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = per.groupBy("range_no").agg(F.sum("alike").alias("held")).select("range_no", F.sum("held").over(running.orderBy("range_no")).alias("earlier"))
    inside = F.sum("alike").over(running.partitionBy("range_no").orderBy(by))
    before = per.withColumn("inside", inside).join(earlier, "range_no") \
        .select(by, (F.coalesce("inside", F.lit(0)) + F.coalesce("earlier", F.lit(0))).alias(output))
    return df.join(before, by)

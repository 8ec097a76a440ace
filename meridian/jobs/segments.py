"""Segmentation and outlier jobs over card holders and their transactions.

The points are derived from the tables with Spark: per-holder spend and
visit rates for k-means, and (amount, days since 2022-01-01) per
transaction for DBSCAN and the isolation forest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.scalars import read_date
from meridian.jobs.common import lake_for, source_table
from meridian.models.clustering import kmeans_best_of
from meridian.models.density import dbscan
from meridian.models.outliers import fit_isolation_forest, score_isolation_forest

# Months covered by the transaction history (2022 to 2024), used to turn totals into monthly rates.
HISTORY_MONTHS = 36
DAY_ZERO = "2022-01-01"


def spend_points(txns: DataFrame) -> DataFrame:
    """Per holder: monthly spend (readable amounts) and monthly visits."""
    return txns.groupBy("customer_id").agg(
        (F.coalesce(F.sum(F.col("amount").try_cast("double")), F.lit(0.0)) / HISTORY_MONTHS).alias("monthly_spend"),
        (F.count(F.lit(1)) / HISTORY_MONTHS).alias("visits_per_month"),
    )


def transaction_points(txns: DataFrame) -> DataFrame:
    """Transactions with a readable amount: x = amount, y = days since the start of the history."""
    return txns.select(
        "transaction_id",
        F.col("amount").try_cast("double").alias("x"),
        F.datediff(read_date("transaction_date"), F.lit(DAY_ZERO).cast("date")).cast("double").alias("y"),
    ).filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def customer_spend_kmeans(spark: SparkSession, source_dir: str, k: int = 2, starts: int = 10) -> DataFrame:
    """Two spend segments, best of ten k-means starts; every holder labelled, with the cost."""
    lake_for(spark, source_dir)
    points = spend_points(source_table(spark, source_dir, "card_transactions"))
    model, cost, assembled = kmeans_best_of(points, ["monthly_spend", "visits_per_month"], k=k, starts=starts)
    return model.transform(assembled).select(
        "customer_id", F.col("prediction").cast("int").alias("cluster"), F.lit(float(cost)).alias("cost"))


def transaction_dbscan(spark: SparkSession, source_dir: str, eps: float = 10.0, min_samples: int = 2) -> DataFrame:
    """Density clusters of distinct transactions by amount and day; noise is '-1'."""
    lake_for(spark, source_dir)
    pts = transaction_points(source_table(spark, source_dir, "card_transactions")) \
        .dropDuplicates(["transaction_id"])
    out = dbscan(pts.select(F.col("transaction_id").alias("id"), "x", "y"), eps, min_samples)
    return out.select(F.col("id").alias("transaction_id"), "cluster")


def transaction_isolation_forest(spark: SparkSession, source_dir: str, n_trees: int = 10, seed: int = 5) -> DataFrame:
    """Isolation-forest score and flag (−1 outlier, 1 normal) for every transaction row."""
    lake_for(spark, source_dir)
    pts = transaction_points(source_table(spark, source_dir, "card_transactions"))
    forest = fit_isolation_forest(pts, ["x", "y"], n_trees=n_trees, seed=seed, row_id=["transaction_id", "x", "y"])
    return score_isolation_forest(pts, forest).select("transaction_id", "score", "anomaly")

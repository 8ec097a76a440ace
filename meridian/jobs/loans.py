"""Loan jobs: feature table, default rates and the stratified split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.jobs.common import lake_for, source_table
from meridian.operators.features import write_feature_table
from meridian.plans import loans as plan

FEATURE_TABLE = "loan_features"
DESCRIPTION = "Loan application features: numeric inputs and six categorical columns indexed by frequency."


def loan_features(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Build, check and replace the keyed loan feature table."""
    lake = lake_for(spark, source_dir, lake_root)
    features, _ = plan.loan_features(source_table(spark, source_dir, "loan_applications"))
    return write_feature_table(lake, features, FEATURE_TABLE, [plan.KEY], DESCRIPTION, label=plan.LABEL)


def loan_default_rate_by_employment(spark: SparkSession, source_dir: str) -> DataFrame:
    lake_for(spark, source_dir)
    return plan.default_rate_by_employment(source_table(spark, source_dir, "loan_applications"))


def loan_stratified_split(spark: SparkSession, source_dir: str, test_size: float = 0.2, seed: int = 42,
                          lake_root: str | None = None) -> DataFrame:
    features = loan_features(spark, source_dir, lake_root)
    return plan.stratified_split(source_table(spark, source_dir, "loan_applications"), features, test_size, seed)

"""Churn feature jobs over card holders, their transactions and service contacts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meridian.jobs.common import lake_for, source_table
from meridian.operators.features import training_set, write_feature_table
from meridian.plans import churn as plan

FEATURE_TABLE = "customers_features"
DESCRIPTION = ("Churn features per card holder: encoded card tier, gender flags and eight features "
               "scaled by their standard deviation.")


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (source_table(spark, source_dir, "card_customers"), source_table(spark, source_dir, "card_transactions"),
            source_table(spark, source_dir, "service_contacts"))


def churn_customers_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    lake_for(spark, source_dir)
    return plan.customers_clean(source_table(spark, source_dir, "card_customers"))


def churn_transaction_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    lake_for(spark, source_dir)
    return plan.transaction_summary(source_table(spark, source_dir, "card_transactions"))


def churn_interaction_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    lake_for(spark, source_dir)
    return plan.interaction_summary(source_table(spark, source_dir, "service_contacts"))


def churn_rate_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    lake_for(spark, source_dir)
    return plan.churn_rate_by_tier(source_table(spark, source_dir, "card_customers"))


def churn_features(spark: SparkSession, source_dir: str, as_of: date | str | None = None,
                   lake_root: str | None = None) -> DataFrame:
    """Build, check and replace the keyed churn feature table."""
    lake = lake_for(spark, source_dir, lake_root)
    features = plan.churn_features(*_inputs(spark, source_dir), as_of)
    return write_feature_table(lake, features, FEATURE_TABLE, [plan.KEY], DESCRIPTION, label=plan.LABEL)


def churn_training_set(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Every holder's label with its features looked up by key; the key excluded."""
    features = churn_features(spark, source_dir, lake_root=lake_root)
    labels = plan.churn_labels(source_table(spark, source_dir, "card_customers"))
    return training_set(labels, [(features, plan.KEY)], exclude=[plan.KEY])

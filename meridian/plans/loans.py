"""Loan applications: the keyed loan feature table, default rates and the
stratified train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.operators.features import index_strings, split_stratified

KEY = "LoanID"
LABEL = "IsDefault"
NUMERIC = ["Age", "Income", "LoanAmount", "CreditScore", "MonthsEmployed", "NumCreditLines", "InterestRate",
           "LoanTerm", "DTIRatio"]
CATEGORICAL = ["HasCoSigner", "HasDependents", "HasMortgage", "MaritalStatus", "EmploymentType", "Education"]
FEATURE_COLUMNS = [KEY, *NUMERIC, *[f"{c}_idx" for c in CATEGORICAL]]


def loan_features(loans: DataFrame):
    """Label dropped, incomplete rows dropped, six categoricals indexed by frequency.

    Returns the feature frame and the fitted indexer.
    """
    complete = loans.drop(LABEL).dropna(how="any")
    indexed, model = index_strings(complete, CATEGORICAL)
    return indexed.select(*FEATURE_COLUMNS), model


def default_rate_by_employment(loans: DataFrame) -> DataFrame:
    out = loans.groupBy("EmploymentType").agg(
        F.count(F.lit(1)).alias("applications"), F.count_if(F.col(LABEL) == 1).alias("defaults")
    )
    return out.withColumn("default_rate", F.col("defaults") / F.col("applications"))


def stratified_split(loans: DataFrame, features: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Labelled loans that have features, each marked 'train' or 'test' per class."""
    rows = loans.select(KEY, LABEL).join(features.select(KEY), KEY, "left_semi")
    return split_stratified(rows, KEY, LABEL, test_size, seed).select(KEY, LABEL, "split")

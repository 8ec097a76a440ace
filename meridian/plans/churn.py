"""Card-holder churn: cleaned holders, per-holder transaction and service
summaries, and the keyed churn feature table.

Aggregates are computed per customer before they are joined to the holders,
so each join is one row per key on both sides; the summary of a holder with
a tenth of all transactions is reduced map-side before it is shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.scalars import days_since, ordinal_encode, range_midpoint, read_date
from meridian.operators.features import impute_mean, one_hot_encode, scale_columns
from meridian.operators.relational import attach_aggregates, sanitize_column_names

CLEAN_COLUMNS = ["customer_id", "age", "credit_score", "gender", "card_tier", "income_range", "join_date", "is_churn"]
# Card tiers in ascending order; the position is the encoded value.
CARD_TIERS = ["Basic", "Silver", "Gold", "Platinum"]
# Gender values and the flag column each one sets.
GENDER_FLAGS = {"Female": "gender_female", "Male": "gender_male", "Other": "gender_other"}
SCALED_INPUTS = [
    "age", "credit_score", "income_avg", "customer_tenure", "total_spent", "txn_count", "avg_satisfaction",
    "complaint_count",
]
FEATURE_COLUMNS = (
    ["customer_id", "card_tier_encoded", *GENDER_FLAGS.values()] + [f"scaled_{c}" for c in SCALED_INPUTS]
)
LABEL = "is_churn"
KEY = "customer_id"


def customers_clean(customers: DataFrame) -> DataFrame:
    """Missing age and credit score take their truncated means (over all rows), then
    holders without an income range are dropped."""
    typed = sanitize_column_names(customers).withColumns({
        "age": F.col("age").try_cast("int"), "credit_score": F.col("credit_score").try_cast("int"),
    })
    filled = impute_mean(typed, ["age", "credit_score"], truncate=True)
    return filled.filter(F.col("income_range").isNotNull()).select(*CLEAN_COLUMNS)


def transaction_summary(txns: DataFrame) -> DataFrame:
    """Per holder: total of readable amounts (credits and debits both add) and count of ids."""
    return sanitize_column_names(txns).groupBy("customer_id").agg(
        F.sum(F.col("amount").try_cast("double")).alias("total_spent"),
        F.count("transaction_id").alias("txn_count"),
    )


SPEND_FEATURES = ["usual_count", "extra_count", "usual_spend", "extra_spend"]


def spend_by_year(customers: DataFrame, txns: DataFrame, year: int) -> DataFrame:
    """Every holder's spend in ``year``, with what is known from the transactions of the year before.

    The earlier year's count and spend are each split at the value that 99 of 100
    holders stay below.  A linear model can so follow the few that buy all the
    time without taking the chance ups and downs of all others for habits.
    """
    dated = sanitize_column_names(txns).withColumns({"year": F.year(read_date("transaction_date")), "amount": F.col("amount").try_cast("double")}) \
        .filter(F.col("year").isin(year - 1, year))
    past = F.col("year") == year - 1
    summary = dated.groupBy("customer_id").agg(F.sum(F.when(past, F.col("amount"))).alias("past_spend"), F.count_if(past).cast("double").alias("past_count"),
                                               F.sum(F.when(~past, F.col("amount"))).alias("spend"))
    holders = attach_aggregates(sanitize_column_names(customers).select("customer_id"), summary, KEY, fill=0)
    usual = holders.agg(*[F.coalesce(F.percentile_approx(f"past_{c}", 0.99), F.lit(0.0)).alias(c) for c in ("count", "spend")]).first()
    return holders.withColumns({name: value for c in ("count", "spend") for name, value in (
        (f"usual_{c}", F.least(f"past_{c}", F.lit(usual[c]))), (f"extra_{c}", F.greatest(F.col(f"past_{c}") - usual[c], F.lit(0.0))))})


def interaction_summary(contacts: DataFrame) -> DataFrame:
    """Per holder: mean satisfaction score and the number of 'Complaint' contacts (case matters)."""
    return sanitize_column_names(contacts).groupBy("customer_id").agg(
        F.avg(F.col("satisfaction_score").try_cast("double")).alias("avg_satisfaction"),
        F.count_if(F.col("reason") == F.lit("Complaint")).alias("complaint_count"),
    )


def churn_features(customers: DataFrame, txns: DataFrame, contacts: DataFrame,
                   as_of: date | str | None = None) -> DataFrame:
    """One row per cleaned holder: encoded tier, gender flags and eight scaled features."""
    as_of_col = F.lit(str(as_of)).cast("date") if as_of is not None else F.current_date()
    base = customers_clean(customers)
    base = attach_aggregates(base, transaction_summary(txns), KEY, fill=0)
    base = attach_aggregates(base, interaction_summary(contacts), KEY, fill=0)
    derived = base.withColumns({
        "income_avg": range_midpoint("income_range"),
        "customer_tenure": days_since(read_date("join_date"), as_of_col),
        "card_tier_encoded": ordinal_encode("card_tier", CARD_TIERS),
    })
    derived = one_hot_encode(derived, "gender", GENDER_FLAGS)
    return scale_columns(derived, SCALED_INPUTS).select(*FEATURE_COLUMNS)


def churn_rate_by_tier(customers: DataFrame) -> DataFrame:
    """Holders, churned holders and churn rate per card tier (NULL is its own tier)."""
    out = customers.groupBy("card_tier").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("is_churn") == F.lit("1")).alias("churned")
    )
    return out.withColumn("churn_rate", F.col("churned") / F.col("customers"))


def churn_labels(customers: DataFrame) -> DataFrame:
    """Every holder's key and churn label as an integer."""
    return customers.select(KEY, F.col(LABEL).try_cast("int").alias(LABEL))

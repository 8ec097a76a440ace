"""Forecasts of demand and of customer value use the past only and beat the last value; customer loads build up a history."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from meridian.jobs import insights, masters, modeling, sales
from meridian.jobs.common import source_table
from meridian.plans.insights import product_demand_forecast


def test_demand_forecast_beats_last_month_and_ignores_the_future(spark, scratch):
    src, root = data_dir("sf0.01"), f"{scratch}/forecast-lake"
    forecast = insights.product_demand_forecast(spark, src, lake_root=root)
    rows = forecast.collect()
    assert len({r.product_id for r in rows}) == len(rows) > 400 and all(r.forecast_items >= 0 for r in rows)
    assert sum((r.forecast_items - float(r.actual_items)) ** 2 for r in rows) < sum(float(r.previous_items - r.actual_items) ** 2 for r in rows)
    _, items = sales.stored_silver(spark, src, root)
    future = F.col("order_timestamp") >= "2025-12-01"
    changed = items.withColumn("quantity", F.when(future, "999").otherwise(F.col("quantity")))
    assert {r.product_id: r.forecast_items for r in product_demand_forecast(changed, "2025-12").collect()} == \
        pytest.approx({r.product_id: r.forecast_items for r in rows})


def test_demand_of_odd_items(spark):
    items = spark.createDataFrame([  # made-up items
        ("a", " 3 ", "2025-11-02"), ("a", "x", "2025-11-30"), ("a", "2", "2025-12-31"), ("b", None, "2024-01-01"), ("new", "5", "2025-12-01"),
        (None, "5", "2025-11-01"), ("a", "5", None)], "product_id string, quantity string, day string").withColumn("order_timestamp", F.to_timestamp("day"))
    found = {r.product_id: r for r in product_demand_forecast(items, "2025-12").collect()}
    assert {k: (r.previous_items, r.actual_items) for k, r in found.items()} == {"a": (3, 2), "b": (0, 0)}
    assert found["a"].forecast_items >= found["b"].forecast_items >= 0
    assert product_demand_forecast(items.limit(0), "2025-12").isEmpty()


def test_customer_value_beats_last_year_and_ignores_the_year_itself(spark, scratch):
    src, root = data_dir("sf0.01"), f"{scratch}/value-lake"
    rows = modeling.customer_lifetime_value(spark, src, lake_root=root).collect()
    assert len(rows) == source_table(spark, src, "card_customers").count() and min(r.predicted_spend for r in rows) >= 0
    actual = sum(r.actual_spend for r in rows)
    assert abs(sum(r.predicted_spend for r in rows) - actual) < 0.2 * actual
    assert sum(abs(r.predicted_spend - r.actual_spend) for r in rows) <= 0.85 * sum(abs(r.past_spend - r.actual_spend) for r in rows)
    source_table(spark, src, "card_transactions").filter("transaction_date < '2024'").write.parquet(f"{scratch}/past/card_transactions.parquet")
    source_table(spark, src, "card_customers").withColumn("is_churn", F.lit("0")).write.parquet(f"{scratch}/past/card_customers.parquet")
    past = modeling.customer_lifetime_value(spark, f"{scratch}/past", lake_root=root).collect()
    assert {r.customer_id: r.predicted_spend for r in past} == pytest.approx({r.customer_id: r.predicted_spend for r in rows}, rel=0.05)


def test_customer_history_keeps_gaps_and_repeats_nothing(spark, scratch):
    def load(*rows):
        return spark.createDataFrame(rows, "customer_id long, customer_name string, customer_email string")

    src, root = f"{scratch}/history", f"{scratch}/history-lake"
    last = load((1, "Ann", None), (2, "Bo", "b"), (2, "Bo", "b"), (3, "cy", "c"))
    loads = [("2025-01-01", load((1, "Ann", None), (2, "Bo", "b"), (3, "Cy", "c"))), ("2025-02-01", load((1, "Ann", None), (3, "Cy", "c"))), ("2025-03-01", last)]
    found = masters.customer_dim_history(spark, src, loads, root)
    jan, feb, mar = date(2025, 1, 1), date(2025, 2, 1), date(2025, 3, 1)
    expected = [(1, 1, "Ann", None, jan, None, True), (2, 1, "Bo", "b", jan, feb, False), (2, 2, "Bo", "b", mar, None, True),
                (3, 1, "Cy", "c", jan, mar, False), (3, 2, "cy", "c", mar, None, True)]
    assert [tuple(r) for r in found.orderBy("customer_id", "version").collect()] == expected
    again = masters.add_customer_load(spark, src, last, "2025-03-01", root)
    assert [tuple(r) for r in again.orderBy("customer_id", "version").collect()] == expected
    with pytest.raises(ValueError):
        masters.add_customer_load(spark, src, last, "2025-02-01", root)

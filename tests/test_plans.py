"""Physical plans: relational paths stay in the JVM, filters and projections
reach the scans, and no window collects unbounded data into one partition."""

from __future__ import annotations

import pytest

from conftest import data_dir
from meridian.jobs import churn, sales, staff


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [sales.build_fact, sales.daily_sales_totals, sales.sales_reconciliation,
                                 staff.employee_details, churn.churn_transaction_summary,
                                 churn.churn_interaction_summary])
def test_no_python_in_relational_plans(spark, job):
    plan = _plan(job(spark, data_dir()))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert "SinglePartition" not in plan


def test_fact_scan_reads_only_needed_columns(spark):
    plan = _plan(sales.build_fact(spark, data_dir()))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "order_files" in line]
    assert scans
    for line in scans:
        assert "length" not in line.split("ReadSchema:")[1]


def _order_scans(df) -> int:
    final = _plan(df).split("== Initial Plan ==")[0]
    return sum("FileScan parquet" in line and "order_files" in line for line in final.split("\n"))


@pytest.mark.parametrize("report", [sales.global_sales_totals, sales.top_customers_by_sales, sales.sales_by_category_month,
                                    sales.weekend_sales_share, sales.daily_sales_totals, sales.sales_reconciliation])
def test_reports_read_stored_tables(spark, report):
    assert _order_scans(report(spark, data_dir())) == 0

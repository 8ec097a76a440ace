"""Staff jobs over the two-branch employee file and the job history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meridian.jobs.common import lake_for, source_table
from meridian.plans import employees as plan


def employees_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    lake_for(spark, source_dir)
    return plan.employees_typed(source_table(spark, source_dir, "employees"))


def employee_newest_role(spark: SparkSession, source_dir: str) -> DataFrame:
    lake_for(spark, source_dir)
    return plan.newest_role(source_table(spark, source_dir, "job_history"))


def employee_details(spark: SparkSession, source_dir: str, as_of: date | str | None = None) -> DataFrame:
    lake_for(spark, source_dir)
    return plan.employee_details(source_table(spark, source_dir, "employees"),
                                 source_table(spark, source_dir, "job_history"), as_of)


def employee_details_sql(spark: SparkSession, source_dir: str, as_of: date | str | None = None) -> DataFrame:
    """The SQL form of :func:`employee_details`."""
    lake_for(spark, source_dir)
    return plan.employee_details_sql(spark, source_table(spark, source_dir, "employees"),
                                     source_table(spark, source_dir, "job_history"), as_of)


def employee_role_summary(spark: SparkSession, source_dir: str, as_of: date | str | None = None) -> DataFrame:
    """Salary statistics per newest role, computed through the named SQL views."""
    details = employee_details_sql(spark, source_dir, as_of)
    return plan.role_summary_sql(spark, details)

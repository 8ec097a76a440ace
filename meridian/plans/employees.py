"""Staff of two branches: typed records, each employee's newest role, the
details report and salary statistics per role.

The pipeline exists in a DataFrame form and a SQL form over named views;
both give the same rows.  Picking the newest role is a ``row_number`` over a
window partitioned by employee, which Spark plans as a per-task group limit
before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.scalars import read_date, recode, years_since
from meridian.operators.relational import latest_per_key

EMPLOYEE_COLUMNS = ["employee_id", "name", "age", "salary", "department", "join_date", "branch", "gender"]
DETAIL_COLUMNS = [
    "employee_id", "name", "age", "salary", "department", "join_date", "gender", "role", "start_date",
    "end_date", "years_in_service",
]
SALARY_FLOOR = 50000
GENDER_CODES = {"M": "Male", "F": "Female"}


def employees_typed(employees: DataFrame) -> DataFrame:
    """Age as an integer, salary as a double, join date from 'yyyy-MM-dd'; unreadable text is NULL."""
    return employees.select(
        "employee_id", "name",
        F.col("age").try_cast("int").alias("age"),
        F.col("salary").try_cast("double").alias("salary"),
        "department",
        read_date("join_date").alias("join_date"),
        "branch", "gender",
    )


def history_typed(history: DataFrame) -> DataFrame:
    return history.select(
        "employee_id", "role", read_date("start_date").alias("start_date"), read_date("end_date").alias("end_date")
    )


def _newest_order() -> list:
    return [F.col("start_date").desc_nulls_last(), F.col("end_date").desc_nulls_last(),
            F.col("role").asc_nulls_last()]


def newest_role(history: DataFrame) -> DataFrame:
    """Each employee's role with the latest start; ties to the later end, then role text."""
    return latest_per_key(history_typed(history), ["employee_id"], _newest_order()).select(
        "employee_id", "role", "start_date", "end_date"
    )


def employee_details(employees: DataFrame, history: DataFrame, as_of: date | str | None = None) -> DataFrame:
    """Typed staff joined to history, salary above the floor, newest role, tenure, cleaned fields."""
    as_of_col = F.lit(str(as_of)).cast("date") if as_of is not None else F.current_date()
    joined = employees_typed(employees).join(history_typed(history), "employee_id", "inner")
    paid = joined.filter(F.col("salary") > SALARY_FLOOR)
    newest = latest_per_key(paid, ["employee_id"], _newest_order()).filter(F.col("role").isNotNull())
    return newest.select(
        "employee_id", "name",
        F.coalesce(F.col("age"), F.lit(0)).alias("age"),
        "salary", "department", "join_date",
        recode("gender", GENDER_CODES, "Other").alias("gender"),
        "role", "start_date", "end_date",
        years_since("join_date", as_of_col).alias("years_in_service"),
    )


def role_summary(details: DataFrame) -> DataFrame:
    """Average, minimum and maximum salary per role."""
    return details.groupBy("role").agg(
        F.avg("salary").alias("avg_salary"), F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary")
    )


# -- the same pipeline in SQL, one named view per step ------------------------------

def employee_details_sql(spark: SparkSession, employees: DataFrame, history: DataFrame,
                         as_of: date | str | None = None) -> DataFrame:
    """:func:`employee_details` written as SQL over named step views."""
    employees.createOrReplaceTempView("employees_raw")
    history.createOrReplaceTempView("job_history_raw")
    as_of_sql = f"DATE'{as_of}'" if as_of is not None else "current_date()"
    spark.sql("""
        CREATE OR REPLACE TEMP VIEW employees_typed AS
        SELECT employee_id, name, try_cast(age AS INT) AS age, try_cast(salary AS DOUBLE) AS salary,
               department,
               CASE WHEN join_date RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN try_to_date(join_date, 'yyyy-MM-dd') END
                 AS join_date,
               branch, gender
        FROM employees_raw""")
    spark.sql("""
        CREATE OR REPLACE TEMP VIEW job_history_typed AS
        SELECT employee_id, role,
               CASE WHEN start_date RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN try_to_date(start_date, 'yyyy-MM-dd') END
                 AS start_date,
               CASE WHEN end_date RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN try_to_date(end_date, 'yyyy-MM-dd') END
                 AS end_date
        FROM job_history_raw""")
    spark.sql("""
        CREATE OR REPLACE TEMP VIEW employees_paid AS
        SELECT e.*, h.role, h.start_date, h.end_date
        FROM employees_typed e JOIN job_history_typed h ON e.employee_id = h.employee_id
        WHERE e.salary > 50000""")
    spark.sql("""
        CREATE OR REPLACE TEMP VIEW employees_newest_role AS
        SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY employee_id
                                       ORDER BY start_date DESC NULLS LAST, end_date DESC NULLS LAST,
                                                role ASC NULLS LAST) AS rn
          FROM employees_paid) WHERE rn = 1 AND role IS NOT NULL""")
    return spark.sql(f"""
        SELECT employee_id, name, coalesce(age, 0) AS age, salary, department, join_date,
               CASE WHEN gender = 'M' THEN 'Male' WHEN gender = 'F' THEN 'Female' ELSE 'Other' END AS gender,
               role, start_date, end_date,
               CAST(floor(datediff({as_of_sql}, join_date) / 365) AS BIGINT) AS years_in_service
        FROM employees_newest_role""")


def role_summary_sql(spark: SparkSession, details: DataFrame) -> DataFrame:
    """:func:`role_summary` in SQL over the named details view."""
    details.createOrReplaceTempView("employee_details")
    return spark.sql("""
        SELECT role, avg(salary) AS avg_salary, min(salary) AS min_salary, max(salary) AS max_salary
        FROM employee_details GROUP BY role""")

"""Reference SQL for the jobs, written for DuckDB over the raw tables.

Each ``sql/<job>.sql`` states, independently of Spark, what a job returns;
the test suite runs it with DuckDB over the same Parquet tables (registered as
views under their table names) and compares the rows.  Order and fact
statements share common table expressions kept in ``sql/_*.sql``.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"

# Shared CTE blocks each statement builds on.
_BASES = {
    "orders": ["_orders_base.sql"],
    "fact": ["_orders_base.sql", "_fact_base.sql"],
    "staff": ["_staff_base.sql"],
    "churn": ["_churn_base.sql"],
}
_USES = {
    "silver_orders": "orders",
    "silver_order_items": "orders",
    "silver_order_rejects": "orders",
    "daily_sales_fact": "fact",
    "daily_sales_totals": "fact",
    "sales_reconciliation": "fact",
    "global_sales_totals": "fact",
    "top_customers_by_sales": "fact",
    "weekend_sales_share": "fact",
    "sales_by_category_month": "fact",
    "fact_clone_period": "fact",
    "gold_date_dim": "orders",
    "products_bought_together": "orders",
    "customer_retention_by_cohort": "orders",
    "customer_rfm_scores": "orders",
    "sales_stream_lateness": "orders",
    "sales_missing_dimensions": "fact",
    "order_lake_full_load": "fact",
    "employees_typed": "staff",
    "employee_newest_role": "staff",
    "employee_details": "staff",
    "employee_role_summary": "staff",
    "churn_customers_clean": "churn",
    "churn_transaction_summary": "churn",
    "churn_interaction_summary": "churn",
    "churn_features": "churn",
    "churn_training_set": "churn",
}


def reference_sql(name: str) -> str:
    """The full DuckDB statement for job ``name``."""
    body = (_SQL_DIR / f"{name}.sql").read_text()
    parts = [(_SQL_DIR / base).read_text() for base in _BASES.get(_USES.get(name, ""), [])]
    return "\n".join(parts + [body])


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))

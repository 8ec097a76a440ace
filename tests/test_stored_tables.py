"""Reports read the stored fact, and saved models keep the day they were trained on."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from conftest import data_dir
from meridian.jobs import sales
from meridian.jobs.common import lake_for, source_table
from meridian.sources.lake import Lake


def test_reconciliation_sees_a_row_missing_from_the_stored_fact(spark, scratch):
    src, root = data_dir("sf0.001"), f"{scratch}/fact-lake"
    lake = lake_for(spark, src, root)
    fact = sales.stored_fact(spark, src, root)
    before = {r.date_id: r.items_diff for r in sales.sales_reconciliation(spark, src, root).collect()}
    gone = fact.filter("items_sold > 0").orderBy("date_id", "customer_id", "product_id").first()
    same = F.lit(True)
    for c in ("date_id", "customer_id", "product_id"):
        same &= F.col(c) == gone[c]
    removed = fact.filter(same).agg(F.sum("items_sold")).first()[0]
    lake.overwrite(fact.filter(~same), "gold", "daily_sales_fact")
    after = {r.date_id: r.items_diff for r in sales.sales_reconciliation(spark, src, root).collect()}
    changed = {d: after[d] - before[d] for d in after if after[d] != before[d]}
    assert changed == {int(gone.date_id): removed}


def test_fact_is_built_again_when_the_order_files_change(spark, scratch):
    src, root = f"{scratch}/changing-source", f"{scratch}/changing-lake"
    files = source_table(spark, data_dir("sf0.001"), "order_files")
    files.limit(50).write.parquet(f"{src}/order_files.parquet")
    first = sales.stored_fact(spark, src, root).count()
    assert "order_files" not in sales.stored_fact(spark, src, root)._jdf.queryExecution().toString()
    files.write.mode("append").parquet(f"{src}/order_files.parquet")
    assert sales.stored_fact(spark, src, root).count() > first


def test_cloning_a_period_twice_adds_its_copies_twice(spark, scratch):
    src, root = data_dir("sf0.001"), f"{scratch}/clone-lake"
    once = sales.fact_clone_period(spark, src, lake_root=root).count()
    base = sales.stored_fact(spark, src, root).count()
    twice = sales.append_period_copies(lake_for(spark, src, root)).count()
    assert once > base and twice == 2 * once - base


def test_a_table_is_refreshed_by_many_at_once(spark, scratch):
    lake = Lake(spark, f"{scratch}/crowded-lake")
    with ThreadPoolExecutor(8) as pool:
        sizes = list(pool.map(lambda n: lake.overwrite(spark.range(n + 1), "features", "shared").count(), range(40)))
    assert set(sizes) <= set(range(1, 41)) and lake.read("features", "shared").count() in sizes

"""Repairing late sales gives the batch fact; stored tables are refreshed only when their source has changed."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from meridian.jobs import comments, sales
from meridian.jobs.common import lake_for, source_table
from meridian.plans import sales as sales_plan

VALUES = [c for c in sales_plan.FACT_COLUMNS if c != "gold_load_ts"]


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_repaired_fact_equals_batch_and_stays_so(spark, scratch):
    src, root = data_dir("sf0.001"), f"{scratch}/late-lake"
    lake = lake_for(spark, src, root)
    on_time = F.col("arrived") <= F.col("order_timestamp") + F.expr("INTERVAL 2 MINUTES")
    streamed = sales_plan.sales_fact_from_items(sales.fact_items(spark, src).filter(on_time))
    first = sales.repair_late_sales(spark, src, streamed, lake_root=root)
    batch = sales.build_fact(spark, src).select(VALUES)
    repaired = lake.read("gold", "daily_sales_fact_repaired")
    assert not same_rows(streamed.select(VALUES), batch) and same_rows(repaired.select(VALUES), batch)
    assert first.filter("old_items is not null and old_items <> new_items or old_items is null").count() > 0
    again = sales.repair_late_sales(spark, src, repaired, lake_root=root)
    assert again.filter(~F.col("old_items").eqNullSafe(F.col("new_items")) | ~F.col("old_amount").eqNullSafe(F.col("new_amount"))).isEmpty()
    assert same_rows(lake.read("gold", "daily_sales_fact_repaired").select(VALUES), batch)


def test_report_writes_nothing_the_second_time(spark, scratch):
    src, root = data_dir("sf0.001"), f"{scratch}/report-lake"
    lake = lake_for(spark, src, root)
    tables = [("gold", t) for t in ("daily_sales_fact", "product_dim", "date_dim")] + [("silver", t) for t in ("product", "order_items", "dates")]
    first = sales.sales_by_category_month(spark, src, root).collect()
    before = [lake.path(*t) for t in tables]
    assert sorted(sales.sales_by_category_month(spark, src, root).collect()) == sorted(first)
    assert [lake.path(*t) for t in tables] == before


def test_calendar_covers_all_orders(spark, scratch):
    order = '{"order_id": "1", "customer_id": "2", "order_timestamp": "2027-02-03 10:00:00", "products": [{"product_id": "3"}]}'  # made up
    source_table(spark, data_dir("sf0.001"), "order_files").limit(3).unionByName(spark.createDataFrame(
        [("new", order)], "path string, text string").selectExpr("path", "timestamp'2027-02-03' AS modificationTime", "1L AS length", "binary(text) AS content")) \
        .write.parquet(f"{scratch}/far/order_files.parquet")
    days = sales.gold_date_dim(spark, f"{scratch}/far", f"{scratch}/far-lake")
    assert tuple(map(str, days.agg(F.min("date"), F.max("date"), F.count("*")).first())) == ("2024-01-01", "2027-02-03", "1130")


def test_sentiment_agrees_with_hand_labels_without_reading_them(spark, scratch):
    src, root = data_dir("sf0.01"), f"{scratch}/comments-lake"
    labelled = comments.sentiment_of_texts(spark, src, root)
    for row in lake_for(spark, src, root).read("gold", "comment_sentiment_agreement").collect():
        assert row.agree >= (0.6 if row.hand_label else 0.8) * row.texts
    source_table(spark, src, "customer_comments").withColumn("sentiment", F.lit(None).cast("string")) \
        .write.parquet(f"{scratch}/unlabelled/customer_comments.parquet")
    assert same_rows(comments.sentiment_of_texts(spark, f"{scratch}/unlabelled", root), labelled)
    loud = labelled.select(F.upper(F.concat(F.lit("  \n"), "comment_text")).alias("comment_text"), F.col("sentiment").alias("expected"))
    assert comments.analyze_sentiment(loud, "comment_text").filter(~F.col("sentiment").eqNullSafe(F.col("expected"))).isEmpty()

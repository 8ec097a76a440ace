"""Streaming jobs: restarts add nothing, and the streamed tables agree with batch."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from meridian.jobs import modeling, sales, streams


@pytest.fixture(scope="module")
def lake_root():
    return tempfile.mkdtemp(prefix="meridian-stream-", dir="/tmp")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_bronze_ingest_restart_adds_nothing(spark, lake_root, sf):
    src = data_dir(sf)
    first = streams.bronze_order_files_ingest(spark, src, lake_root).count()
    second = streams.bronze_order_files_ingest(spark, src, lake_root)
    assert second.count() == first
    assert second.select("path").distinct().count() == first
    listed = spark.read.parquet(os.path.join(src, "order_files.parquet")).select("path").distinct().count()
    assert first == listed


def test_json_incremental_load_skips_loaded_files(spark, lake_root):
    src = data_dir()
    first = streams.order_json_incremental_load(spark, src, lake_root).count()
    assert streams.order_json_incremental_load(spark, src, lake_root).count() == first


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_silver_stream_equals_batch(spark, lake_root, sf):
    src = data_dir(sf)
    streamed = streams.silver_orders_stream(spark, src, lake_root=lake_root)
    batch = sales.silver_orders(spark, src, lake_root)
    cols = ["order_id", "customer_id", "date_id", "order_timestamp"]
    assert streamed.select(cols).exceptAll(batch.select(cols)).count() == 0
    assert batch.select(cols).exceptAll(streamed.select(cols)).count() == 0


def test_stream_fact_equals_batch_on_closed_windows(spark, lake_root):
    src = data_dir()
    streamed = streams.daily_sales_fact_stream(spark, src, lake_root=lake_root)
    batch = sales.build_fact(spark, src)
    latest = sales.silver_orders(spark, src, lake_root).agg(F.max("order_timestamp")).first()[0]
    closed = batch.filter(F.col("window_end") <= F.lit(latest) - F.expr("INTERVAL 2 MINUTES"))
    cols = ["surrogate_key", "customer_id", "date_id", "window_start", "window_end", "product_id",
            "items_sold", "sales_amount"]
    assert streamed.select(cols).exceptAll(closed.select(cols)).count() == 0
    assert closed.select(cols).exceptAll(streamed.select(cols)).count() == 0
    again = streams.daily_sales_fact_stream(spark, src, lake_root=lake_root)
    assert again.count() == streamed.count()


def test_stream_scoring_equals_batch_scoring(spark, lake_root):
    src = data_dir("sf0.001")
    streamed = streams.churn_score_stream(spark, src, lake_root)
    batch = modeling.churn_score_batch(spark, src, lake_root=lake_root)
    per_customer = batch.select("customer_id", F.col("prediction").alias("expected"))
    joined = streamed.join(per_customer, "customer_id", "left")
    mismatched = joined.filter(~F.col("prediction").eqNullSafe(F.col("expected"))).count()
    assert mismatched == 0
    contacts = spark.read.parquet(os.path.join(src, "service_contacts.parquet")).count()
    assert streamed.count() == contacts


def test_path_relisted_in_a_later_batch_lands_once(spark, lake_root):
    from datetime import datetime

    from meridian.sources.lake import Lake
    from meridian.streaming import flows
    from meridian.streaming.schemas import BINARY_FILE_SCHEMA

    folder = tempfile.mkdtemp(prefix="meridian-relist-", dir="/tmp")
    # made-up listings: p1 and p2 land in the first file; p1 is listed again, later, in the second
    first = [("p1", datetime(2024, 3, 1, 10, 0), 3, b"one"), ("p2", datetime(2024, 3, 1, 10, 1), 3, b"two"),
             ("p2", datetime(2024, 3, 1, 10, 2), 5, b"two-b")]
    # p1 is listed again a month later, beside a file that arrives weeks late
    second = [("p1", datetime(2024, 4, 1, 11, 0), 5, b"one-b"), ("p3", datetime(2024, 4, 1, 11, 1), 5, b"three"),
              ("late", datetime(2024, 1, 1, 9, 0), 4, b"late")]
    spark.createDataFrame(first, BINARY_FILE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "a"))
    spark.createDataFrame(second, BINARY_FILE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "b"))
    stream = (spark.readStream.schema(BINARY_FILE_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder)
              .withColumnRenamed("content", "order_json"))
    lake = Lake(spark, os.path.join(lake_root, "relist"))
    progress = flows.run_until_done(flows.land_files(stream, lake))
    assert sum(1 for p in progress if p["numInputRows"] > 0) == 2
    landed = {r["path"]: bytes(r["order_json"]) for r in lake.read("bronze", "order_listings").collect()}
    assert landed == {"p1": b"one", "p2": b"two", "p3": b"three", "late": b"late"}


def test_removed_table_is_rebuilt_not_resumed(spark, lake_root):
    import shutil

    from meridian.sources.lake import Lake
    src = data_dir("sf0.001")
    root = os.path.join(lake_root, "rebuild")
    first = streams.bronze_order_files_ingest(spark, src, root).count()
    lake = Lake.for_source(spark, src, root)
    shutil.rmtree(lake.path("bronze", "order_listings"))  # the test removes the table folder it made
    assert streams.bronze_order_files_ingest(spark, src, root).count() == first


def made_up_file(k: int, order_id: str | None, time: str | None, minute: int, day: int = 1):
    from datetime import datetime
    named = "null" if order_id is None else f'"{order_id}"'
    text = f'{{"order_id": {named}, "customer_id": "7", "order_timestamp": "{time}", "products": [{{"product_id": "1", "quantity": "1", "unit_price": "2"}}]}}'
    return f"p{k}", datetime(2024, 3, day, 10, minute), len(text), bytearray(text.encode())


def file_stream(spark, folder, batches):
    """Each batch is a file of its own, read one at a time."""
    from meridian.streaming.schemas import BINARY_FILE_SCHEMA
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, BINARY_FILE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"{k:03d}"))
    return (spark.readStream.schema(BINARY_FILE_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(folder).withColumnRenamed("content", "order_json"))


def test_documents_are_deduplicated_over_batches_with_bounded_state(spark, lake_root):
    from meridian.sources.lake import Lake
    from meridian.streaming import flows

    folder = tempfile.mkdtemp(prefix="meridian-redelivered-", dir="/tmp")
    batches = [
        [made_up_file(0, "a", "2024-03-01 10:00:00", 0), made_up_file(1, "b", "2024-03-01 10:01:00", 1), made_up_file(2, None, "2024-03-01 10:01:00", 1)],
        [made_up_file(3, "a", "2024-03-01 10:00:00", 9), made_up_file(4, None, "2024-03-01 10:01:00", 9), made_up_file(5, "c", "soon", 9)],
        [made_up_file(6, "c", "soon", 20), made_up_file(7, "d", "2024-03-09 10:00:00", 30, day=9)],
        [made_up_file(8, "e", "2024-03-09 11:00:00", 40, day=9)],
        [made_up_file(9, "b", "2024-03-01 10:01:00", 50, day=9), made_up_file(10, "f", "2024-03-08 20:00:00", 50, day=9)],
    ]
    lake = Lake(spark, os.path.join(lake_root, "redelivered"))
    stream = flows.distinct_documents(file_stream(spark, folder, batches), "1 day")
    progress = flows.run_until_done(flows.append_to_table(stream, lake, "silver", "order_documents"))
    found = lake.read("silver", "order_documents").collect()
    assert sorted((r.order_id or "", r.path) for r in found if r.order_id is None or r.order_id != "c") == \
        [("", "p2"), ("", "p4"), ("a", "p0"), ("b", "p1"), ("d", "p7"), ("e", "p8"), ("f", "p10")]
    assert [r.path for r in found if r.order_id == "c"] == ["p5"]
    # The orders of the first week are forgotten by the end.
    assert progress[-1]["stateOperators"][0]["numRowsTotal"] <= 3


def test_late_rows_of_all_batches_are_counted(spark, lake_root):
    from meridian.plans import orders as order_plan
    from meridian.sources.lake import Lake
    from meridian.streaming import flows

    folder = tempfile.mkdtemp(prefix="meridian-late-", dir="/tmp")
    batches = [[made_up_file(k, f"o{k}", "2024-03-05 10:00:00" if k < 2 else "2024-03-01 10:00:00", k, day=5)] for k in range(7)]
    lake = Lake(spark, os.path.join(lake_root, "late"))
    stream = order_plan.parse_orders(file_stream(spark, folder, batches)).select(
        F.col("doc.order_id").alias("order_id"), F.to_timestamp("doc.order_timestamp").alias("at"))
    counted = stream.withWatermark("at", "1 hour").groupBy("order_id", F.window("at", "5 minutes")).count()
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 2)
    try:
        seen, dropped = flows.run_counting_late_rows(spark, lambda: flows.append_to_table(counted, lake, "gold", "late_counts"))
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert seen >= 7 and dropped == 5


@pytest.fixture(scope="module")
def split_tables(spark):
    """A source whose tables are folders of several files: made-up orders a minute apart, one much later, and the card tables."""
    folder = tempfile.mkdtemp(prefix="meridian-split-", dir="/tmp")
    orders = [made_up_file(k, f"o{k}", f"2024-03-01 {12 if k == 5 else 10}:{k * 6:02d}:00", k) for k in range(6)]
    spark.createDataFrame(orders, "path string, modificationTime timestamp, length long, content binary") \
        .repartition(3).write.parquet(os.path.join(folder, "order_files.parquet"))
    for table in ("card_customers", "card_transactions", "service_contacts"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet")).repartition(3).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


SPLIT_TABLE_ROWS = {
    "bronze_order_files_ingest": 6,
    "bronze_order_text_ingest": 6,
    "daily_sales_fact_stream": 5,
    "churn_score_stream": None,
    "order_binary_incremental_load": 6,
    "order_json_incremental_load": 6,
    "silver_order_items_stream": 6,
    "silver_orders_stream": 6,
}


@pytest.mark.parametrize("job", SPLIT_TABLE_ROWS)
def test_tables_of_several_files_are_streamed_whole(spark, lake_root, split_tables, job):
    rows = getattr(streams, job)(spark, split_tables, lake_root=lake_root)
    assert rows.count() == (SPLIT_TABLE_ROWS[job] or spark.read.parquet(os.path.join(split_tables, "service_contacts.parquet")).count())

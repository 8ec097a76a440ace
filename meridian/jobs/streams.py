"""Streaming jobs over the landed order files and service contacts.

Each job runs its queries with ``availableNow`` (process what has landed,
then stop) and returns the stored table.  Run again, a job resumes from its
checkpoints and only picks up files that are new since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.scalars import decode_payload
from meridian.jobs.common import lake_for
from meridian.jobs.modeling import CHURN_MODEL, ensure_churn_model
from meridian.models.scoring import predict_features
from meridian.operators.relational import stamp_audit
from meridian.plans import orders as order_plan
from meridian.sources.lake import Lake
from meridian.streaming import flows

ORDER_FILES = "order_files.parquet"


def _order_file_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed-file table of ``source_dir`` as a stream, payload named ``order_json``."""
    return flows.stream_parquet_table(spark, source_dir.rstrip("/"), ORDER_FILES) \
        .withColumnRenamed("content", "order_json")


def bronze_order_files_ingest(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land new order files into ``bronze.order_listings`` (path, time, length, bytes, audit)."""
    lake = lake_for(spark, source_dir, lake_root)
    flows.run_until_done(flows.land_files(_order_file_stream(spark, source_dir), lake))
    return lake.read("bronze", "order_listings").select(*flows.FILE_COLUMNS, "process_id", "bronze_load_ts")


def _landed_stream(spark: SparkSession, source_dir: str, lake_root: str | None) -> tuple[Lake, DataFrame]:
    """The landed files as a stream, after landing what is new."""
    bronze_order_files_ingest(spark, source_dir, lake_root)
    lake = lake_for(spark, source_dir, lake_root)
    return lake, flows.stream_table(lake, "bronze", "order_listings")


def bronze_order_text_ingest(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land new order files as decoded text into ``bronze.orders_text``."""
    lake, landed = _landed_stream(spark, source_dir, lake_root)
    text = stamp_audit(landed.select(decode_payload("order_json").alias("order_json")), "bronze", flows.PROCESS_ID)
    flows.run_until_done(flows.append_to_table(text, lake, "bronze", "orders_text"))
    return lake.read("bronze", "orders_text")


def order_binary_incremental_load(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Copy whole files once each into ``bronze.order_files_copy``; reruns skip loaded paths."""
    lake, landed = _landed_stream(spark, source_dir, lake_root)
    out = landed.select("path", "modificationTime", "length", F.col("order_json").alias("content"))
    flows.run_until_done(flows.append_to_table(out, lake, "bronze", "order_files_copy"))
    return lake.read("bronze", "order_files_copy")


def order_json_incremental_load(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Load each new file's JSON order into the nested ``bronze.orders_nested`` table.

    Files that are not one JSON object go to ``bronze.orders_nested_rejects``.
    Each table has a sink of its own whose log makes a repeated batch harmless.
    """
    lake, landed = _landed_stream(spark, source_dir, lake_root)
    parsed = order_plan.parse_orders(landed)
    for query in [
        flows.append_to_table(parsed.filter(~F.col("malformed")).select("doc.*"), lake, "bronze", "orders_nested"),
        flows.append_to_table(parsed.filter("malformed").select("path"), lake, "bronze", "orders_nested_rejects"),
    ]:
        flows.run_until_done(query)
    return lake.read("bronze", "orders_nested")


def silver_orders_stream(spark: SparkSession, source_dir: str, lake_root: str | None = None, delay: str = "1 day") -> DataFrame:
    """Streaming silver load: landed files are parsed and deduplicated once into
    ``silver.order_documents``, which feeds ``silver.orders_stream`` and
    ``silver.order_items_stream``; rejects go to ``silver.order_rejects_stream``.
    ``delay`` is how long an order is remembered, in order time."""
    lake, landed = _landed_stream(spark, source_dir, lake_root)
    flows.run_until_done(flows.append_to_table(flows.distinct_documents(landed, delay), lake, "silver", "order_documents"))
    documents = flows.stream_table(lake, "silver", "order_documents")
    for query in [
        flows.append_to_table(order_plan.silver_orders(documents), lake, "silver", "orders_stream"),
        flows.append_to_table(order_plan.silver_order_items(documents), lake, "silver", "order_items_stream"),
        flows.append_to_table(flows.rejects_stream(landed), lake, "silver", "order_rejects_stream"),
    ]:
        flows.run_until_done(query)
    return lake.read("silver", "orders_stream")


def daily_sales_fact_stream(spark: SparkSession, source_dir: str, lateness: str = "2 minutes",
                            lake_root: str | None = None) -> DataFrame:
    """Streaming gold fact from the streaming silver tables; window totals appended once closed.

    Rows dropped as late are recorded per run in ``gold.daily_sales_fact_stream_late``.
    """
    lake = lake_for(spark, source_dir, lake_root)
    silver_orders_stream(spark, source_dir, lake_root=lake_root)
    orders = flows.stream_table(lake, "silver", "orders_stream")
    items = flows.stream_table(lake, "silver", "order_items_stream")
    fact = flows.streaming_sales_fact(orders, items, lateness)
    counts = flows.run_counting_late_rows(spark, lambda: flows.append_to_table(fact, lake, "gold", "daily_sales_fact_stream"))
    late = spark.createDataFrame([counts],
                                 "batches int, rows_dropped_as_late long").withColumn("run_ts", F.current_timestamp())
    late.write.mode("append").parquet(lake.path("gold", "daily_sales_fact_stream_late"))
    return lake.read("gold", "daily_sales_fact_stream")


def churn_score_stream(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Score each service contact, as it arrives, with the latest churn model.

    A stream-static left join looks the customer's features up; the model
    scores rows whose features are complete; contacts without features get
    NULL.  Appended to ``gold.churn_contact_scores`` with a checkpoint.
    """
    lake = lake_for(spark, source_dir, lake_root)
    registry = ensure_churn_model(spark, source_dir, lake, lake_root)
    model, lookup, _ = registry.load(CHURN_MODEL)
    features = lake.read("features", lookup.table)
    preds = predict_features(model, features, lookup)
    requests = flows.stream_parquet_table(spark, source_dir.rstrip("/"), "service_contacts.parquet")
    scored = requests.select("interaction_id", "customer_id").join(preds, "customer_id", "left")
    out = scored.select("interaction_id", "customer_id", "prediction")
    flows.run_until_done(flows.append_to_table(out, lake, "gold", "churn_contact_scores"))
    return lake.read("gold", "churn_contact_scores")


def silver_order_items_stream(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The item table of the streaming silver load, written from the same documents as its headers."""
    silver_orders_stream(spark, source_dir, lake_root)
    return lake_for(spark, source_dir, lake_root).read("silver", "order_items_stream")

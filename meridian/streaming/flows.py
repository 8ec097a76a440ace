"""Structured Streaming flows: landing order files in bronze, the streaming
silver load, the streaming sales fact and streaming churn scoring.

Every flow appends to a Parquet table through a file sink with its own
checkpoint, so a stop and restart neither loses nor repeats rows, and the
sink's commit log hides files of unfinished batches from readers.  Files are
deduplicated against the table they land in, so late arrivals are never lost;
orders by keyed state that a watermark bounds.  The stream-stream join carries
an equal-time condition, so both sides' state is evicted once the watermark
passes.
"""

from __future__ import annotations

import threading
from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import StructType

from meridian.functions.scalars import day_key, parse_event_time, surrogate_key
from meridian.operators.relational import stamp_audit
from meridian.plans import orders as order_plan
from meridian.plans import sales as sales_plan
from meridian.sources.lake import Lake

PROCESS_ID = order_plan.PROCESS_ID
FILE_COLUMNS = ["path", "modificationTime", "length", "order_json"]


# -- sources -----------------------------------------------------------------------

def stream_parquet_table(spark: SparkSession, folder: str, table: str | None = None,
                         schema: StructType | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Rows of a Parquet table as a stream; new files appended to it arrive as new batches.

    ``table`` names one table in a folder that holds several; it is a single
    file or a folder of files.
    """
    if schema is None:
        schema = spark.read.parquet(f"{folder}/{table}" if table else folder).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream reads a single file only if its path is a pattern: the braces make it one.
    return reader.parquet(f"{folder}/{{{table}}}" if table else folder)


def stream_table(lake: Lake, layer: str, name: str) -> DataFrame:
    """A lake table read incrementally as rows are appended to it."""
    return stream_parquet_table(lake.spark, lake.path(layer, name), schema=lake.read(layer, name).schema)


# -- sinks -------------------------------------------------------------------------

def append_to_table(df: DataFrame, lake: Lake, layer: str, name: str, query_name: str | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Restartable append of a stream to a lake table (checkpoint per table).

    With ``available_now`` the query processes everything available and
    stops; otherwise it keeps running on the default trigger.
    """
    writer = (
        df.writeStream.format("parquet").outputMode("append")
        .option("path", lake.path(layer, name))
        .option("checkpointLocation", lake.stream_checkpoint(layer, name))
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_done(query: StreamingQuery) -> list[dict]:
    """Wait for an ``availableNow`` query to finish; returns its progress reports."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return [p for p in query.recentProgress]


# -- bronze ----------------------------------------------------------------------------

def append_new_keys(stream: DataFrame, lake: Lake, layer: str, name: str, key: str,
                    shape: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Append each key of a stream to a lake table once, however late or often it arrives.

    ``shape`` turns a micro-batch into table rows with one row per ``key``.
    Rows whose key the table already holds are left out, so the table itself is
    the memory: no watermark forgets a key, and a batch repeated after a crash
    adds only what is missing.  Null keys are not stored.
    """
    def write(batch: DataFrame, _batch_id: int) -> None:
        rows = shape(batch).filter(F.col(key).isNotNull())
        if lake.exists(layer, name):
            rows = rows.join(lake.read(layer, name).select(key), key, "left_anti")
        lake.append(rows, layer, name)

    return (stream.writeStream.foreachBatch(write)
            .option("checkpointLocation", lake.stream_checkpoint(layer, name)).trigger(availableNow=True).start())


def earliest_listing(files: DataFrame) -> DataFrame:
    """Each path once: its earliest listing, then the shortest content, then the smallest."""
    row = F.struct(*FILE_COLUMNS)
    rank = F.struct("modificationTime", "length", F.sha2("order_json", 256))
    return files.groupBy("path").agg(F.min_by(row, rank).alias("row")).select("row.*")


def one_listing_per_path(files: DataFrame) -> DataFrame:
    """Each path once, as ``earliest_listing`` picks it.  Only the contents of paths listed more than once are shuffled."""
    repeated = files.groupBy("path").count().filter("count > 1").select("path")
    once = files.join(repeated, "path", "left_anti").select(*FILE_COLUMNS)
    return once.unionByName(earliest_listing(files.join(repeated, "path", "left_semi")))


def land_files(files: DataFrame, lake: Lake, layer: str = "bronze", name: str = "order_listings",
               load_ts: datetime | None = None) -> StreamingQuery:
    """Land one row per distinct path, bytes untouched, stamped for bronze."""
    return append_new_keys(files, lake, layer, name, "path", lambda batch: stamp_audit(
        one_listing_per_path(batch), "bronze", PROCESS_ID, load_ts))


# -- silver ----------------------------------------------------------------------------

def distinct_documents(bronze: DataFrame, delay: str = "1 day") -> DataFrame:
    """Landed files parsed, with one document with items per order id.

    An order is remembered until the latest order time seen is ``delay`` past
    its own, so the state does not grow with the table; orders that come later
    than that are dropped.  One without a readable time goes by its arrival, and
    one without an id is no redelivery of another.
    """
    parsed = order_plan.parse_orders(bronze).filter("has_items")
    order_id = F.col("doc.order_id")
    timed = parsed.select(
        order_id.alias("order_id"), "path", "modificationTime", "has_items", "doc", F.col("modificationTime").alias("arrived"),
        F.when(order_id.isNull(), F.col("path")).alias("unnamed"),
        F.coalesce(parse_event_time(F.col("doc.order_timestamp")), F.col("modificationTime")).alias("event_time"))
    return timed.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["order_id", "unnamed"]).drop("unnamed", "event_time")


def rejects_stream(bronze: DataFrame) -> DataFrame:
    """Landed files that yield no order, as they arrive."""
    parsed = order_plan.parse_orders(bronze).filter(F.col("malformed") | ~F.col("has_items"))
    return parsed.select(
        "path", F.col("doc.order_id").alias("order_id"),
        F.when(F.col("malformed"), F.lit("malformed")).otherwise(F.lit("no_items")).alias("reason"),
    )


# -- gold ---------------------------------------------------------------------------------

def streaming_sales_fact(orders: DataFrame, items: DataFrame, lateness: str = "2 minutes",
                         width: str = sales_plan.DEFAULT_WIDTH) -> DataFrame:
    """Join the header and item streams and emit window totals once each window closes.

    Both inputs carry a watermark of ``lateness``.  The join also requires
    equal order times (both tables carry the order's own timestamp), which
    lets Spark evict join state as the watermark advances.
    """
    o = orders.select("order_id", "customer_id", F.col("order_timestamp").alias("o_ts")) \
        .filter(F.col("o_ts").isNotNull()).withWatermark("o_ts", lateness)
    i = items.select(F.col("order_id").alias("i_order_id"), "product_id", "quantity", "line_total",
                     F.col("order_timestamp").alias("i_ts")) \
        .filter(F.col("i_ts").isNotNull()).withWatermark("i_ts", lateness)
    joined = o.join(i, (F.col("order_id") == F.col("i_order_id")) & (F.col("o_ts") == F.col("i_ts")), "inner")
    keyed = joined.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    agg = keyed.groupBy(
        "customer_id", "product_id", F.window("o_ts", width).alias("window")
    ).agg(
        F.sum(F.trim("quantity").try_cast("decimal(20,2)")).cast("decimal(38,2)").alias("items_sold"),
        F.sum("line_total").cast("decimal(38,4)").alias("sales_amount"),
    )
    fact = agg.select(
        "customer_id", "product_id", F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"), "items_sold", "sales_amount",
    ).withColumn("date_id", day_key("window_start"))
    fact = fact.withColumn(
        "surrogate_key", surrogate_key("date_id", "window_start", "window_end", "customer_id", "product_id"))
    return stamp_audit(fact, "gold", PROCESS_ID).select(*sales_plan.FACT_COLUMNS)


class LateRows(StreamingQueryListener):
    """Counts the rows that stateful operators drop as later than the watermark, over all batches of a query.

    Every progress report is counted as it comes; a query itself keeps only the latest.
    """

    def __init__(self) -> None:
        self.batches: Counter[str] = Counter()
        self.dropped: Counter[str] = Counter()
        self.ended: defaultdict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        run = str(event.progress.runId)
        self.batches[run] += 1
        self.dropped[run] += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()


def run_counting_late_rows(spark: SparkSession, start: Callable[[], StreamingQuery], patience: float = 60) -> tuple[int, int]:
    """Run a query to its end; returns its batches and the rows dropped as late.

    Reports come with a delay, so the last one is waited for, up to ``patience`` seconds.
    """
    listener = LateRows()
    spark.streams.addListener(listener)
    try:
        query = start()
        run = str(query.runId)
        run_until_done(query)
        if not listener.ended[run].wait(patience):
            raise TimeoutError(f"no final report of stream {run}")
    finally:
        spark.streams.removeListener(listener)
    return listener.batches[run], listener.dropped[run]

"""Order documents from bronze to silver.

A landed file holds one JSON order: ``order_id``, ``customer_id``,
``order_timestamp`` and a ``products`` list of ``{product_id, quantity,
unit_price}``, all text.  Parsing is a narrow projection; the only shuffle is
the one that keeps one document per ``order_id`` (redeliveries), and it moves
parsed documents, never raw bytes.  Headers, item rows and the sales fact are
all derived from that one deduplicated set, so they always agree.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from meridian.functions.scalars import (
    decode_payload,
    day_text,
    hash_key,
    line_total,
    parse_event_time,
)
from meridian.operators.relational import stamp_audit

PROCESS_ID = "de_nb_102"

ITEM_SCHEMA = StructType([
    StructField("product_id", StringType(), True),
    StructField("quantity", StringType(), True),
    StructField("unit_price", StringType(), True),
])

ORDER_SCHEMA = StructType([
    StructField("order_id", StringType(), True),
    StructField("customer_id", StringType(), True),
    StructField("order_timestamp", StringType(), True),
    StructField("products", ArrayType(ITEM_SCHEMA), True),
])

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = StructType(ORDER_SCHEMA.fields + [StructField(_CORRUPT, StringType(), True)])


def parse_order_json(text: Column) -> Column:
    """JSON text to an order struct that also flags unparseable input.

    The struct carries ``_corrupt_record``: non-NULL when the text is not one
    JSON object.  Numbers are read into the text fields as their digits.
    """
    return F.from_json(text, _PARSE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})


# Largest number of repeated paths broadcast to the file scan; beyond it the
# repeated-path list is joined with a shuffle instead.
REPEATED_PATHS_BROADCAST_LIMIT = 1_000_000


def first_listing_per_path(files: DataFrame, broadcast_limit: int = REPEATED_PATHS_BROADCAST_LIMIT) -> DataFrame:
    """Keep, for every path, only its earliest listing (a path re-listed later is landed once).

    Only the ``path`` and ``modificationTime`` columns are aggregated to find
    paths listed more than once.  That list is measured first and broadcast
    only when it has at most ``broadcast_limit`` rows, so file contents are
    never shuffled for the common case; a larger list is joined with a
    shuffle.
    """
    repeated = (
        files.groupBy("path")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("modificationTime").alias("_first"))
        .filter(F.col("_n") > 1).select("path", "_first")
    )
    side = F.broadcast(repeated) if repeated.count() <= broadcast_limit else repeated
    kept = files.join(side, "path", "left")
    return kept.filter(F.col("_first").isNull() | (F.col("modificationTime") == F.col("_first"))).drop("_first")


def parse_orders(files: DataFrame, payload: str = "order_json") -> DataFrame:
    """Landed files to one row per listing with the parsed document.

    ``files`` has ``path``, ``modificationTime`` and a binary or text payload.
    Adds ``doc`` (the order struct), ``malformed`` and ``has_items``.
    """
    text = decode_payload(payload)
    parsed = files.select("path", "modificationTime", parse_order_json(text).alias("_p"), text.alias("_text"))
    # The parser stops after the first object; as the only element of a list, nothing may follow it.
    alone = F.size(F.from_json(F.concat(F.lit("["), "_text", F.lit("]")), "array<string>")) == 1
    malformed = F.col("_p").isNull() | F.col(f"_p.{_CORRUPT}").isNotNull() | ~F.coalesce(alone, F.lit(False))
    return parsed.select(
        "path",
        "modificationTime",
        F.when(~malformed, F.col("_p").dropFields(_CORRUPT)).alias("doc"),
        malformed.alias("malformed"),
        (~malformed & (F.coalesce(F.size("_p.products"), F.lit(-1)) > 0)).alias("has_items"),
    )


def distinct_orders(parsed: DataFrame) -> DataFrame:
    """One document per ``order_id``; redeliveries and repeated listings count once.

    ``arrived`` is when the first of an order's documents came.  Orders without
    an id cannot be told to be redeliveries, so each of their files counts.

    Among copies, a document with items wins, then the earliest arrival, then
    the smallest path, so every derived table picks the same copy.  Malformed
    files carry no order: they rank last and are dropped after the
    aggregate, which keeps the JSON parse a single projection below the
    shuffle instead of being repeated by a pushed-down filter.
    """
    rank = F.struct(
        F.col("malformed"), (~F.col("has_items")).alias("no_items"), F.col("modificationTime"), F.col("path")
    )
    return (
        parsed.groupBy(F.col("doc.order_id").alias("order_id"), F.when(F.col("doc.order_id").isNull(), F.col("path")).alias("unnamed"))
        .agg(F.min_by(F.struct("path", "modificationTime", "malformed", "has_items", "doc"), rank).alias("pick"),
             F.min("modificationTime").alias("arrived"))
        .filter(~F.col("pick.malformed"))
        .select("order_id", "pick.path", "pick.modificationTime", "pick.has_items", "pick.doc", "arrived")
    )


def order_headers(orders: DataFrame) -> DataFrame:
    """Typed header columns of deduplicated orders (no audit stamp)."""
    ts = parse_event_time(F.col("doc.order_timestamp"))
    return orders.filter("has_items").select(
        "order_id",
        F.col("doc.customer_id").alias("customer_id"),
        day_text(ts).alias("date_id"),
        ts.alias("order_timestamp"),
    )


def order_item_rows(orders: DataFrame) -> DataFrame:
    """One row per element of each order's ``products`` list, in list order.

    Keeps ``customer_id``, so the sales fact can be built without joining the
    headers back, and ``arrived``, so late orders can be told.
    """
    ts = parse_event_time(F.col("doc.order_timestamp"))
    exploded = orders.filter("has_items").select(
        "order_id",
        F.col("doc.customer_id").alias("customer_id"),
        ts.alias("order_timestamp"),
        "arrived",
        F.posexplode("doc.products").alias("item_position", "item"),
    )
    return exploded.select(
        hash_key("order_id", F.col("item.product_id")).alias("order_item_id"),
        "order_id",
        F.col("item_position").cast("int").alias("item_position"),
        F.col("item.product_id").alias("product_id"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.unit_price").alias("unit_price"),
        line_total(F.col("item.quantity"), F.col("item.unit_price")).alias("line_total"),
        "order_timestamp",
        "customer_id",
        "arrived",
    )


SILVER_ORDER_COLUMNS = ["order_id", "customer_id", "date_id", "order_timestamp", "process_id", "silver_load_ts"]
SILVER_ITEM_COLUMNS = [
    "order_item_id", "order_id", "item_position", "product_id", "quantity", "unit_price",
    "line_total", "order_timestamp", "process_id", "silver_load_ts",
]


def silver_orders(orders: DataFrame, process_id: str = PROCESS_ID, load_ts: datetime | None = None) -> DataFrame:
    """Silver header table: one row per order that parsed and has items."""
    return stamp_audit(order_headers(orders), "silver", process_id, load_ts).select(*SILVER_ORDER_COLUMNS)


def silver_order_items(orders: DataFrame, process_id: str = PROCESS_ID, load_ts: datetime | None = None) -> DataFrame:
    """Silver item table: one priced row per listed item."""
    return stamp_audit(order_item_rows(orders), "silver", process_id, load_ts).select(*SILVER_ITEM_COLUMNS)


def order_rejects(parsed: DataFrame) -> DataFrame:
    """Files that yield no order: 'malformed' text, or 'no_items' (missing, null or empty list).

    One row per distinct path; only rejected listings are shuffled.
    """
    rejected = parsed.filter(F.col("malformed") | ~F.col("has_items"))
    return rejected.select(
        "path",
        F.col("doc.order_id").alias("order_id"),
        F.when(F.col("malformed"), F.lit("malformed")).otherwise(F.lit("no_items")).alias("reason"),
    ).dropDuplicates(["path"])

"""Sharding by extendible hashing: shards split on one more bit until they fit.

Every document has a hash, and a shard is a prefix of its bits.  The directory
starts with one shard; only shards above the byte limit are split on their next
bit.  The sizes of all prefixes come from one aggregate over fine cells, so the
text is measured once and the splits cost a few small rows per shard.  Cells that
are still too large, as when one id repeats very often, are split further by a
second hash that also tells the rows of one id apart.  The documents themselves
move once, when they are written shard by shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.session import checkpoint_root

SHARD_BYTES = 256 << 20
MARGIN_BITS = 6
CELLS_BROADCAST_LIMIT = 1 << 18
ADDED = ("bytes", "shard", "shard_bytes", "shard_docs")


def _prefix(cell: Column, cell_bits: int, depth: Column) -> Column:
    """The first ``depth`` bits of a cell number, as a number."""
    return F.call_function("shiftright", cell, (F.lit(cell_bits) - depth).cast("int"))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text`` and any other columns) with its shard.

    Adds ``bytes`` (UTF-8 length, 0 for null), ``shard`` (its bits; a dot separates
    those of a further hash), ``shard_bytes`` and ``shard_docs``, in place of columns
    of these names.  No shard exceeds ``limit`` bytes unless it is a
    single document.  Rows without an id share a hash and are split like a repeated id.
    """
    checkpoint_root(docs.sparkSession)
    waiting = docs.select(F.struct(*[f"`{c}`" for c in docs.columns if c.lower() not in ADDED]).alias("doc"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
                          F.lit("").alias("parent"), F.xxhash64("doc_id").alias("key"))
    done, turn = None, 0
    while True:
        sizes = waiting.select("parent", "key", "bytes").checkpoint()
        largest = sizes.groupBy("parent").agg(F.sum("bytes").alias("b")).agg(F.max("b")).first()[0] or 0
        bits = min(40, max(0, math.ceil(math.log2(max(1, largest / limit)))) + MARGIN_BITS)
        cell = F.shiftrightunsigned("key", 64 - bits).alias("cell")
        cells = sizes.groupBy("parent", cell).agg(F.sum("bytes").alias("b"), F.count("*").alias("n"))
        paths = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits)))) \
            .withColumn("prefix", _prefix(F.col("cell"), bits, F.col("depth")))
        fits = paths.groupBy("parent", "depth", "prefix").agg(F.sum("b").alias("shard_bytes"), F.sum("n").alias("shard_docs")) \
            .filter((F.col("shard_bytes") <= limit) | (F.col("shard_docs") == 1))
        # The shallowest prefix that fits is the one at which splitting stops.
        shard = paths.join(fits, ["parent", "depth", "prefix"], "left").groupBy("parent", "cell").agg(
            F.min(F.when(F.col("shard_docs").isNotNull(), F.struct("depth", "prefix", "shard_bytes", "shard_docs"))).alias("s")).checkpoint()
        n_cells, settled = shard.agg(F.count("*"), F.count("s")).first()
        # The texts meet the few cells where they lie, unless the cells are too many for that.
        placed = waiting.withColumn("cell", cell).join(F.broadcast(shard) if n_cells <= CELLS_BROADCAST_LIMIT else shard, ["parent", "cell"])
        digits = F.when(F.col("s.depth") > 0, F.lpad(F.bin("s.prefix"), F.col("s.depth"), F.lit("0"))).otherwise("")
        ready = placed.filter("s is not null").select(
            "doc.*", "bytes", F.concat("parent", digits).alias("shard"), "s.shard_bytes", "s.shard_docs")
        done = ready if done is None else done.unionByName(ready)
        if settled == n_cells:
            return done
        turn += 1
        waiting = placed.filter("s is null").select(
            "doc", "bytes", F.concat("parent", F.lpad(F.bin("cell"), bits, "0"), F.lit(".")).alias("parent"),
            F.monotonically_increasing_id().alias("row")).checkpoint().withColumn("key", F.xxhash64("doc.doc_id", "row", F.lit(turn)))


def write_shards(docs: DataFrame, folder: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Write ``docs`` to the new ``folder``, with a subfolder ``shard=...`` for each shard, and read them from there.

    The rows have the columns of ``assign_shards``.  A large shard is written as several files, by as many tasks.
    """
    placed = assign_shards(docs, limit)
    placed.hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(folder)
    # A lone shard has no bits, and an empty name is read as null.
    return docs.sparkSession.read.schema(placed.schema).parquet(folder).fillna("", ["shard"])

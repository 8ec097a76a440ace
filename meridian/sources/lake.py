"""Layered table storage: bronze, silver and gold tables as Parquet folders.

A ``Lake`` maps ``(layer, table)`` to a folder under one root and gives the two
write modes the jobs use: full refresh and append.  A refresh writes a folder of
its own and then names it in the table's small version list, so results that
still read the previous contents keep working, and a table can be refreshed from
itself.  Earlier folders stay until whoever runs the lake removes them.  Tables
are addressed by path so that a job restarted in a new session, or on another
cluster, finds them without a shared metastore.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meridian.session import checkpoint_root, namespace_for, warehouse_root


class Lake:
    """Bronze/silver/gold tables under ``root``; one instance per source."""

    def __init__(self, spark: SparkSession, root: str | None = None, namespace: str | None = None):
        self.spark = spark
        base = (root or warehouse_root(spark)).rstrip("/")
        self.namespace = namespace
        self.root = f"{base}/{namespace}" if namespace else base

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, root: str | None = None) -> "Lake":
        """The lake that holds everything derived from ``source_dir``."""
        return cls(spark, root=root, namespace=namespace_for(source_dir))

    # -- locations ---------------------------------------------------------
    def _versions(self, layer: str, name: str) -> str:
        return f"{self.root}/_versions/{layer}/{name}"

    def path(self, layer: str, name: str) -> str:
        """The folder with the table's current contents."""
        folder = f"{self.root}/{layer}/{name}"
        try:
            named = self.spark.read.option("recursiveFileLookup", True).text(self._versions(layer, name))
            newest = named.agg({"value": "max"}).first()[0]
        except AnalysisException:
            return folder
        return f"{folder}/{newest}" if newest else folder

    def checkpoint(self, *parts: str) -> str:
        """Checkpoint folder of one streaming query, under the shared checkpoint root.

        The folder is keyed by this lake's root, so a checkpoint always
        belongs to the tables it wrote: a lake at another root never resumes
        from it.
        """
        base = checkpoint_root(self.spark)
        owner = hashlib.sha1(self.root.encode()).hexdigest()[:12]
        return "/".join([base, f"lake_{owner}", *parts])

    def stream_checkpoint(self, layer: str, name: str) -> str:
        """Checkpoint of the stream that appends to a table, tied to that table's folder.

        The table folder holds a small generation id (``_stream_id``, ignored
        by readers).  If the table is removed, the id goes with it and the
        next run starts a fresh checkpoint instead of resuming one whose
        output no longer exists.
        """
        id_path = f"{self.path(layer, name)}/_stream_id"
        try:
            generation = self.spark.read.text(id_path).first()[0]
        except AnalysisException:
            generation = uuid.uuid4().hex[:16]
            self.spark.createDataFrame([(generation,)], "value string").coalesce(1) \
                .write.mode("overwrite").text(id_path)
        return self.checkpoint(layer, name, generation)

    def model_root(self) -> str:
        return f"{self.root}/models"

    # -- reads -------------------------------------------------------------
    def exists(self, layer: str, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(layer, name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def view(self, layer: str, name: str) -> str:
        """Expose a stored table to SQL as the temp view ``<layer>_<name>``."""
        view_name = f"{layer}_{name}"
        self.read(layer, name).createOrReplaceTempView(view_name)
        return view_name

    # -- writes ------------------------------------------------------------
    def overwrite(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Full refresh of a table, also from itself; returns the stored table.

        Of two refreshes at once, the one that started last is current.
        """
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(f"{self.root}/{layer}/{name}/{version}", partitionBy=partition_by)
        # A folder for each name: writes to one folder at once remove each other's unfinished files.
        self.spark.createDataFrame([(version,)], "value string").coalesce(1).write.text(f"{self._versions(layer, name)}/{version}")
        return self.read(layer, name)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        df.write.mode("append").parquet(self.path(layer, name))
        return self.read(layer, name)

    def create_if_absent(self, layer: str, name: str, schema: StructType) -> DataFrame:
        """Declare an empty table with ``schema`` unless it already exists."""
        if not self.exists(layer, name):
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.path(layer, name))
        return self.read(layer, name)

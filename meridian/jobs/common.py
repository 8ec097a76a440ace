"""Shared plumbing for jobs: reading source tables and finding the lake."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.session import ensure_utc
from meridian.sources.lake import Lake


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw input table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def lake_for(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> Lake:
    """The lake holding layers derived from ``source_dir``; pins the session to UTC."""
    ensure_utc(spark)
    return Lake.for_source(spark, source_dir, lake_root)


def source_state(spark: SparkSession, source_dir: str, *tables: str) -> str:
    """A short text that changes when the files of the source tables do: their number, and a digest of paths, sizes and times."""
    parts = ["file_path", "file_size", "file_modification_time"]
    states = []
    for name in tables:
        files = source_table(spark, source_dir, name).select(*[f"_metadata.{c}" for c in parts]).distinct()
        states.append("%s:%s" % tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64(*parts))).first()))
    return " ".join(states)


def keep_origin(lake: Lake, layer: str, name: str, origin: str) -> None:
    """Note what a stored table was built from."""
    lake.overwrite(lake.spark.createDataFrame([(origin,)], "origin string"), layer, f"{name}_origin")


def is_current(lake: Lake, layer: str, name: str, origin: str) -> bool:
    """Whether a table is stored and was built from ``origin``."""
    return lake.exists(layer, f"{name}_origin") and lake.read(layer, f"{name}_origin").first()[0] == origin


def refreshed(lake: Lake, layer: str, name: str, origin: str, build: Callable[[], object]) -> DataFrame:
    """The stored table; ``build`` writes it first if there is none or its origin has changed."""
    if not is_current(lake, layer, name, origin):
        build()
        keep_origin(lake, layer, name, origin)
    return lake.read(layer, name)

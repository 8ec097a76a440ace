"""Catalog statements: layer schemas, declared tables, stored query results."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meridian.sources.lake import Lake


def prepare_layers(spark: SparkSession, schemas: Iterable[str], drop_tables: Iterable[str] = ()) -> None:
    """Create layer schemas if absent and drop the named tables before a reload."""
    for schema in schemas:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    for table in drop_tables:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def register_table(spark: SparkSession, lake: Lake, layer: str, name: str) -> str:
    """Make a lake table queryable as ``<layer>.<name>`` in the session catalog."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}`")
    spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{name}`")
    spark.sql(f"CREATE TABLE `{layer}`.`{name}` USING parquet LOCATION '{lake.path(layer, name)}'")
    return f"{layer}.{name}"


def create_table_as(spark: SparkSession, lake: Lake, layer: str, name: str, sql: str) -> DataFrame:
    """Store the result of a SQL query as a lake table (replacing it)."""
    return lake.overwrite(spark.sql(sql), layer, name)


def with_required(df: DataFrame, not_null: Iterable[str]) -> DataFrame:
    """Fail the write when a required column holds NULL (Parquet does not enforce NOT NULL)."""
    guards: dict[str, Column] = {}
    for c in not_null:
        guards[c] = F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL in required column {c}"))) \
            .otherwise(F.col(c))
    return df.withColumns(guards)


def create_table(lake: Lake, layer: str, name: str, schema: StructType, not_null: Iterable[str] = ()) -> DataFrame:
    """Declare a table with ``schema`` if absent; ``not_null`` columns are marked required."""
    required = set(not_null)
    fields = [f if f.name not in required else f.__class__(f.name, f.dataType, False, f.metadata)
              for f in schema.fields]
    return lake.create_if_absent(layer, name, StructType(fields))

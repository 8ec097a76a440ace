"""Readers for the inputs the jobs start from: CSV files, external database
tables, catalog tables and literal rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header row; every column is text, quoted commas are kept."""
    return spark.read.option("header", True).option("quote", '"').option("escape", '"').csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header row and column types inferred from the data (one extra pass)."""
    return spark.read.option("header", True).option("inferSchema", True).option("escape", '"').csv(path)


def csv_view(spark: SparkSession, name: str, path: str, infer: bool = False) -> str:
    """Expose a CSV file to SQL as a temporary view."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW `{name}` USING csv "
        f"OPTIONS (path '{path}', header 'true', inferSchema '{str(infer).lower()}', escape '\"')"
    )
    return name


def read_federated(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                   lower: int | None = None, upper: int | None = None, partitions: int = 8,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Full snapshot of an external database table over JDBC.

    With a numeric ``partition_column`` and its bounds, the read is split into
    ``partitions`` parallel range queries instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None and lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Batch scan of a catalog table."""
    return spark.read.table(name)


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: StructType | str) -> DataFrame:
    """Literal rows as a table, such as a short list of keys to score."""
    return spark.createDataFrame(list(rows), schema)

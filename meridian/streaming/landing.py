"""Incremental loads from a landing folder: each run loads only files that
arrived since the last one, and the checkpoint remembers what was loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meridian.sources.lake import Lake
from meridian.streaming.schemas import BINARY_FILE_SCHEMA
from meridian.streaming.flows import append_to_table, run_until_done


def load_json_incremental(spark: SparkSession, landing_dir: str, lake: Lake, layer: str, name: str,
                          schema: StructType, multi_line: bool = True) -> DataFrame:
    """Load new JSON files (one document per file, possibly over many lines) into a declared table.

    Documents that do not parse are kept out of the table; their raw text
    lands in ``<name>_rejects``, beside the fields that could still be read.
    """
    lake.create_if_absent(layer, name, schema)
    corrupt = "_corrupt_record"
    read_schema = StructType(schema.fields + [StructField(corrupt, StringType(), True)])
    raw = (spark.readStream.schema(read_schema).option("multiLine", multi_line)
           .option("columnNameOfCorruptRecord", corrupt).json(landing_dir))

    # Each table has a file sink of its own, whose log makes a repeated batch harmless.
    rejects = raw.filter(F.col(corrupt).isNotNull())
    run_until_done(append_to_table(raw.filter(F.col(corrupt).isNull()).drop(corrupt), lake, layer, name))
    run_until_done(append_to_table(rejects, lake, layer, f"{name}_rejects"))
    return lake.read(layer, name)


def load_binary_incremental(spark: SparkSession, landing_dir: str, lake: Lake, layer: str, name: str,
                            glob: str = "*") -> DataFrame:
    """Copy new files whole (path, modification time, length, bytes) into a table."""
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(landing_dir))
    run_until_done(append_to_table(files, lake, layer, name))
    return lake.read(layer, name)

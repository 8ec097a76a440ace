"""Feature engineering: imputation, encodings, scaling, keyed feature tables,
training-set lookups and repeatable splits.

Statistics that a whole column needs (means, standard deviations) are one
global aggregate whose few scalars come back to the driver and are folded
into the projection as literals: the data itself never leaves the executors,
and no cross join or single-partition window is used.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.sources.lake import Lake


# -- imputation and encodings ----------------------------------------------------

def impute_mean(df: DataFrame, cols: Sequence[str], truncate: bool = True) -> DataFrame:
    """NULLs take the column mean over the rows that have a value.

    With ``truncate`` the mean is cut toward zero to an integer first.  All
    means come from one aggregate job.
    """
    stats = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    fills = {}
    for c in cols:
        mean = stats[c]
        if mean is None:
            continue
        value = int(mean) if truncate else float(mean)
        fills[c] = F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType))
    return df.withColumns(fills) if fills else df


def one_hot_encode(df: DataFrame, col: str, levels: Mapping[str, str] | Sequence[str],
                   prefix: str | None = None) -> DataFrame:
    """One 0.0/1.0 column per level, none dropped; unknown or NULL is all zeros.

    ``levels`` maps each value to its output column name, or lists values
    (columns are then ``<prefix>_<value>``).
    """
    names = dict(levels) if isinstance(levels, Mapping) else {v: f"{prefix or col}_{v}" for v in levels}
    return df.withColumns({
        out: F.when(F.col(col) == F.lit(value), F.lit(1.0)).otherwise(F.lit(0.0)) for value, out in names.items()
    })


def index_strings(df: DataFrame, cols: Sequence[str], drop_original: bool = True):
    """``<col>_idx``: values numbered by falling frequency from 0.0, ties in text order.

    One multi-column ``StringIndexer`` fit counts all columns in a single
    pass; only the distinct values and their counts reach the driver.
    Returns the indexed frame and the fitted model (to index new rows the
    same way).
    """
    indexer = StringIndexer(
        inputCols=list(cols), outputCols=[f"{c}_idx" for c in cols],
        stringOrderType="frequencyDesc", handleInvalid="keep",
    )
    model = indexer.fit(df)
    out = model.transform(df)
    if drop_original:
        out = out.drop(*cols)
    return out, model


def column_std(df: DataFrame, cols: Sequence[str], as_float: bool = True) -> dict[str, float | None]:
    """Sample standard deviation of each column (as 32-bit floats), one job."""
    def val(c: str) -> Column:
        return F.col(c).cast("float").cast("double") if as_float else F.col(c).cast("double")
    row = df.agg(*[F.stddev_samp(val(c)).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def scale_columns(df: DataFrame, cols: Sequence[str], prefix: str = "scaled_",
                  std: Mapping[str, float | None] | None = None) -> DataFrame:
    """``scaled_<c>``: the value as a 32-bit float over its sample standard deviation.

    Not centred.  NULL stays NULL; a zero (or undefined) deviation gives 0.
    Pass ``std`` from training rows to scale other rows the same way.
    """
    if std is None:
        sd = column_std(df, cols)
    else:
        sd = dict(std)
    out = {}
    for c in cols:
        s = sd.get(c)
        v = F.col(c).cast("float").cast("double")
        if s is None or s == 0 or s != s:
            out[f"{prefix}{c}"] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[f"{prefix}{c}"] = v / F.lit(float(s))
    return df.withColumns(out)


# -- keyed feature tables --------------------------------------------------------

def check_unique_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a key column is NULL or a key occurs twice (one aggregate job)."""
    null_key = None
    for k in keys:
        c = F.col(k).isNull()
        null_key = c if null_key is None else (null_key | c)
    stats = (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.sum(F.when(F.col("_n") > 1, 1).otherwise(0)).alias("dups"),
             F.sum(F.when(null_key, F.col("_n")).otherwise(0)).alias("nulls"))
        .first()
    )
    if (stats["dups"] or 0) > 0 or (stats["nulls"] or 0) > 0:
        raise ValueError(f"key {list(keys)} is not unique and non-null: "
                         f"{stats['dups'] or 0} repeated keys, {stats['nulls'] or 0} null keys")


def write_feature_table(lake: Lake, df: DataFrame, name: str, keys: Sequence[str], description: str,
                        label: str | None = None) -> DataFrame:
    """Replace a keyed feature table and its description.

    The key is checked first; the label, if named, is never stored.  The
    description and key names are kept in a one-row table beside it.
    """
    table = df.drop(label) if label and label in df.columns else df
    # The key check and the write both scan the table: compute it once.
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_unique_key(table, keys)
        stored = lake.overwrite(table, "features", name)
    finally:
        table.unpersist()
    meta = lake.spark.createDataFrame(
        [(name, ",".join(keys), description, ",".join(stored.columns))],
        "table string, primary_keys string, description string, columns string",
    )
    lake.overwrite(meta, "features_meta", name)
    return stored


def training_set(labels: DataFrame, lookups: Sequence[tuple[DataFrame, str | Sequence[str]]],
                 exclude: Iterable[str] = ()) -> DataFrame:
    """Each label row with features looked up by key (left joins), then ``exclude`` dropped."""
    out = labels
    for features, key in lookups:
        out = out.join(features, key, "left")
    return out.drop(*exclude)


# -- repeatable splits -------------------------------------------------------------

def _unit_hash(key: Column, seed: int) -> Column:
    """A number in [0, 1) from the key and seed, independent of partitioning."""
    h = F.xxhash64(F.lit(seed), key.cast("string"))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def split_random(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42,
                 column: str = "split") -> DataFrame:
    """'train' or 'test' by a hash of seed and key: no shuffle, same result on any layout."""
    return df.withColumn(
        column, F.when(_unit_hash(F.col(key), seed) < F.lit(test_size), F.lit("test")).otherwise(F.lit("train"))
    )


def split_stratified(df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = 42,
                     bucket_rows: int = 10_000, column: str = "split") -> DataFrame:
    """'train' or 'test' so that each class's test count is round(test_size × class count).

    The test rows of a class are those with the smallest hashes of seed and key.
    Where they end is found by counting rows in buckets of the hash's range: only
    the one bucket that holds a class's limit is ranked row by row, and it has
    about ``bucket_rows`` rows at most, however large the class.
    """
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key).cast("string")), 1)
    buckets = -(-df.count() // bucket_rows)
    keyed = df.select(F.struct("*").alias("row"), F.col(label).alias("class"), order.alias("order")) \
        .withColumn("bucket", F.floor(F.col("order") / float(1 << 63) * buckets))
    sizes = keyed.groupBy("class", "bucket").count()
    upto = F.sum("count").over(Window.partitionBy("class").orderBy("bucket"))
    total = F.sum("count").over(Window.partitionBy("class"))
    cuts = sizes.select("class", "bucket", "count", upto.alias("upto"), F.floor(total * test_size + 0.5).alias("wanted")) \
        .filter((F.col("upto") >= F.col("wanted")) & (F.col("upto") - F.col("count") < F.col("wanted"))) \
        .select(F.col("class").alias("of"), F.col("bucket").alias("cut"), (F.col("wanted") - F.col("upto") + F.col("count")).alias("left"))
    placed = keyed.join(cuts, F.col("class").eqNullSafe(F.col("of")), "left")
    at_cut = F.coalesce(F.col("bucket") == F.col("cut"), F.lit(False))
    nth = F.row_number().over(Window.partitionBy("class").orderBy("order", f"row.`{key}`"))
    ranked = placed.filter(at_cut).withColumn("test", nth <= F.col("left"))
    others = placed.filter(~at_cut).withColumn("test", F.coalesce(F.col("bucket") < F.col("cut"), F.lit(False)))
    kept = [F.col(f"row.`{c}`") for c in df.columns if c != column]
    return ranked.unionByName(others).select(*kept, F.when(F.col("test"), "test").otherwise("train").alias(column))

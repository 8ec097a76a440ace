"""DataFrame -> DataFrame building blocks: clean column names, audit columns,
hierarchy and aggregate joins, top-1 per key and union.

Each is a thin, declarative use of the DataFrame API so that Catalyst can push
filters into scans, prune columns, collapse projections and pick the join
strategy; none forces a strategy by hand.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNSAFE_NAME = re.compile(r"[ /\-]")


def sanitize_name(name: str) -> str:
    """Space, '/' and '-' become '_', so 'CR/DB' is 'CR_DB'."""
    return _UNSAFE_NAME.sub("_", name)


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`sanitize_name` in one projection.

    Raises when two columns would end up with the same name.
    """
    names = [sanitize_name(c) for c in df.columns]
    clashes = {n for n in names if names.count(n) > 1}
    if clashes:
        raise ValueError(f"sanitised column names clash: {sorted(clashes)}")
    return df.toDF(*names)


def stamp_audit(df: DataFrame, layer: str, process_id: str, load_ts: datetime | None = None) -> DataFrame:
    """Set ``process_id`` and ``<layer>_load_ts``.

    Without ``load_ts`` the query's start time is used: ``current_timestamp``
    is folded once per query, so every row of a run carries the same value.
    """
    ts = F.lit(load_ts).cast("timestamp") if load_ts is not None else F.current_timestamp()
    return df.withColumns({"process_id": F.lit(process_id), f"{layer}_load_ts": ts})


def flatten_hierarchy(leaf: DataFrame, parents: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Chain inner joins from a leaf up through its parents; orphans drop out.

    ``parents`` lists ``(parent, key)`` pairs from the nearest level upwards.
    Small parent tables are broadcast by Spark's own size estimate.
    """
    out = leaf
    for parent, key in parents:
        out = out.join(parent, key, "inner")
    return out


def attach_aggregates(base: DataFrame, aggs: DataFrame, on: str | Sequence[str], fill=0) -> DataFrame:
    """Keep every base row; aggregate columns missing or NULL become ``fill``."""
    keys = [on] if isinstance(on, str) else list(on)
    agg_cols = [c for c in aggs.columns if c not in keys]
    joined = base.join(aggs, keys, "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(fill).cast(aggs.schema[c].dataType)) for c in agg_cols})


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Top-1 row per key by ``order_by`` (put tie-breaks last).

    ``row_number() == 1`` over a window lets Spark plan a group limit, so each
    task keeps one row per key before the final window.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column position, keeping duplicates."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.union(other)
    return out

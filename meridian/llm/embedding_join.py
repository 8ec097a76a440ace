"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with cosine c lie within eps = sqrt(2 - 2c) of each other.  They are
rotated to their leading principal axes and sorted by the grid cells of side eps
that they fall in, axis by axis.  The sorted sequence is cut into intervals, and
intervals are joined recursively: a pair of intervals whose boxes on the leading
axes are more than eps apart holds no link and is skipped whole.  What remains is
compared by complete dot products, one matrix at a time.

Links are counted where they are found but never written out one by one: each
pair of intervals reports counts and a star of links per connected part, so a
dense group of vectors produces output in proportion to its size.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.components import connected_components
from meridian.session import checkpoint_root

AXES = 6
INTERVAL = 4096
LEAF = 512
Batches = Iterator[pa.RecordBatch]


def unit_vector(values: list | None) -> bytes | None:
    """The vector at length one, in double precision; None if it has no direction."""
    if values is None or len(values) == 0 or any(v is None for v in values):
        return None
    x = np.asarray(values, np.float64)
    if not np.isfinite(x).all() or not x.any():
        return None
    x = x / np.abs(x).max()
    return (x / np.sqrt(x @ x)).tobytes()


def _units(batches: Batches) -> Batches:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id").cast(pa.int64()), pa.array([unit_vector(v) for v in batch.column("embedding").to_pylist()], pa.binary())],
            names=["vec_id", "unit"])


def principal_axes(units: DataFrame, sample: int = 4000) -> dict[int, np.ndarray]:
    """Leading axes for each vector length, from a bounded sample chosen by hash.

    Any orthonormal axes give the same links; good ones only skip more.
    """
    rows = units.orderBy(F.xxhash64("unit")).limit(sample).select("unit").collect()
    found: dict[int, list[np.ndarray]] = {}
    for (unit,) in rows:
        found.setdefault(len(unit) // 8, []).append(np.frombuffer(unit))
    return {n: np.linalg.eigh(np.cov(np.stack(v).T).reshape(n, n) if len(v) > 1 else np.eye(n))[1][:, ::-1][:, :AXES]
            for n, v in found.items()}


def _cells(axes: dict[int, np.ndarray], eps: float) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            cells = []
            for unit in batch.column("unit").to_pylist():
                x = np.frombuffer(unit)
                on = x @ axes.get(len(x), np.eye(len(x), AXES))
                cells.append([len(x), *np.floor(on / eps).astype(int).tolist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], names=[*batch.schema.names, "cell"])
    return run


def _intervals(batches: Batches) -> Batches:
    """Number the rows of a sorted partition in intervals."""
    place = 0
    for batch in batches:
        at = (np.arange(len(batch)) + place) // INTERVAL
        place += len(batch)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at, pa.int64())], names=[*batch.schema.names, "nth"])


def _join_tile(threshold: float, axes: dict[int, np.ndarray]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    eps = np.sqrt(2 - 2 * threshold) * (1 + 1e-9)

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values(["interval", "nth", "vec_id"])
        ids, copies = tile["vec_id"].to_numpy(), tile["copies"].to_numpy()
        interval = tile["interval"].to_numpy()
        lengths = np.array([len(u) for u in tile["unit"]])
        counts, links = np.zeros(len(tile), np.int64), []
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            x = np.frombuffer(b"".join(tile["unit"].iloc[rows]), np.float64).reshape(len(rows), -1)
            lead = x @ axes.get(x.shape[1], np.eye(x.shape[1], AXES))
            sides = [np.flatnonzero(interval[rows] == k) for k in np.unique(interval[rows])]
            if len(sides) == 1 and tile["low"].iloc[0] != tile["high"].iloc[0]:
                continue

            def join(a: np.ndarray, b: np.ndarray) -> None:
                same = a is b
                gap = np.maximum(0, np.maximum(lead[a].min(0) - lead[b].max(0), lead[b].min(0) - lead[a].max(0)))
                if gap @ gap > eps * eps:
                    return
                if max(len(a), len(b)) > LEAF:
                    if same:
                        lo, hi = np.array_split(a, 2)
                        join(lo, lo), join(hi, hi), join(lo, hi)
                    elif len(a) >= len(b):
                        for half in np.array_split(a, 2):
                            join(half, b)
                    else:
                        for half in np.array_split(b, 2):
                            join(a, half)
                    return
                near = x[a] @ x[b].T >= threshold
                if same:
                    np.fill_diagonal(near, False)
                if not near.any():
                    return
                counts[rows[a]] += near @ copies[rows[b]]
                if not same:
                    counts[rows[b]] += near.T @ copies[rows[a]]
                links.extend(_stars(near, ids[rows[a]], ids[rows[b]]))

            join(sides[0], sides[0] if len(sides) == 1 else sides[1])
        linked = np.flatnonzero(counts)
        return pd.DataFrame({
            "a": np.concatenate([ids[linked], np.array([p[0] for p in links], np.int64)]),
            "b": np.concatenate([ids[linked], np.array([p[1] for p in links], np.int64)]),
            "n": np.concatenate([counts[linked], np.zeros(len(links), np.int64)])})
    return run


def _stars(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int]]:
    """For each connected part of a block of links, every member with the smallest one."""
    rows, cols = near.any(1), near.any(0)
    near, a, b = near[np.ix_(rows, cols)], a[rows], b[cols]
    most = np.iinfo(np.int64).max
    of_a, of_b = a.copy(), b.copy()
    while True:
        new_a = np.minimum(of_a, np.where(near, of_b, most).min(1))
        new_b = np.minimum(of_b, np.where(near.T, new_a, most).min(1))
        if (new_a == of_a).all() and (new_b == of_b).all():
            break
        of_a, of_b = new_a, new_b
    yield from ((int(i), int(c)) for i, c in zip([*a, *b], [*of_a, *of_b]) if i != c)


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links and components of vectors with a cosine of at least ``threshold``.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers).
    Returns a row per row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept``.  Vectors
    that are null, empty, zero or hold null or non-finite values link with
    nothing, and vectors of different lengths never link.  Of repeated ids each
    row counts as a vector; a row without an id links with nothing and is kept.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    named = F.when(F.col("vec_id").isNotNull(), F.col("embedding"))
    units = vectors.select("vec_id", named.alias("embedding")).mapInArrow(_units, "vec_id long, unit binary").checkpoint()
    # Equal vectors take part once, with their number.
    distinct = units.filter("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    axes = principal_axes(distinct)
    eps = float(np.sqrt(2 - 2 * threshold))
    ordered = distinct.select(F.col("first").alias("vec_id"), "copies", "unit") \
        .mapInArrow(_cells(axes, eps), "vec_id long, copies long, unit binary, cell array<int>")
    parts = max(1, -(-distinct.count() // (4 * INTERVAL)))
    placed = ordered.repartitionByRange(parts, "cell", "vec_id").sortWithinPartitions("cell", "vec_id") \
        .mapInArrow(_intervals, "vec_id long, copies long, unit binary, cell array<int>, nth long") \
        .withColumn("interval", F.spark_partition_id().cast("long") * (1 << 20) + F.col("nth")).checkpoint()

    # Intervals meet if their cells are the same or neighbours on every axis (and their vectors equally long).
    every = range(1, 1 + AXES)
    spans = placed.groupBy("interval", F.col("cell")[0].alias("size")).agg(
        *(F.min(F.get("cell", F.lit(k))).alias(f"lo{k}") for k in every), *(F.max(F.get("cell", F.lit(k))).alias(f"hi{k}") for k in every))
    near = spans.withColumn("at", F.explode(F.sequence("lo1", "hi1")))
    reach = spans.select("size", F.col("interval").alias("other"), *(F.col(f"{e}{k}").alias(f"{e}{k}_other") for k in every for e in ("lo", "hi"))) \
        .withColumn("at", F.explode(F.sequence(F.col("lo1_other") - 1, F.col("hi1_other") + 1)))
    apart = functools.reduce(operator.or_, [
        (F.col(f"lo{k}") > F.col(f"hi{k}_other") + 1) | (F.col(f"lo{k}_other") > F.col(f"hi{k}") + 1) for k in every])
    tiles = near.join(reach, ["size", "at"]).filter(~F.coalesce(apart, F.lit(False))) \
        .select(F.least("interval", "other").alias("low"), F.greatest("interval", "other").alias("high")).distinct()
    sides = tiles.withColumn("interval", F.explode(F.array_distinct(F.array("low", "high"))))
    found = sides.join(placed.select("interval", "nth", "vec_id", "copies", "unit"), "interval") \
        .groupBy("low", "high").applyInPandas(_join_tile(threshold, axes), "a long, b long, n long").checkpoint()

    components = connected_components(found.filter("a <> b").select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("n").alias("n"))
    groups = distinct.join(counts, F.col("first") == F.col("a"), "left").join(components, F.col("first") == F.col("node"), "left") \
        .select("unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id"))
    return units.join(groups, "unit", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

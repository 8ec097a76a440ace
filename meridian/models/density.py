"""Exact DBSCAN (Ester et al., 1996) for two-dimensional points on Spark.

Points with equal coordinates are one place with a count.  Places fall into square
cells whose diagonal is ``eps``, so two points of one cell are always neighbours,
and every neighbour of a point lies in the 5 x 5 block of cells around it.

1. A cell with at least ``min_samples`` points holds only core points.  Places of
   sparser cells, which are few to a cell, count their neighbours in their block.
2. Two cells of a block are linked when some core place of one lies within ``eps``
   of some core place of the other.  Cells are compared by the places that face each
   other, first of whole cells, then of ever finer strips where that leaves it open,
   so a comparison never takes all places of one cell to all of another.
3. Clusters are the connected components of the linked cells: union-find
   inside tiles of cells (one grouped pass), then smallest-label propagation
   with pointer jumping between the tiles' local components, each round
   written and read back.  Clusters are named by their smallest core id.  A non-core point within ``eps`` of a
   core point joins the smallest such cluster; the rest are noise ('-1').

Only the union-find runs in Python, on a tile's cells and their links, so no
grouped call grows with the number of points.
"""

from __future__ import annotations

import itertools
import math
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.session import checkpoint_root

REACH = 2
NOISE = "-1"
# Strips to a cell's side, level by level; None stands for one strip to each coordinate.
STRIPS = (1, 8, 64, 512, 4096, 32768, None)


def _offsets(steps: list[tuple[int, int, int]]) -> Column:
    """An array of (axis, dx, dy)."""
    return F.array(*[F.struct(F.lit(axis).alias("axis"), F.lit(dx).cast("long").alias("dx"), F.lit(dy).cast("long").alias("dy"))
                     for axis, dx, dy in steps])


def _near(places: DataFrame, few: DataFrame, eps: float) -> DataFrame:
    """Pairs within ``eps`` of each other: columns of ``places``, and ``px`` and ``py`` of a place of ``few``."""
    block = _offsets([(0, dx, dy) for dx in range(-REACH, REACH + 1) for dy in range(-REACH, REACH + 1)])
    spread = few.select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("cx").alias("ox"), F.col("cy").alias("oy"), F.inline(block)) \
        .select("px", "py", (F.col("ox") + F.col("dx")).alias("cx"), (F.col("oy") + F.col("dy")).alias("cy"))
    dx, dy = F.col("x") - F.col("px"), F.col("y") - F.col("py")
    return places.join(spread, ["cx", "cy"]).filter(dx * dx + dy * dy <= eps * eps)


def _linked_cells(core: DataFrame, eps: float, side: float) -> DataFrame:
    """Pairs of cells, each once, that hold places of ``core`` within ``eps`` of each other.

    Along the axis ``u`` on which the cells lie apart, only the places of a strip that
    reach farthest towards the other cell matter.  They give the least distance that
    two strips can have, and one that they do have.  Strips between these bounds are
    cut finer; with a single ``v`` in each the bounds are equal.
    """
    views = core.select("cx", "cy", F.inline(F.array(*[
        F.struct(F.lit(axis).alias("axis"), F.col(u).alias("u"), F.col(v).alias("v")) for axis, u, v in ((0, "x", "y"), (1, "y", "x"))])))
    later = _offsets([(0, dx, dy) for dx in range(1, REACH + 1) for dy in range(-REACH, REACH + 1)] + [(1, 0, dy) for dy in range(1, REACH + 1)])
    cells = core.select("cx", "cy").distinct()
    waiting = cells.select("cx", "cy", F.inline(later)).select(
        "cx", "cy", "axis", (F.col("cx") + F.col("dx")).alias("bx"), (F.col("cy") + F.col("dy")).alias("by"),
        F.lit(0).cast("long").alias("a_up"), F.lit(0).cast("long").alias("b_up"))
    linked, up = None, F.lit(0).cast("long")
    for parts in STRIPS:
        strip = F.floor(F.col("v") / (side / parts)).cast("long") if parts else F.col("v")
        strips = views.groupBy("cx", "cy", "axis", up.alias("up"), (F.lit(0).cast("long") if parts == 1 else strip).alias("strip")).agg(
            F.min("v").alias("low"), F.max("v").alias("high"), F.min(F.struct("u", "v")).alias("first"), F.max(F.struct("u", "v")).alias("last"))
        a = strips.select("cx", "cy", "axis", F.col("up").alias("a_up"), F.col("strip").alias("a_strip"),
                          F.col("low").alias("a_low"), F.col("high").alias("a_high"), F.col("last").alias("a"))
        b = strips.select(F.col("cx").alias("bx"), F.col("cy").alias("by"), "axis", F.col("up").alias("b_up"), F.col("strip").alias("b_strip"),
                          F.col("low").alias("b_low"), F.col("high").alias("b_high"), F.col("first").alias("b"))
        apart, across = F.col("b.u") - F.col("a.u"), F.col("b.v") - F.col("a.v")
        least = F.greatest(F.lit(0.0), F.col("b_low") - F.col("a_high"), F.col("a_low") - F.col("b_high"))
        hit = apart * apart + across * across <= eps * eps
        # A hit needs no strips, so all hits of two cells are one row.
        tested = waiting.join(a, ["cx", "cy", "axis", "a_up"]).join(b, ["bx", "by", "axis", "b_up"]) \
            .filter(apart * apart + least * least <= eps * eps) \
            .select("cx", "cy", "axis", "bx", "by", F.when(~hit, F.col("a_strip")).cast("long").alias("a_up"),
                    F.when(~hit, F.col("b_strip")).cast("long").alias("b_up")).distinct().checkpoint()
        found = tested.filter("a_up is null").select("cx", "cy", "bx", "by")
        linked = found if linked is None else linked.unionByName(found)
        waiting = tested.filter("a_up is not null").join(found, ["cx", "cy", "bx", "by"], "left_anti").checkpoint()
        if waiting.isEmpty():
            break
        up = F.lit(0).cast("long") if parts == 1 else strip
    return linked


def _cell_key(x: Column, y: Column) -> Column:
    return F.concat_ws(":", x.cast("string"), y.cast("string"))


def _components(labels: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """Smallest label per connected component.

    ``labels``: (node, label); ``edges``: (a, b).  A round gives each node the
    smallest label among itself and its neighbours, then the label of the
    node that label came from (pointer jumping); rounds stop when nothing
    changes.  Each round's labels are written to ``work_dir`` and read back,
    which cuts the plan as well as the lineage, so a round costs the same
    however many came before.
    """
    spark = labels.sparkSession
    both_path = f"{work_dir}/edges"
    edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))).write.mode("overwrite").parquet(both_path)
    both = spark.read.parquet(both_path)
    first = f"{work_dir}/labels-0"
    labels.select(F.col("node").alias("u"), F.struct("label", F.col("node").alias("src")).alias("l")) \
        .write.mode("overwrite").parquet(first)
    cur = spark.read.parquet(first)
    for round_no in itertools.count(1):
        from_nb = both.join(cur.withColumnRenamed("u", "v"), "v").groupBy("u").agg(F.min("l").alias("m"))
        step = cur.join(from_nb, "u", "left").select(
            "u", F.when(F.col("m").isNotNull() & (F.col("m") < F.col("l")), F.col("m")).otherwise(F.col("l"))
            .alias("l"))
        src = cur.select(F.col("u").alias("s"), F.col("l").alias("sl"))
        jumped = step.join(src, F.col("l.src") == F.col("s"), "left").select(
            "u", F.when(F.col("sl").isNotNull() & (F.col("sl") < F.col("l")), F.col("sl")).otherwise(F.col("l"))
            .alias("l"))
        out = f"{work_dir}/labels-{round_no % 2}"
        jumped.write.mode("overwrite").parquet(out)
        nxt = spark.read.parquet(out)
        changed = nxt.join(cur.withColumnRenamed("l", "old"), "u").filter(F.col("l") != F.col("old")).limit(1).count()
        cur = nxt
        if changed == 0:
            break
    return cur.select(F.col("u").alias("node"), F.col("l.label").alias("label"))


TILE = 128


def _tile_union_find():
    """Connected components inside one tile of cells: (node, local) with local = smallest label."""
    def run(_key, nodes: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
        if len(nodes) == 0:
            return pd.DataFrame({"node": pd.Series([], dtype=object), "local": pd.Series([], dtype=object)})
        parent = {n: n for n in nodes["node"]}
        best = dict(zip(nodes["node"], nodes["label"]))

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        if len(edges):
            for a, b in zip(edges["a"], edges["b"]):
                ra, rb = find(a), find(b)
                if ra != rb:
                    if best[rb] < best[ra]:
                        ra, rb = rb, ra
                    parent[rb] = ra
        roots = [find(n) for n in nodes["node"]]
        return pd.DataFrame({"node": nodes["node"].to_numpy(), "local": [best[r] for r in roots]})
    return run


def _tiled_components(core_cells: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """Components of the cell graph: union-find inside tiles of TILE x TILE cells, then
    label propagation only between the tiles' local components."""
    tile = lambda x, y: F.concat_ws(":", F.floor(x / TILE).cast("string"), F.floor(y / TILE).cast("string"))
    nodes = core_cells.withColumn("tile", tile(F.col("cx"), F.col("cy")))
    e = edges.withColumns({"ta": tile(F.col("hx"), F.col("hy")), "tb": tile(F.col("bx"), F.col("by"))})
    inner = e.filter(F.col("ta") == F.col("tb")).select(F.col("ta").alias("tile"), "a", "b")
    local = nodes.select("tile", "node", "label").groupBy("tile").cogroup(inner.groupBy("tile")).applyInPandas(
        _tile_union_find(), "node string, local string")
    local_path = f"{work_dir}/local"
    local.write.mode("overwrite").parquet(local_path)
    local = local.sparkSession.read.parquet(local_path)
    cross = e.filter(F.col("ta") != F.col("tb")).select("a", "b") \
        .join(local.select(F.col("node").alias("a"), F.col("local").alias("la")), "a") \
        .join(local.select(F.col("node").alias("b"), F.col("local").alias("lb")), "b") \
        .select(F.col("la").alias("a"), F.col("lb").alias("b")).distinct()
    groups = local.select(F.col("local").alias("node"), F.col("local").alias("label")).distinct()
    merged = _components(groups, cross, work_dir)
    return local.join(merged.select(F.col("node").alias("local"), "label"), "local").select("node", "label")


def dbscan(points: DataFrame, eps: float, min_samples: int) -> DataFrame:
    """``points`` has ``id`` (text), ``x``, ``y``; returns ``id`` and ``cluster`` ('-1' for noise)."""
    root = checkpoint_root(points.sparkSession)
    side = eps / math.sqrt(2.0)
    named = points.select(
        F.col("id").cast("string").alias("id"), F.col("x").cast("double").alias("x"),
        F.col("y").cast("double").alias("y"),
    ).filter("x is not null and y is not null").checkpoint()
    places = named.groupBy("x", "y").agg(F.count("*").alias("n"), F.min("id").alias("first_id")).withColumns(
        {"cx": F.floor(F.col("x") / side).cast("long"), "cy": F.floor(F.col("y") / side).cast("long")}).checkpoint()

    # Only cells with fewer than min_samples points count neighbours; the rest are all core.
    sparse_cells = places.groupBy("cx", "cy").agg(F.sum("n").alias("here")).filter(F.col("here") < min_samples).select("cx", "cy")
    sparse = places.join(sparse_cells, ["cx", "cy"], "left_semi").checkpoint()
    crowded = _near(places, sparse, eps).groupBy("px", "py").agg(F.sum("n").alias("near")).filter(F.col("near") >= min_samples) \
        .select(F.col("px").alias("x"), F.col("py").alias("y"))
    outer = sparse.join(crowded, ["x", "y"], "left_anti").checkpoint()
    core = places.join(outer.select("x", "y"), ["x", "y"], "left_anti").checkpoint()

    core_cells = core.groupBy("cx", "cy").agg(F.min("first_id").alias("label")) \
        .select("cx", "cy", _cell_key(F.col("cx"), F.col("cy")).alias("node"), "label")
    edges = _linked_cells(core, eps, side).select(
        F.col("cx").alias("hx"), F.col("cy").alias("hy"), "bx", "by",
        _cell_key(F.col("cx"), F.col("cy")).alias("a"), _cell_key(F.col("bx"), F.col("by")).alias("b"))
    comp = _tiled_components(core_cells, edges, f"{root}/dbscan-{uuid.uuid4().hex[:12]}")

    inside = core.select("x", "y", _cell_key(F.col("cx"), F.col("cy")).alias("node")) \
        .join(comp, "node").select("x", "y", F.col("label").alias("cluster"))
    border = _near(core, outer, eps).select("px", "py", _cell_key(F.col("cx"), F.col("cy")).alias("node")).distinct() \
        .join(comp, "node").groupBy(F.col("px").alias("x"), F.col("py").alias("y")).agg(F.min("label").alias("cluster"))
    return named.join(inside.unionByName(border), ["x", "y"], "left").select(
        "id", F.coalesce(F.col("cluster"), F.lit(NOISE)).alias("cluster"))

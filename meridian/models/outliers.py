"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

Fitting needs only ψ = min(256, n) rows per tree: each tree's sample is the
ψ rows with the smallest hash of (seed, tree, row), drawn by a filtered top-ψ
per tree so that no task sees more than a few times ψ rows.  Trees are grown
by ``applyInPandas`` (one small group per tree), collected (at most 2ψ − 1
nodes each) and broadcast; scoring every row is a vectorised
``mapInPandas`` pass with no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

EULER = 0.5772156649015329


def average_path(n: int | np.ndarray):
    """c(n): the mean unsuccessful-search path length in a binary search tree of n points."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _grow(points: np.ndarray, rng: np.random.Generator, depth_limit: int) -> list:
    """A tree as a node list: [feature, threshold, left, right] or ['leaf', size]."""
    nodes: list = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append(None)
        sub = points[idx]
        if depth >= depth_limit or len(idx) <= 1:
            nodes[me] = ["leaf", int(len(idx))]
            return me
        spread = sub.max(axis=0) - sub.min(axis=0)
        usable = np.nonzero(spread > 0)[0]
        if len(usable) == 0:
            nodes[me] = ["leaf", int(len(idx))]
            return me
        f = int(rng.choice(usable))
        lo, hi = float(sub[:, f].min()), float(sub[:, f].max())
        t = float(rng.uniform(lo, hi))
        left = idx[sub[:, f] < t]
        right = idx[sub[:, f] >= t]
        nodes[me] = [f, t, None, None]
        nodes[me][2] = build(left, depth + 1)
        nodes[me][3] = build(right, depth + 1)
        return me

    build(np.arange(len(points)), 0)
    return nodes


def _path_lengths(tree: list, x: np.ndarray) -> np.ndarray:
    out = np.zeros(len(x))
    stack = [(0, np.arange(len(x)), 0)]
    while stack:
        node, idx, depth = stack.pop()
        if len(idx) == 0:
            continue
        spec = tree[node]
        if spec[0] == "leaf":
            out[idx] = depth + average_path(np.array([spec[1]]))[0]
            continue
        f, t, left, right = spec
        go_left = x[idx, f] < t
        stack.append((left, idx[go_left], depth + 1))
        stack.append((right, idx[~go_left], depth + 1))
    return out


def fit_isolation_forest(df: DataFrame, features: Sequence[str], n_trees: int = 10, seed: int = 5,
                         sample_size: int = 256, row_id: Sequence[str] = ()) -> dict:
    """Grow ``n_trees`` trees, each on its own hashed sample of ψ rows."""
    n = df.count()
    psi = int(min(sample_size, n))
    depth_limit = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    ident = [F.col(c).cast("string").alias(f"_id{i}") for i, c in enumerate(row_id)]
    # Keep each row for each tree with probability ~4ψ/n, then the ψ smallest hashes per tree.
    keep = min(1.0, 4.0 * psi / max(n, 1)) if n > 0 else 1.0
    trees = F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1)))
    base = df.select(*[F.col(c).cast("double").alias(c) for c in features], *ident)
    while True:
        tagged = base.select("*", trees.alias("_tree")).withColumn(
            "_h", F.xxhash64(F.lit(seed), F.col("_tree"), *[F.col(c) for c in base.columns]))
        thresh = keep * 2.0 ** 63
        cand = tagged.filter(F.abs(F.col("_h").cast("double")) < F.lit(thresh))
        w = Window.partitionBy("_tree").orderBy("_h")
        sample = cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= psi)
        sizes = {r["_tree"]: r["n"] for r in sample.groupBy("_tree").agg(F.count("*").alias("n")).collect()}
        if keep >= 1.0 or all(sizes.get(t, 0) >= psi for t in range(n_trees)):
            break
        keep = min(1.0, keep * 4.0)

    feats = list(features)

    def grow(key, pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(key[0])
        rng = np.random.default_rng(seed * 1000 + t)
        nodes = _grow(pdf[feats].to_numpy(dtype=np.float64), rng, depth_limit)
        return pd.DataFrame({"tree": [t], "nodes": [json.dumps(nodes)]})

    grown = sample.select("_tree", *feats).groupBy("_tree").applyInPandas(grow, "tree int, nodes string")
    forest = sorted(((r["tree"], json.loads(r["nodes"])) for r in grown.collect()), key=lambda r: r[0])
    return {"features": feats, "psi": psi, "trees": [t for _, t in forest]}


def score_isolation_forest(df: DataFrame, forest: dict, threshold: float = 0.5) -> DataFrame:
    """Adds ``score`` = 2^(−mean path / c(ψ)) and ``anomaly`` (−1 above ``threshold``, else 1)."""
    feats = forest["features"]
    trees = forest["trees"]
    c_psi = float(average_path(np.array([forest["psi"]]))[0]) or 1.0
    sc = df.sparkSession.sparkContext
    shared = sc.broadcast(trees)
    out_schema = StructType(df.schema.fields + [StructField("score", DoubleType()), StructField("anomaly", IntegerType())])

    def run(batches):
        ts = shared.value
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=np.float64)
            mean_path = np.mean([_path_lengths(t, x) for t in ts], axis=0) if len(pdf) else np.zeros(0)
            score = np.power(2.0, -mean_path / c_psi)
            yield pdf.assign(score=score, anomaly=np.where(score > threshold, -1, 1).astype(np.int32))

    return df.mapInPandas(run, out_schema)

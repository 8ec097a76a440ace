"""Decision trees that are grown until their leaves cannot be split, over any number of rows.

Such a tree has about as many nodes as there are different rows.  Up to
``PART_ROWS`` rows the caller's MLlib tree is used as it is.  Beyond that, shallow
MLlib trees cut the rows into parts of at most ``PART_ROWS``, and the tree is
grown on below each part in a task of its own, so no process ever holds it whole.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.models import estimators as est
from meridian.session import checkpoint_root

PART_ROWS = 50_000


def _best_splits(x: np.ndarray, y: np.ndarray, node: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node the gain, feature and threshold of the split with the least squared error; ``y`` is centred by node."""
    gain, feature, threshold = np.zeros(nodes), np.zeros(nodes, int), np.zeros(nodes)
    size = np.bincount(node, minlength=nodes)
    start = np.cumsum(size) - size
    for f in range(x.shape[1]):
        order = np.lexsort((x[:, f], node))
        at, value, total = node[order], x[order, f], np.cumsum(y[order])
        cut = np.flatnonzero((at[1:] == at[:-1]) & (value[1:] > value[:-1]))
        if len(cut):
            of = at[cut]
            left = cut + 1 - start[of]
            before = np.where(start > 0, total[start - 1], 0.0)
            gains = (total[cut] - before[of]) ** 2 * (1 / left + 1 / (size[of] - left))
            first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
            most = np.zeros(nodes)
            most[of[first]] = np.maximum.reduceat(gains, first)
            best = np.flatnonzero((gains == most[of]) & (gains > gain[of]))[::-1]  # of equal splits the lowest is set last
            low, high = value[cut[best]], value[cut[best] + 1]
            middle = low + (high - low) / 2
            threshold[of[best]], feature[of[best]] = np.where(middle < high, middle, low), f
            gain = np.maximum(gain, most)
    return gain, feature, threshold


def grow(x: np.ndarray, y: np.ndarray, depth: int) -> np.ndarray:
    """The mean label of each row's leaf; rows whose label is NaN are placed but not learned from."""
    found, rows, node = np.empty(len(x)), np.arange(len(x)), np.zeros(len(x), int)
    while len(rows):
        known = ~np.isnan(y[rows])
        learned, of = rows[known], node[known]
        nodes = node.max() + 1
        size = np.bincount(of, minlength=nodes)
        mean = np.bincount(of, y[learned], nodes) / size
        found[rows] = mean[node]
        if depth == 0:
            break
        gain, feature, threshold = _best_splits(x[learned], y[learned] - mean[of], of, nodes)
        going = (gain > 1e-24 * size * mean ** 2)[node]  # less is rounding
        rows, node, depth = rows[going], node[going], depth - 1
        right = x[rows, feature[node]] > threshold[node]
        node = np.unique(2 * node + right, return_inverse=True)[1]
    return found


def _cut(rows: DataFrame, part: str, features: Sequence[str], label: str, depth: int, left: int) -> DataFrame:
    """The rows of a part, named by the leaf of a shallow tree.

    Rows that it cannot split, or that may not be split ``left`` levels further, get its prediction.
    """
    tree = est.decision_tree_regressor(label, max_depth=min(depth, left)).setLeafCol("leaf")
    inside = rows.filter(F.col("part") == part)
    model = est.with_features(features, tree).fit(inside.filter(F.col(label).isNotNull()))
    settled = F.col("prediction") if depth >= left or model.stages[-1].numNodes == 1 else F.lit(None).cast("double")
    named = {"part": F.concat("part", F.lit("/"), F.col("leaf").cast("int")), "left": F.lit(max(0, left - depth)), "settled": settled}
    return model.transform(inside).withColumns(named).select(rows.columns)


def tree_predictions(rows: DataFrame, features: Sequence[str], label: str, key: str, tree: Estimator,
                     part_rows: int = PART_ROWS) -> DataFrame:
    """The key of every row and the mean label of its leaf, as ``prediction``; rows without a label are not learned from.

    ``tree`` is the MLlib tree that serves up to ``part_rows`` rows.  With labels 0 and 1
    the squared error is half the Gini impurity, so both choose the same splits.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.select(key, label, *features)
    count = rows.count()
    if count <= part_rows:
        return est.with_features(features, tree).fit(rows.filter(F.col(label).isNotNull())).transform(rows).select(key, "prediction")
    tasks = math.ceil(count / part_rows)
    depth = 3 + math.ceil(math.log2(tasks))
    start = {"part": F.lit(""), "left": F.lit(est.MAX_TREE_DEPTH), "settled": F.lit(None).cast("double")}
    placed, large = rows.withColumns(start).repartition(tasks).checkpoint(), {"": est.MAX_TREE_DEPTH}
    while large:
        cut = placed.filter(~F.col("part").isin(list(large)))
        for part, left in large.items():
            cut = cut.unionByName(_cut(placed, part, features, label, depth, left))
        placed = cut.checkpoint()
        sizes = placed.filter("settled is null").groupBy("part", "left").count()
        large = {r["part"]: r["left"] for r in sizes.filter(F.col("count") > part_rows).collect()}

    def finish(part: pd.DataFrame) -> pd.DataFrame:
        found = grow(part[list(features)].to_numpy(float), part[label].to_numpy(float), part["left"].iloc[0])
        return pd.DataFrame({key: part[key], "prediction": found})

    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, prediction double"
    grown = placed.filter("settled is null").repartition(4 * tasks, "part").groupBy("part").applyInPandas(finish, schema)
    return grown.unionByName(placed.filter("settled is not null").select(key, F.col("settled").alias("prediction")))

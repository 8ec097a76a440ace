"""Fully grown trees are the same whether one process or many tasks grow them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.models import estimators as est
from meridian.models.deep_tree import grow, tree_predictions


def test_a_tree_grown_in_parts_fits_every_different_row(spark):
    rng = np.random.default_rng(1)
    x, y = rng.integers(0, 60, (4000, 3)).astype(float), rng.normal(1000, 100, 4000)
    x[3000:] = 7.0  # more equal rows than a part may have
    rows = spark.createDataFrame([(k, *map(float, v), float(p) if k % 5 else None) for k, (v, p) in enumerate(zip(x, y))],
                                 "k long, a double, b double, c double, y double")
    found = {r.k: r.prediction for r in tree_predictions(rows, ["a", "b", "c"], "y", "k", est.decision_tree_regressor("y"), 600).collect()}
    means = {tuple(r[:3]): r.y for r in rows.groupBy("a", "b", "c").agg(F.avg("y").alias("y")).collect()}
    assert found.keys() == set(range(4000)) and min(y) <= min(found.values()) and max(found.values()) <= max(y)
    assert all(found[k] == pytest.approx(means[tuple(x[k])]) for k in found if k % 5)


def test_splits_lower_the_squared_error_most():
    x = np.array([[1.0, 5], [2, 5], [3, 9], [4, 9], [3.4, 5]])
    assert grow(x, np.array([10.0, 12, 30, 32, np.nan]), 1).tolist() == [11, 11, 31, 31, 31]
    assert grow(x, np.array([10.0, 12, 30, 32, np.nan]), 2).tolist() == [10, 12, 30, 32, 30]
    assert grow(x[:2], np.array([3.0, 3]), 9).tolist() == [3, 3]


def test_classes_are_learned_in_parts(spark):
    rows = spark.range(1500).select("id", (F.col("id") * 7 % 1500).cast("double").alias("a"), (F.col("id") % 11).cast("double").alias("b"),
                                    ((F.col("id") * 7 % 1500 > 700) == (F.col("id") % 11 > 3)).cast("int").alias("y"))
    found = tree_predictions(rows, ["a", "b"], "y", "id", est.decision_tree_classifier("y"), 400).join(rows, "id")
    assert found.count() == 1500 and found.filter("(prediction > 0.5) <> (y = 1)").isEmpty()

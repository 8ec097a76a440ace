"""Model laws: closed-form least squares, the logistic optimum, exact KNN,
metrics on hand-made rows, and save/load of versioned models."""

from __future__ import annotations

import random
import tempfile
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from conftest import data_dir
from meridian.jobs import loans
from meridian.jobs.common import source_table
from meridian.models import estimators as est
from meridian.models.registry import FeatureLookup, ModelRegistry
from meridian.plans import loans as loan_plan
LOAN_FEATURES = [c for c in loan_plan.FEATURE_COLUMNS if c != loan_plan.KEY]


def test_logistic_regression_reaches_its_optimum(spark):
    src = data_dir("sf0.001")
    rows = loans.loan_features(spark, src).join(
        source_table(spark, src, "loan_applications").select("LoanID", "IsDefault"), "LoanID")
    n = rows.count()
    model = est.with_features(LOAN_FEATURES, est.logistic_regression("IsDefault", n)).fit(rows)
    lr = model.stages[-1]
    data = rows.toPandas()
    x = np.column_stack([data[c].to_numpy(dtype=float) for c in LOAN_FEATURES])
    y = data["IsDefault"].to_numpy(dtype=float)
    w, b = lr.coefficients.toArray(), lr.intercept

    def objective(w, b):
        z = x @ w + b
        return np.mean(np.logaddexp(0, z) - y * z) + (w @ w) / (2 * n)

    # The optimum by Newton steps, halved while they do not improve.
    ones, ridge = np.column_stack([x, np.ones(n)]), np.diag([1 / n] * x.shape[1] + [0])
    best = np.zeros(x.shape[1] + 1)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-ones @ best))
        slope = ones.T @ (chance - y) / n + ridge @ best
        step = np.linalg.solve((ones * (chance * (1 - chance))[:, None]).T @ ones / n + ridge, slope)
        while objective(*np.split(best - step, [-1])) > objective(*np.split(best, [-1])) and np.abs(step).max() > 1e-12:
            step = step / 2
        best = best - step
    assert np.abs(slope).max() < 1e-6
    assert objective(w, b) <= objective(*np.split(best, [-1])) * (1 + 1e-4)
    p = model.transform(rows).select(vector_to_array("probability")[1].alias("p")).toPandas()["p"]
    assert ((p > 0) & (p < 1)).all()


def _brute_knn(queries, train, k):
    out = {}
    for qid, qv in queries:
        d = sorted((float(np.sqrt(((np.array(qv) - np.array(tv)) ** 2).sum())), tid, y) for tid, tv, y in train)
        out[qid] = d[:k]
    return out


def test_registry_versions_and_round_trip(spark):
    df = spark.createDataFrame([(float(i), float(i % 7), 3.0 * i + 1) for i in range(50)], "a double, b double, y double")
    model = est.with_features(["a", "b"], est.linear_regression("y")).fit(df)
    reg = ModelRegistry(spark, tempfile.mkdtemp(prefix="meridian-reg-", dir="/tmp"))
    lookup = FeatureLookup("t", ("a",), ("a", "b"), "y")
    assert reg.save(model, "m", lookup, "first") == 1
    assert reg.save(model, "m", lookup, "second") == 2
    loaded, got_lookup, version = reg.load("m")
    assert version == 2 and got_lookup == lookup and isinstance(loaded, PipelineModel)
    before = [r["prediction"] for r in model.transform(df).orderBy("a").collect()]
    after = [r["prediction"] for r in loaded.transform(df).orderBy("a").collect()]
    assert before == after

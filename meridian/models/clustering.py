"""Clustering: k-means with several starts, keeping the lowest-cost model."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame



# -- k-means -------------------------------------------------------------------------

def kmeans_best_of(df: DataFrame, features: Sequence[str], k: int = 2, starts: int = 10, seed: int = 0,
                   max_iter: int = 100):
    """Fit ``starts`` k-means models (different seeds) and keep the lowest within-cluster cost.

    Returns (model, cost, assembled frame).  The fits run concurrently.
    """
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(df).cache()

    def fit(s):
        model = KMeans(k=k, seed=s, maxIter=max_iter, tol=1e-6, featuresCol="features",
                       initMode="k-means||").fit(assembled)
        return model.summary.trainingCost, model

    with ThreadPoolExecutor(max_workers=min(starts, 4)) as pool:
        results = list(pool.map(fit, [seed + i for i in range(starts)]))
    cost, model = min(results, key=lambda r: r[0])
    return model, cost, assembled

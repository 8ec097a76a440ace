"""MLlib estimators with every parameter stated, wrapped with their feature
assembly into one ``Pipeline`` so a saved model scores raw feature columns.

Trees use MLlib's distributed learners; forests and boosting do too, up to the
number of rows beyond which ``Forest`` and ``BoostedTrees`` pack them.  The "XGBoost",
"LightGBM" and "CatBoost" presets are parameter presets of MLlib's gradient
boosted trees (rounds, depth, learning rate, minimum gain), not those
libraries' own algorithms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor

from meridian.models.boosting import BoostedTrees
from meridian.models.forest import Forest

FEATURES = "features"
MAX_BINS = 32
# MLlib's deepest tree; stands in for "unlimited depth".
MAX_TREE_DEPTH = 30


def with_features(features: Sequence[str], estimator: Estimator) -> Pipeline:
    """Assemble ``features`` into one vector, then fit ``estimator`` on it."""
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="error"),
                            estimator])


def linear_regression(label: str) -> LinearRegression:
    """Ordinary least squares with an unpenalised intercept (normal equations)."""
    return LinearRegression(featuresCol=FEATURES, labelCol=label, solver="normal", regParam=0.0,
                            elasticNetParam=0.0, fitIntercept=True, standardization=False)


def logistic_regression(label: str, n_rows: int, c: float = 1.0) -> LogisticRegression:
    """Mean log-loss plus ||w||²/(2·C·n) on unscaled features; the intercept is not penalised."""
    return LogisticRegression(featuresCol=FEATURES, labelCol=label, regParam=1.0 / (c * n_rows),
                              elasticNetParam=0.0, standardization=False, fitIntercept=True,
                              maxIter=1000, tol=1e-12, family="binomial")


def decision_tree_classifier(label: str, seed: int = 42, max_depth: int = MAX_TREE_DEPTH) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol=FEATURES, labelCol=label, impurity="gini", maxDepth=max_depth,
                                  maxBins=MAX_BINS, minInstancesPerNode=1, seed=seed)


def decision_tree_regressor(label: str, seed: int = 42, max_depth: int = MAX_TREE_DEPTH) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(featuresCol=FEATURES, labelCol=label, impurity="variance", maxDepth=max_depth,
                                 maxBins=MAX_BINS, minInstancesPerNode=1, seed=seed)


def random_forest_classifier(label: str, num_trees: int = 20, max_depth: int = 5, seed: int = 42,
                             weight: str | None = None) -> Forest:
    rf = RandomForestClassifier(featuresCol=FEATURES, labelCol=label, numTrees=num_trees, maxDepth=max_depth,
                                maxBins=MAX_BINS, seed=seed, impurity="gini", featureSubsetStrategy="auto")
    if weight:
        rf.setWeightCol(weight)
    return Forest(rf)


def random_forest_regressor(label: str, num_trees: int = 100, max_depth: int = 5, seed: int = 42,
                            subset: str = "all") -> Forest:
    return Forest(RandomForestRegressor(featuresCol=FEATURES, labelCol=label, numTrees=num_trees, maxDepth=max_depth,
                                        maxBins=MAX_BINS, seed=seed, featureSubsetStrategy=subset))


def gbt_regressor(label: str, rounds: int = 100, max_depth: int = 3, rate: float = 0.1,
                  min_gain: float = 0.0, seed: int = 42) -> BoostedTrees:
    return BoostedTrees(GBTRegressor(featuresCol=FEATURES, labelCol=label, maxIter=rounds, maxDepth=max_depth, stepSize=rate,
                                     minInfoGain=min_gain, maxBins=MAX_BINS, lossType="squared", seed=seed))


def gbt_classifier(label: str, rounds: int = 100, max_depth: int = 6, rate: float = 0.1,
                   min_gain: float = 0.0, seed: int = 42) -> BoostedTrees:
    return BoostedTrees(GBTClassifier(featuresCol=FEATURES, labelCol=label, maxIter=rounds, maxDepth=max_depth, stepSize=rate,
                                      minInfoGain=min_gain, maxBins=MAX_BINS, lossType="logistic", seed=seed))


def boosted_regressor_preset(label: str, preset: str) -> BoostedTrees:
    """Regression presets: 'XGBoost' and 'CatBoost' 100 rounds, depth 5, rate 0.1;
    'LightGBM' depth 5 with minimum gain 0."""
    presets = {
        "XGBoost": dict(rounds=100, max_depth=5, rate=0.1),
        "LightGBM": dict(rounds=100, max_depth=5, rate=0.1, min_gain=0.0),
        "CatBoost": dict(rounds=100, max_depth=5, rate=0.1),
    }
    return gbt_regressor(label, **presets[preset])


def boosted_classifier_preset(label: str, preset: str) -> BoostedTrees:
    """Classification presets: 'XGBoost' 100 rounds, depth 6, rate 0.3; 'LightGBM' and
    'CatBoost' 100 rounds, depth 6."""
    presets = {
        "XGBoost": dict(rounds=100, max_depth=6, rate=0.3),
        "LightGBM": dict(rounds=100, max_depth=6, rate=0.1),
        "CatBoost": dict(rounds=100, max_depth=6, rate=0.1),
    }
    return gbt_classifier(label, **presets[preset])

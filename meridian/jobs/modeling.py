"""Model jobs: training, comparison, versioned saving and scoring for churn,
loan default and house prices, plus the single-model tasks.

Training rows never leave the executors: every model is an MLlib estimator
or the distributed KNN.  A split used by several fits is persisted once and
released when the comparison ends.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.jobs import churn as churn_jobs
from meridian.jobs import housing as housing_jobs
from meridian.jobs import loans as loan_jobs
from meridian.jobs.common import lake_for, source_table
from meridian.models import estimators as est
from meridian.models.deep_tree import tree_predictions
from meridian.models.evaluation import classification_metrics, lift_by_decile, regression_metrics
from meridian.models.knn import KNNModel
from meridian.models.registry import FeatureLookup, ModelRegistry
from meridian.models.scoring import score_batch
from meridian.operators.features import training_set, write_feature_table
from meridian.operators.ordering import global_rank
from meridian.plans import churn as churn_plan
from meridian.plans import housing as housing_plan
from meridian.plans import loans as loan_plan
from meridian.sources.lake import Lake

CHURN_MODEL = "churn_model"
LOAN_MODEL = "loan_default_model"
TUNED_LOAN_MODEL = "loan_default_tuned_model"
HOUSE_MODEL = "house_price_model"
VALUE_MODEL = "customer_value_model"
VALUE_FEATURES = "customer_spend_by_year"

CHURN_FEATURES = [c for c in churn_plan.FEATURE_COLUMNS if c != churn_plan.KEY]
LOAN_FEATURES = [c for c in loan_plan.FEATURE_COLUMNS if c != loan_plan.KEY]
HOUSE_FEATURES = [c for c in housing_plan.FEATURE_COLUMNS if c != housing_plan.KEY]


def registry_for(lake: Lake) -> ModelRegistry:
    return ModelRegistry(lake.spark, lake.model_root())


# Rows per partition for training sets that iterative learners scan many
# times: enough work per task that per-task overhead does not dominate.
TRAIN_ROWS_PER_PARTITION = 200_000


def sized_for_training(df: DataFrame) -> DataFrame:
    """Persist a training set in partitions of about ``TRAIN_ROWS_PER_PARTITION`` rows."""
    n = df.count()
    parts = max(1, -(-n // TRAIN_ROWS_PER_PARTITION))
    return df.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)


# -- churn ---------------------------------------------------------------------

def _churn_training_rows(spark: SparkSession, source_dir: str, features: DataFrame) -> DataFrame:
    labels = churn_plan.churn_labels(source_table(spark, source_dir, "card_customers"))
    return training_set(labels, [(features, churn_plan.KEY)])


def churn_model_train_score(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Train the churn forest on all labelled holders with complete features, save a new
    version with its lookups, and score every holder with the latest version."""
    lake = lake_for(spark, source_dir, lake_root)
    features = churn_jobs.churn_features(spark, source_dir, lake_root=lake_root)
    rows = _churn_training_rows(spark, source_dir, features).dropna(subset=CHURN_FEATURES + [churn_plan.LABEL])
    model = est.with_features(
        CHURN_FEATURES, est.random_forest_classifier(churn_plan.LABEL, num_trees=100, max_depth=5, seed=42)
    ).fit(rows)
    lookup = FeatureLookup(churn_jobs.FEATURE_TABLE, (churn_plan.KEY,), tuple(CHURN_FEATURES), churn_plan.LABEL)
    registry = registry_for(lake)
    registry.save(model, CHURN_MODEL, lookup, "Random Forest")
    keys = source_table(spark, source_dir, "card_customers").select(churn_plan.KEY)
    return score_batch(registry, lake, keys, CHURN_MODEL).select(churn_plan.KEY, "prediction")


def ensure_churn_model(spark: SparkSession, source_dir: str, lake: Lake, lake_root: str | None) -> ModelRegistry:
    """The registry holding the churn model, training a first version when there is none."""
    registry = registry_for(lake)
    if registry.latest_version(CHURN_MODEL) is None:
        churn_model_train_score(spark, source_dir, lake_root)
    return registry


def churn_score_batch(spark: SparkSession, source_dir: str, version: int | None = None,
                      lake_root: str | None = None) -> DataFrame:
    """Score every card holder's key with a pinned or the latest churn model."""
    lake = lake_for(spark, source_dir, lake_root)
    registry = ensure_churn_model(spark, source_dir, lake, lake_root)
    keys = source_table(spark, source_dir, "card_customers").select(churn_plan.KEY)
    return score_batch(registry, lake, keys, CHURN_MODEL, version).select(churn_plan.KEY, "version", "prediction")


def register_churn_function(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                            function_name: str = "predict_churn") -> str:
    """Make the latest churn model callable from SQL as ``predict_churn(struct)``.

    The model's predictions for all featured holders become the view
    ``<function_name>_scores``; the SQL function looks a struct's key up in
    it, which Catalyst turns into a join rather than a per-row call.
    """
    lake = lake_for(spark, source_dir, lake_root)
    registry = ensure_churn_model(spark, source_dir, lake, lake_root)
    model, lookup, _ = registry.load(CHURN_MODEL)
    features = lake.read("features", lookup.table).dropna(subset=list(lookup.features))
    scores = model.transform(features).select(churn_plan.KEY, F.col("prediction").cast("double").alias("prediction"))
    view = f"{function_name}_scores"
    scores.createOrReplaceTempView(view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {function_name}(request STRUCT<customer_id: STRING>)
        RETURNS DOUBLE
        RETURN (SELECT max(s.prediction) FROM {view} s WHERE s.customer_id = request.customer_id)""")
    return function_name


def churn_predict_sql(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """SQL over card holders calling the saved churn model on a struct holding the key."""
    fn = register_churn_function(spark, source_dir, lake_root)
    source_table(spark, source_dir, "card_customers").createOrReplaceTempView("card_customers")
    return spark.sql(f"""
        SELECT customer_id, {fn}(named_struct('customer_id', customer_id)) AS prediction
        FROM card_customers""")


def churn_holdout_lift(spark: SparkSession, source_dir: str, held_out_digits: str = "05", lake_root: str | None = None) -> DataFrame:
    """Churn rate and lift per tenth of predicted risk, among holders that the model was not fitted on.

    Holders whose id ends in one of ``held_out_digits`` are held out.  Those with
    incomplete features are neither fitted on nor ranked.
    """
    lake_for(spark, source_dir, lake_root)
    features = churn_jobs.churn_features(spark, source_dir, lake_root=lake_root)
    rows = _churn_training_rows(spark, source_dir, features).dropna(subset=CHURN_FEATURES + [churn_plan.LABEL])
    held_out = F.right(F.col(churn_plan.KEY), F.lit(1)).isin(list(held_out_digits))
    forest = est.random_forest_classifier(churn_plan.LABEL, num_trees=100, max_depth=5, seed=42)
    model = est.with_features(CHURN_FEATURES, forest).fit(rows.filter(~held_out))
    scored = model.transform(rows.filter(held_out)).withColumn("risk", vector_to_array("probability")[1])
    return lift_by_decile(scored, churn_plan.KEY, churn_plan.LABEL, "risk") \
        .withColumnsRenamed({"rows": "customers", "positives": "churned", "rate": "churn_rate"})


def customer_lifetime_value(spark: SparkSession, source_dir: str, year: int = 2024, lake_root: str | None = None) -> DataFrame:
    """What every card holder is expected to spend in ``year``, beside the year before and the year itself.

    The model learns how spend followed from the year before it one year earlier,
    so nothing dated in ``year`` has a part in it.  It is saved as a new version.
    """
    lake = lake_for(spark, source_dir, lake_root)
    customers, txns = (source_table(spark, source_dir, t) for t in ("card_customers", "card_transactions"))
    model = est.with_features(churn_plan.SPEND_FEATURES, est.linear_regression("spend")).fit(churn_plan.spend_by_year(customers, txns, year - 1))
    known = write_feature_table(lake, churn_plan.spend_by_year(customers, txns, year), VALUE_FEATURES, [churn_plan.KEY],
                                "Card holders' transactions of one year, and their spend in the next.")
    lookup = FeatureLookup(VALUE_FEATURES, (churn_plan.KEY,), tuple(churn_plan.SPEND_FEATURES), "spend", f"{year}-01-01")
    registry_for(lake).save(model, VALUE_MODEL, lookup, "Least squares")
    return model.transform(known).select(churn_plan.KEY, "past_spend", F.greatest("prediction", F.lit(0.0)).alias("predicted_spend"),
                                         F.col("spend").alias("actual_spend"))


# -- loans ----------------------------------------------------------------------

def _loan_rows(spark: SparkSession, source_dir: str, lake_root: str | None):
    features = loan_jobs.loan_features(spark, source_dir, lake_root)
    loans = source_table(spark, source_dir, "loan_applications")
    labelled = features.join(loans.select(loan_plan.KEY, loan_plan.LABEL), loan_plan.KEY, "inner")
    return features, loans, labelled


def _class_weights(rows: DataFrame, label: str, weight: str = "weight") -> DataFrame:
    """Row weight n / (classes × class count), from a per-class count table (a handful of rows)."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_cn"))
    total = rows.count()
    n_classes = counts.count()
    counts = counts.withColumn(weight, F.lit(float(total)) / (F.lit(float(n_classes)) * F.col("_cn")))
    return rows.join(F.broadcast(counts.select(label, weight)), label, "left")


def loan_logistic_regression(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """L2-penalised logistic regression on all labelled loans; class-1 probability per loan."""
    lake_for(spark, source_dir, lake_root)
    features, _, labelled = _loan_rows(spark, source_dir, lake_root)
    n = labelled.count()
    model = est.with_features(LOAN_FEATURES, est.logistic_regression(loan_plan.LABEL, n)).fit(labelled)
    out = model.transform(features)
    return out.select(loan_plan.KEY, vector_to_array("probability")[1].alias("probability"), "prediction")


def loan_decision_tree(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    lake_for(spark, source_dir, lake_root)
    _, _, labelled = _loan_rows(spark, source_dir, lake_root)
    found = tree_predictions(labelled, LOAN_FEATURES, loan_plan.LABEL, loan_plan.KEY, est.decision_tree_classifier(loan_plan.LABEL))
    return found.select(loan_plan.KEY, F.when(F.col("prediction") > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def _loan_split_rows(spark: SparkSession, source_dir: str, lake_root: str | None):
    features, loans, _ = _loan_rows(spark, source_dir, lake_root)
    split = loan_plan.stratified_split(loans, features)
    data = split.join(features, loan_plan.KEY, "inner")
    return features, data


def loan_random_forest_balanced(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Class-balanced forest (50 trees, depth 8, seed 42) trained on the train split."""
    lake_for(spark, source_dir, lake_root)
    features, data = _loan_split_rows(spark, source_dir, lake_root)
    train = _class_weights(data.filter("split = 'train'"), loan_plan.LABEL)
    rf = est.random_forest_classifier(loan_plan.LABEL, num_trees=50, max_depth=8, seed=42, weight="weight")
    model = est.with_features(LOAN_FEATURES, rf).fit(train)
    return model.transform(features).select(loan_plan.KEY, "prediction")


def _fit_save_evaluate(registry: ModelRegistry, name: str, models: list[tuple[str, Callable[[], PipelineModel]]],
                       test: DataFrame, metrics: Callable[[DataFrame], DataFrame], lookup: FeatureLookup,
                       parallelism: int = 6) -> list[tuple]:
    """Fit the models concurrently, then save them in list order and score the test rows.

    Fitting from several threads lets Spark run the many small jobs of
    different learners side by side (as ``CrossValidator(parallelism=…)``
    does); versions are still assigned in the order of ``models``.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(models)))) as pool:
        fitted = list(pool.map(lambda item: item[1](), models))
    out = []
    for (label, _), model in zip(models, fitted):
        version = registry.save(model, name, lookup, label)
        out.append((label, version, metrics(model.transform(test)).first().asDict()))
    return out


def loan_model_comparison(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Six default classifiers on one stratified split; hold-out metrics per model, each saved as a version."""
    lake = lake_for(spark, source_dir, lake_root)
    registry = registry_for(lake)
    _, data = _loan_split_rows(spark, source_dir, lake_root)
    data = sized_for_training(data)
    try:
        train = data.filter("split = 'train'")
        test = data.filter("split = 'test'")
        label = loan_plan.LABEL
        lookup = FeatureLookup(loan_jobs.FEATURE_TABLE, (loan_plan.KEY,), tuple(LOAN_FEATURES), label)
        knn_path = f"{registry.root}/{LOAN_MODEL}/_knn_train/{uuid.uuid4().hex}"

        def fit_pipeline(estimator, rows=train):
            return lambda: est.with_features(LOAN_FEATURES, estimator).fit(rows)

        def metrics(df):
            return classification_metrics(df, label, "prediction")

        weighted = _class_weights(train, label)
        models = [
            ("Random Forest", fit_pipeline(est.random_forest_classifier(label, 50, 8, 42, weight="weight"), weighted)),
            ("Gradient Boosting", fit_pipeline(est.gbt_classifier(label, rounds=100, max_depth=6))),
            ("XGBoost", fit_pipeline(est.boosted_classifier_preset(label, "XGBoost"))),
            ("KNN", lambda: PipelineModel(stages=[KNNModel.fit_from(train, knn_path, LOAN_FEATURES, label,
                                                                    loan_plan.KEY, 3, "vote")])),
            ("LightGBM", fit_pipeline(est.boosted_classifier_preset(label, "LightGBM"))),
            ("CatBoost", fit_pipeline(est.boosted_classifier_preset(label, "CatBoost"))),
        ]
        rows = _fit_save_evaluate(registry, LOAN_MODEL, models, test, metrics, lookup)
    finally:
        data.unpersist()
    return spark.createDataFrame(
        [(n, v, m["accuracy"], m["precision"], m["recall"], m["f1"]) for n, v, m in rows],
        "model string, version int, accuracy double, precision double, recall double, f1 double",
    )


def loan_model_tuning(spark: SparkSession, source_dir: str, settings: Sequence[tuple[int, bool]] = ((4, False), (4, True), (8, False), (8, True)),
                      folds: int = 3, lake_root: str | None = None) -> DataFrame:
    """Compare forest settings, each a depth and whether classes are balanced, by cross-validation.

    The best by mean F1 is fitted on all training rows, tested once on the held-out
    loans and saved as a new version.  Ties go to the shallower forest, then to no weights.
    """
    lake = lake_for(spark, source_dir, lake_root)
    label, key = loan_plan.LABEL, loan_plan.KEY
    _, data = _loan_split_rows(spark, source_dir, lake_root)
    placed = global_rank(data.filter("split = 'train'").withColumn("draw", F.xxhash64(F.lit(42), key)), "draw", key, rank="place")
    train = sized_for_training(placed.withColumn("fold", F.col("place") % folds))

    def fit(rows: DataFrame, max_depth: int, balanced: bool) -> PipelineModel:
        forest = est.random_forest_classifier(label, 50, max_depth, 42, weight="weight" if balanced else None)
        return est.with_features(LOAN_FEATURES, forest).fit(_class_weights(rows, label) if balanced else rows)

    def f1(model: PipelineModel, rows: DataFrame) -> float:
        return classification_metrics(model.transform(rows), label, "prediction").first()["f1"]

    def validate(trial: tuple[tuple[int, bool], int]) -> float:
        setting, fold = trial
        return f1(fit(train.filter(F.col("fold") != fold), *setting), train.filter(F.col("fold") == fold))

    try:
        with ThreadPoolExecutor(max_workers=6) as pool:
            found = list(pool.map(validate, itertools.product(settings, range(folds))))
        means = {s: sum(found[i * folds:(i + 1) * folds]) / folds for i, s in enumerate(settings)}
        best = min(settings, key=lambda s: (-means[s], *s))
        model = fit(train, *best)
        tested = f1(model, data.filter("split = 'test'"))
    finally:
        train.unpersist()
    lookup = FeatureLookup(loan_jobs.FEATURE_TABLE, (key,), tuple(LOAN_FEATURES), label)
    registry_for(lake).save(model, TUNED_LOAN_MODEL, lookup, f"depth {best[0]}{', balanced' if best[1] else ''}")
    return spark.createDataFrame([(*s, means[s], s == best, tested if s == best else None) for s in settings],
                                 "max_depth int, balanced boolean, mean_f1 double, is_best boolean, test_f1 double")


def loan_default_scoring(spark: SparkSession, source_dir: str, version: int = 3,
                         lake_root: str | None = None) -> DataFrame:
    """Score every loan id with a pinned saved version (trained by the comparison if absent)."""
    lake = lake_for(spark, source_dir, lake_root)
    registry = registry_for(lake)
    if not registry.has_version(LOAN_MODEL, version):
        loan_model_comparison(spark, source_dir, lake_root)
    keys = source_table(spark, source_dir, "loan_applications").select(loan_plan.KEY)
    return score_batch(registry, lake, keys, LOAN_MODEL, version).select(loan_plan.KEY, "prediction")


# -- houses ---------------------------------------------------------------------

def _house_rows(spark: SparkSession, source_dir: str, lake_root: str | None, as_of: str | None = None):
    features = housing_jobs.housing_features(spark, source_dir, as_of, lake_root)
    houses = source_table(spark, source_dir, "houses")
    labelled = features.join(houses.select(housing_plan.KEY, housing_plan.LABEL), housing_plan.KEY, "inner")
    return features, houses, labelled


def _house_split_rows(spark: SparkSession, source_dir: str, lake_root: str | None, as_of: str | None = None):
    features, houses, _ = _house_rows(spark, source_dir, lake_root, as_of)
    split = housing_plan.random_split(houses, features)
    return features, split.join(features, housing_plan.KEY, "inner")


def house_linear_regression(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Least-squares coefficients and intercept on the stored housing features."""
    lake_for(spark, source_dir, lake_root)
    _, _, labelled = _house_rows(spark, source_dir, lake_root)
    model = est.with_features(HOUSE_FEATURES, est.linear_regression(housing_plan.LABEL)).fit(labelled)
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + [(c, float(w)) for c, w in zip(HOUSE_FEATURES, lr.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def house_gradient_boosting(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    lake_for(spark, source_dir, lake_root)
    features, _, labelled = _house_rows(spark, source_dir, lake_root)
    gbt = est.gbt_regressor(housing_plan.LABEL, rounds=100, max_depth=3, rate=0.1)
    model = est.with_features(HOUSE_FEATURES, gbt).fit(labelled)
    return model.transform(features).select(housing_plan.KEY, "prediction")


def house_random_forest(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    lake_for(spark, source_dir, lake_root)
    features, data = _house_split_rows(spark, source_dir, lake_root)
    rf = est.random_forest_regressor(housing_plan.LABEL, num_trees=100, max_depth=5, seed=42, subset="all")
    model = est.with_features(HOUSE_FEATURES, rf).fit(data.filter("split = 'train'"))
    return model.transform(features).select(housing_plan.KEY, "prediction")


def house_decision_tree(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    lake_for(spark, source_dir, lake_root)
    features, data = _house_split_rows(spark, source_dir, lake_root)
    known = data.filter("split = 'train'").select(housing_plan.KEY, housing_plan.LABEL)
    return tree_predictions(features.join(known, housing_plan.KEY, "left"), HOUSE_FEATURES, housing_plan.LABEL, housing_plan.KEY,
                            est.decision_tree_regressor(housing_plan.LABEL, seed=42))


def house_price_model_comparison(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Six price regressors on one random split; hold-out errors per model, each saved as a version."""
    lake = lake_for(spark, source_dir, lake_root)
    registry = registry_for(lake)
    as_of = str(spark.sql("SELECT current_date()").first()[0])
    _, data = _house_split_rows(spark, source_dir, lake_root, as_of)
    data = sized_for_training(data)
    try:
        train = data.filter("split = 'train'")
        test = data.filter("split = 'test'")
        label = housing_plan.LABEL
        lookup = FeatureLookup(housing_jobs.FEATURE_TABLE, (housing_plan.KEY,), tuple(HOUSE_FEATURES), label, as_of)
        knn_path = f"{registry.root}/{HOUSE_MODEL}/_knn_train/{uuid.uuid4().hex}"

        def fit_pipeline(estimator):
            return lambda: est.with_features(HOUSE_FEATURES, estimator).fit(train)

        def metrics(df):
            return regression_metrics(df, label, "prediction")

        models = [
            ("Decision Tree", fit_pipeline(est.decision_tree_regressor(label, seed=42))),
            ("Random Forest", fit_pipeline(est.random_forest_regressor(label, 100, 5, 42))),
            ("KNN", lambda: PipelineModel(stages=[KNNModel.fit_from(train, knn_path, HOUSE_FEATURES, label,
                                                                    housing_plan.KEY, 5, "mean")])),
            ("XGBoost", fit_pipeline(est.boosted_regressor_preset(label, "XGBoost"))),
            ("LightGBM", fit_pipeline(est.boosted_regressor_preset(label, "LightGBM"))),
            ("CatBoost", fit_pipeline(est.boosted_regressor_preset(label, "CatBoost"))),
        ]
        rows = _fit_save_evaluate(registry, HOUSE_MODEL, models, test, metrics, lookup)
    finally:
        data.unpersist()
    return spark.createDataFrame(
        [(n, v, m["mae"], m["mse"], m["rmse"], m["r2"]) for n, v, m in rows],
        "model string, version int, mae double, mse double, rmse double, r2 double",
    )


def house_price_scoring(spark: SparkSession, source_dir: str, version: int = 6,
                        lake_root: str | None = None) -> DataFrame:
    """Score every house id with a pinned saved version (trained by the comparison if absent).

    House ages are counted to the day the version was trained, so its predictions never drift.
    """
    lake = lake_for(spark, source_dir, lake_root)
    registry = registry_for(lake)
    if not registry.has_version(HOUSE_MODEL, version):
        house_price_model_comparison(spark, source_dir, lake_root)
    houses = source_table(spark, source_dir, "houses")
    return score_batch(registry, lake, houses.select(housing_plan.KEY), HOUSE_MODEL, version,
                       lambda lookup: housing_plan.housing_features(houses, lookup.as_of)).select(housing_plan.KEY, "prediction")


# -- card-holder segmentation and tiers --------------------------------------------

def tier_random_forest_multiclass(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict a holder's card tier name from age, credit score and total spent (seed 10)."""
    lake_for(spark, source_dir)
    clean = churn_plan.customers_clean(source_table(spark, source_dir, "card_customers"))
    spent = churn_plan.transaction_summary(source_table(spark, source_dir, "card_transactions"))
    rows = (clean.filter(F.col("card_tier").isin(churn_plan.CARD_TIERS))
            .join(spent.select("customer_id", "total_spent"), "customer_id", "left")
            .withColumn("total_spent", F.coalesce("total_spent", F.lit(0.0))))
    indexer = StringIndexer(inputCol="card_tier", outputCol="tier_label").fit(rows)
    pipeline = Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=["age", "credit_score", "total_spent"], outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="tier_label", seed=10),
        IndexToString(inputCol="prediction", outputCol="predicted_tier", labels=indexer.labels),
    ])
    model = pipeline.fit(rows)
    return model.transform(rows).select("customer_id", "predicted_tier")

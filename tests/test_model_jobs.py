"""What each model job promises, checked on small tables so that a broken model fails."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from conftest import data_dir
from meridian.jobs import loans, modeling, sales, segments, streams
from meridian.jobs.common import source_table
from meridian.models import estimators as est
from meridian.plans import churn as churn_plan


@pytest.fixture(scope="module")
def root(scratch):
    return f"{scratch}/model-lake"


def predictions(df, key: str) -> dict:
    rows = df.collect()
    found = {r[key]: r["prediction"] for r in rows}
    assert len(found) == len(rows)
    return found


def accuracy(predicted: dict, truth: dict) -> float:
    return np.mean([predicted[k] == y for k, y in truth.items() if predicted.get(k) is not None])


def recall(predicted: dict, truth: dict) -> float:
    return np.mean([predicted[k] == 1 for k, y in truth.items() if y == 1])


def test_churn_model_beats_the_majority_and_answers_sql(spark, root):
    src = data_dir("sf0.001")
    scored = modeling.churn_model_train_score(spark, src, root)
    predicted = predictions(scored, "customer_id")
    customers = source_table(spark, src, "card_customers")
    truth = {r.customer_id: int(r.is_churn) for r in customers.collect()}
    assert predicted.keys() == truth.keys() and {None, 0.0, 1.0} >= set(predicted.values())
    churned = np.mean(list(truth.values()))
    assert accuracy(predicted, truth) > max(churned, 1 - churned)
    contacts = churn_plan.interaction_summary(source_table(spark, src, "service_contacts"))
    mood = scored.join(contacts, "customer_id").groupBy(F.col("complaint_count") > 1).agg(F.avg("prediction").alias("p")).collect()
    by_complaints = {r[0]: r.p for r in mood}
    assert by_complaints[True] >= by_complaints[False]
    assert predictions(modeling.churn_predict_sql(spark, src, root), "customer_id") == \
        predictions(modeling.churn_score_batch(spark, src, lake_root=root), "customer_id")


def test_held_out_holders_at_risk_churn_more(spark, root):
    src = data_dir("sf0.01")
    rows = modeling.churn_holdout_lift(spark, src, lake_root=root).orderBy("decile").collect()
    complete = modeling.churn_jobs.churn_features(spark, src, lake_root=root).dropna(subset=modeling.CHURN_FEATURES)
    held = source_table(spark, src, "card_customers").join(complete.select("customer_id"), "customer_id").filter("right(customer_id, 1) in ('0', '5')")
    assert [r.decile for r in rows] == list(range(1, 11)) and rows[0].lift > 1.5
    assert (sum(r.customers for r in rows), sum(r.churned for r in rows)) == (held.count(), held.filter("is_churn = '1'").count())


def test_tier_forest_beats_the_largest_tier(spark):
    src = data_dir("sf0.001")
    clean = churn_plan.customers_clean(source_table(spark, src, "card_customers")).filter(F.col("card_tier").isin(churn_plan.CARD_TIERS))
    truth = {r.customer_id: r.card_tier for r in clean.collect()}
    rows = {r.customer_id: r.predicted_tier for r in modeling.tier_random_forest_multiclass(spark, src).collect()}
    assert rows.keys() == truth.keys() and set(rows.values()) <= set(truth.values())
    assert accuracy(rows, truth) >= max(np.mean([t == tier for t in truth.values()]) for tier in set(truth.values()))


def test_spend_clusters_are_tight(spark):
    src = data_dir("sf0.001")
    points = {r.customer_id: (r.monthly_spend, r.visits_per_month) for r in segments.spend_points(source_table(spark, src, "card_transactions")).collect()}
    rows = segments.customer_spend_kmeans(spark, src).collect()
    assert {r.customer_id for r in rows} == points.keys() and len({r.cost for r in rows}) == 1
    sides = [np.array([points[r.customer_id] for r in rows if r.cluster == c]) for c in (0, 1)]
    centres = np.array([s.mean(axis=0) for s in sides])
    for own, side in enumerate(sides):
        away = np.linalg.norm(side[:, None] - centres[None], axis=2)
        assert (away[:, own] <= away[:, 1 - own] * (1 + 1e-3) + 1e-6).all()
    cost = sum(((s - c) ** 2).sum() for s, c in zip(sides, centres))
    assert rows[0].cost == pytest.approx(cost, rel=1e-3)
    vectors = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(spark.createDataFrame(list(map(tuple, points.values())), "x double, y double"))
    assert rows[0].cost <= 1.01 * min(KMeans(k=2, seed=s).fit(vectors).summary.trainingCost for s in range(100, 106))


def test_isolation_forest_flags_the_largest_amounts(spark):
    src = data_dir("sf0.01")
    points = segments.transaction_points(source_table(spark, src, "card_transactions")).select("transaction_id", "x").distinct()
    scored = segments.transaction_isolation_forest(spark, src).dropDuplicates(["transaction_id"])
    rows = scored.join(points, "transaction_id").toPandas().sort_values("x")
    n = max(10, len(rows) // 1000)
    flagged = (rows["anomaly"] == -1).to_numpy()
    assert flagged[-n:].mean() > 0.8 and flagged[len(rows) // 2 - n:len(rows) // 2 + n].mean() < 0.3
    assert ((rows["score"] > 0.5) == flagged).all() and rows["score"].between(0, 1).all()


def test_loan_models_keep_their_laws(spark, root):
    src = data_dir("sf0.01")
    truth = {r.LoanID: r.IsDefault for r in source_table(spark, src, "loan_applications").collect()}
    features = loans.loan_features(spark, src, root)
    tree = predictions(modeling.loan_decision_tree(spark, src, root), "LoanID")
    known = {k: truth[k] for k in tree}
    assert accuracy(tree, known) >= 1 - np.mean(list(known.values())) and len(tree) == features.count()

    balanced = predictions(modeling.loan_random_forest_balanced(spark, src, root), "LoanID")
    split = loans.loan_stratified_split(spark, src, lake_root=root)
    data = split.join(features, "LoanID")
    plain = est.with_features(modeling.LOAN_FEATURES, est.random_forest_classifier("IsDefault", num_trees=50, max_depth=8, seed=42)) \
        .fit(data.filter("split = 'train'")).transform(features)
    test = {r.LoanID: r.IsDefault for r in split.filter("split = 'test'").collect()}
    assert recall(balanced, test) >= recall(predictions(plain, "LoanID"), test)


def test_loan_comparison_and_pinned_scoring(spark, root):
    src = data_dir("sf0.001")
    rows = modeling.loan_model_comparison(spark, src, root).collect()
    assert [r.model for r in rows] == ["Random Forest", "Gradient Boosting", "XGBoost", "KNN", "LightGBM", "CatBoost"]
    first = rows[0].version
    assert [r.version for r in rows] == list(range(first, first + 6))
    split = loans.loan_stratified_split(spark, src, lake_root=root)
    test = {r.LoanID: r.IsDefault for r in split.filter("split = 'test'").collect()}
    for r in rows:
        assert all(0 <= x <= 1 for x in (r.accuracy, r.precision, r.recall, r.f1))
        assert r.f1 == pytest.approx(2 * r.precision * r.recall / (r.precision + r.recall) if r.precision + r.recall else 0)
    for row in rows[1:4:2]:  # the saved version gives what the comparison measured, a KNN model included
        scored = predictions(modeling.loan_default_scoring(spark, src, row.version, root), "LoanID")
        assert accuracy(scored, test) == pytest.approx(row.accuracy)


def test_tuning_picks_the_best_setting_without_the_test_rows(spark, root):
    src = data_dir("sf0.01")
    rows = modeling.loan_model_tuning(spark, src, ((3, False), (6, True)), lake_root=root).collect()
    best = [r for r in rows if r.is_best]
    assert [(r.max_depth, r.balanced) for r in rows] == [(3, False), (6, True)] and len(best) == 1
    assert best[0].mean_f1 == max(r.mean_f1 for r in rows) and [r.test_f1 is None for r in rows] == [not r.is_best for r in rows]
    assert abs(best[0].test_f1 - best[0].mean_f1) < 0.15  # few test rows here
    model, lookup, _ = modeling.registry_for(modeling.lake_for(spark, src, root)).load(modeling.TUNED_LOAN_MODEL)
    scored = model.transform(loans.loan_features(spark, src, root).join(loans.loan_stratified_split(spark, src, lake_root=root).filter("split = 'test'"), "LoanID"))
    assert modeling.classification_metrics(scored, "IsDefault").first().f1 == pytest.approx(best[0].test_f1)


def test_text_ingest_and_binary_copy_hold_each_path_once(spark, root):
    src = data_dir("sf0.001")
    files = source_table(spark, src, "order_files").groupBy("path").agg(F.min_by("content", "modificationTime").alias("content"))
    texts = files.select(F.decode("content", "UTF-8").alias("order_json"))
    found = streams.bronze_order_text_ingest(spark, src, root).select("order_json")
    assert found.exceptAll(texts).isEmpty() and texts.exceptAll(found).isEmpty()
    copies = streams.order_binary_incremental_load(spark, src, root).select("path", "content")
    assert copies.exceptAll(files).isEmpty() and files.exceptAll(copies).isEmpty()
    assert streams.order_binary_incremental_load(spark, src, root).count() == files.count()


def test_streamed_items_and_fact_rejects_equal_batch(spark, root):
    src = data_dir("sf0.001")
    columns = ["order_id", "item_position", "product_id", "quantity", "unit_price", "line_total", "order_timestamp"]
    streamed, batch = streams.silver_order_items_stream(spark, src, root).select(columns), sales.silver_order_items(spark, src, root).select(columns)
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()
    left_out = sales.fact_items(spark, src).filter("order_timestamp is null or customer_id is null or product_id is null")
    rejects = sales.daily_sales_fact_rejects(spark, src, root)
    assert 0 < left_out.count() == rejects.count()
    assert rejects.filter("(order_timestamp is null) <> (reason like '%order_timestamp%') or (customer_id is null) <> (reason like '%customer_id%')").isEmpty()

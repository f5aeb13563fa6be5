"""Trees with worked splits, limits on leaves, and the tuned models' stored results."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import evaluation, learners, models, sampling
from churnwise.plans import training
from churnwise.schemas import PREDICTORS

BOOSTED = {"n_estimators": 1, "max_depth": 1, "learning_rate": 0.5, "subsample": 1.0, "colsample_bytree": 1.0, "gamma": 0.0, "reg_alpha": 0.5, "reg_lambda": 2.0}
FOREST = {"n_estimators": 20, "max_depth": 30, "min_samples_leaf": 6, "min_samples_split": 19, "max_features": "sqrt"}


def test_one_boosting_step_by_hand():
    """Eight rows, half of them churned: G = +-0.5 and H = 0.25 per row, so the sides have G = 2, -2 and H = 1."""
    x, y = np.arange(8.0)[:, None], np.array([0, 0, 0, 0, 1, 1, 1, 1])
    leaf = 0.5 * (2 - 0.5) / (1 + 2)
    gain = 2 * (2 - 0.5) ** 2 / (1 + 2)  # the parent has G = 0
    for gamma, value in ((gain - 0.01, leaf), (gain + 0.01, 0.0)):
        model = learners.boosted_trees(x, y, BOOSTED | {"gamma": gamma}, seed=1)
        assert learners.tree_sums(model, x) == pytest.approx(np.where(x[:, 0] < 3.5, -value, value))
    assert (learners.boosted_trees(x[1:], y[1:], BOOSTED, 1)["feature"] == -1).all()  # H = 0.75 on the left
    assert (learners.boosted_trees(x, y, BOOSTED | {"reg_alpha": 2.1}, 1)["feature"] == -1).all()


def test_boosting_draws_predictors_once_per_tree():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 10))
    y = (x.sum(axis=1) + rng.normal(size=2000) > 0).astype(int)
    model = learners.boosted_trees(x, y, BOOSTED | {"n_estimators": 30, "max_depth": 6, "colsample_bytree": 0.3}, 1)
    ends = [*model["roots"][1:], len(model["feature"])]
    used = [set(model["feature"][a:b]) - {-1} for a, b in zip(model["roots"], ends)]
    assert max(map(len, used)) == 3 and len(set().union(*used)) == 10


def test_forest_leaves_and_splits_have_limits_of_their_own():
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(600, 5)), rng.integers(0, 2, 600)
    codes, _ = learners.binned(x)
    sizes, split = [], []
    grow = learners.grow

    def watched(*args, **kwargs):
        grown, leaf = grow(*args, **kwargs)
        sizes.extend(grown["total"][2][grown["feature"] < 0])
        split.extend(grown["total"][2][grown["feature"] >= 0])
        return grown, leaf

    learners.grow = watched
    try:
        learners.random_forest(x, y, FOREST, 3)
    finally:
        learners.grow = grow
    assert min(sizes) == 6 and {7, 8, 9} <= set(sizes) and min(split) == 19


def test_missing_values_and_single_classes():
    x = np.array([[np.nan, 1.0], [2.0, 1.0], [3.0, 1.0], [np.nan, 1.0]] * 10)
    params = {"logistic_regression": {"C": 1.0, "l1_ratio": 0.5}, "random_forest": FOREST, "boosted_trees": BOOSTED}
    for family, own in params.items():
        for y in (np.array([1, 0, 0, 1] * 10), np.zeros(40, int), np.ones(40, int)):
            p = learners.probabilities(family, learners.LEARNERS[family](x, y, own, 1), x)
            assert np.isfinite(p).all() and ((p >= 0) & (p <= 1)).all()
    model = learners.random_forest(x, np.array([1, 0, 0, 1] * 10), FOREST, 1)
    p = learners.probabilities("random_forest", model, x)
    assert p[0] > 0.55 and p[1] < 0.45


def test_search_scores_each_draw_over_all_folds(spark):
    rng = np.random.default_rng(8)  # customers made up for the test
    x = rng.random((150, len(PREDICTORS)))
    rows = [(i, *map(float, v[:-1]), bool(v[-1] < 0.3), int(v[0] + rng.random() / 2 > 0.8)) for i, v in enumerate(x)]
    schema = "customer_id long, " + ", ".join(f"{c} double" for c in PREDICTORS[:-1]) + ", has_returns boolean, churned int"
    folded = sampling.split_with_folds(spark.createDataFrame(rows, schema), k=3).filter("not is_test")
    space = {"logistic_regression": [
        {"parameter": "C", "distribution": "log_uniform", "low": 0.01, "high": 10.0, "choices": None},
        {"parameter": "l1_ratio", "distribution": "uniform", "low": 0.0, "high": 1.0, "choices": None}]}
    held = models.training_rows(folded)
    trials = models.random_search(spark, held, space, n_iter=4, k=3, seed=5).collect()
    assert [t["trial"] for t in trials] == [0, 1, 2, 3]
    for t in trials:
        aucs = []
        for fold in range(3):
            out = held.fold == fold
            p = learners.probabilities("logistic_regression", learners.logistic_regression(held.x[~out], held.y[~out], t["params"]), held.x[out])
            pos, neg = p[held.y[out] == 1], p[held.y[out] == 0]
            aucs.append(np.mean((pos[:, None] > neg) + 0.5 * (pos[:, None] == neg)))
        assert t["cv_roc_auc"] == pytest.approx(np.mean(aucs))
    best = max(trials, key=lambda t: (t["cv_roc_auc"], -t["trial"]))
    assert [t["trial"] for t in trials if t["is_best"]] == [best["trial"]]


def test_tuned_models_and_their_stored_results(spark, sf001):
    record = {r["model"]: r for r in training.churn_model_training(spark, sf001).collect()}
    trials = training.random_search_trials(spark, sf001)
    assert trials.count() == 45 and trials.filter("is_best").count() == 3
    curve = training.holdout_roc_curve(spark, sf001).toPandas()
    for model, points in curve.groupby("model"):
        points = points.sort_values("threshold", ascending=False)
        x, y = (np.r_[0, points[c]] for c in ("false_positive_rate", "true_positive_rate"))
        assert np.sum(np.diff(x) * (y[1:] + y[:-1]) / 2) == pytest.approx(record[model]["roc_auc"])
        flagged = points[points["threshold"] > 0.5].iloc[-1] if (points["threshold"] > 0.5).any() else {"true_positives": 0, "false_positives": 0}
        assert (flagged["true_positives"], flagged["false_positives"]) == (record[model]["tp"], record[model]["fp"])
        assert x[-1] == y[-1] == 1
    risk = training.customer_risk_scoring(spark, sf001)
    assert risk.count() == risk.select("customer_id").distinct().count() == training.train_churn_models(spark, sf001).features().count()
    store = training.train_churn_models(spark, sf001)
    plan = models.with_probabilities(store.features(), store.models())._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    held = store.holdout().withColumnRenamed("probability", "p").filter("model = 'random_forest'").join(risk, "customer_id")
    assert held.filter(F.abs(F.col("p") - F.col("forest_probability")) > 1e-12).count() == 0
    assert training.customer_profile(spark, sf001).count() == risk.count()
    gaps = training.generalization_gap(spark, sf001).collect()
    assert all(g["gap"] == g["roc_auc"] - g["cv_roc_auc"] for g in gaps) and len(gaps) == 3


def test_roc_curve_counts_every_threshold(spark):
    rows = [("a", 1, 0.5), ("a", 0, 0.5), ("a", 1, 0.9), ("a", 0, 0.1), ("b", 1, 0.3)]
    data = spark.createDataFrame(rows, "model string, churned int, probability double")
    found = {tuple(r) for r in evaluation.roc_curve(data).collect()}
    assert found == {("a", 0.9, 1, 0, 0.5, 0.0), ("a", 0.5, 2, 1, 1.0, 0.5), ("a", 0.1, 2, 2, 1.0, 1.0), ("b", 0.3, 1, 0, 1.0, None)}


def test_memory_of_deep_trees_does_not_grow_with_their_nodes():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(8_000, 14)), rng.integers(0, 2, 8_000)
    params = {"n_estimators": 16, "max_depth": 25, "min_samples_leaf": 1, "min_samples_split": 2, "max_features": "sqrt"}
    tracemalloc.start()
    learners.random_forest(x, y, params, 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6


def test_nodes_searched_apart_give_the_same_trees(monkeypatch):
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(500, 5)), rng.integers(0, 2, 500)
    params = {"n_estimators": 20, "max_depth": 9, "min_samples_leaf": 1, "min_samples_split": 3, "max_features": "sqrt"}
    together = learners.random_forest(x, y, params, 0)
    monkeypatch.setattr(learners, "NODES_AT_ONCE", 3)
    apart = learners.random_forest(x, y, params, 0)
    assert all(np.array_equal(together[name], apart[name]) for name in together)

"""Evaluation, sampling and persona operators on small inputs with known answers."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import evaluation, sampling, segmentation


def test_metrics_from_confusion_counts(spark):
    counts = spark.createDataFrame(
        [("logistic_regression", 308, 123, 82, 180), ("random_forest", 311, 120, 79, 183), ("boosted_trees", 299, 132, 77, 185)],
        "model string, tn long, fp long, fn long, tp long",
    )
    got = {r["model"]: r for r in evaluation.classification_metrics(counts).collect()}
    assert got["logistic_regression"]["accuracy"] == pytest.approx(0.704185, abs=1e-6)
    assert got["logistic_regression"]["f1_score"] == pytest.approx(0.637168, abs=1e-6)
    assert got["random_forest"]["precision"] == pytest.approx(0.603960, abs=1e-6)
    assert got["boosted_trees"]["recall"] == pytest.approx(0.706107, abs=1e-6)


def test_metrics_zero_when_undefined(spark):
    counts = spark.createDataFrame([("m", 5, 0, 3, 0)], "model string, tn long, fp long, fn long, tp long")
    row = evaluation.classification_metrics(counts).first()
    assert (row["precision"], row["recall"], row["f1_score"]) == (0.0, 0.0, 0.0)


def test_exact_auc_equals_pairwise_count(spark):
    rng = random.Random(7)
    # made-up scores with many ties
    rows = [(i, rng.random() < 0.4, round(rng.random(), 1)) for i in range(300)]
    scored = spark.createDataFrame(
        [("m", i, int(y), p) for i, y, p in rows], "model string, customer_id long, churned int, probability double"
    )
    pos = [p for _, y, p in rows if y]
    neg = [p for _, y, p in rows if not y]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    got = evaluation.roc_auc(scored).first()["roc_auc"]
    assert got == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_auc_null_for_one_class(spark):
    scored = spark.createDataFrame([("m", 1, 1, 0.3), ("m", 2, 1, 0.4)], "model string, customer_id long, churned int, probability double")
    assert evaluation.roc_auc(scored).first()["roc_auc"] is None


def test_persona_scores_and_names(spark):
    profiles = spark.createDataFrame(
        [(3, 22.29, 28.2, 13986.24), (0, 19.22, 6.22, 1667.83), (2, 142.5, 7.81, 2667.1), (1, 219.89, 2.83, 615.23)],
        "segment int, recency_mean double, frequency_mean double, monetary_mean double",
    )
    playbook = segmentation.playbook_names(None, ("Champions", "Loyal Customers", "Potential Loyalists", "At Risk", "A", "B", "C"))
    got = {r["segment"]: r for r in segmentation.persona_names(profiles, playbook).collect()}
    assert got[3]["composite_score"] == pytest.approx(2.9847012508097874, abs=1e-12)
    assert got[0]["composite_score"] == pytest.approx(1.2123449384030391, abs=1e-12)
    assert got[2]["composite_score"] == pytest.approx(0.7354095019245447, abs=1e-12)
    assert got[1]["composite_score"] == pytest.approx(0.0, abs=1e-12)
    assert [got[s]["segment_name"] for s in (3, 0, 2, 1)] == ["Champions", "Loyal Customers", "Potential Loyalists", "At Risk"]


def test_too_many_segments_rejected(spark):
    profiles = spark.createDataFrame(
        [(i, float(i), float(i), float(i)) for i in range(8)], "segment int, recency_mean double, frequency_mean double, monetary_mean double"
    )
    with pytest.raises(ValueError):
        segmentation.persona_names(profiles, segmentation.playbook_names(None, tuple("ABCDEFG")))


def test_euclidean_silhouette_small_case(spark):
    points = spark.createDataFrame(
        [(1, 0, 0.0), (2, 0, 1.0), (3, 1, 4.0), (4, 1, 6.0)], "customer_id long, segment int, z_recency double"
    ).withColumn("z_frequency", F.lit(0.0)).withColumn("z_monetary", F.lit(0.0))
    row = segmentation.segment_silhouette(points).first()
    assert row["overall_silhouette"] == pytest.approx(0.653734, abs=1e-6)
    alone = segmentation.segment_silhouette(points.filter("segment = 0")).first()
    assert (alone["customers"], alone["mean_silhouette"], alone["overall_silhouette"]) == (2, None, None)
    assert segmentation.segment_silhouette(points.limit(0)).count() == 0


def test_silhouette_of_crowded_cells_stays_close_to_all_pairs(spark):
    rng = np.random.default_rng(7)
    at = np.concatenate([rng.normal(0, 0.2, (1500, 3)), rng.normal(0.5, 0.2, (1000, 3))])
    segment = np.repeat([0, 1], [1500, 1000])
    rows = [(i, int(s), *map(float, x)) for i, (s, x) in enumerate(zip(segment, at))]
    points = spark.createDataFrame(rows, "customer_id long, segment int, z_recency double, z_frequency double, z_monetary double")
    distances = np.sqrt(((at[:, None] - at[None]) ** 2).sum(axis=2))
    to = np.stack([distances[:, segment == s].sum(axis=1) for s in (0, 1)], axis=1)
    sizes, each = np.bincount(segment), np.arange(len(at))
    within = to[each, segment] / (sizes[segment] - 1)
    other = to[each, 1 - segment] / sizes[1 - segment]
    exact = ((other - within) / np.maximum(other, within)).mean()
    assert segmentation.silhouette_cells(points).count() < len(at)
    assert segmentation.segment_silhouette(points).first()["overall_silhouette"] == pytest.approx(exact, abs=1e-5)


def test_far_customers_are_added_up_by_block():
    rng = np.random.default_rng(11)
    at, segment = rng.normal(0, 1, (6000, 3)), rng.integers(0, 3, 6000)
    at[:3000] = at[0] + rng.normal(0, 0.2, (3000, 3))
    sums = segmentation.DistanceSums(segment, np.ones(6000, int), at, few=0)
    assert len(sums.nodes) < 5000
    distances = np.sqrt(((at[:500, None] - at[None]) ** 2).sum(axis=2))
    expected = np.stack([distances[:, segment == s].sum(axis=1) for s in range(3)], axis=1)
    np.testing.assert_allclose(sums.from_places(at[:500]), expected, rtol=1e-5)


def test_population_z_scores(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, 4.0), (4, 6.0), (5, 5.0)], "customer_id long, x double")
    df4 = df.filter("customer_id <= 4")
    z = {r["customer_id"]: r["z"] for r in segmentation.standardize(df4, ["x"], ["z"]).collect()}
    assert z[1] == pytest.approx((0.0 - 2.75) / 2.384848, abs=1e-6)
    const = segmentation.standardize(df.withColumn("x", F.lit(3.0)), ["x"], ["z"])
    assert {r["z"] for r in const.collect()} == {0.0}


def test_split_is_exact_and_repeatable(spark):
    rows = [(i, 1 if i % 3 == 0 else 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "customer_id long, churned int")
    a = sampling.split_with_folds(df).cache()
    n1 = sum(1 for _, c in rows if c == 1)
    n0 = len(rows) - n1
    test = {r["churned"]: r["count"] for r in a.filter("is_test").groupBy("churned").count().collect()}
    assert sum(test.values()) == 200
    assert test == sampling.test_quotas({0: n0, 1: n1}, 0.2)
    b = sampling.split_with_folds(df.repartition(7).orderBy(F.rand(3)))
    key = ["customer_id", "is_test", "fold"]
    assert a.select(key).exceptAll(b.select(key)).count() == 0
    sizes = a.filter(~F.col("is_test")).groupBy("churned", "fold").count().collect()
    for cls in (0, 1):
        counts = [r["count"] for r in sizes if r["churned"] == cls]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    assert a.filter("is_test AND fold IS NOT NULL").count() == 0


def test_quotas_largest_remainder_ties_to_class_one():
    assert sampling.test_quotas({0: 5, 1: 5}, 0.1) == {0: 0, 1: 1}
    assert sampling.test_quotas({0: 294, 1: 163}, 0.2) == {0: 59, 1: 33}


def test_class_weights(spark):
    df = spark.createDataFrame([(i, 1 if i < 30 else 0) for i in range(100)], "customer_id long, churned int")
    w = {(r["scheme"], r["churned"]): (r["class_count"], r["weight"]) for r in sampling.class_weights(df).collect()}
    assert w[("balanced", 1)] == (30, pytest.approx(100 / 60))
    assert w[("balanced", 0)] == (70, pytest.approx(100 / 140))
    assert w[("scale_pos", 1)][1] == pytest.approx(70 / 30)
    assert w[("scale_pos", 0)][1] == 1.0


def test_kmeans_recovers_planted_clusters(spark):
    rng = random.Random(1)
    # made-up points around four planted centres
    centres = [(-5, -5, 0), (5, 5, 0), (5, -5, 5), (-5, 5, -5)]
    rows = []
    for c, (x, y, z) in enumerate(centres):
        for i in range(40):
            rows.append((c * 100 + i, x + rng.gauss(0, 0.3), y + rng.gauss(0, 0.3), z + rng.gauss(0, 0.3), c))
    pts = spark.createDataFrame(rows, "customer_id long, z_recency double, z_frequency double, z_monetary double, truth int")
    seg = segmentation.kmeans_segments(pts.drop("truth"), k=4, n_init=3)
    joined = seg.join(pts.select("customer_id", "truth"), "customer_id")
    pairs = joined.groupBy("truth").agg(F.countDistinct("segment").alias("n")).collect()
    assert all(r["n"] == 1 for r in pairs)
    assert joined.select("segment").distinct().count() == 4


def test_exact_auc_across_many_sort_partitions(spark):
    rng = random.Random(9)
    # made-up scores for three models, forced over many sort partitions
    rows = [(m, i, int(rng.random() < 0.35), round(rng.random(), 3)) for m in ("a", "b", "c") for i in range(700)]
    scored = spark.createDataFrame(rows, "model string, customer_id long, churned int, probability double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {r["model"]: r["roc_auc"] for r in evaluation.roc_auc(scored).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for m in ("a", "b", "c"):
        pos = [p for mm, _, y, p in rows if mm == m and y]
        neg = [p for mm, _, y, p in rows if mm == m and not y]
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
        assert got[m] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_kmeans_laws_at_convergence(spark, sf01):
    import numpy as np

    from churnwise.plans import retail

    points = segmentation.standardize_rfm(retail.tables(spark, sf01).features()).cache()
    seg = segmentation.kmeans_segments(points, k=4, n_init=3).join(points, "customer_id").toPandas()
    xyz = seg[["z_recency", "z_frequency", "z_monetary"]].to_numpy()
    labels = seg["segment"].to_numpy()
    centres = np.stack([xyz[labels == c].mean(axis=0) for c in range(4)])
    d2 = ((xyz[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d2[np.arange(len(labels)), labels]
    assert (own <= d2.min(axis=1) + 1e-9).all()
    assert seg["inertia"].iloc[0] == pytest.approx(own.sum(), rel=1e-6)
    assert len(set(labels)) == 4


def test_kmeans_restarts_share_their_passes(spark):
    rng = random.Random(3)
    # made-up points without clear groups, on which every restart takes many steps
    rows = [(i, rng.random(), rng.random(), rng.random()) for i in range(3000)]
    points = spark.createDataFrame(rows, "customer_id long, z_recency double, z_frequency double, z_monetary double").cache()

    def jobs_so_far() -> int:
        points.count()
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))

    before = jobs_so_far()
    segmentation.kmeans_segments(points, k=7, n_init=10).count()
    assert jobs_so_far() - before < 250  # about 380 when each restart reads the points by itself


def test_kmeans_with_equally_near_centres(spark):
    rows = [(i, float(i % 2), 0.0, 0.0) for i in range(10)] + [(10, 0.5, 0.0, 0.0)]  # made up: the last is halfway
    points = spark.createDataFrame(rows, "customer_id long, z_recency double, z_frequency double, z_monetary double")
    centres = np.array([[0.0, 0, 0], [1.0, 0, 0], [9.0, 9, 9]])
    [(moved, inertia)] = segmentation.moved_centres(segmentation.packed(points), [centres])
    assert moved == pytest.approx(np.array([[0.5 / 6, 0, 0], [1.0, 0, 0], [9.0, 9, 9]]))
    assert inertia == pytest.approx(0.25)


def test_neighbours_are_placed_like_single_points():
    rng = np.random.default_rng(4)
    at = np.sort(rng.normal(size=(3, 5_001)), axis=1)  # made up: neighbours are close in every coordinate
    for k in (1, 2, 7):
        centres = np.vstack([rng.normal(size=(k - 1, 3)), at[:, 5]])
        gaps = ((at[None] - centres[:, :, None]) ** 2).sum(axis=1)
        own = gaps.argmin(axis=0)
        expected = [[(own == i).sum(), *at[:, own == i].sum(axis=1), gaps[i, own == i].sum()] for i in range(k)]
        assert segmentation.Neighbours(at).nearest(centres) == pytest.approx(np.array(expected))


def test_choosing_k_shares_distances(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(i, rng.random(), rng.random(), rng.random()) for i in range(2000)]  # made-up points
    points = spark.createDataFrame(rows, "customer_id long, z_recency double, z_frequency double, z_monetary double").cache()
    built = []
    build = segmentation.DistanceSums.__init__
    monkeypatch.setattr(segmentation.DistanceSums, "__init__", lambda *args: built.append(1) or build(*args))
    table, assignments, _ = segmentation.select_k(points, n_init=1, max_iter=2)
    silhouettes = {row["k"]: row["silhouette"] for row in table.collect()}
    assert len(built) == 1  # for all four k
    for k, assigned in assignments.items():
        alone = segmentation.segment_silhouette(points.join(assigned, "customer_id")).first()["overall_silhouette"]
        assert silhouettes[k] == pytest.approx(alone, abs=1e-4)


def test_forest_quality_and_repeatability(spark, sf01):
    from churnwise.plans import training

    first = training.fit_random_forest_churn(spark, sf01).withColumn("model", F.lit("random_forest")).cache()
    auc = evaluation.roc_auc(first).first()["roc_auc"]
    assert auc >= 0.65
    again = training.fit_random_forest_churn(spark, sf01)
    worst = first.join(again.withColumnRenamed("probability", "p2"), ["customer_id", "churned"]).select(
        F.max(F.abs(F.col("probability") - F.col("p2")))
    ).first()[0]
    assert worst == 0.0
    assert first.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0

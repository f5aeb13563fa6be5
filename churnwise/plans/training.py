"""Model and persona jobs: tuning, evaluation, persistence, scoring and segmentation.

Tuning stores its artefacts below the shared checkpoint folder, in a folder keyed by the input
tables: the split, every search trial, the three fitted models, the hold-out probabilities, the
evaluation record and the predictor manifest, then a completion marker. Scoring and reporting jobs
load those artefacts; a job stopped part-way leaves no marker and the next run writes them anew.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import evaluation, models, sampling, segmentation
from churnwise.params import DEFAULT_PARAMS, DEFAULT_PERSONA_NAMES, MODEL_NAMES, RetentionParams
from churnwise.plans.retail import tables
from churnwise.schemas import CUSTOMER_SEGMENTS, EVALUATION_RECORD, FEATURE_MANIFEST, PREDICTORS, SEGMENT_PROFILES
from churnwise.sources import store as stores
from churnwise.sources.store import path_exists, path_lock, stored_dir

log = logging.getLogger("churnwise")


def artefact_dir(spark: SparkSession, root: str, params: RetentionParams, kind: str) -> str:
    return stored_dir(spark, root, kind, params)


def stored_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (overwrite) and read it back: lineage ends at the stored copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def search_space(spark: SparkSession, root: str) -> dict[str, list[dict]]:
    """Search distributions of the parameters that the model families have; other rows are not read."""
    table = tables(spark, root).table("search_space")
    known = F.array(*(F.lit(f"{family} {name}") for family, params in models.PUBLISHED_PARAMS.items() for name in params))
    rows = table.filter(F.array_contains(known, F.concat_ws(" ", "model", "parameter"))).dropDuplicates(["model", "parameter"])
    spaces: dict[str, list[dict]] = {family: [] for family in MODEL_NAMES}
    for row in rows.collect():
        spaces[row["model"]].append(row.asDict())
    return spaces


class TrainedModels:
    """Paths of the stored training artefacts for one input folder."""

    def __init__(self, spark: SparkSession, root: str, params: RetentionParams = DEFAULT_PARAMS):
        self.spark = spark
        self.root = root
        self.params = params
        self.base = artefact_dir(spark, root, params, "churn-models")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def complete(self) -> bool:
        return path_exists(self.spark, self.path("_complete"))

    def features(self) -> DataFrame:
        return tables(self.spark, self.root, self.params).features()

    def split(self) -> DataFrame:
        return self.spark.read.parquet(self.path("split"))

    def holdout(self) -> DataFrame:
        """(customer_id, churned, model, probability) of the customers that no model was fitted on."""
        return self.spark.read.parquet(self.path("holdout"))

    def model(self, name: str) -> models.ChurnModel:
        return models.ChurnModel.load(self.spark, self.path(f"models/{name}"))

    def models(self) -> dict[str, models.ChurnModel]:
        return {m: self.model(m) for m in MODEL_NAMES}

    def record(self) -> DataFrame:
        return self.spark.read.schema(EVALUATION_RECORD).json(self.path("evaluation_record"))

    def trials(self) -> DataFrame:
        return self.spark.read.schema(
            "model string, trial int, params map<string,string>, cv_roc_auc double, is_best boolean"
        ).json(self.path("trials"))

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(FEATURE_MANIFEST).json(self.path("feature_manifest"))


def train_churn_models(spark: SparkSession, root: str, params: RetentionParams = DEFAULT_PARAMS) -> TrainedModels:
    """Tune, fit, evaluate and store the three churn classifiers (once per input version)."""
    store = TrainedModels(spark, root, params)
    with path_lock(store.base):
        if not store.complete():
            _train(spark, root, params, store)
    return store


def _train(spark: SparkSession, root: str, params: RetentionParams, store: TrainedModels) -> None:
    """Search, refits, evaluation and storage; the completion marker is written last."""
    split = sampling.split_with_folds(store.features(), "churned", params.test_size, params.seed, params.n_folds)
    split = stored_table(split, store.path("split"))
    rows = models.training_rows(split.filter(~F.col("is_test")), params.seed)
    space = search_space(spark, root)
    trials = models.random_search(spark, rows, space, params.n_iter, params.n_folds, params.seed)
    trials.coalesce(1).write.mode("overwrite").json(store.path("trials"))

    best = store.trials().filter("is_best")
    typed = {family: {row["parameter"]: float if row["distribution"] != "choice" else str for row in own} for family, own in space.items()}
    wanted = {r["model"]: {name: typed[r["model"]][name](value) for name, value in r["params"].items()} for r in best.collect()}
    fitted = models.fit_models(spark, rows, {family: wanted[family] for family in MODEL_NAMES}, params.seed)
    for family, model in fitted.items():
        model.save(spark, store.path(f"models/{family}"))

    scored = stored_table(models.score_customers(fitted, split.filter(F.col("is_test"))), store.path("holdout"))
    counts = evaluation.confusion_matrix(scored)
    record = (
        evaluation.classification_metrics(counts)
        .join(evaluation.roc_auc(scored), "model")
        .join(counts, "model")
        .join(best.select("model", "cv_roc_auc", F.col("params").alias("best_params")), "model")
        .select(
            "model", "accuracy", "precision", "recall", "f1_score", "roc_auc", "cv_roc_auc", "best_params",
            F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion_matrix"),
        )
    )
    record.coalesce(1).write.mode("overwrite").json(store.path("evaluation_record"))
    for row in _champion(store.record()).collect():
        log.info("champion by hold-out ROC-AUC: %s (%.4f)", row["model"], row["roc_auc"])
    spark.createDataFrame([(list(PREDICTORS), len(PREDICTORS))], FEATURE_MANIFEST).coalesce(1).write.mode(
        "overwrite"
    ).json(store.path("feature_manifest"))
    spark.createDataFrame([(json.dumps({"root": root}),)], "run string").write.mode("overwrite").json(store.path("_complete"))


def _champion(record: DataFrame) -> DataFrame:
    board = evaluation.model_leaderboard(
        record.select("model", "accuracy", "precision", "recall", "f1_score"), record.select("model", "roc_auc"))
    return board.filter("is_champion")


# -- registered jobs -----------------------------------------------------------


def churn_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out quality of the three tuned classifiers (training and storing them if needed)."""
    rec = train_churn_models(spark, root).record()
    cm = F.col("confusion_matrix")
    return rec.select(
        "model",
        cm[0][0].alias("tn"), cm[0][1].alias("fp"), cm[1][0].alias("fn"), cm[1][1].alias("tp"),
        "accuracy", "precision", "recall", "f1_score", "roc_auc", "cv_roc_auc",
    )


def model_champion(spark: SparkSession, root: str) -> DataFrame:
    """The model with the best hold-out ROC-AUC (ties: standard model order)."""
    return _champion(train_churn_models(spark, root).record())


def evaluation_record(spark: SparkSession, root: str) -> DataFrame:
    """The stored evaluation record, read back from JSON."""
    return train_churn_models(spark, root).record()


def random_search_trials(spark: SparkSession, root: str) -> DataFrame:
    """Every search draw with its cross-validated ROC-AUC and the best per family."""
    return train_churn_models(spark, root).trials()


def generalization_gap(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out minus cross-validated ROC-AUC per tuned model."""
    return evaluation.generalization_gap(train_churn_models(spark, root).record())


def feature_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The ordered predictor names stored with the models."""
    return train_churn_models(spark, root).manifest()


def customer_risk_scoring(spark: SparkSession, root: str, params: RetentionParams = DEFAULT_PARAMS) -> DataFrame:
    """Score every featured customer with the three stored models and band the forest's probability."""
    store = train_churn_models(spark, root, params)
    p = F.col("random_forest")
    band = F.when(p >= params.risk_high, "High").when(p >= params.risk_moderate, "Moderate").otherwise("Low")

    def score() -> DataFrame:
        return models.with_probabilities(store.features(), store.models()).select(
            "customer_id",
            F.col("logistic_regression").alias("logistic_probability"),
            F.col("random_forest").alias("forest_probability"),
            F.col("boosted_trees").alias("boosted_probability"),
            (p > 0.5).cast("int").alias("forest_class"),
            band.alias("risk_band"),
            F.abs(p - 0.5).alias("distance_from_boundary"),
            "churned",
        )

    return stores.stored(spark, store.path("customer_risk"), score)


def holdout_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """Each tuned model's full ROC curve over the hold-out customers, from their stored probabilities."""
    return evaluation.roc_curve(train_churn_models(spark, root).holdout())


# -- single fits with the published parameters ---------------------------------


def _split(spark: SparkSession, root: str, params: RetentionParams = DEFAULT_PARAMS) -> DataFrame:
    feats = tables(spark, root, params).features()
    return sampling.split_with_folds(feats, "churned", params.test_size, params.seed, params.n_folds)


def fit_logistic_churn(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the balanced elastic-net logistic model fitted on all customers."""
    p = models.PUBLISHED_PARAMS["logistic_regression"]
    return models.logistic_coefficients(spark, models.fit_logistic(tables(spark, root).features(), p["C"], p["l1_ratio"]))


def _test_probabilities(model, split: DataFrame) -> DataFrame:
    test = split.filter(F.col("is_test"))
    return models.churn_probability(model, test).select("customer_id", "churned", "probability")


def fit_random_forest_churn(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out churn probabilities of the balanced forest with the published parameters."""
    split = _split(spark, root)
    model = models.fit_random_forest(split.filter(~F.col("is_test")), None, DEFAULT_PARAMS.seed)
    return _test_probabilities(model, split)


def fit_boosted_trees_churn(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out churn probabilities of the boosted trees with the published parameters."""
    split = _split(spark, root)
    model = models.fit_boosted_trees(split.filter(~F.col("is_test")), None, DEFAULT_PARAMS.seed)
    return _test_probabilities(model, split)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The 14 predictors ranked by the published-parameter forest's impurity importance."""
    split = _split(spark, root)
    return models.feature_importance(spark, models.fit_random_forest(split.filter(~F.col("is_test")), None, DEFAULT_PARAMS.seed))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Exact class-balanced 20% hold-out flag per customer."""
    p = DEFAULT_PARAMS
    feats = tables(spark, root).features()
    return sampling.stratified_split(feats, "churned", p.test_size, p.seed).select("customer_id", "churned", "is_test")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five class-balanced folds of the training customers."""
    split = _split(spark, root)
    return split.filter(~F.col("is_test")).select("customer_id", "churned", "fold")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced and positive-scaling class weights of the training customers."""
    split = _split(spark, root)
    return sampling.class_weights(split.filter(~F.col("is_test")))


# -- personas ------------------------------------------------------------------


def standardize_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Z-scored log RFM values per cohort customer."""
    return segmentation.standardize_rfm(tables(spark, root).features())


def _points(spark: SparkSession, root: str, params: RetentionParams = DEFAULT_PARAMS):
    feats = tables(spark, root, params).features()
    return feats, segmentation.standardize_rfm(feats).cache()


def kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    """k = 4 Euclidean k-means on the standardized log RFM points, best of ten restarts."""
    p = DEFAULT_PARAMS
    _, points = _points(spark, root)
    return segmentation.kmeans_segments(points, 4, p.n_init, p.seed, p.kmeans_max_iter)


def select_k(spark: SparkSession, root: str, params: RetentionParams = DEFAULT_PARAMS) -> DataFrame:
    """Inertia and silhouette for k = 4..7 and the chosen k, as stored by the persona job."""
    persona_tables(spark, root, params)
    store_dir = artefact_dir(spark, root, params, "personas")
    return spark.read.schema("k int, inertia double, silhouette double, chosen boolean").json(f"{store_dir}/k_report")


def persona_tables(spark: SparkSession, root: str, params: RetentionParams = DEFAULT_PARAMS) -> tuple[DataFrame, DataFrame]:
    """Cluster, choose k, profile and name once per input version; (segments, profiles).

    Stores the k report (inertia and silhouette per k), the customer segment
    table and the profile table with composite score, name and recommendation.
    """
    store_dir = artefact_dir(spark, root, params, "personas")
    marker = f"{store_dir}/_complete"
    with path_lock(store_dir):
        if not path_exists(spark, marker):
            _build_personas(spark, root, params, store_dir, marker)
    return (
        spark.read.schema(CUSTOMER_SEGMENTS).parquet(f"{store_dir}/customer_segments"),
        spark.read.schema(SEGMENT_PROFILES).parquet(f"{store_dir}/segment_profiles"),
    )


def _build_personas(spark: SparkSession, root: str, params: RetentionParams, store_dir: str, marker: str) -> None:
    """Run the clustering, profiling and naming, and store the persona tables."""
    feats, points = _points(spark, root, params)
    k_table, assignments, k = segmentation.select_k(
        points, params.ks, params.n_init, params.seed, params.kmeans_max_iter
    )
    k_table.coalesce(1).write.mode("overwrite").json(f"{store_dir}/k_report")
    for row in k_table.orderBy("k").collect():
        log.info("k=%d inertia=%.4f silhouette=%s chosen=%s", row["k"], row["inertia"], row["silhouette"], row["chosen"])
    assigned = assignments[k].join(feats.select("customer_id", *segmentation.RFM, "churned"), "customer_id")
    assigned = stored_table(assigned, f"{store_dir}/assigned")
    playbook = segmentation.playbook_names(tables(spark, root, params).table("persona_playbook"), DEFAULT_PERSONA_NAMES)
    profile_table = stored_table(
        segmentation.profile_table(segmentation.segment_profiles(assigned), playbook), f"{store_dir}/segment_profiles"
    )
    segments = segmentation.customer_segments(assigned, profile_table.select("segment", "segment_name"))
    segments.write.mode("overwrite").parquet(f"{store_dir}/customer_segments")
    spark.createDataFrame([(k,)], "k int").coalesce(1).write.mode("overwrite").json(marker)


def rfm_persona_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """The stored customer segment table: segment, persona name, RFM values and label."""
    return persona_tables(spark, root)[0]


def segment_profile_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored persona profile table with composite score, name and recommendation."""
    return persona_tables(spark, root)[1]


def at_risk_export(spark: SparkSession, root: str) -> DataFrame:
    """The 'At Risk' persona's customers as relabelled export columns, also written as CSV."""
    from churnwise.operators import reports
    from churnwise.sources import writers

    export = reports.export_segment(persona_tables(spark, root)[0], "At Risk")
    writers.write_csv(export, f"{artefact_dir(spark, root, DEFAULT_PARAMS, 'personas')}/at_risk_export")
    return export


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every featured customer's profile: features, persona, three model scores, risk band, action."""
    from churnwise.operators import reports

    segments, profiles = persona_tables(spark, root)
    store = train_churn_models(spark, root)
    return reports.customer_profile(store.features(), segments, profiles, customer_risk_scoring(spark, root))


def persona_churn_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    """Actual churn rate against the forest's mean churn probability, per persona."""
    segs = rfm_persona_segmentation(spark, root)
    risk = customer_risk_scoring(spark, root)
    j = segs.select("customer_id", "segment_name", "churned").join(risk.select("customer_id", "forest_probability"), "customer_id")
    return j.groupBy("segment_name").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("churned").alias("actual_churn_rate"),
        F.avg("forest_probability").alias("predicted_churn_rate"),
    ).withColumn("gap", F.col("predicted_churn_rate") - F.col("actual_churn_rate"))

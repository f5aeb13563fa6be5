"""Churn classifiers: fitted side by side on a bounded table of customers, applied to all of them.

The training rows (at most ``MAX_TRAINING_ROWS``, those with the lowest seeded hash) go to every
task, and each task does one fit with a learner of ``learners``. A random search is thus one Spark
job over all draws and folds. What a fit derives from its rows (z-scores, split points, class
weights) comes from its own fold's training rows only. A fitted model starts from the raw
predictor columns; scoring reads the customers once for all models, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import evaluation, learners
from churnwise.operators.sampling import seeded_hash
from churnwise.schemas import PREDICTORS

LABEL = "churned"
MAX_TRAINING_ROWS = 50_000

# Best parameters published for the three families, used by the single-fit jobs.
PUBLISHED_PARAMS = {
    "logistic_regression": {"C": 0.0746, "l1_ratio": 0.951},
    "random_forest": {
        "n_estimators": 267,
        "max_depth": 14,
        "min_samples_leaf": 6,
        "min_samples_split": 19,
        "max_features": "log2",
    },
    "boosted_trees": {
        "n_estimators": 254,
        "max_depth": 14,
        "learning_rate": 0.0146,
        "subsample": 0.79,
        "colsample_bytree": 0.616,
        "gamma": 3.55,
        "reg_alpha": 0.202,
        "reg_lambda": 9.96,
    },
}


@dataclass(frozen=True)
class ChurnModel:
    """A fitted classifier of one family."""

    family: str
    arrays: learners.Model

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = {name: values.astype(float).tolist() for name, values in self.arrays.items()}
        row = spark.createDataFrame([(self.family, arrays)], "family string, arrays map<string,array<double>>")
        row.coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChurnModel:
        row = spark.read.parquet(path).first()
        return cls(row["family"], {name: np.array(values) for name, values in row["arrays"].items()})


@dataclass(frozen=True)
class TrainingRows:
    """Predictors, labels and folds of the customers that models are fitted on."""

    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray  # -1 where the table has no folds


def predictors() -> list[Column]:
    return [F.col(c).cast("double").alias(c) for c in PREDICTORS]


def training_rows(train: DataFrame, seed: int = 42, most: int = MAX_TRAINING_ROWS) -> TrainingRows:
    """The rows of ``train``, or the ``most`` with the lowest seeded hash of the id, in that order."""
    fold = F.col("fold") if "fold" in train.columns else F.lit(-1)
    columns = train.select("customer_id", F.col(LABEL).cast("int").alias("y"), fold.cast("int").alias("fold"), *predictors())
    rows = columns.orderBy(seeded_hash(seed), "customer_id").limit(most).toPandas()
    return TrainingRows(rows["customer_id"].to_numpy(), rows[list(PREDICTORS)].to_numpy(float), rows["y"].to_numpy(int), rows["fold"].to_numpy(int))


def fit_parts(spark: SparkSession, rows: TrainingRows, wanted: dict[str, tuple[str, dict, np.ndarray | None]], seed: int = 42) -> dict[str, ChurnModel]:
    """One model per name in ``wanted`` (family, parameters, which of the rows; None for all), each fitted in a task of its own."""
    jobs = list(wanted.items())
    held = spark.sparkContext.broadcast((rows, jobs))

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, jobs = held.value
        for batch in batches:
            for number in batch["id"].to_pylist():
                name, (family, params, part) = jobs[number]
                x, y = (rows.x, rows.y) if part is None else (rows.x[part], rows.y[part])
                model = learners.LEARNERS[family](x, y, params, seed)
                arrays = pa.array([[(key, values.astype(float)) for key, values in model.items()]], pa.map_(pa.string(), pa.list_(pa.float64())))
                yield pa.RecordBatch.from_arrays([pa.array([name]), arrays], ["name", "arrays"])

    found = spark.range(0, len(jobs), 1, max(1, len(jobs))).mapInArrow(fit, "name string, arrays map<string,array<double>>").collect()
    fitted = {r["name"]: ChurnModel(wanted[r["name"]][0], {key: np.array(values) for key, values in r["arrays"].items()}) for r in found}
    return {name: fitted[name] for name in wanted}


def fit_models(spark: SparkSession, rows: TrainingRows, wanted: dict[str, dict], seed: int = 42) -> dict[str, ChurnModel]:
    """One model per family in ``wanted`` (family to parameters), each fitted in a task of its own."""
    return fit_parts(spark, rows, {family: (family, params, None) for family, params in wanted.items()}, seed)


def fit_one(family: str, train: DataFrame, params: dict | None, seed: int) -> ChurnModel:
    params = PUBLISHED_PARAMS[family] | (params or {})
    return fit_models(train.sparkSession, training_rows(train), {family: params}, seed)[family]


def fit_logistic(train: DataFrame, C: float = 0.0746, l1_ratio: float = 0.951) -> ChurnModel:
    """Class-balanced elastic-net logistic regression on z-scored predictors."""
    return fit_one("logistic_regression", train, {"C": C, "l1_ratio": l1_ratio}, 0)


def fit_random_forest(train: DataFrame, params: dict | None = None, seed: int = 42) -> ChurnModel:
    """Class-balanced random forest on unscaled predictors."""
    return fit_one("random_forest", train, params, seed)


def fit_boosted_trees(train: DataFrame, params: dict | None = None, seed: int = 42) -> ChurnModel:
    """Log-loss gradient boosting with positives weighted by n_0 / n_1 of the training rows."""
    return fit_one("boosted_trees", train, params, seed)


def with_probabilities(features: DataFrame, models: dict[str, ChurnModel]) -> DataFrame:
    """``features`` with one column per model, named after its key: the probability of churn."""

    @F.pandas_udf(", ".join(f"{name} double" for name in models))
    def score(x: pd.DataFrame) -> pd.DataFrame:
        values = x.to_numpy(float)
        return pd.DataFrame({name: learners.probabilities(m.family, m.arrays, values) for name, m in models.items()})

    scored = features.select("*", score(F.struct(*predictors())).alias("_scores"))
    return scored.select(*features.columns, "_scores.*")


def churn_probability(model: ChurnModel, features: DataFrame) -> DataFrame:
    """``features`` with the model's probability of ``churned = 1``."""
    return with_probabilities(features, {"probability": model})


def score_customers(models: dict[str, ChurnModel], features: DataFrame) -> DataFrame:
    """Long-form scores (customer_id, churned, model, probability) from each model."""
    scored = with_probabilities(features.select("customer_id", LABEL, *PREDICTORS), models)
    each = F.inline(F.array(*(F.struct(F.lit(name).alias("model"), F.col(name).alias("probability")) for name in models)))
    return scored.select("customer_id", LABEL, each)


def feature_importance(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Impurity importance per predictor, ranked ascending (1 = least; ties by name)."""
    rows = sorted(zip(PREDICTORS, model.arrays["importance"].tolist()), key=lambda r: (r[1], r[0]))
    return spark.createDataFrame([(*row, i) for i, row in enumerate(rows, 1)], "feature string, importance double, rank int")


def logistic_coefficients(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Intercept and one coefficient per predictor (on the z-score scale)."""
    rows = zip(("intercept", *PREDICTORS), model.arrays["coefficients"].tolist())
    return spark.createDataFrame(list(rows), "term string, coefficient double")


# -- random search -------------------------------------------------------------


def draw_parameters(space: list[dict], n_iter: int, seed: int) -> list[dict]:
    """``n_iter`` draws from a family's search space (inclusive ranges); repeatable for a seed."""
    rng = np.random.default_rng(seed)
    draws = []
    for _ in range(n_iter):
        d = {}
        for row in sorted(space, key=lambda r: r["parameter"]):
            kind, lo, hi = row["distribution"], row["low"], row["high"]
            if kind == "uniform":
                d[row["parameter"]] = float(rng.uniform(lo, np.nextafter(hi, np.inf)))
            elif kind == "log_uniform":
                d[row["parameter"]] = float(math.exp(rng.uniform(math.log(lo), np.nextafter(math.log(hi), np.inf))))
            elif kind == "int":
                d[row["parameter"]] = int(rng.integers(int(lo), int(hi) + 1))
            elif kind == "choice":
                choices = list(row["choices"])
                d[row["parameter"]] = choices[int(rng.integers(0, len(choices)))]
            else:
                raise ValueError(f"unknown distribution {kind!r}")
            if kind in ("uniform", "log_uniform"):
                d[row["parameter"]] = min(max(d[row["parameter"]], lo), hi)
        draws.append(d)
    return draws


def held_out_scores(spark: SparkSession, rows: TrainingRows, jobs: list[tuple[str, int, dict, int]], seed: int) -> DataFrame:
    """(model, trial, fold, churned, probability) for jobs (family, trial, parameters, fold held out)."""
    held = spark.sparkContext.broadcast(rows)
    names = ["model", "trial", "fold", "churned", "probability"]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch["id"].to_pylist():
                family, trial, params, fold = jobs[number]
                x, y, out = held.value.x, held.value.y, held.value.fold == fold
                model = learners.LEARNERS[family](x[~out], y[~out], params, seed)
                p = learners.probabilities(family, model, x[out])
                same = [pa.array([value] * len(p)) for value in (family, trial, fold)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(y[out]), pa.array(p)], names)

    return spark.range(0, len(jobs), 1, max(1, len(jobs))).mapInArrow(
        score, "model string, trial long, fold long, churned long, probability double")


def random_search(
    spark: SparkSession, rows: TrainingRows, spaces: dict[str, list[dict]], n_iter: int = 15, k: int = 5, seed: int = 42
) -> DataFrame:
    """(model, trial, params, cv_roc_auc, is_best): draws scored by their mean ROC-AUC over ``k`` folds.

    Every draw and fold is one task. The best draw has the highest mean, the lowest trial on ties.
    A family's draws depend on its own space and the seed only.
    """
    draws = [(family, trial, params) for family, space in spaces.items() for trial, params in enumerate(draw_parameters(space, n_iter, seed))]
    jobs = [(*draw, fold) for draw in draws for fold in range(k)]
    jobs.sort(key=lambda job: -float(job[2].get("n_estimators", 0)) * float(job[2].get("max_depth", 0)))  # longest first
    scores = held_out_scores(spark, rows, jobs, seed)
    search = F.to_json(F.struct("model", "trial", "fold"))
    aucs = evaluation.roc_auc(scores.select(search.alias("model"), "churned", "probability"))
    parsed = aucs.select(F.from_json("model", "model string, trial int, fold int").alias("of"), "roc_auc")
    means = {(r["model"], r["trial"]): r["auc"] for r in parsed.groupBy("of.model", "of.trial").agg(F.avg("roc_auc").alias("auc")).collect()}
    trials = []
    for family in spaces:
        own = [(trial, params, means.get((family, trial))) for f, trial, params in draws if f == family]
        best = max(own, key=lambda t: (-math.inf if t[2] is None else t[2], -t[0]), default=(None,))[0]
        trials += [(family, trial, {name: str(v) for name, v in params.items()}, auc, trial == best) for trial, params, auc in own]
    return spark.createDataFrame(trials, "model string, trial int, params map<string,string>, cv_roc_auc double, is_best boolean")

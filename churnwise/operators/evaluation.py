"""Model evaluation over scored customers.

Scores arrive in long form: one row per (customer, model) with the actual
label ``churned`` and the churn ``probability``. Every metric is an
aggregation grouped by model, so adding customers adds tasks, not memory.

The ROC-AUC is exact (Mann-Whitney form, ties count one half) and never
sorts one model's scores in a single task: scores are first collapsed to
(model, score) counts, then range-sorted across the cluster; the negatives
below a score are a running count within its sort partition plus the totals
of earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import safe_ratio
from churnwise.params import MODEL_NAMES
from churnwise.session import shared_dir


def model_order():
    """Position of a model in the standard order (logistic, forest, boosted), others last."""
    c = F.lit(len(MODEL_NAMES))
    for i, name in reversed(list(enumerate(MODEL_NAMES))):
        c = F.when(F.col("model") == name, F.lit(i)).otherwise(c)
    return c


def predicted_class(threshold: float = 0.5):
    return (F.col("probability") > F.lit(threshold)).cast("int")


def confusion_matrix(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp per model at ``probability > threshold``; empty cells are 0."""
    pred = predicted_class(threshold)
    actual = F.col("churned")
    return scored.groupBy("model").agg(
        F.count_if((actual == 0) & (pred == 0)).alias("tn"),
        F.count_if((actual == 0) & (pred == 1)).alias("fp"),
        F.count_if((actual == 1) & (pred == 0)).alias("fn"),
        F.count_if((actual == 1) & (pred == 1)).alias("tp"),
    )


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0.0))


def classification_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy and the churned class's precision, recall and F1; 0 where undefined."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    precision = _zero_if_null(safe_ratio(tp, F.when(tp + fp > 0, tp + fp)))
    recall = _zero_if_null(safe_ratio(tp, F.when(tp + fn > 0, tp + fn)))
    with_pr = counts.withColumns({"precision": precision, "recall": recall})
    p, r = F.col("precision"), F.col("recall")
    return with_pr.select(
        "model",
        _zero_if_null(safe_ratio(tn + tp, F.when(tn + fp + fn + tp > 0, tn + fp + fn + tp))).alias("accuracy"),
        "precision",
        "recall",
        _zero_if_null(safe_ratio(2.0 * p * r, F.when(p + r > 0, p + r))).alias("f1_score"),
    )


def roc_auc(scored: DataFrame) -> DataFrame:
    """Exact area under the ROC curve per model; null when a class is empty.

    Scores collapse to (model, score) counts; these are range-sorted across
    the cluster and checkpointed with partition and local order. Negatives
    below each score are the running count inside its partition plus the
    per-model totals of earlier partitions (a table of one row per partition
    and model, broadcast).
    """
    shared_dir(scored.sparkSession)
    per_score = scored.groupBy("model", "probability").agg(
        F.count_if(F.col("churned") == 1).alias("pos"),
        F.count_if(F.col("churned") == 0).alias("neg"),
    )
    tagged = (
        per_score.orderBy("model", "probability")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part_totals = tagged.groupBy("_part", "model").agg(F.sum("neg").alias("_neg"))
    before = Window.partitionBy("model").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = part_totals.select("_part", "model", F.coalesce(F.sum("_neg").over(before), F.lit(0)).alias("_carry"))
    local = Window.partitionBy("_part", "model").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.withColumn("_below_local", F.coalesce(F.sum("neg").over(local), F.lit(0)))
    joined = within.join(F.broadcast(carried), ["_part", "model"])
    below = (F.col("_carry") + F.col("_below_local")).cast("double")
    wins = F.col("pos").cast("double") * (below + 0.5 * F.col("neg").cast("double"))
    per_model = joined.groupBy("model").agg(
        F.sum(wins).alias("wins"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")
    )
    pairs = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return per_model.select("model", safe_ratio("wins", F.when(pairs > 0, pairs)).alias("roc_auc"))


def model_leaderboard(metrics: DataFrame, auc: DataFrame) -> DataFrame:
    """Hold-out scores side by side; the champion has the best ROC-AUC (ties: standard model order).

    One row per model, so the unpartitioned ranking window sees a handful of rows.
    """
    board = metrics.join(auc, "model", "left")
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("roc_auc"), model_order(), F.col("model")))
    return board.withColumn("is_champion", rank == 1).select(
        "model", "accuracy", "precision", "recall", "f1_score", "roc_auc", "is_champion"
    )


def metrics_long(board: DataFrame, metrics=("roc_auc", "f1_score", "precision", "recall")) -> DataFrame:
    """One row per (model, metric) for charting."""
    return board.unpivot("model", list(metrics), "metric", "score")


def roc_curve(scored: DataFrame) -> DataFrame:
    """Every point of each model's ROC curve: what a threshold at each distinct probability would flag.

    Counts run from the highest probability down, inside sorted partitions and with the totals of
    the partitions before. A rate is null without customers of its class.
    """
    shared_dir(scored.sparkSession)
    churned, retained = F.count_if(F.col("churned") == 1), F.count_if(F.col("churned") == 0)
    per_score = scored.groupBy("model", "probability").agg(churned.alias("pos"), retained.alias("neg"))
    tagged = per_score.orderBy("model", F.col("probability").desc()).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.partitionBy("model").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = tagged.groupBy("model", "_part").agg(F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"))
    all_parts = Window.partitionBy("model")
    carried = parts.select(
        "model", "_part",
        *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_pos", "_neg")),
        *(F.sum(c).over(all_parts).alias(f"{c}_all") for c in ("_pos", "_neg")),
    )
    down = Window.partitionBy("model", "_part").orderBy(F.col("probability").desc())
    counts = tagged.join(carried, ["model", "_part"]).select(
        "model", F.col("probability").alias("threshold"),
        (F.sum("pos").over(down) + F.col("_pos_before")).alias("true_positives"),
        (F.sum("neg").over(down) + F.col("_neg_before")).alias("false_positives"),
        "_pos_all", "_neg_all",
    )
    return counts.select(
        "model", "threshold", "true_positives", "false_positives",
        F.try_divide("true_positives", "_pos_all").alias("true_positive_rate"),
        F.try_divide("false_positives", "_neg_all").alias("false_positive_rate"),
    )


def generalization_gap(record: DataFrame) -> DataFrame:
    """Hold-out ROC-AUC minus cross-validated ROC-AUC per model."""
    return record.select("model", "roc_auc", "cv_roc_auc", (F.col("roc_auc") - F.col("cv_roc_auc")).alias("gap"))


def risk_bands(probabilities: DataFrame, moderate: float = 0.4, high: float = 0.6) -> DataFrame:
    """High (p >= high), Moderate (p >= moderate) or Low, the class at 0.5 and |p - 0.5|."""
    p = F.col("probability")
    band = F.when(p >= F.lit(high), "High").when(p >= F.lit(moderate), "Moderate").otherwise("Low")
    return probabilities.select(
        "customer_id",
        "probability",
        band.alias("risk_band"),
        (p > 0.5).cast("int").alias("predicted_class"),
        F.abs(p - 0.5).alias("distance"),
    )


def risk_band_summary(bands: DataFrame, features: DataFrame) -> DataFrame:
    """Per band: customers, actual churners, churn rate, gross revenue and share of customers."""
    joined = bands.select("customer_id", "risk_band").join(
        features.select("customer_id", "churned", "monetary_gross"), "customer_id"
    )
    per_band = joined.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("churned") == 1).alias("actual_churned"),
        F.sum("monetary_gross").alias("gross_revenue"),
    )
    total = F.sum("customers").over(Window.partitionBy())
    return per_band.select(
        "risk_band",
        "customers",
        "actual_churned",
        (F.col("actual_churned") / F.col("customers")).alias("churn_rate"),
        "gross_revenue",
        (F.col("customers") / total).alias("share_of_customers"),
    )


def model_disagreement(scored: DataFrame, champion: str = "random_forest") -> DataFrame:
    """Each model's probability minus the champion's, per customer (3 rows per customer)."""
    champ = F.max(F.when(F.col("model") == champion, F.col("probability"))).over(Window.partitionBy("customer_id"))
    return scored.select(
        "customer_id",
        "model",
        "probability",
        (F.col("probability") - champ).alias("difference"),
        (F.col("model") == champion).alias("is_champion"),
    )


def high_value_at_risk(bands: DataFrame, segments: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` high-risk customers with most gross spend (ties: lower id), ranked 1..n."""
    cands = bands.filter(F.col("risk_band") == "High").select("customer_id", "probability").join(
        segments.select("customer_id", "monetary_gross", "segment_name", "churned"), "customer_id"
    )
    order = [F.desc("monetary_gross"), F.asc("customer_id")]
    top = cands.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "customer_id", "monetary_gross", "probability", "segment_name", "churned")

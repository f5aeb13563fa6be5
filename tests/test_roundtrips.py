"""Writers and readers return exactly what was written; saved models score identically."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnwise.operators import models
from churnwise.plans import retail
from churnwise.sources import writers


def _same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_table_parquet_and_csv_round_trip(spark, sf001, tmp_path):
    clean = retail.tables(spark, sf001).compute_clean()
    out = str(tmp_path / "clean")
    writers.write_clean_transactions(clean, out)
    assert _same(writers.read_clean_transactions(spark, f"{out}/parquet"), clean)
    back = writers.read_clean_csv(spark, out)
    cols = [c for c in clean.columns if c not in ("price", "total_amount")]
    assert _same(back.select(cols), clean.select(cols))
    diff = back.join(clean, ["invoice", "stock_code", "customer_id"]).select(
        F.max(F.abs(back["price"] - clean["price"])).alias("d")
    ).first()["d"]
    assert diff < 1e-9


def test_feature_table_round_trip(spark, sf001, tmp_path):
    feats = retail.tables(spark, sf001).features()
    for fmt in ("parquet", "csv"):
        path = str(tmp_path / f"features_{fmt}")
        writers.write_table(feats, path, fmt)
        back = writers.read_customer_table(spark, path, "features", fmt)
        assert back.count() == feats.count()
        assert back.select("customer_id", "recency", "frequency", "churned").exceptAll(
            feats.select("customer_id", "recency", "frequency", "churned")
        ).count() == 0


def test_saved_models_score_the_same(spark, sf001, tmp_path):
    feats = retail.tables(spark, sf001).features()
    params = {family: dict(p) for family, p in models.PUBLISHED_PARAMS.items()}
    fitted = models.fit_models(spark, models.training_rows(feats), params)
    for family, model in fitted.items():
        path = str(tmp_path / family)
        model.save(spark, path)
        scored = models.with_probabilities(feats, {"before": model, "after": models.ChurnModel.load(spark, path)})
        assert scored.filter("before != after or before not between 0 and 1").count() == 0

"""Laws the cleaning and feature jobs must keep, and a brute-force check of the line merge."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnwise.operators import cleaning, features
from churnwise.plans import retail
from churnwise.schemas import RAW_LINES
from churnwise.sources.tables import normalize_raw_lines

KEY = ["invoice", "stock_code", "customer_id"]


@pytest.fixture(scope="module")
def clean001(spark, sf001):
    return retail.tables(spark, sf001).compute_clean().cache()


def test_clean_ignores_row_order_and_partitioning(spark, sf001, clean001):
    t = retail.tables(spark, sf001)
    shuffled = t.raw().repartition(5).orderBy(F.rand(11))
    again = cleaning.clean_lines(shuffled, t.codes())
    cols = KEY + ["quantity", "description", "country", "invoice_date"]
    assert again.count() == clean001.count()
    assert again.select(cols).exceptAll(clean001.select(cols)).count() == 0


def test_feature_laws(clean001):
    feats = features.customer_features(clean001).toPandas()
    assert (abs(feats["monetary_net"] - (feats["monetary_gross"] - feats["return_amount"])) < 1e-6).all()
    assert feats["return_rate"].between(0, 1).all()
    assert (feats["frequency"] >= 2).all()
    assert (feats["first_purchase_date"] <= dt.datetime(2011, 3, 3)).all()
    assert feats["customer_id"].is_unique


def test_outcome_rows_never_change_predictors(clean001):
    base = features.customer_features(clean001).drop("churned")
    cutoff = F.lit("2011-06-01 00:00:00").cast("timestamp_ntz")
    # double every outcome line's quantity: labels may move, predictors may not
    altered = clean001.withColumn(
        "quantity", F.when(F.col("invoice_date") >= cutoff, F.col("quantity") * 2).otherwise(F.col("quantity"))
    ).withColumn("total_amount", F.col("quantity") * F.col("price"))
    again = features.customer_features(altered).drop("churned")
    assert base.exceptAll(again).count() == 0 and again.exceptAll(base).count() == 0


def _brute_force_merge(lines):
    """Pure-Python merge of kept raw lines, the rules written out longhand."""
    groups = {}
    for ln in lines:
        groups.setdefault((ln[0], ln[1], ln[6]), []).append(ln)
    out = {}
    for key, rows in groups.items():
        qs = [r[3] for r in rows]
        if any(q is None for q in qs):
            continue
        qty = sum(qs)
        den = sum(abs(q) for q in qs)
        if qty == 0 or den == 0 or key[2] is None:
            continue
        price = sum(abs(r[3]) * r[5] for r in rows) / den
        first = min(rows, key=lambda r: (r[4] is None, r[4] or dt.datetime.min, r[7] is None, r[7] or ""))
        described = [r for r in rows if r[2] is not None]
        desc = min(described, key=lambda r: (r[4] is None, r[4] or dt.datetime.min, r[2]))[2] if described else "UNKNOWN"
        out[key] = (qty, round(price, 9), desc, first[7], min((r[4] for r in rows if r[4] is not None), default=None))
    return out


line = st.tuples(
    st.sampled_from(["I1", "I2"]),
    st.sampled_from(["10001", "10002"]),
    st.sampled_from([None, "MUG", "CUP"]),
    st.one_of(st.none(), st.integers(-3, 3)),
    st.one_of(st.none(), st.sampled_from([dt.datetime(2011, 1, 1, 9, m) for m in range(3)])),
    st.sampled_from([0.5, 1.0, 2.0]),
    st.sampled_from([None, 1, 2]),
    st.sampled_from([None, "UK", "FR"]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=12))
def test_merge_matches_brute_force(spark, lines):
    # made-up lines; all pass the code and price rules
    df = normalize_raw_lines(spark.createDataFrame(lines, RAW_LINES))
    got = {
        (r["invoice"], r["stock_code"], r["customer_id"]): (
            r["quantity"], round(r["price"], 9), r["description"], r["country"], r["invoice_date"]
        )
        for r in cleaning.clean_lines(df, []).collect()
    }
    assert got == _brute_force_merge(lines)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([0, 0, 0, 1, 2]), st.integers(0, 40)), min_size=1, max_size=200))
def test_exact_medians_match_numpy(spark, pairs):
    import numpy as np

    from churnwise.operators.segmentation import exact_medians

    # made-up (segment, value) pairs; segment 0 dominates
    df = spark.createDataFrame(pairs, "segment int, v long").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["segment"]: r["v_median"] for r in exact_medians(df, "segment", ["v"]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = {s: float(np.median([v for g, v in pairs if g == s])) for s in {g for g, _ in pairs}}
    assert got == pytest.approx(expected)


def test_funnel_identity_and_backtest_matches_kpis(spark, sf01):
    funnel = retail.cohort_funnel(spark, sf01).first()
    assert funnel["failed_tenure"] + funnel["failed_frequency"] - funnel["failed_both"] == funnel["excluded"]
    kpi = retail.executive_kpis(spark, sf01).first()
    row = retail.churn_rate_by_cutoff(spark, sf01).filter(F.col("cutoff") == dt.datetime(2011, 6, 1)).first()
    assert row["customers"] == kpi["total_customers"]
    assert row["churn_rate"] == pytest.approx(kpi["churn_rate"])
    assert row["revenue_at_risk"] == pytest.approx(kpi["revenue_at_risk"])

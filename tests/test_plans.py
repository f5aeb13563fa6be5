"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from churnwise.operators import cleaning, features
from churnwise.plans import retail

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

RELATIONAL_JOBS = (
    "clean_invoice_lines",
    "customer_churn_features",
    "established_customer_churn_revenue",
    "cleaning_audit",
    "monthly_revenue_returns",
    "churn_rate_by_cutoff",
    "churn_by_country",
    "invoice_summary",
    "product_return_rates",
    "dataset_profile",
)


def plan_of(df) -> str:
    """The formatted physical plan (numbered nodes with full scan details)."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def nodes(plan: str) -> dict[int, str]:
    """Node id -> its detail block in a formatted plan."""
    blocks = re.split(r"\n(?=\(\d+\) )", plan)
    out = {}
    for b in blocks:
        m = re.match(r"\((\d+)\) ", b)
        if m:
            out[int(m.group(1))] = b
    return out


@pytest.mark.parametrize("name", RELATIONAL_JOBS)
def test_no_python_in_relational_jobs(spark, sf001, name):
    plan = plan_of(getattr(retail, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_feature_plan_prunes_and_pushes_down(spark, sf001):
    plan = plan_of(features.customer_features(retail.tables(spark, sf001).clean()))
    assert "Window" not in plan
    scans = [b for b in nodes(plan).values() if re.match(r"\(\d+\) Scan parquet", b)]
    assert scans
    for scan in scans:
        schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
        assert "description" not in schema and "country" not in schema, scan
    assert any("PartitionFilters: [" in s and "year" in s for s in scans)
    assert any("LessThan(invoice_date" in s for s in scans)


def test_code_rule_runs_before_the_first_shuffle(spark, sf001):
    blocks = nodes(plan_of(retail.tables(spark, sf001).compute_clean()))
    first_exchange = min(i for i, b in blocks.items() if re.match(r"\(\d+\) Exchange", b))
    code_filters = [i for i, b in blocks.items() if re.match(r"\(\d+\) Filter", b) and "BANK CHARGES" in b]
    assert code_filters and min(code_filters) < first_exchange


def test_many_lines_are_merged_in_more_partitions(spark, sf001, monkeypatch):
    t = retail.tables(spark, sf001)
    few = t.compute_clean()
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 500)
    many = t.compute_clean()
    parts = -(-t.raw().count() // 500)
    assert parts > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert re.search(rf"hashpartitioning\(invoice#\d+, stock_code#\d+, customer_id#\d+L, {parts}\)", plan_of(many))
    assert few.exceptAll(many).isEmpty() and few.count() == many.count()


def test_only_invoices_are_joined_with_the_cohort(spark, sf001):
    """Lines joined by customer would put all those of a wholesale account in one task."""
    plan = plan_of(features.customer_features(retail.tables(spark, sf001).clean()))
    assert plan.count("Join type: LeftSemi") == 1

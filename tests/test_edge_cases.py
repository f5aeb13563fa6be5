"""Hand-built invoice lines covering every cleaning and cohort rule, with worked answers.

The lines are invented for the test (cutoff 2011-06-01, so tenure needs a
first line at or before 2011-03-03 00:00).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise.operators import analytics, cleaning, features
from churnwise.schemas import RAW_LINES
from churnwise.sources.tables import normalize_raw_lines, read_raw_lines

T = dt.datetime

# invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
LINES = [
    ("1001", "10001", None, 2, T(2011, 1, 10, 9, 0), 1.00, 1, "UK"),
    ("1001", "10001", "MUG", 6, T(2011, 1, 10, 9, 1), 2.00, 1, "UK"),
    ("1001", "10001", "MUG", 5, T(2011, 1, 10, 9, 2), -3.00, 1, "UK"),
    ("1001", "10002", None, 4, T(2011, 1, 10, 9, 0), 2.50, 1, "UK"),
    ("1001", "POST", "POSTAGE", 1, T(2011, 1, 10, 9, 0), 18.00, 1, "UK"),
    ("1002", "10001", "MUG", 3, T(2011, 5, 31, 10, 0), 2.00, 1, "UK"),
    ("1003", "10001", "MUG", 1, T(2011, 6, 1, 0, 0), 2.00, 1, "UK"),
    ("2001", "10003", "LAMP", 1, T(2011, 3, 3, 0, 0), 5.00, 2, "FR"),
    ("C2002", "10003", "LAMP", -2, T(2011, 4, 1, 12, 0), 5.00, 2, "FR"),
    ("C2003", "10003", "LAMP", -1, T(2011, 7, 1, 12, 0), 5.00, 2, "FR"),
    ("3001", "10001", "MUG", 1, T(2011, 3, 3, 0, 1), 2.00, 3, "DE"),
    ("3002", "10001", "MUG", 1, T(2011, 4, 1, 9, 0), 2.00, 3, "DE"),
    ("4001", "10001", "MUG", 1, T(2010, 1, 5, 9, 0), 0.01, 4, "UK"),
    ("5001", "10001", "MUG", 1, T(2011, 5, 1, 9, 0), 2.00, 5, "UK"),
    ("C6001", "10002", "BAG", -1, T(2010, 6, 1, 9, 0), 2.50, 6, "UK"),
    ("C6002", "10002", "BAG", -1, T(2010, 6, 1, 15, 0), 2.50, 6, "UK"),
    ("7001", "10001", "MUG", 0, T(2011, 2, 1, 9, 0), 2.00, 7, "UK"),
    ("7002", "10001", "MUG", 3, T(2011, 2, 2, 9, 0), 2.00, 7, "UK"),
    ("7002", "10001", "MUG", None, T(2011, 2, 2, 9, 0), 2.00, 7, "UK"),
    ("8001", "10001", "MUG", 1, T(2011, 2, 3, 9, 0), 2.00, None, "UK"),
    ("9001", "BANK CHARGES", "FEE", 1, T(2011, 2, 4, 9, 0), 15.00, 1, "UK"),
]

CODES = ["POST", "D", "M", "BANK CHARGES", "AMAZONFEE", "DOT", "CRUK", "C2", "S"]

EXPECTED = {
    # customer: recency, frequency, net, gross, products, basket, units/line, days, velocity, spacing,
    #           return invoices, return amount, return rate, has_returns, churned
    1: (0, 2, 30.0, 30.0, 2, 7.5, 5.0, 141, 0.422535, 71.0, 0, 0.0, 0.0, False, 0),
    2: (60, 2, -5.0, 5.0, 1, 1.0, 1.0, 29, 2.0, 15.0, 1, 10.0, 0.5, True, 1),
    6: (364, 2, -5.0, 0.0, 1, 0.0, 0.0, 0, 60.0, 0.5, 2, 5.0, 1.0, True, 1),
}


@pytest.fixture(scope="module")
def raw(spark):
    return normalize_raw_lines(spark.createDataFrame(LINES, RAW_LINES))


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_lines(raw, CODES).cache()


def test_rule_by_rule_counts(raw, clean):
    assert raw.count() == 21
    p2 = cleaning.drop_admin_codes(raw, CODES)
    assert p2.count() == 19
    p3 = cleaning.drop_invalid_prices(p2)
    assert p3.count() == 18
    merged = cleaning.merge_duplicate_lines(p3)
    assert merged.count() == 16
    assert cleaning.drop_zero_quantity(merged).count() == 14
    assert clean.count() == 13


def test_merge_keeps_weighted_price_earliest_time_and_description(clean):
    row = clean.filter((F.col("invoice") == "1001") & (F.col("stock_code") == "10001")).first()
    assert row["quantity"] == 8
    assert row["price"] == pytest.approx(1.75)
    assert row["description"] == "MUG"
    assert row["invoice_date"] == T(2011, 1, 10, 9, 0)
    unknown = clean.filter((F.col("invoice") == "1001") & (F.col("stock_code") == "10002")).first()
    assert unknown["description"] == "UNKNOWN"
    assert row["day_of_week"] == "Monday"


def test_windows_and_cohort(clean):
    obs, out = features.split_time_windows(clean)
    assert obs.count() == 11 and out.count() == 2
    funnel = features.cohort_funnel(obs).first()
    assert (funnel["total_customers"], funnel["eligible"]) == (6, 3)
    assert (funnel["failed_tenure"], funnel["failed_frequency"], funnel["failed_both"]) == (2, 2, 1)


def test_feature_values(clean):
    rows = {r["customer_id"]: r for r in features.customer_features(clean).collect()}
    assert sorted(rows) == [1, 2, 6]
    names = [
        "recency", "frequency", "monetary_net", "monetary_gross", "unique_products", "avg_items_per_basket",
        "avg_units_per_line", "days_as_customer", "purchase_velocity", "avg_days_between_purchases",
        "n_return_invoices", "return_amount", "return_rate", "has_returns", "churned",
    ]
    for cid, expected in EXPECTED.items():
        for name, value in zip(names, expected):
            got = rows[cid][name]
            if isinstance(value, float):
                assert got == pytest.approx(value, abs=1e-6), (cid, name)
            else:
                assert got == value, (cid, name)


def test_kpis_add_up(clean):
    feats = features.customer_features(clean)
    kpi = analytics.churn_revenue(feats).first()
    assert kpi["customers"] == 3 and kpi["churned_customers"] == 2
    assert kpi["revenue_at_risk"] + kpi["active_revenue"] == pytest.approx(kpi["total_gross"])


def test_leakage_check_fails_on_overlap(spark, clean):
    from churnwise.params import RetentionParams

    bad = RetentionParams(observation_end=T(2011, 6, 2), outcome_start=T(2011, 6, 1))
    with pytest.raises(ValueError):
        features.split_time_windows(clean, bad)
    ranges = features.window_ranges(clean, bad)
    with pytest.raises(Exception):
        features.check_leakage(ranges).collect()


def test_csv_parts_with_other_headers(spark, tmp_path):
    """Two CSV parts, columns in another order and spelled the shop's way, are appended by name."""
    # made-up invoice lines for the test
    a = tmp_path / "a.csv"
    a.write_text(
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
        "1001,10001, MUG\t,2,2011-01-10 09:00:00,1.5,1,UK \n"
    )
    b = tmp_path / "b.csv"
    b.write_text(
        "Country,Customer ID,Price,InvoiceDate,Quantity,Description,StockCode,Invoice\n"
        ",2,NaN,2011-01-11 09:00:00,3,,10002,1002\n"
    )
    rows = sorted(read_raw_lines(spark, [str(a), str(b)], "csv").collect(), key=lambda r: r["invoice"])
    assert len(rows) == 2
    assert rows[0]["description"] == "MUG" and rows[0]["country"] == "UK" and rows[0]["price"] == 1.5
    assert rows[1]["price"] is None and rows[1]["country"] is None and rows[1]["description"] is None
    assert rows[1]["invoice_date"] == T(2011, 1, 11, 9, 0)

"""Traced returns, purchase forecasts, reactivation and channel models against independent computations."""

import datetime as dt
from math import exp, lgamma, log

import numpy as np
import pytest

from churnwise.operators import lifetime, reactivation, returns

LINES = "invoice string, stock_code string, customer_id long, quantity long, price double, invoice_date timestamp_ntz, total_amount double"


def test_returns_take_the_latest_open_units(spark):
    rng = np.random.default_rng(8)  # lines made up for the test
    start = dt.datetime(2011, 1, 1)
    lines = []
    for i in range(900):
        when = None if i % 50 == 0 else start + dt.timedelta(hours=int(rng.integers(0, 400)))
        lines.append((f"{i:04d}", f"p{i % 3}", int(i % 4), int(rng.choice([-9, -4, -1, 1, 2, 5, 6])), float(i % 7 + 1), when, 0.0))
    wanted = {}
    piles = {}
    for invoice, code, customer, quantity, price, when, _ in sorted(lines, key=lambda r: (r[5] or start, r[3] < 0, r[0])):
        pile = piles.setdefault((customer, code), [])
        if quantity > 0 and when:
            pile += [(invoice, price, when)] * quantity  # one entry per unit
        for _ in range(-quantity):
            sale = pile.pop() if when and pile else None
            key = customer, code, invoice, sale and sale[0]
            units = wanted.get(key, (0,))[0] + 1
            wanted[key] = (units, sale and (when - sale[2]).days, sale and units * sale[1], units * price)
    rows = returns.trace_returns(spark.createDataFrame(lines, LINES).repartition(7)).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in rows} == wanted and len(rows) == len(wanted)
    assert returns.trace_returns(spark.createDataFrame([], LINES)).count() == 0


def test_purchase_model_has_the_highest_likelihood(spark):
    rng = np.random.default_rng(3)  # customers made up for the test, who buy and drop out as the model says
    histories = []
    for rate, drop in zip(rng.gamma(0.8, 1 / 20, 1500), rng.beta(1.2, 4, 1500)):
        end, at, x, last = int(rng.integers(30, 700)), 0.0, 0, 0
        while (at := at + rng.exponential(1 / rate)) < end:
            x, last = x + 1, int(at)
            if rng.random() < drop:
                break
        histories.append((x, last, end))
    rows = spark.createDataFrame(histories, "repeats long, active_days int, observed_days int")
    found = lifetime.fit_purchases(rows)

    def beta(a, b):
        return lgamma(a) + lgamma(b) - lgamma(a + b)

    def likelihood(p):
        r, alpha, a, b = p
        total = 0.0
        for x, last, end in histories:
            stayed = beta(a, b + x) - beta(a, b) - (r + x) * log(alpha + end)
            left = beta(a + 1, b + x - 1) - beta(a, b) - (r + x) * log(alpha + last) if x else -1e300
            top = max(stayed, left)
            total += lgamma(r + x) - lgamma(r) + r * log(alpha) + top + log(exp(stayed - top) + exp(left - top))
        return total

    best = likelihood(found)
    for way in [*np.eye(4), *rng.normal(size=(8, 4))]:
        one, other = (likelihood(found * np.exp(sign * 0.01 * way)) for sign in (1, -1))
        assert max(one, other) < best
        assert abs(one - other) < 0.02 * (2 * best - one - other)  # the top lies within 1 % of the step


def test_later_purchases_match_the_closed_form():
    p, days = np.array([0.7, 25.0, 1.6, 3.2]), 180
    for x, end in ((0, 10), (3, 200), (60, 700)):
        r, alpha, a, b = p
        z, term, series = days / (alpha + end + days), 1.0, 0.0
        for k in range(5000):  # Gauss's hypergeometric series
            series += term
            term *= (r + x + k) * (b + x + k) / (a + b + x - 1 + k) / (k + 1) * z
        wanted = (a + b + x - 1) / (a - 1) * (1 - ((alpha + end) / (alpha + end + days)) ** (r + x) * series)
        assert lifetime.later_purchases(p, np.array([x]), np.array([end]), days)[0] == pytest.approx(wanted, rel=1e-8)

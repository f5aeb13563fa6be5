"""Outreach jobs against independent computations."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import recommendations, survival


def test_cox_model_maximises_the_partial_likelihood(spark):
    rng = np.random.default_rng(4)  # customers made up for the test
    z = np.c_[rng.normal(size=(300, 2)), np.zeros(300)]
    time = np.minimum(192, (rng.exponential(60, 300) * np.exp(-0.8 * z[:, 0] + 0.3 * z[:, 1])).astype(int))
    event = time < 192
    rows = spark.createDataFrame([(int(t), bool(e), *map(float, v)) for t, e, v in zip(time, event, z)], "time int, event boolean, a double, b double, c double")
    model = survival.fit_cox(rows, ("a", "b", "c"))

    def likelihood(b):
        risk = np.exp(z @ b)
        return sum(z[i] @ b - np.log(risk[time >= time[i]].sum()) for i in np.flatnonzero(event))

    b, step = np.zeros(3), 0.5
    while step > 1e-7:  # pattern search, as unlike Newton as it gets
        tries = [b + step * s * np.eye(3)[i] for i in range(2) for s in (1, -1)]
        best = max(tries, key=likelihood)
        b, step = (best, step) if likelihood(best) > likelihood(b) else (b, step / 2)
    assert model.coefficients == pytest.approx(b, abs=1e-5) and model.coefficients[2] == 0
    risk = np.exp(z @ b)
    for t in (0, 1, 30, 90, 180):
        hazard = sum(1 / risk[time >= time[i]].sum() for i in np.flatnonzero(event & (time < t)))
        found = np.array([r[0] for r in rows.select(model.silent(t)).collect()])
        assert found == pytest.approx(np.exp(-hazard * risk), rel=1e-4)
    silent = survival.fit_cox(rows.withColumn("event", F.lit(False)), ("a", "b", "c"))
    assert rows.select(silent.silent(180)).distinct().collect()[0][0] == 1.0


def test_recommendations_match_counts_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PART_PRODUCTS", 7)  # so that invoices are split
    rng = np.random.default_rng(5)
    codes = [f"{c:05d}" for c in range(28)] + ["0001a", "0001A"]
    lines = [(f"i{i}", str(code), int(i % 13), int(rng.choice([-1, 2, 3])), "x") for i in range(60) for code in rng.choice(codes, rng.integers(1, 25))]
    table = spark.createDataFrame(lines, "invoice string, stock_code string, customer_id long, quantity long, companion string")
    invoices, owned = defaultdict(set), defaultdict(set)
    for invoice, code, customer, quantity, _ in lines:
        if quantity > 0:
            invoices[invoice].add(code)
            owned[customer].add(code)
    together = defaultdict(Counter)
    for own in invoices.values():
        for a, b in combinations(own, 2):
            together[a][b] += 1
            together[b][a] += 1
    close = {a: [b for b, _ in sorted(c.items(), key=lambda p: (-p[1], p[0]))[:3]] for a, c in together.items()}
    wanted = set()
    for customer, own in owned.items():
        votes = Counter(b for a in own for b in close.get(a, ()) if b not in own)
        wanted |= {(customer, i, b, n) for i, (b, n) in enumerate(sorted(votes.items(), key=lambda p: (-p[1], p[0]))[:5], 1)}
    assert {tuple(r) for r in recommendations.recommend_products(table, companions=3).collect()} == wanted and wanted

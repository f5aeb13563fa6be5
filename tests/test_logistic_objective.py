"""The logistic fit minimises C * sum_i w_i logloss_i + l1 * |b|_1 + (1 - l1) / 2 * |b|^2.

The rows are random numbers made up for the test; the reference minimiser is
found independently with accelerated proximal gradient in numpy.
"""

from __future__ import annotations

import numpy as np
import pytest

from churnwise.operators import models
from churnwise.schemas import PREDICTORS


def _reference_solution(X, y, w, C, l1, iters=20000):
    n, d = X.shape
    mu, sd = X.mean(axis=0), X.std(axis=0)
    Z = np.where(sd > 0, (X - mu) / np.where(sd > 0, sd, 1.0), 0.0)
    A = np.hstack([np.ones((n, 1)), Z])
    theta = np.zeros(d + 1)
    lip = C * 0.25 * np.linalg.norm(A * np.sqrt(w)[:, None], 2) ** 2 + (1 - l1)
    step = 1.0 / lip
    z, t = theta.copy(), 1.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(A @ z)))
        grad = C * A.T @ (w * (p - y))
        grad[1:] += (1 - l1) * z[1:]
        nxt = z - step * grad
        nxt[1:] = np.sign(nxt[1:]) * np.maximum(np.abs(nxt[1:]) - step * l1, 0.0)
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        z = nxt + ((t - 1) / t_next) * (nxt - theta)
        theta, t = nxt, t_next
    return theta


def test_logistic_matches_reference_objective(spark):
    rng = np.random.default_rng(0)
    n = 300
    X = rng.normal(size=(n, len(PREDICTORS)))
    X[:, 3] = 2.0  # a constant predictor scales to 0
    X[:, -1] = (rng.random(n) < 0.3).astype(float)  # has_returns
    logits = 0.8 * X[:, 0] - 0.5 * X[:, 1] + 0.3 * X[:, -1]
    y = (rng.random(n) < 1 / (1 + np.exp(-logits))).astype(int)
    rows = []
    for i in range(n):
        vals = [float(v) for v in X[i]]
        vals[-1] = bool(vals[-1])
        rows.append((i, *vals, int(y[i])))
    schema = "customer_id long, " + ", ".join(
        f"{c} {'boolean' if c == 'has_returns' else 'double'}" for c in PREDICTORS
    ) + ", churned int"
    df = spark.createDataFrame(rows, schema)
    C, l1 = 0.5, 0.3
    model = models.fit_logistic(df, C, l1)
    got = {r["term"]: r["coefficient"] for r in models.logistic_coefficients(spark, model).collect()}
    n1 = y.sum()
    w = np.where(y == 1, n / (2.0 * n1), n / (2.0 * (n - n1)))
    ref = _reference_solution(X, y, w, C, l1)
    assert got["intercept"] == pytest.approx(ref[0], abs=1e-3)
    for j, name in enumerate(PREDICTORS):
        assert got[name] == pytest.approx(ref[j + 1], abs=1e-3), name
    assert got[PREDICTORS[3]] == 0.0

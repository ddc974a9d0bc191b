"""The grouped Newton fit reaches each group's regularised optimum."""

import numpy as np
import pytest

from matchline.operators import grouped_logit as glogit
from matchline.plans import jobs, modeling


def _newton(X, y, C):
    m, s = X.mean(0), X.std(0)
    Z = np.where(s == 0, 0.0, (X - m) / np.where(s == 0, 1.0, s))
    A = np.hstack([np.ones((len(Z), 1)), Z])
    w = np.zeros(A.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-A @ w))
        g = C * (A.T @ (p - y))
        g[1:] += w[1:]
        H = C * (A * (p * (1 - p))[:, None]).T @ A
        H[1:, 1:] += np.eye(len(w) - 1)
        step = np.linalg.lstsq(H, g, rcond=None)[0]
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def test_groups_fit_independently(spark):
    rng = np.random.default_rng(7)
    rows, data = [], {}
    for group, n, C in (("a", 300, 1.0), ("b", 120, 0.1), ("c", 50, 10.0)):
        X = rng.normal(size=(n, 3))
        X[:, 2] = 5.0  # a constant feature
        y = (rng.random(n) < 1 / (1 + np.exp(-(0.3 + X[:, 0] - 0.5 * X[:, 1])))).astype(int)
        data[group] = (X, y, C)
        rows += [(group, *map(float, x), int(t)) for x, t in zip(X, y)]
    rows.append(("d", 1.0, 2.0, 5.0, 1))  # a single-label group is left out
    df = spark.createDataFrame(rows, "g string, f1 double, f2 double, f3 double, home_win int")
    models = glogit.fit_grouped(df, ["g"], ["f1", "f2", "f3"], C={(k,): v[2] for k, v in data.items()} | {("d",): 1.0})
    assert set(models) == {("a",), ("b",), ("c",)}
    for k, (X, y, C) in data.items():
        w = _newton(X, y, C)
        m = models[(k,)]
        assert m.intercept == pytest.approx(w[0], abs=1e-8)
        assert np.allclose(m.weights, w[1:], atol=1e-8)
        assert m.weights[2] == 0.0
    scored = glogit.score_grouped(df, models, ["g"], ["f1", "f2", "f3"], keep=["g", "f1", "f2"]).collect()
    assert {r["g"] for r in scored} == {"a", "b", "c"}
    assert all(0.0 < r["p_home"] < 1.0 for r in scored)


def test_sweep_at_c1_reproduces_the_pipeline_model(spark, sf):
    sweep = {r["c"]: r for r in jobs.regularization_sweep(spark, sf).collect()}
    single = modeling.evaluate_model(spark, sf).first()
    assert sweep[1.0]["accuracy"] == pytest.approx(single["accuracy"])
    assert sweep[1.0]["log_loss"] == pytest.approx(single["log_loss"], abs=1e-6)
    norms = [sweep[c]["l2_norm"] for c in sorted(sweep)]
    assert norms == sorted(norms)

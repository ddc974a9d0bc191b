"""Model jobs: reference SQL where the result is closed-form, a Newton solution where it is fitted."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchline.operators import model as mdl
from matchline.operators.features import FEATURES
from matchline.plans import modeling

CLOSED_FORM = {
    "season_holdout": modeling.season_holdout,
    "score_games": modeling.score_games,
    "evaluate_predictions": modeling.evaluate_predictions,
    "weekly_picks": modeling.weekly_picks,
    "pick_summary_lines": modeling.pick_summary_lines,
    "standardized_features": modeling.standardized_features,
}


def test_metrics_worked_cases(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.8), (0, 0.3)], "home_win int, p_home double")
    row = mdl.evaluate(df).first()
    assert row["n_rows"] == 4
    assert row["accuracy"] == pytest.approx(0.75)
    assert row["log_loss"] == pytest.approx(0.691155, abs=1e-6)
    certain_and_wrong = spark.createDataFrame([(1, 0.0)], "home_win int, p_home double")
    assert mdl.evaluate(certain_and_wrong).first()["log_loss"] == pytest.approx(36.043653, abs=1e-6)


def test_holdout_rejects_no_validation_years(spark):
    df = spark.createDataFrame([(2020,), (2021,)], "season int")
    with pytest.raises(ValueError):
        mdl.with_split(df, 0)


def test_holdout_with_gaps(spark):
    df = spark.createDataFrame([(2019,), (2021,), (2024,), (2024,)], "season int")
    got = {(r["season"], r["split"]) for r in mdl.with_split(df, 2).collect()}
    assert got == {(2019, "train"), (2021, "validation"), (2024, "validation")}


def test_empty_training_split_is_an_error(spark):
    df = spark.createDataFrame([], "home_win int, " + ", ".join(f"{f} double" for f in FEATURES))
    with pytest.raises(mdl.EmptyTrainingSplit):
        mdl.fit(df)


def _newton(Z, y, C=1.0):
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


@pytest.mark.parametrize("C", [1.0, 0.1])
def test_fit_reaches_the_regularised_optimum(spark, sf, C):
    frame = modeling.split_frame(spark, sf).checkpoint()
    train = frame.where(F.col("split") == mdl.TRAIN)
    model = mdl.fit(train, C=C)
    pdf = train.toPandas()
    X = pdf[list(FEATURES)].to_numpy(float)
    y = pdf["home_win"].to_numpy(float)
    m, s = X.mean(0), X.std(0)
    Z = np.where(s == 0, 0.0, (X - m) / np.where(s == 0, 1.0, s))
    w = _newton(Z, y, C)
    coef = mdl.coefficients(model)
    assert coef[0][4] == pytest.approx(w[0], abs=1e-5)
    for i in range(16):
        assert coef[i + 1][4] == pytest.approx(w[i + 1], abs=1e-5)
        if s[i] == 0:
            assert coef[i + 1][4] == pytest.approx(0.0, abs=1e-12)
    scored = mdl.score(model, train, keep=list(FEATURES)).toPandas()
    Xs = scored[list(FEATURES)].to_numpy(float)
    Zs = np.where(s == 0, 0.0, (Xs - m) / np.where(s == 0, 1.0, s))
    p = 1 / (1 + np.exp(-(w[0] + Zs @ w[1:])))
    assert np.abs(p - scored["p_home"].to_numpy()).max() < 1e-6


def test_even_odds_pick_the_home_team(spark):
    rows = [("g1", 0.5), ("g2", 0.4775), ("g3", 0.725)]
    scored = spark.createDataFrame([(2024, 1, g, "AWY", "HOM", p) for g, p in rows], "season int, week int, game_id string, away_team string, home_team string, p_home double")
    got = [(r.pred_winner, r.win_prob) for r in modeling.picks(scored).collect()]
    assert got == [("HOM", 50.0), ("AWY", 52.2), ("HOM", 72.5)]

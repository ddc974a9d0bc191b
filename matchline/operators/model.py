"""The home-win model: time holdout, standardisation, logistic regression, scoring, metrics.

The model is an MLlib ``PipelineModel`` - ``VectorAssembler`` ->
``StandardScaler`` -> ``LogisticRegression`` - so scaler and classifier are
saved, loaded and applied as one artifact, and fitting is MLlib's distributed
gradient aggregation (only coefficient-sized vectors reach the driver).

Objective.  The model minimises ``0.5*|w|^2 + C * sum(log loss)`` over features
standardised with the training rows' *population* deviation, intercept
unpenalised.  MLlib minimises ``mean(log loss) + 0.5*regParam*|w|^2`` and its
scaler divides by the *sample* deviation.  With n training rows the two agree
when ``regParam = (n - 1) / (C * n^2)`` and MLlib's own standardisation is off;
weights on the population scale are ``w * sqrt((n - 1) / n)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchline.functions.columns import hit, log_loss_term
from matchline.operators.features import FEATURES

TRAIN = "train"
VALIDATION = "validation"


class EmptyTrainingSplit(ValueError):
    """Raised when there is nothing to fit on."""


def validation_seasons(frame: DataFrame, val_years: int) -> DataFrame:
    """The ``val_years`` largest distinct seasons present (gaps allowed).

    The result has at most ``val_years`` rows, so it is safe to broadcast.
    """
    if int(val_years) < 1:
        raise ValueError(f"val_years must be at least 1, got {val_years}")
    return (
        frame.select("season")
        .where(F.col("season").isNotNull())
        .distinct()
        .orderBy(F.desc("season"))
        .limit(int(val_years))
    )


def with_split(frame: DataFrame, val_years: int) -> DataFrame:
    """Tag each row ``train`` or ``validation`` by season."""
    val = validation_seasons(frame, val_years).withColumn("_val", F.lit(True))
    return (
        frame.join(F.broadcast(val), "season", "left")
        .withColumn("split", F.when(F.col("_val"), F.lit(VALIDATION)).otherwise(F.lit(TRAIN)))
        .drop("_val")
    )


def population_moments(train: DataFrame, features: Sequence[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each feature over ``train`` (one aggregate)."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    return {f: (row[f"m_{f}"], row[f"s_{f}"]) for f in features}


def standardize(frame: DataFrame, moments: dict[str, tuple[float, float]], keep: Sequence[str] = ()) -> DataFrame:
    """Replace each feature by ``(x - mean) / deviation``, or 0.0 when the deviation is 0."""
    cols = list(keep)
    for f, (mean, dev) in moments.items():
        if mean is None or dev is None or dev == 0.0:
            cols.append(F.lit(0.0).alias(f))
        else:
            cols.append(((F.col(f) - F.lit(mean)) / F.lit(dev)).alias(f))
    return frame.select(*cols)


def build_pipeline(n_train: int, C: float = 1.0, max_iter: int = 1000, tol: float = 1e-10,
                   features: Sequence[str] = FEATURES) -> Pipeline:
    """Assembler, scaler and classifier whose fit minimises the objective above."""
    if n_train < 1:
        raise EmptyTrainingSplit("the training split is empty")
    reg = (n_train - 1) / (C * n_train * n_train)
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error"),
            StandardScaler(inputCol="_features", outputCol="_scaled", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="_scaled",
                labelCol="_label",
                maxIter=max_iter,
                tol=tol,
                regParam=reg,
                elasticNetParam=0.0,
                standardization=False,
                fitIntercept=True,
                family="binomial",
            ),
        ]
    )


@dataclass
class FittedModel:
    pipeline: PipelineModel
    n_train: int
    C: float


def fit(train: DataFrame, C: float = 1.0, label: str = "home_win", **kwargs) -> FittedModel:
    """Fit the model on ``train`` (rows with the 16 features and the label).

    The input is cached for the solver's passes and released afterwards.
    """
    data = train.withColumn("_label", F.col(label).cast("double")).persist()
    try:
        n = data.count()
        if n == 0:
            raise EmptyTrainingSplit("the training split is empty")
        model = build_pipeline(n, C, **kwargs).fit(data)
    finally:
        data.unpersist()
    return FittedModel(model, n, C)


def score(model: PipelineModel | FittedModel, frame: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``p_home``, the model's home-win probability, keeping the frame's columns."""
    pm = model.pipeline if isinstance(model, FittedModel) else model
    cols = list(frame.columns) if keep is None else list(keep)
    out = pm.transform(frame)
    return out.select(*cols, vector_to_array(F.col("probability")).getItem(1).alias("p_home"))


def evaluate(scored: DataFrame, label: str = "home_win", p: str = "p_home") -> DataFrame:
    """One row: ``n_rows``, ``accuracy`` (p >= 0.5 picks home) and clipped ``log_loss``."""
    y, pc = F.col(label), F.col(p)
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(hit(y, pc)).alias("accuracy"),
        F.avg(log_loss_term(y, pc)).alias("log_loss"),
    )


def coefficients(model: FittedModel, features: Sequence[str] = FEATURES) -> list[tuple]:
    """(position, feature, mean, scale, weight) on the population-deviation scale.

    Position 0 is the intercept.  ``scale`` is reported as 1.0 for a feature
    with zero deviation (such a feature has weight 0).
    """
    scaler = model.pipeline.stages[1]
    lr = model.pipeline.stages[2]
    n = model.n_train
    shrink = math.sqrt((n - 1) / n) if n > 1 else 1.0
    rows = [(0, "(intercept)", None, None, float(lr.intercept))]
    means, stds, ws = scaler.mean.toArray(), scaler.std.toArray(), lr.coefficients.toArray()
    for i, f in enumerate(features):
        pop = float(stds[i]) * shrink
        rows.append((i + 1, f, float(means[i]), pop if pop != 0.0 else 1.0, float(ws[i]) * shrink))
    return rows


def calibration(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Predicted versus observed home-win rate per probability band (p = 1 in the top band)."""
    band = F.least(F.floor(F.col("p_home") * bands).cast("int"), F.lit(bands - 1))
    return (
        scored.withColumn("band", band)
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("p_home").alias("mean_p"),
            F.avg(F.col("home_win").cast("double")).alias("observed"),
        )
    )

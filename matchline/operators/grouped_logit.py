"""Many regularised logistic regressions at once: one model per group, fitted by Newton's method.

Walk-forward folds, per-league models and regularisation sweeps each need
several fits of the same objective on different row sets.  Instead of one
sequential solver run per fit, every Newton iteration here is a single pass:
a ``groupBy(group)`` aggregate of the gradient and Hessian sums of all groups
together.  Partial aggregation reduces each task's rows to one row per group
before the shuffle, so a group holding most of the rows costs no more than
any other, and only ``groups x (d + 1)^2`` numbers reach the driver, where
each group's (d + 1) x (d + 1) system is solved.  Newton converges in a
handful of iterations to the exact optimum of

    0.5 * |w|^2 + C * sum(log loss)    (intercept unpenalised)

on features standardised with each group's training mean and population
deviation (a zero-deviation feature is 0 and gets weight 0), the same
objective the MLlib pipeline in ``model`` minimises.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchline.functions.columns import sigmoid


@dataclass
class GroupModel:
    key: tuple
    n: int
    means: np.ndarray
    scales: np.ndarray  # population deviation, 1.0 where it is 0
    active: np.ndarray  # False for zero-deviation features
    weights: np.ndarray  # on standardised features
    intercept: float
    C: float


def _key(row, group_cols) -> tuple:
    return tuple(row[g] for g in group_cols)


def _params_rows(models: dict[tuple, GroupModel]) -> list[tuple]:
    """One row per group: intercept, weights, means, scales and active flags."""
    rows = []
    for key, m in models.items():
        rows.append(
            (*key, float(m.intercept),
             [float(x) for x in m.weights], [float(x) for x in m.means], [float(x) for x in m.scales],
             [bool(x) for x in m.active])
        )
    return rows


def _standardised(features: Sequence[str]) -> list[Column]:
    out = []
    for j, f in enumerate(features):
        z = (F.col(f) - F.col("_mean")[j]) / F.col("_scale")[j]
        out.append(F.when(F.col("_active")[j], z).otherwise(F.lit(0.0)))
    return out


def _linear(features: Sequence[str]) -> Column:
    eta = F.col("_b")
    for j, z in enumerate(_standardised(features)):
        eta = eta + F.col("_w")[j] * z
    return eta


def _small_table(spark: SparkSession, rows: list[tuple], columns: dict[str, str]) -> DataFrame:
    """Rows as a table whose size Spark knows, so that it can choose the join."""
    schema = T.StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in columns.items()))
    return spark.createDataFrame(pa.table([pa.array(values) for values in zip(*rows)], names=schema.names), schema)


def _with_params(df: DataFrame, spark: SparkSession, models, group_cols, features, schema_types) -> DataFrame:
    rows = _params_rows(models)
    kinds = {"_b": "double", "_w": "array<double>", "_mean": "array<double>", "_scale": "array<double>", "_active": "array<boolean>"}
    params = _small_table(spark, rows, {**{g: schema_types[g] for g in group_cols}, **kinds})
    return df.join(params, list(group_cols), "inner")


def fit_grouped(
    train: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    label: str = "home_win",
    C: float | dict[tuple, float] = 1.0,
    max_iter: int = 50,
    tol: float = 1e-10,
) -> dict[tuple, GroupModel]:
    """Fit one model per group of ``train``; groups with a single label value are left out."""
    spark = train.sparkSession
    group_cols = list(group_cols)
    d = len(features)
    schema_types = {g: train.schema[g].dataType.simpleString() for g in group_cols}

    mom_aggs = [F.count(F.lit(1)).alias("_n"), F.min(label).alias("_ymin"), F.max(label).alias("_ymax")]
    for j, f in enumerate(features):
        mom_aggs += [F.avg(f).alias(f"_m{j}"), F.stddev_pop(f).alias(f"_s{j}")]
    moments = train.groupBy(*group_cols).agg(*mom_aggs).collect()

    models: dict[tuple, GroupModel] = {}
    for r in moments:
        if r["_ymin"] == r["_ymax"]:
            continue
        key = _key(r, group_cols)
        means = np.array([r[f"_m{j}"] for j in range(d)], dtype=float)
        devs = np.array([r[f"_s{j}"] or 0.0 for j in range(d)], dtype=float)
        active = devs > 0.0
        c = C[key] if isinstance(C, dict) else float(C)
        models[key] = GroupModel(key, int(r["_n"]), means, np.where(active, devs, 1.0), active,
                                 np.zeros(d), 0.0, c)
    if not models:
        return models

    # Standardisation depends only on each group's moments, so the standardised
    # rows are computed once and cached for every Newton pass.
    zs = [f"_z{j}" for j in range(d)]
    data = (
        _with_params(train, spark, models, group_cols, features, schema_types)
        .select(*group_cols, *[z.alias(n) for z, n in zip(_standardised(features), zs)],
                F.col(label).cast("double").alias("_y"))
        .persist()
    )
    try:
        # Loss, gradient and the Hessian's upper triangle as one vector per row,
        # summed per group by a single vector aggregate (built once, as one expression).
        zn = ["1D", *zs]
        parts = ["_l"] + [f"_r * {z}" for z in zn]
        parts += [f"_v * {zn[a]} * {zn[b]}" for a in range(d + 1) for b in range(a, d + 1)]
        terms = F.expr("array(" + ", ".join(parts) + ")")
        previous: dict[tuple, tuple[float, np.ndarray, np.ndarray]] = {}
        pending = dict(models)
        for _ in range(max_iter):
            if not pending:
                break
            coefficients = [(*k, [float(x) for x in (m.intercept, *m.weights)]) for k, m in pending.items()]
            theta = _small_table(spark, coefficients, {**{g: schema_types[g] for g in group_cols}, "_t": "array<double>"})
            eta = F.expr("_t[0] + " + " + ".join(f"_t[{j + 1}] * {n}" for j, n in enumerate(zs)))
            # Per-row quantities are projected once; the aggregate only multiplies columns.
            rows = (
                data.join(theta, group_cols)
                .select(*group_cols, *zs, "_y", eta.alias("_eta"))
                .select(
                    *group_cols, *zs,
                    (sigmoid(F.col("_eta")) - F.col("_y")).alias("_r"),
                    (sigmoid(F.col("_eta")) * (1.0 - sigmoid(F.col("_eta")))).alias("_v"),
                    F.when(F.col("_y") == 1.0, F.log1p(F.exp(-F.col("_eta"))))
                    .otherwise(F.log1p(F.exp(F.col("_eta")))).alias("_l"),
                )
            )
            stats = (
                rows.groupBy(*group_cols)
                .agg(Summarizer.sum(array_to_vector(terms)).alias("_s"))
                .collect()
            )
            unpacked = []
            for r in stats:
                v = r["_s"].toArray()
                vals = {"_loss": v[0]}
                vals.update({f"_g{a}": v[1 + a] for a in range(d + 1)})
                k = 2 + d
                for a in range(d + 1):
                    for b in range(a, d + 1):
                        vals[f"_h{a}_{b}"] = v[k]
                        k += 1
                vals.update({g: r[g] for g in group_cols})
                unpacked.append(vals)
            stats = unpacked
            nxt = {}
            for r in stats:
                key = _key(r, group_cols)
                m = pending[key]
                theta = np.concatenate([[m.intercept], m.weights])
                obj = m.C * r["_loss"] + 0.5 * float(m.weights @ m.weights)
                prev = previous.get(key)
                if prev is not None and obj > prev[0] + 1e-12 * max(1.0, abs(prev[0])):
                    # The full step went uphill: retry half of it from the last accepted point.
                    best, base, step = prev
                    half = step / 2.0
                    previous[key] = (best, base, half)
                    m.intercept, m.weights = float(base[0] - half[0]), base[1:] - half[1:]
                    if np.abs(half).max() > tol:
                        nxt[key] = m
                    continue
                g = np.array([r[f"_g{a}"] for a in range(d + 1)]) * m.C
                g[1:] += m.weights
                H = np.zeros((d + 1, d + 1))
                for a in range(d + 1):
                    for b in range(a, d + 1):
                        H[a, b] = H[b, a] = r[f"_h{a}_{b}"] * m.C
                H[1:, 1:] += np.eye(d)
                step = np.linalg.lstsq(H, g, rcond=None)[0]
                step[1:][~m.active] = 0.0
                previous[key] = (obj, theta, step)
                m.intercept, m.weights = float(theta[0] - step[0]), theta[1:] - step[1:]
                if np.abs(step).max() > tol:
                    nxt[key] = m
            pending = nxt
        if pending:
            raise RuntimeError(f"no convergence after {max_iter} passes for {sorted(map(str, pending))[:5]}")
    finally:
        data.unpersist()
    return models


def score_grouped(frame: DataFrame, models: dict[tuple, GroupModel], group_cols: Sequence[str],
                  features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``p_home`` for rows of groups that have a model (other rows are dropped)."""
    spark = frame.sparkSession
    schema_types = {g: frame.schema[g].dataType.simpleString() for g in group_cols}
    joined = _with_params(frame, spark, models, list(group_cols), features, schema_types)
    return joined.select(*keep, sigmoid(_linear(features)).alias("p_home"))


def weight_norm(model: GroupModel) -> float:
    return float(np.sqrt(np.sum(model.weights ** 2)))

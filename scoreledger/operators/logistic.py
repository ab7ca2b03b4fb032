"""Logistic regression by Newton steps, each of them one aggregation over the rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The search ends when a step can raise the log-likelihood by less than this much per row.
SMALLEST_GAIN = 1e-12


def likelihood(intercept: float, coefficients: dict[str, float]) -> Column:
    """1 / (1 + exp(-z)) with z = intercept + sum of coefficient times column."""
    z = F.lit(float(intercept))
    for name, b in coefficients.items():
        z = z + F.lit(float(b)) * F.col(name)
    return 1 / (1 + F.exp(-z))


def _slope_and_curvature(rows: DataFrame, label: str, scaled: list[Column], beta: np.ndarray):
    """Log-likelihood at ``beta`` with its gradient and negated Hessian, from one pass."""
    k = len(scaled) + 1
    names = [f"x{i}" for i in range(k)]
    z = sum((F.lit(float(b)) * F.col(x) for b, x in zip(beta[1:], names[1:])), F.lit(float(beta[0])))
    staged = rows.select((F.col(label) == 1).cast("double").alias("y"), F.lit(1.0).alias("x0"), *[c.alias(n) for c, n in zip(scaled, names[1:])])
    staged = staged.withColumn("z", z).withColumn("p", 1 / (1 + F.exp(-F.col("z"))))
    sums = [F.sum(F.col("y") * F.col("z") - F.greatest("z", F.lit(0.0)) - F.log1p(F.exp(-F.abs("z"))))]
    sums += [F.sum((F.col("y") - F.col("p")) * F.col(x)) for x in names]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums += [F.sum(F.col("p") * (1 - F.col("p")) * F.col(names[i]) * F.col(names[j])) for i, j in pairs]
    found = np.array(staged.agg(*sums).first(), dtype=float)
    curvature = np.zeros((k, k))
    for (i, j), v in zip(pairs, found[1 + k:]):
        curvature[i, j] = curvature[j, i] = v
    return found[0], found[1 : 1 + k], curvature


def logistic_fit(rows: DataFrame, label: str, features: list[str]) -> dict:
    """n, intercept and coefficients that maximise the likelihood of ``label`` being 1, without a penalty.

    ``rows`` must hold finite features and a label in every row, and is read once per step, so store it first
    if it is expensive. Features are centred and scaled inside for good conditioning. Only the sums
    reach the driver: their number depends on the features, not on the rows. Where features determine each other,
    the smallest coefficients with the best likelihoods are taken. If the likelihood has no finite maximum, the steps
    end when they gain nothing more.
    """
    about = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in features], *[F.stddev_pop(c) for c in features]).first()
    n, k = int(about[0]), len(features)
    if n == 0:
        raise ValueError("no rows to fit")
    mean, sd = np.array(about[1 : 1 + k], dtype=float), np.array(about[1 + k :], dtype=float)
    sd[sd == 0] = 1.0
    scaled = [(F.col(c) - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip(features, mean, sd)]
    beta = np.zeros(k + 1)
    value, slope, curvature = _slope_and_curvature(rows, label, scaled, beta)
    while True:
        step = np.linalg.lstsq(curvature, slope, rcond=None)[0]
        if slope @ step <= SMALLEST_GAIN * n:
            break
        found = _slope_and_curvature(rows, label, scaled, beta + step)
        while not found[0] >= value - SMALLEST_GAIN * n:  # too long a step
            step = step / 2
            found = _slope_and_curvature(rows, label, scaled, beta + step)
        beta, (value, slope, curvature) = beta + step, found
    coefficients = beta[1:] / sd
    return {"n": n, "intercept": float(beta[0] - coefficients @ mean), "coefficients": dict(zip(features, map(float, coefficients)))}

"""Least-squares linear models: fit, predict, evaluate and refit per period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .features import all_finite


def linear_fit(df: DataFrame, label: str, feature: str) -> DataFrame:
    """One row: n, intercept, slope and R squared of ``label = intercept + slope * feature``.

    Rows with a NULL or non-finite value are skipped. Spark's regression aggregates use numerically
    stable co-moments and merge partial results across tasks. Fit columns are NULL when the feature
    takes fewer than two distinct values.
    """
    rows = df.filter(all_finite([label, feature]))
    y, x = F.col(label), F.col(feature)
    varies = F.min(x) < F.max(x)
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.when(varies, F.regr_intercept(y, x)).alias("intercept"),
        F.when(varies, F.regr_slope(y, x)).alias("slope"),
        F.when(varies, F.regr_r2(y, x)).alias("r_squared"),
    )


def linear_fit_many(df: DataFrame, label: str, features: list[str]) -> dict:
    """Least squares with an intercept on several predictors.

    One pass computes the means and the pairwise population co-moments (Spark's covariance aggregates
    are numerically stable and merge across tasks); only the (k+1) x (k+1) moment matrix reaches the
    driver, where the normal equations are solved. Rows with a non-finite value are skipped.
    Returns n, intercept, coefficients (by name) and r_squared; fit values are None when the
    predictors' covariance matrix is singular.
    """
    import numpy as np

    rows = df.filter(all_finite([label, *features]))
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(label).alias("my"), F.var_pop(label).alias("vy")]
    aggs += [F.avg(c).alias(f"m_{i}") for i, c in enumerate(features)]
    aggs += [F.covar_pop(c, label).alias(f"cy_{i}") for i, c in enumerate(features)]
    aggs += [F.covar_pop(a, b).alias(f"c_{i}_{j}") for i, a in enumerate(features) for j, b in enumerate(features) if j >= i]
    r = rows.agg(*aggs).collect()[0]
    k = len(features)
    n = int(r["n"])
    empty = {"n": n, "intercept": None, "coefficients": {c: None for c in features}, "r_squared": None}
    if n < 2:
        return empty
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = r[f"c_{i}_{j}"]
    cy = np.array([r[f"cy_{i}"] for i in range(k)])
    if np.linalg.matrix_rank(cov) < k:
        return empty
    beta = np.linalg.solve(cov, cy)
    intercept = r["my"] - float(beta @ np.array([r[f"m_{i}"] for i in range(k)]))
    r2 = float(beta @ cy) / r["vy"] if r["vy"] else None
    return {"n": n, "intercept": float(intercept), "coefficients": dict(zip(features, map(float, beta))),
            "r_squared": r2}


def linear_prediction(intercept: float | None, coefficients: dict[str, float]) -> Column:
    """intercept + sum(coefficient * column); NULL when a used value is NULL or not finite."""
    if intercept is None:
        return F.lit(None).cast("double")
    out = F.lit(float(intercept))
    for c, b in coefficients.items():
        out = out + F.lit(float(b) if b is not None else None).cast("double") * F.col(f"`{c}`")
    return F.when(all_finite(list(coefficients)), out)


def linear_metrics(scored: DataFrame, label: str, prediction: str, by: str = "part") -> DataFrame:
    """Per group: n, R squared about the group's mean, RMSE and MAE."""
    rows = scored.filter(F.col(prediction).isNotNull() & all_finite([label]))
    r = F.col(label) - F.col(prediction)
    g = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(r * r).alias("sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("sst"),
        F.avg(F.abs(r)).alias("mae"),
    )
    sst = F.when(F.col("sst") != 0, F.col("sst"))
    return g.select(
        by, "n", (F.lit(1.0) - F.try_divide(F.col("sse"), sst)).alias("r_squared"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"), "mae",
    )


def retrain_by_period(df: DataFrame, group: str, ts: str, label: str, feature: str,
                      first_month: date, last_month: date) -> DataFrame:
    """A fit per group and month on all rows observed before that month's end.

    Rows are reduced to per-(group, month) co-moments in one aggregation, which merge across months
    with the parallel-variance identities; the cumulative step runs over (groups x months) rows only.
    """
    rows = df.filter(all_finite([label, feature]) & F.col(group).isNotNull())
    month = F.greatest(F.trunc(F.col(ts), "month"), F.lit(first_month))
    per = rows.filter(F.col(ts) < F.add_months(F.lit(last_month), 1)).groupBy(group, month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(feature).alias("mx"),
        F.avg(label).alias("my"),
        (F.var_pop(feature) * F.count(F.lit(1))).alias("sxx"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("syy"),
        (F.covar_pop(feature, label) * F.count(F.lit(1))).alias("sxy"),
        F.min(feature).alias("xmin"),
        F.max(feature).alias("xmax"),
    )
    months = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
    # Every group has its months, also one without a single usable row.
    grid = df.where(F.col(group).isNotNull()).select(group).distinct().select(group, F.explode(months).alias("month"))
    full = grid.join(per, [group, "month"], "left").na.fill(0, ["n"])
    w = Window.partitionBy(group).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.sum("n").over(w)
    sx = F.sum(F.col("n") * F.col("mx")).over(w)
    sy = F.sum(F.col("n") * F.col("my")).over(w)
    cum = full.select(
        group, "month", n.alias("N"),
        (F.sum("sxx").over(w) + F.sum(F.col("n") * F.col("mx") * F.col("mx")).over(w) - sx * sx / n).alias("Sxx"),
        (F.sum("syy").over(w) + F.sum(F.col("n") * F.col("my") * F.col("my")).over(w) - sy * sy / n).alias("Syy"),
        (F.sum("sxy").over(w) + F.sum(F.col("n") * F.col("mx") * F.col("my")).over(w) - sx * sy / n).alias("Sxy"),
        (sx / n).alias("MX"), (sy / n).alias("MY"),
        F.min("xmin").over(w).alias("XMIN"), F.max("xmax").over(w).alias("XMAX"),
    )
    varies = (F.col("N") >= 2) & (F.col("XMIN") < F.col("XMAX"))
    slope = F.col("Sxy") / F.col("Sxx")
    return cum.select(
        group,
        "month",
        F.coalesce(F.col("N"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.when(varies, F.col("MY") - slope * F.col("MX")).alias("intercept"),
        F.when(varies, slope).alias("slope"),
        F.when(varies, F.try_divide(F.col("Sxy") * F.col("Sxy"), F.col("Sxx") * F.col("Syy"))).alias("r_squared"),
    )

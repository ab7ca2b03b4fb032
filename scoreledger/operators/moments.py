"""Sums of products from which least-squares fits and their errors follow, without going back to the rows.

For columns x1..xk and a label y, a group's table of sums over all products of (1, x1..xk, y) is enough to fit the group,
and to measure any linear model on it. Such sums add up, so groups, periods and versions are merged
by adding small rows. Columns are shifted by a common reference first, which keeps the sums precise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import finite

# Features whose correlation matrix has a smaller eigenvalue than this determine each other.
SMALLEST_EIGENVALUE = 1e-10


def references(rows: DataFrame, columns: list[str]) -> list[float]:
    """The mean of each column's finite values, 0 without any."""
    return [float(v or 0.0) for v in rows.agg(*[F.avg(F.when(finite(c), F.col(c))) for c in columns]).first()]


def product_names(k: int) -> list[str]:
    """Names of the sums for ``k`` columns: p_i_j with 0 for the constant."""
    return [f"p_{i}_{j}" for i in range(k + 1) for j in range(i, k + 1)]


def product_sums(columns: list[str], shift: list[float]) -> list[Column]:
    """The aggregates that make the sums; a value that is not finite counts as 0 after the shift."""
    u = [F.lit(1.0)] + [F.when(finite(c), F.col(c) - F.lit(s)).otherwise(0.0) for c, s in zip(columns, shift)]
    pairs = [(i, j) for i in range(len(u)) for j in range(i, len(u))]
    return [F.sum(u[i] * u[j]).alias(name) for (i, j), name in zip(pairs, product_names(len(columns)))]


def squared_error(weights: list[Column]) -> Column:
    """Sum over the rows of (w0 + w1 u1 + ... + wk uk)^2 from a group's sums."""
    k = len(weights) - 1
    terms = [(1 if i == j else 2) * weights[i] * weights[j] * F.col(f"p_{i}_{j}") for i in range(k + 1) for j in range(i, k + 1)]
    return F.greatest(sum(terms[1:], terms[0]), F.lit(0.0))


def solve(groups: DataFrame, keys: list[str], features: list[str], shift: list[float], used: str | None = None) -> DataFrame:
    """Per group: ``n_rows``, ``intercept``, ``coefficients`` (a map by feature) and ``r_squared``.

    ``groups`` holds one row per group with the sums of the features and, as last column, the label. The column ``used``
    names the features of each group; without it all are used. A fit is null if its coefficients aren't
    unique. Groups are solved in Arrow batches, so any number of them can be fitted.
    """
    k = len(features)
    names = product_names(k + 1)
    at = {name: i for i, name in enumerate(names)}
    x0, y0 = np.array(shift[:k], dtype=float), float(shift[k])

    def fit(sums: np.ndarray, x: np.ndarray) -> tuple[float | None, dict | None, float | None]:
        n = sums[0]
        if not n > len(x):
            return None, None, None
        full = np.array([[sums[at[f"p_{min(i, j)}_{max(i, j)}"]] for j in range(k + 2)] for i in range(k + 2)])
        mean = full[0, 1:] / n
        spread = full[1:, 1:] - n * np.outer(mean, mean)
        size = np.sqrt(np.clip(np.diag(spread)[x], 0, None))
        # A constant column leaves only rounding in its spread.
        if (size <= 1e-9 * np.sqrt(np.diag(full)[x + 1])).any():
            return None, None, None
        related = spread[np.ix_(x, x)] / np.outer(size, size)
        if len(x) and np.linalg.eigvalsh(related)[0] < SMALLEST_EIGENVALUE:
            return None, None, None
        b = np.linalg.solve(related, spread[x, k] / size) / size
        total = spread[k, k]
        r2 = float(b @ spread[x, k] / total) if total > 1e-15 * full[k + 1, k + 1] else None
        return float(mean[k] + y0 - b @ (mean[x] + x0[x])), {features[i]: float(v) for i, v in zip(x, b)}, r2

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chosen = [range(k)] * len(batch) if used is None else [[i for i, f in enumerate(features) if f in set(u)] for u in batch[used]]
            fits = [fit(row, np.array(u, dtype=int)) for row, u in zip(batch[names].to_numpy(dtype=float), chosen)]
            out = batch[keys].copy()
            out["n_rows"] = batch["p_0_0"].fillna(0).astype("int64")
            for i, name in enumerate(["intercept", "coefficients", "r_squared"]):
                out[name] = pd.Series([f[i] for f in fits], index=out.index, dtype="object")
            yield out

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in groups.select(*keys).schema.fields)
    fitted = f"{types}, n_rows BIGINT, intercept DOUBLE, coefficients MAP<STRING, DOUBLE>, r_squared DOUBLE"
    return groups.select(*keys, *names, *([used] if used and used not in keys else [])).mapInPandas(each, fitted)

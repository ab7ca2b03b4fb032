"""User code as a table function: pandas in, pandas out, run inside Spark tasks.

Rows reach the user function in Arrow batches (``mapInPandas``), so it runs next to the data on every
executor; parameters (a model's few numbers) travel with the function. With ``by`` the rows of each
group arrive together (``applyInPandas``), which suits one model per group when groups are bounded
in size.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickled by value: the example script and the batch loop reach executors without the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Script = Callable[[pd.DataFrame, dict], pd.DataFrame]


def apply_script(df: DataFrame, fn: Script, schema: str, params: dict | None = None,
                 by: list[str] | None = None) -> DataFrame:
    params = dict(params or {})
    if by:
        return df.groupBy(*by).applyInPandas(lambda pdf: fn(pdf, params), schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf, params)

    return df.mapInPandas(run, schema)


def linear_score_script(pdf: pd.DataFrame, params: dict) -> pd.DataFrame:
    """Example user code: a stored linear model's prediction for each row (NaN inputs give NULL)."""
    pred = pd.Series(float(params.get("intercept") or 0.0), index=pdf.index)
    ok = pd.Series(True, index=pdf.index)
    for col, b in (params.get("coefficients") or {}).items():
        x = pd.to_numeric(pdf[col], errors="coerce")
        finite = x.notna() & x.abs().lt(float("inf"))
        ok &= finite
        pred = pred + float(b) * x.where(finite, 0.0)
    if params.get("intercept") is None:
        ok = pd.Series(False, index=pdf.index)
    # A nullable float column carries NULL (not NaN) back to Spark for rows that cannot be scored.
    prediction = pred.astype("Float64").where(ok, pd.NA)
    return pd.DataFrame({"obs_id": pdf["obs_id"], "prediction": prediction})

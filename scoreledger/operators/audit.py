"""Explaining stored decisions: which request, model version and metric produced each prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import account_key
from .registry import first_spellings
from .requests import covering_pairs, versions_at


def request_versions(log: DataFrame, history: DataFrame) -> DataFrame:
    """One row per request with its range and version columns (NULL when no version was in force)."""
    cols = ["log_id", "model_id", "status", "started_at", "destination_table", "earliest_destination_id",
            "latest_destination_id"]
    return versions_at(log.select(*cols), history).select(
        *cols, "version", "pub_id", "key_metric", "key_metric_value"
    )


def decision_audit(log: DataFrame, predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Per (request, prediction) pair: the prediction, its features, the request and the model version.

    Version, metric and model name are attached to the requests first (a requests-sized join), so the
    prediction table is shuffled once, by the range join.
    """
    names = first_spellings(history).select(F.col("id").alias("model_id"), "name")
    reqs = request_versions(log, history).join(names, "model_id", "left")
    pairs = covering_pairs(reqs, predictions.select("id", "row_key", "numeric_prediction", "string_prediction", "features"))
    return pairs.select(
        "id", "row_key", "numeric_prediction", "string_prediction", "features", "log_id", "status",
        "started_at", "model_id", "name", "version", "key_metric", "key_metric_value",
    )


def subject_predictions(log: DataFrame, predictions: DataFrame, history: DataFrame, account: str) -> DataFrame:
    """Every stored prediction about one account, with each covering request and its model version;
    predictions no request covers appear once with NULL request columns."""
    mine = predictions.filter(account_key("row_key") == account_key(F.lit(account))).select(
        "id", "row_key", "numeric_prediction", "string_prediction", "features"
    )
    reqs = request_versions(log, history)
    return covering_pairs(reqs, mine, how="left").select(
        "id", "row_key", "numeric_prediction", "string_prediction", "features", "log_id", "model_id", "version",
        "started_at",
    )

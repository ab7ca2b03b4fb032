"""Declared schemas of the ledger tables and a reader that enforces them.

Each table is one Parquet dataset named ``<table>.parquet`` under a root folder. Reading with the declared
schema, instead of inferring it, keeps column types stable whatever the files hold and lets Spark prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the registry, the request log, the prediction store and the training data.
SCHEMAS = {
    "model_publications": (
        "pub_id BIGINT, name STRING, model BINARY, training_observations BIGINT, test_observations BIGINT, "
        "key_metric STRING, key_metric_value DOUBLE, metrics STRING, info STRING, published_at TIMESTAMP_NTZ"
    ),
    "request_begins": "log_id BIGINT, model_id BIGINT, destination_table STRING, started_at TIMESTAMP_NTZ",
    "request_ends": (
        "call_id BIGINT, log_id BIGINT, earliest_destination_id BIGINT, latest_destination_id BIGINT, "
        "ended_at TIMESTAMP_NTZ, errors STRING"
    ),
    "predictions": (
        "id BIGINT, numeric_prediction DOUBLE, string_prediction STRING, features STRING, extra STRING, "
        "row_key STRING"
    ),
    "observations": (
        "obs_id BIGINT, account_key STRING, observed_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, segment STRING, "
        "tenure_months DOUBLE, spend_monthly DOUBLE, visits_weekly DOUBLE, tickets_open DOUBLE, "
        "spend_next DOUBLE, churned INT, risk_score DOUBLE"
    ),
    "column_rules": (
        "rule_id BIGINT, suite STRING, target_table STRING, target_column STRING, rule_kind STRING, "
        "argument STRING"
    ),
    "training_rows": "entry_id BIGINT, pub_id BIGINT, obs_id BIGINT, part STRING",
}

# The first column of each raw table is its primary key.
PRIMARY_KEYS = {
    "model_publications": "pub_id",
    "request_begins": "log_id",
    "request_ends": "call_id",
    "predictions": "id",
    "observations": "obs_id",
    "column_rules": "rule_id",
}

# Name of the default prediction table that requests write to.
DEFAULT_DESTINATION = "ledger.predictions"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one ledger table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def column_types(name: str) -> dict[str, str]:
    """Column name to declared SQL type, in table order."""
    out = {}
    for part in SCHEMAS[name].split(", "):
        col, typ = part.split(" ", 1)
        out[col] = typ
    return out

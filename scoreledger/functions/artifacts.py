"""Model artifacts: UTF-8 JSON objects with a ``kind`` and its parameters.

* recipe: ``{"kind": "recipe", "drop": [cols], "scale": {feature: sd}}``
* kmeans: ``{"kind": "kmeans", "features": [names], "centers": [[doubles]], "iterations": n}``
* linear: ``{"kind": "linear", "label": name, "intercept": a, "coefficients": {feature: b}}``
* logistic: as linear, for the likelihood that the label is 1; stored for callers, not scored by the ledger's reports

Anything else (opaque bytes from other runtimes) is stored but cannot be read here.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from .jsontext import is_json_object
from .keys import _col

# The artifact kinds this library can read.
KINDS = ("recipe", "kmeans", "linear")

ARTIFACT_SCHEMA = (
    "kind STRING, drop ARRAY<STRING>, scale MAP<STRING, DOUBLE>, features ARRAY<STRING>, "
    "centers ARRAY<ARRAY<DOUBLE>>, iterations BIGINT, label STRING, intercept DOUBLE, "
    "coefficients MAP<STRING, DOUBLE>"
)


def artifact_text(model) -> Column:
    """The artifact as text, NULL when its bytes are not valid UTF-8."""
    text = _col(model).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def artifact_kind(model) -> Column:
    """The ``kind`` of a readable JSON-object artifact, else NULL."""
    text = artifact_text(model)
    kind = F.try_variant_get(F.try_parse_json(text), "$.kind", "string")
    return F.when(is_json_object(text), kind)


def unreadable_reason(model) -> Column:
    """NULL for a readable artifact, else ``not_json`` or ``unknown_kind``."""
    text = artifact_text(model)
    kind = F.try_variant_get(F.try_parse_json(text), "$.kind", "string")
    return (
        F.when(~F.coalesce(is_json_object(text), F.lit(False)), F.lit("not_json"))
        .when(~F.coalesce(kind.isin(*KINDS), F.lit(False)), F.lit("unknown_kind"))
    )


def parse_artifact(model) -> Column:
    """Artifact parameters as a struct (fields absent from the JSON are NULL)."""
    return F.from_json(artifact_text(model), ARTIFACT_SCHEMA)


def linear_artifact(intercept: float, coefficients: dict[str, float], label: str) -> bytes:
    return json.dumps(
        {"kind": "linear", "label": label, "intercept": intercept, "coefficients": coefficients}
    ).encode("utf-8")


def linear_artifact_column(label: str, intercept: str, coefficients: str) -> Column:
    """The artifact of a linear model whose intercept and coefficients (a map) are columns."""
    fields = [F.lit("linear").alias("kind"), F.lit(label).alias("label"), F.col(intercept).alias("intercept"), F.col(coefficients).alias("coefficients")]
    return F.encode(F.to_json(F.struct(*fields)), "UTF-8")


def logistic_artifact(intercept: float, coefficients: dict[str, float], label: str) -> bytes:
    return json.dumps({"kind": "logistic", "label": label, "intercept": intercept, "coefficients": coefficients}).encode("utf-8")


def recipe_artifact(drop: list[str], scale: dict[str, float | None]) -> bytes:
    return json.dumps({"kind": "recipe", "drop": drop, "scale": scale}).encode("utf-8")


def kmeans_artifact(features: list[str], centers: list[list[float]], iterations: int) -> bytes:
    return json.dumps(
        {"kind": "kmeans", "features": features, "centers": centers, "iterations": iterations}
    ).encode("utf-8")

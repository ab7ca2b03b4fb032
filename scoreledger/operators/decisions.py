"""Stored decisions recomputed and checked, each by the parameters of its own model version.

Parameters are joined to requests as data: a request carries the few numbers of the version in force when it started, and
its predictions are scored with them. So one plan serves any number of models and versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.artifacts import parse_artifact, unreadable_reason
from ..functions.jsontext import with_json_object
from ..functions.keys import finite
from .monitor import NUMERIC_VARIANT
from .requests import covering_pairs, versions_at

REQUEST = ["log_id", "model_id", "started_at", "destination_table", "earliest_destination_id", "latest_destination_id"]


def version_parameters(history: DataFrame) -> DataFrame:
    """The readable versions (pub_id) with their parameters in a struct ``model``."""
    readable = history.where(unreadable_reason("model").isNull())
    return readable.select("pub_id", parse_artifact("model").alias("model"))


def with_logged_numbers(pairs: DataFrame, features: str = "features") -> DataFrame:
    """Replace the logged features by ``logged``, a map of those that are numbers; NULL if the text isn't a JSON object."""
    values = F.col("_object").try_cast("map<string, variant>")
    number = lambda name, v: F.when(F.schema_of_variant(v).rlike(NUMERIC_VARIANT), F.try_variant_get(v, "$", "double"))
    return with_json_object(pairs, features, "_object").withColumn("logged", F.transform_values(values, number)).drop("_object", features)


def _distance(centre: Column, point: Column) -> Column:
    """Squared distance; NULL if a coordinate is missing on either side."""
    return F.aggregate(F.zip_with(centre, point, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, d: total + d)


def _logged(name: Column) -> Column:
    return F.try_element_at(F.col("logged"), name)


def _coefficients() -> Column:
    return F.coalesce(F.map_entries("model.coefficients"), F.array().cast("array<struct<key: string, value: double>>"))


def _each(pairs: DataFrame, keep: list[str], features: Column) -> DataFrame:
    """One row per struct in ``features``. Spark would copy the whole computation into a filter below a plain ``inline``."""
    return pairs.select(*keep, F.inline_outer(features)).where("feature IS NOT NULL")


def recomputed_pairs(log: DataFrame, predictions: DataFrame, history: DataFrame, keep: list[str]) -> DataFrame:
    """Pairs of request and prediction with ``model``, ``logged``, ``recomputed`` and, for clusters, ``ranked``.

    ``recomputed`` is the prediction that the version in force gives for the logged features: a linear model's value
    or the number of the nearest centre. It is NULL if there is no readable version of these kinds, or if a feature it uses
    isn't logged as a number. ``ranked`` holds the centres' distances and numbers, nearest first.
    """
    versioned = versions_at(log.select(*REQUEST), history).drop("key_metric", "key_metric_value")
    requests = versioned.join(version_parameters(history), "pub_id", "left")
    pairs = with_logged_numbers(covering_pairs(requests, predictions.select("id", "features", *keep)))
    linear = F.aggregate(_coefficients(), F.col("model.intercept"), lambda total, c: total + c["value"] * _logged(c["key"]))
    point = F.transform("model.features", _logged)
    measured = F.transform("model.centers", lambda centre, i: F.struct(_distance(centre, point).alias("distance"), (i + 1).alias("cluster")))
    complete = (F.size("_measured") > 0) & F.forall("_measured", lambda m: m["distance"].isNotNull())
    return (
        pairs.withColumn("_measured", F.when(F.col("model.kind") == "kmeans", measured))
        .withColumn("ranked", F.when(complete, F.array_sort("_measured")))
        .withColumn(
            "recomputed",
            F.when((F.col("model.kind") == "linear") & F.col("logged").isNotNull(), linear)
            .when(F.col("model.kind") == "kmeans", F.try_element_at("ranked", F.lit(1))["cluster"].cast("double")),
        )
        .drop("_measured")
    )


def reproduce_decisions(log: DataFrame, predictions: DataFrame, history: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Each stored prediction beside its recomputed value: 'same', 'different' or 'unverifiable'.

    Values count as the same within ``tolerance`` times the larger of 1 and the stored magnitude.
    """
    pairs = recomputed_pairs(log, predictions, history, ["numeric_prediction"])
    stored, again = F.col("numeric_prediction"), F.col("recomputed")
    same = finite(stored) & (F.abs(stored - again) <= tolerance * F.greatest(F.lit(1.0), F.abs(stored)))
    outcome = F.when(again.isNull(), "unverifiable").when(same, "same").otherwise("different")
    return pairs.select("id", "log_id", "model_id", "version", "numeric_prediction", "recomputed", outcome.alias("outcome"))


def explain_decisions(log: DataFrame, predictions: DataFrame, history: DataFrame) -> DataFrame:
    """What each used feature contributed to each prediction that can be recomputed.

    In a linear model that is coefficient times value. For clusters it is how much nearer the feature puts the row to
    the chosen centre than to the second nearest one, in squared distance; NULL with a single centre.
    """
    pairs = recomputed_pairs(log, predictions, history, ["row_key"])
    terms = F.transform(_coefficients(), lambda c: F.struct(
        c["key"].alias("feature"), _logged(c["key"]).alias("value"), (c["value"] * _logged(c["key"])).alias("contribution")))
    centre = lambda place: F.try_element_at("model.centers", F.try_element_at("ranked", F.lit(place))["cluster"])

    def between(name: Column, i: Column) -> Column:
        value, chosen, other = _logged(name), F.try_element_at("_chosen", i + 1), F.try_element_at("_other", i + 1)
        against = (value - other) * (value - other) - (value - chosen) * (value - chosen)
        return F.struct(name.alias("feature"), value.alias("value"), against.alias("contribution"))

    placed = pairs.withColumn("_chosen", centre(1)).withColumn("_other", centre(2))
    each = F.when(F.col("model.kind") == "linear", terms).otherwise(F.transform("model.features", between))
    return _each(placed, ["id", "log_id", "row_key"], F.when(F.col("recomputed").isNotNull(), each))


def inputs_outside_range(log: DataFrame, predictions: DataFrame, history: DataFrame, ranges: DataFrame) -> DataFrame:
    """Logged features of linear models outside the range (id, version, feature, min_value, max_value) seen in training.

    A version's ranges travel with its requests, so a row whose values are all inside ends where it was read.
    """
    bounds = F.map_from_entries(F.collect_list(F.struct("feature", F.struct("min_value", "max_value"))))
    by_version = ranges.where("min_value IS NOT NULL").groupBy(F.col("id").alias("model_id"), "version").agg(bounds.alias("bounds"))
    linear = version_parameters(history).where("model.kind = 'linear'").select("pub_id")
    versioned = versions_at(log.select(*REQUEST), history).join(linear, "pub_id", "left_semi").join(by_version, ["model_id", "version"])
    pairs = with_logged_numbers(covering_pairs(versioned, predictions.select("id", "features")))

    def checked(entry: Column) -> Column:
        bound = F.try_element_at(F.col("bounds"), entry["key"])
        return F.struct(entry["key"].alias("feature"), entry["value"].alias("value"), bound["min_value"].alias("min_value"), bound["max_value"].alias("max_value"))

    outside = F.filter(F.transform(F.map_entries("logged"), checked), lambda c: (c["value"] < c["min_value"]) | (c["value"] > c["max_value"]))
    return _each(pairs, ["id", "log_id", "model_id", "version"], outside)

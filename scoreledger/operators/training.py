"""What each model version was trained and tested on, from the logged training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.artifacts import parse_artifact, unreadable_reason
from ..functions.keys import finite
from .moments import product_sums, references, solve

FEATURES = ["tenure_months", "spend_monthly", "visits_weekly", "tickets_open"]


def training_uses(entries: DataFrame) -> DataFrame:
    """One row per publication and observation: whether it was trained on and whether it was tested on."""
    used = lambda part: F.max((F.col("part") == part).cast("int")).alias(part)
    return entries.groupBy("pub_id", "obs_id").agg(used("train"), used("test"))


def split_leakage(entries: DataFrame, history: DataFrame) -> DataFrame:
    """Per version with logged rows: distinct training and test rows, and how many are both."""
    counts = training_uses(entries).groupBy("pub_id").agg(
        F.sum("train").alias("n_train"), F.sum("test").alias("n_test"), F.sum(F.col("train") * F.col("test")).alias("n_both")
    )
    return history.select("id", "version", "pub_id").join(counts, "pub_id").select(
        "id", "version", "pub_id", "n_train", "n_test", "n_both", F.try_divide("n_both", "n_test").alias("leaked_share")
    )


def input_ranges(entries: DataFrame, observations: DataFrame, history: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per version and feature: the usable training values, the smallest and the largest. Versions without
    training rows have n = 0."""
    trained = training_uses(entries).where("train = 1").select("pub_id", "obs_id")
    values = observations.select("obs_id", *[F.nanvl(f, F.lit(None).cast("double")).alias(f) for f in features]).dropDuplicates(["obs_id"])
    ranges = trained.join(values, "obs_id").groupBy("pub_id").agg(
        *[F.struct(F.count(f).alias("n"), F.min(f).alias("min_value"), F.max(f).alias("max_value")).alias(f) for f in features]
    )
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("r")) for f in features])).alias("e")
    return history.select("id", "version", "pub_id").join(ranges, "pub_id", "left").select("id", "version", each).select(
        "id", "version", "e.feature", F.coalesce("e.r.n", F.lit(0)).cast("bigint").alias("n"), "e.r.min_value", "e.r.max_value"
    )


def versions_fitted_on(entries: DataFrame, own: DataFrame, history: DataFrame) -> DataFrame:
    """Per version fitted on at least one observation of ``own`` (obs_id): how many rows it was fitted on, and how many of these."""
    trained = training_uses(entries).where("train = 1").select("pub_id", "obs_id")
    marked = trained.join(own.select("obs_id", F.lit(1).alias("mine")).distinct(), "obs_id", "left")
    counts = marked.groupBy("pub_id").agg(F.count(F.lit(1)).alias("n_train"), F.count("mine").alias("n_subject")).where("n_subject > 0")
    latest = history.groupBy("id").agg(F.max("version").alias("latest"))
    return history.select("id", "version", "pub_id").join(counts, "pub_id").join(latest, "id").select(
        "id", "version", "pub_id", (F.col("version") == F.col("latest")).alias("is_current"), "n_train", "n_subject"
    )


def refit_without(entries: DataFrame, own: DataFrame, observations: DataFrame, history: DataFrame, label: str = "spend_next", features: list[str] = FEATURES) -> DataFrame:
    """Current linear models fitted on observations of ``own``, fitted again on their other training rows.

    One row per model: id, pub_id, name, old_intercept, old (coefficients), n_rows, intercept, coefficients and r_squared. The fit is
    NULL if its coefficients aren't unique. All models are fitted at once from sums of products per model.
    """
    affected = versions_fitted_on(entries, own, history).where("is_current").select("pub_id")
    readable = history.where(unreadable_reason("model").isNull()).join(affected, "pub_id", "left_semi").select("id", "pub_id", "name", parse_artifact("model").alias("m"))
    old = F.coalesce("m.coefficients", F.create_map().cast("map<string, double>"))
    models = readable.where((F.col("m.kind") == "linear") & (F.col("m.label") == label)).select(
        "id", "pub_id", "name", F.col("m.intercept").alias("old_intercept"), old.alias("old")
    ).withColumn("used", F.map_keys("old")).where(F.forall("used", lambda f: f.isin(*features)))
    columns = [*features, label]
    shift = references(observations, columns)
    usable = F.array_compact(F.array(*[F.when(finite(f), F.lit(f)) for f in features]))
    values = observations.where(finite(label)).select("obs_id", *columns, usable.alias("usable")).dropDuplicates(["obs_id"]).join(own.select("obs_id").distinct(), "obs_id", "left_anti")
    trained = training_uses(entries).where("train = 1").join(models.select("pub_id", "used"), "pub_id").join(values, "obs_id")
    sums = trained.where(F.size(F.array_except("used", "usable")) == 0).groupBy("pub_id").agg(*product_sums(columns, shift))
    fitted = solve(models.select("pub_id", "used").join(sums, "pub_id", "left"), ["pub_id"], features, shift, used="used")
    return models.drop("used").join(fitted, "pub_id")

"""How far the inputs of the current models have moved since training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .accuracy import in_slot, time_slots
from .features import distinct_rows
from .requests import dyadic_cover
from .training import FEATURES, training_uses

# A distribution is kept as this many values at evenly spaced ranks, found with a rank error of 1 / ACCURACY.
# Two such summaries together are off by 1 / POINTS + 2 / ACCURACY at most.
POINTS = 500
ACCURACY = 2000


def _summaries(features: list[str]) -> list[Column]:
    ranks = [(i + 0.5) / POINTS for i in range(POINTS)]
    return [F.struct(F.count(f).alias("n"), F.percentile_approx(f, ranks, ACCURACY).alias("points")).alias(f) for f in features]


def _by_feature(summaries: DataFrame, features: list[str], part: str) -> DataFrame:
    """One row per model and feature of each summary: id, part, feature, n and points."""
    each = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).n.alias("n"), F.col(f).points.alias("points")) for f in features]))
    return summaries.select("id", F.lit(part).alias("part"), each)


def input_shift(entries: DataFrame, observations: DataFrame, history: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per current model and feature: the largest distance between the distributions in training and since publication.

    ``shift`` is the largest difference between the shares of training values and of live values up to any number
    (the Kolmogorov-Smirnov distance), within 0.003; it is NULL if either side has no values. ``n_train`` and ``n_live``
    are exact. NULL and NaN values don't count.

    The starts of the current versions cut time into slots. Observations are summarised once per slot and per block of 2, 4, 8
    and so on slots, and each model puts together the few blocks since its start. So the work on observations
    grows with the logarithm of the number of models.
    """
    latest = history.groupBy("id").agg(F.max(F.struct("version", "pub_id", "sys_start")).alias("v")).select("id", "v.*")
    usable = [F.nanvl(F.col(f).cast("double"), F.lit(None)).alias(f) for f in features]
    values = distinct_rows(observations.select("obs_id", "observed_at", *usable))

    trained = training_uses(entries).where("train = 1").join(latest.select("id", "pub_id"), "pub_id")
    training = trained.select("id", "obs_id").join(values.drop("observed_at"), "obs_id").groupBy("id").agg(*_summaries(features))

    slots = time_slots(latest.select(F.col("sys_start").alias("at")), observations.select(F.max("observed_at")).scalar())
    last = slots.select(F.max(F.col("before") + F.coalesce(F.size("inside"), F.lit(0)))).scalar().cast("bigint")
    levels = F.sequence(F.lit(0), F.ceil(F.log2(last + 1)).cast("int"))
    timed = in_slot(values, "observed_at", slots, "slot").where("slot > 0").withColumn("level", F.explode(levels))
    blocks = timed.groupBy("level", F.expr("shiftright(cast(slot AS BIGINT), level)").alias("block")).agg(*_summaries(features))
    starts = in_slot(latest, "sys_start", slots, "lo").select("id", F.col("lo").cast("bigint").alias("lo"), last.alias("hi"))
    live = starts.select("id", F.inline(dyadic_cover("lo", "hi"))).join(blocks, ["level", "block"])

    # Each point stands for n / POINTS values; whole numbers keep equal distributions at a distance of 0.
    summaries = _by_feature(training, features, "train").unionByName(_by_feature(live, features, "live")).where("n > 0")
    weight = lambda part: F.sum(F.when(F.col("part") == part, F.col("n")).otherwise(0)).alias(part)
    steps = summaries.select("id", "feature", "part", "n", F.explode("points").alias("value")).groupBy("id", "feature", "value").agg(weight("train"), weight("live"))
    model = Window.partitionBy("id", "feature")
    upto = model.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda part: F.try_divide(F.sum(part).over(upto), F.sum(part).over(model))
    shifts = steps.select("id", "feature", F.abs(share("train") - share("live")).alias("apart"), "train", "live").groupBy("id", "feature").agg(
        F.max("apart").alias("shift"), *[(F.sum(part) / POINTS).cast("bigint").alias(f"n_{part}") for part in ("train", "live")]
    )
    every = latest.select("id", "version", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return every.join(shifts, ["id", "feature"], "left").select("id", "version", "feature", count("n_train"), count("n_live"), "shift")

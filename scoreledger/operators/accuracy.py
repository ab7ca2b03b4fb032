"""Errors of published linear models on what was observed while each version was in force."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.artifacts import parse_artifact, unreadable_reason
from ..functions.keys import finite
from .features import distinct_rows
from .moments import product_names, product_sums, references, squared_error
from .requests import dyadic_cover


def time_slots(bounds: DataFrame, horizon: Column) -> DataFrame:
    """Per hour from the first bound to ``horizon``: how many bounds lie before the hour, and those inside it."""
    hours = bounds.groupBy(F.date_trunc("hour", "at").alias("hour")).agg(F.sort_array(F.collect_set("at")).alias("inside"))
    in_order = Window.orderBy("hour")  # one row per hour with publications
    placed = hours.withColumn("upto", F.sum(F.size("inside")).over(in_order)).withColumn("next", F.lead("hour").over(in_order))
    hour = F.expr("INTERVAL 1 HOUR")
    last = F.coalesce(F.col("next") - hour, F.greatest("hour", F.date_trunc("hour", horizon)))
    each = placed.select("hour", "inside", "upto", F.explode(F.sequence("hour", last, hour)).alias("slot_hour"))
    own = F.col("slot_hour") == F.col("hour")
    return each.select(
        "slot_hour",
        F.when(own, F.col("upto") - F.size("inside")).otherwise(F.col("upto")).alias("before"),
        F.when(own, F.col("inside")).alias("inside"),
    )


def in_slot(df: DataFrame, ts: str, slots: DataFrame, name: str) -> DataFrame:
    """Add the number of bounds at or before ``ts``; NULL before the first."""
    passed = F.coalesce(F.size(F.filter("inside", lambda b: b <= F.col(ts))), F.lit(0))
    joined = df.join(slots, F.date_trunc("hour", ts) == F.col("slot_hour"), "left")
    return joined.withColumn(name, F.col("before") + F.when(F.col("inside").isNull(), F.lit(0)).otherwise(passed)).drop("slot_hour", "before", "inside")


def live_accuracy(observations: DataFrame, history: DataFrame, label: str = "spend_next", key: str = "obs_id", ts: str = "observed_at") -> DataFrame:
    """Per version of the linear models for ``label``: its error on the observations of its time.

    The starts and ends of all versions cut time into slots. One pass over the observations adds up their products per slot
    and per set of usable columns; slots are merged into blocks of 2, 4, 8 and so on, and each version adds
    up the few blocks that make up its time. So the work on observations doesn't grow with the number of versions.
    A version that needs a column which the observations don't have is judged on no rows.
    """
    versions = history.where(unreadable_reason("model").isNull()).select(
        "id", "version", "key_metric", "key_metric_value", "sys_start", "sys_end", parse_artifact("model").alias("m")
    ).where((F.col("m.kind") == "linear") & (F.col("m.label") == label))
    coefficients = F.coalesce("m.coefficients", F.create_map().cast("map<string, double>"))
    versions = versions.withColumn("coefficients", coefficients).withColumn("intercept", F.col("m.intercept")).drop("m")
    numeric = {f.name for f in observations.schema.fields if f.dataType.typeName() in ("double", "float", "long", "integer", "short")}
    named = versions.select(F.explode(F.map_keys("coefficients")).alias("name")).where(F.col("name").isin(*numeric)).distinct()
    terms = sorted(r["name"] for r in named.collect())
    columns = [*terms, label]

    rows = distinct_rows(observations, key).select(ts, *[F.col(c).cast("double").alias(c) for c in columns]).where(finite(label))
    shift = references(rows, columns)
    horizon = observations.select(F.max(ts)).scalar()
    bounds = versions.select(F.explode(F.array("sys_start", "sys_end")).alias("at")).where("at IS NOT NULL")
    slots = time_slots(bounds, horizon)
    # One bit for each usable column.
    usable = sum((F.when(finite(c), F.lit(1 << i)).otherwise(0) for i, c in enumerate(terms)), F.lit(0)).cast("bigint")
    sums, y = product_names(len(columns)), F.col(label)
    per_slot = in_slot(rows, ts, slots, "slot").where("slot > 0").groupBy("slot", usable.alias("usable")).agg(
        *product_sums(columns, shift), F.min(y).alias("lowest"), F.max(y).alias("highest")
    )
    merged = [*[F.sum(s).alias(s) for s in sums], F.min("lowest").alias("lowest"), F.max("highest").alias("highest")]
    levels = F.sequence(F.lit(0), F.ceil(F.log2(per_slot.select(F.max("slot")).scalar() + 1)).cast("int"))
    blocks = per_slot.withColumn("level", F.explode(levels)).groupBy("level", F.expr("shiftright(slot, level)").alias("block"), "usable").agg(*merged)

    unknown = F.exists(F.map_keys("coefficients"), lambda name: ~name.isin(*terms) if terms else F.lit(True))
    needed = sum((F.when(F.map_contains_key("coefficients", c), F.lit(1 << i)).otherwise(0) for i, c in enumerate(terms)), F.lit(0)).cast("bigint")
    last = F.coalesce(F.col("end_slot"), slots.select(F.max(F.col("before") + F.coalesce(F.size("inside"), F.lit(0)))).scalar() + 1) - 1
    timed = in_slot(in_slot(versions, "sys_start", slots, "start_slot"), "sys_end", slots, "end_slot")
    covers = timed.where(~unknown).select("id", "version", needed.alias("needed"), F.col("start_slot").cast("bigint").alias("lo"), last.cast("bigint").alias("hi"))
    covers = covers.select("id", "version", "needed", F.inline(dyadic_cover("lo", "hi")))
    judged = covers.join(blocks, ["level", "block"]).where("usable & needed = needed").groupBy("id", "version").agg(*merged)

    # Prediction minus label, in shifted columns.
    b = [F.coalesce(F.try_element_at("coefficients", F.lit(c)), F.when(F.map_contains_key("coefficients", c), F.lit(None)).otherwise(0.0)) for c in terms]
    constant = sum((w * F.lit(s) for w, s in zip(b, shift)), F.col("intercept")) - F.lit(shift[-1])
    weights = [constant, *b, F.lit(-1.0)]
    k, n = len(columns), F.col("p_0_0")
    sse = squared_error(weights)
    sst = F.col(f"p_{k}_{k}") - F.col(f"p_0_{k}") * F.col(f"p_0_{k}") / n
    off = sum((w * F.col(f"p_0_{i}") for i, w in enumerate(weights)), F.lit(0.0))
    return versions.join(judged, ["id", "version"], "left").select(
        "id", "version", "key_metric", "key_metric_value",
        F.coalesce(n, F.lit(0)).cast("bigint").alias("n_rows"),
        F.when((n >= 2) & (F.col("lowest") < F.col("highest")), 1 - sse / sst).alias("r_squared"),
        F.sqrt(sse / n).alias("rmse"), (off / n).alias("bias"),
    )

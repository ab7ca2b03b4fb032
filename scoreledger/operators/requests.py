"""The scoring request log and its links to stored predictions and model versions.

A request is opened by a begin call and closed by one or more end calls; the end call with the greatest
(ended_at, call_id) wins and sets the id range, end time and errors, even to NULL. The id range is the
log's only link to the rows a request wrote, so tying predictions to requests is a range join, and tying
requests to model versions is an as-of join on the version periods. Both are planned as equi-joins on
buckets so that neither becomes a nested loop or an all-pairs comparison inside a hot model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.errors import error_code
from ..functions.keys import utc_day
from ..sources.tables import DEFAULT_DESTINATION
from ..session import work_dir
from .ordered import range_partitions, top_k_per_group
from .tasks import GAP_SCHEMA, scan_gaps

END_FIELDS = ["earliest_destination_id", "latest_destination_id", "ended_at", "errors"]

# Width of an id bucket in the range join.
ID_BUCKET = 4096


def winning_end_calls(ends: DataFrame) -> DataFrame:
    """Per log_id, the end call with the greatest (ended_at, call_id). Partial aggregation per map task."""
    best = F.max(F.struct("ended_at", "call_id", "earliest_destination_id", "latest_destination_id", "errors"))
    return ends.groupBy("log_id").agg(best.alias("w")).select(
        "log_id",
        F.col("w.call_id").alias("end_call_id"),
        *[F.col(f"w.{c}").alias(c) for c in END_FIELDS],
    )


def request_log(begins: DataFrame, ends: DataFrame) -> DataFrame:
    """One row per begin call with its winning end, status, row count and duration."""
    won = winning_end_calls(ends)
    joined = begins.join(won, "log_id", "left")
    lo, hi = F.col("earliest_destination_id"), F.col("latest_destination_id")
    status = (
        F.when(F.col("end_call_id").isNull(), F.lit("open"))
        .when(F.col("errors").isNotNull(), F.lit("error"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "log_id",
        "model_id",
        F.coalesce("destination_table", F.lit(DEFAULT_DESTINATION)).alias("destination_table"),
        "earliest_destination_id",
        "latest_destination_id",
        "started_at",
        "ended_at",
        "errors",
        status.alias("status"),
        F.when(lo.isNotNull() & hi.isNotNull(), hi - lo + 1).otherwise(F.lit(0)).cast("bigint").alias("n_rows"),
        F.timestamp_diff("MILLISECOND", F.col("started_at"), F.col("ended_at")).cast("bigint").alias("duration_ms"),
    )


def unmatched_end_calls(begins: DataFrame, ends: DataFrame) -> DataFrame:
    """End calls (one per call_id) whose log_id has no begin call."""
    return ends.dropDuplicates(["call_id"]).filter(F.col("log_id").isNotNull()).join(
        begins.select("log_id"), "log_id", "left_anti"
    )


def _ranged(log: DataFrame, destination: str | None) -> DataFrame:
    lo, hi = F.col("earliest_destination_id"), F.col("latest_destination_id")
    out = log.filter(lo.isNotNull() & hi.isNotNull() & (lo <= hi))
    if destination is not None:
        out = out.filter(F.col("destination_table") == destination)
    return out


def _held_buckets(reqs: DataFrame, predictions: DataFrame, bucket: int) -> DataFrame:
    """One row per request and id bucket ``_b`` that lies in its range [_lo, _hi] and holds predictions.

    Buckets are grouped into blocks of 1, 256, 65,536 and so on. A request looks for them in the blocks of
    the size at which its range touches 257 blocks at most.
    """
    shifts = range(0, 56, 8)
    held = predictions.filter(F.col("id").isNotNull()).select(F.expr(f"id div {bucket}").alias("_b")).distinct()
    held = held.select("_b", F.explode(F.array(*[F.lit(s) for s in shifts])).alias("_bs")).withColumn("_bk", F.expr("shiftright(_b, _bs)"))
    reqs = reqs.withColumn("_b0", F.expr(f"_lo div {bucket}")).withColumn("_b1", F.expr(f"_hi div {bucket}"))
    reqs = reqs.withColumn("_rs", F.coalesce(*[F.when(F.col("_b1") - F.col("_b0") < F.lit(256 << s), F.lit(s)) for s in shifts]))
    reqs = reqs.withColumn("_rk", F.explode(F.expr("sequence(shiftright(_b0, _rs), shiftright(_b1, _rs))")))
    inside = F.expr("_rs = _bs AND _rk = _bk AND _b BETWEEN _b0 AND _b1")
    return reqs.join(held, inside).drop("_b0", "_b1", "_rs", "_rk", "_bs", "_bk")


def covering_pairs(log: DataFrame, predictions: DataFrame, destination: str = DEFAULT_DESTINATION,
                   bucket: int = ID_BUCKET, how: str = "inner", keep_bucket: bool = False) -> DataFrame:
    """(request, prediction) pairs where the request's inclusive id range covers the prediction id.

    Range join as a bucketed equi-join: each request is first matched with the id buckets in its range
    that hold predictions; each prediction falls in exactly one bucket. The request side grows with the
    stored rows it covers (over ``bucket``), whatever the width of its range, and AQE broadcasts it when it
    is small. Request-level columns should be attached to ``log`` before the call, so the large side is
    shuffled once. With ``how='left'`` uncovered predictions are kept with NULL request columns; with
    ``keep_bucket`` the bucket column ``_pb`` is kept, so a later grouping by (``_pb``, id) reuses the
    join's partitioning instead of shuffling again.
    """
    reqs = _ranged(log, destination).withColumn("_lo", F.col("earliest_destination_id")).withColumn("_hi", F.col("latest_destination_id"))
    reqs = _held_buckets(reqs, predictions, bucket)
    preds = predictions.withColumn("_pb", F.expr(f"id div {bucket}"))
    cond = (preds["_pb"] == reqs["_b"]) & (preds["id"] >= reqs["_lo"]) & (preds["id"] <= reqs["_hi"])
    out = preds.join(reqs, cond, how).drop("_b", "_lo", "_hi")
    return out if keep_bucket else out.drop("_pb")


def versions_at(log: DataFrame, history: DataFrame, ts: str = "started_at") -> DataFrame:
    """As-of join: per request, the version of its model in force at ``ts`` (NULLs when none).

    Version periods of one model never overlap, so the periods are exploded into the UTC days they
    touch (at most days + versions rows per model) and joined on (model, day) with the period as an
    extra condition. A hot model's requests spread over its days instead of meeting every version.
    """
    horizon = log.select(F.max(ts)).scalar()
    live = history.filter(F.col("sys_end").isNull() | (F.col("sys_end") > F.col("sys_start")))
    d0 = utc_day("sys_start")
    d1 = F.greatest(d0, utc_day(F.coalesce(F.col("sys_end"), F.greatest(horizon, F.col("sys_start")))))
    periods = live.select(
        F.col("id").alias("_vid"),
        F.col("version"),
        F.col("pub_id"),
        F.col("key_metric"),
        F.col("key_metric_value"),
        F.col("sys_start").alias("_start"),
        F.col("sys_end").alias("_end"),
        F.explode(F.sequence(d0, d1)).alias("_vday"),
    )
    req = log.withColumn("_rday", utc_day(ts))
    cond = (
        (req["model_id"] == periods["_vid"])
        & (req["_rday"] == periods["_vday"])
        & (periods["_start"] <= req[ts])
        & (periods["_end"].isNull() | (periods["_end"] > req[ts]))
    )
    return req.join(periods, cond, "left").drop("_rday", "_vday", "_vid", "_start", "_end")


def request_model_version(log: DataFrame, history: DataFrame) -> DataFrame:
    return versions_at(log.select("log_id", "model_id", "started_at"), history).select(
        "log_id", "model_id", "started_at", "version", "pub_id", "key_metric_value"
    )


def request_row_counts(log: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per request of the default destination: promised rows against rows actually stored."""
    reqs = log.filter(F.col("destination_table") == DEFAULT_DESTINATION)
    pairs = covering_pairs(reqs.select("log_id", "destination_table", "earliest_destination_id",
                                       "latest_destination_id"), predictions.select("id"))
    stored = pairs.groupBy("log_id").agg(
        F.count(F.lit(1)).alias("n_stored"), F.min("id").alias("min_id"), F.max("id").alias("max_id")
    )
    out = reqs.join(stored, "log_id", "left").withColumn("n_stored", F.coalesce("n_stored", F.lit(0)).cast("bigint"))
    return out.select(
        "log_id", "status", "n_rows", "n_stored", "min_id", "max_id",
        (F.col("n_rows") - F.col("n_stored")).alias("missing"),
    )


def predictions_by_ids(predictions: DataFrame, ids: DataFrame) -> DataFrame:
    """The stored rows whose id is in ``ids`` (a semi-join; ids are unique, so it equals an inner join)."""
    return predictions.join(ids.select("id"), "id", "left_semi")


def batch_id_range(predictions: DataFrame, requests: DataFrame, by: str = "log_id") -> DataFrame:
    """Per request: rows written and the smallest and largest id; NULL bounds for an empty batch."""
    per = predictions.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("id").alias("earliest_destination_id"),
        F.max("id").alias("latest_destination_id"),
    )
    return requests.select(by).join(per, by, "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))


def missing_rows_by_model(log: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per model and UTC day of the default destination's requests: rows promised by the logged
    ranges, rows stored, rows missing, and how many requests are short."""
    counts = request_row_counts(log, predictions)
    keyed = counts.join(log.select("log_id", "model_id", "started_at"), "log_id")
    return keyed.groupBy("model_id", utc_day("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum("n_rows").cast("bigint").alias("promised"),
        F.sum("n_stored").cast("bigint").alias("stored"),
        F.sum("missing").cast("bigint").alias("missing"),
        F.count_if(F.col("missing") != 0).alias("short_requests"),
    )


def request_workload(log: DataFrame, grain: str = "day") -> DataFrame:
    """Per model and UTC period (``grain``: hour, day, week, month...): requests by status, rows scored
    by 'ok' requests and durations. With the default grain the period column is ``day``."""
    closed = F.col("status") != "open"
    period = utc_day("started_at").alias("day") if grain == "day" else F.date_trunc(grain, "started_at").alias("period")
    return log.groupBy("model_id", period).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status") == "open").alias("n_open"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("status") == "error").alias("n_error"),
        F.coalesce(F.sum(F.when(F.col("status") == "ok", F.col("n_rows"))), F.lit(0)).cast("bigint").alias("rows_scored"),
        F.avg(F.when(closed, F.col("duration_ms")).cast("double")).alias("avg_duration_ms"),
        F.max(F.when(closed, F.col("duration_ms"))).alias("max_duration_ms"),
    )


def request_error_summary(log: DataFrame) -> DataFrame:
    return (
        log.filter(F.col("status") == "error")
        .groupBy("model_id", error_code("errors").alias("error_code"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
        )
    )


def request_report(log: DataFrame, k: int = 5, by: tuple[str, ...] = ("model_id", "status")) -> DataFrame:
    """The k slowest finished requests per group (model and status by default), ties by log_id."""
    finished = log.filter(F.col("status") != "open")
    top = top_k_per_group(finished, list(by), [F.col("duration_ms").desc(), F.col("log_id").asc()], k)
    return top.select(*by, F.col("rank").cast("int"), "log_id", "duration_ms")


def stale_open_requests(log: DataFrame, begins: DataFrame, ends: DataFrame, older_than_minutes: int = 60) -> DataFrame:
    """Open requests started more than ``older_than_minutes`` before the latest recorded event."""
    now = F.greatest(begins.select(F.max("started_at")).scalar(), ends.select(F.max("ended_at")).scalar())
    age = F.timestamp_diff("MINUTE", F.col("started_at"), now)
    return log.filter(
        (F.col("status") == "open") & (F.col("started_at") < now - F.make_dt_interval(mins=F.lit(older_than_minutes)))
    ).select("log_id", "model_id", "started_at", age.cast("bigint").alias("age_minutes"))


def dyadic_cover(lo: str, hi: str) -> Column:
    """Array of (level, block) pairs: the canonical dyadic blocks [b*2^L, (b+1)*2^L - 1] covering [lo, hi].

    At each level at most the first and the last fully-covered block are kept, and only when their
    parent block is not itself fully covered, so the blocks are disjoint and few (2 per level).
    """
    first = f"(-shiftright(-{lo}, lv))"
    last = f"(shiftright({hi} + 1, lv) - 1)"
    p_first = f"(-shiftright(-{lo}, lv + 1))"
    p_last = f"(shiftright({hi} + 1, lv + 1) - 1)"
    keep = (
        f"b >= {first} AND b <= {last} AND "
        f"NOT (shiftright(b, 1) >= {p_first} AND shiftright(b, 1) <= {p_last})"
    )
    return F.expr(
        f"flatten(transform(sequence(0, 62), lv -> transform("
        f"filter(array_distinct(array({first}, {last})), b -> {keep}), "
        f"b -> named_struct('level', lv, 'block', b))))"
    )


def overlapping_ranges(log: DataFrame) -> DataFrame:
    """Pairs of requests (a < b) in one destination whose inclusive id ranges share an id.

    Two ranges overlap exactly when the later-starting one starts inside the other. Each range is
    decomposed into dyadic blocks and each start point probes, per level, the one block that holds it:
    an exact equi-join whose work grows with the number of overlapping pairs, not with range widths.
    """
    ranges = _ranged(log, None).select(
        "log_id", "destination_table", F.col("earliest_destination_id").alias("lo"),
        F.col("latest_destination_id").alias("hi"),
    )
    max_level = ranges.select(F.max(F.floor(F.log2((F.col("hi") - F.col("lo") + 1).cast("double"))))).scalar()
    cover = ranges.select(
        F.col("log_id").alias("x_id"), F.col("destination_table").alias("x_dest"),
        F.col("lo").alias("x_lo"), F.col("hi").alias("x_hi"),
        F.inline(dyadic_cover("lo", "hi")),
    )
    points = ranges.select(
        F.col("log_id").alias("y_id"), F.col("destination_table").alias("y_dest"),
        F.col("lo").alias("y_lo"), F.col("hi").alias("y_hi"),
        F.explode(F.sequence(F.lit(0), F.coalesce(max_level.cast("int"), F.lit(0)))).alias("p_level"),
    ).withColumn("p_block", F.expr("shiftright(y_lo, p_level)"))
    cond = (
        (points["y_dest"] == cover["x_dest"])
        & (points["p_level"] == cover["level"])
        & (points["p_block"] == cover["block"])
    )
    pairs = points.join(cover, cond).filter(
        (F.col("x_id") != F.col("y_id"))
        & ((F.col("x_lo") < F.col("y_lo")) | ((F.col("x_lo") == F.col("y_lo")) & (F.col("x_id") < F.col("y_id"))))
    )
    return pairs.select(
        F.least("x_id", "y_id").alias("log_id_a"),
        F.greatest("x_id", "y_id").alias("log_id_b"),
        F.col("x_dest").alias("destination_table"),
        F.greatest("x_lo", "y_lo").alias("overlap_lo"),
        F.least("x_hi", "y_hi").alias("overlap_hi"),
    )


def orphan_predictions(log: DataFrame, predictions: DataFrame) -> DataFrame:
    """Predictions in no 'ok' request's range, flagged when a request of another status covers them.

    One left range join; the per-prediction flags group on (bucket, id), which the join's partitioning
    already provides, so the prediction table is shuffled once.
    """
    slim = log.select("status", "destination_table", "earliest_destination_id", "latest_destination_id")
    pairs = covering_pairs(slim, predictions.select("id", "row_key"), how="left", keep_bucket=True)
    flags = pairs.groupBy("_pb", "id", "row_key").agg(
        F.max(F.coalesce((F.col("status") == "ok").cast("int"), F.lit(0))).alias("_ok"),
        F.max(F.coalesce((F.col("status") != "ok").cast("int"), F.lit(0))).alias("_other"),
    )
    return flags.filter(F.col("_ok") == 0).select("id", "row_key", (F.col("_other") == 1).alias("covered_by_other"))


def id_gaps(predictions: DataFrame, partitions: int | None = None) -> DataFrame:
    """Runs of missing ids between neighbouring stored ids.

    Ids are range-partitioned and sorted (equal ids land together), each partition is scanned in
    order for local gaps and reports its first and last id; only that small output is checkpointed,
    so local gaps and bounds come from one pass. Gaps across partitions come from the bounds table,
    which has one row per partition.
    """
    spark = predictions.sparkSession
    work_dir(spark)
    ids = predictions.select("id").filter(F.col("id").isNotNull())
    n = partitions or range_partitions(ids)
    scanned = ids.repartitionByRange(n, "id").sortWithinPartitions("id").mapInPandas(scan_gaps, GAP_SCHEMA)
    pinned = scanned.checkpoint(eager=True)
    local = pinned.filter(F.col("kind") == "gap").select(F.col("a").alias("gap_start"), F.col("b").alias("gap_end"))
    bounds = pinned.filter(F.col("kind") == "bounds")
    w = Window.orderBy("a")
    across = bounds.select((F.lag("b").over(w) + 1).alias("gap_start"), (F.col("a") - 1).alias("gap_end")).filter(
        F.col("gap_start") <= F.col("gap_end")
    )
    return local.unionByName(across).select(
        "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("n_missing")
    )


def version_usage(log: DataFrame, history: DataFrame) -> DataFrame:
    """Per model version in force at request start: requests, outcomes and rows scored."""
    v = versions_at(log.select("log_id", "model_id", "started_at", "status", "n_rows"), history)
    agg = v.filter(F.col("version").isNotNull()).groupBy("model_id", "version").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("status") == "error").alias("n_error"),
        F.count_if(F.col("status") == "open").alias("n_open"),
        F.coalesce(F.sum(F.when(F.col("status") == "ok", F.col("n_rows"))), F.lit(0)).cast("bigint").alias("rows_scored"),
    )
    return agg.withColumn(
        "error_rate", F.try_divide(F.col("n_error").cast("double"), (F.col("n_ok") + F.col("n_error")).cast("double"))
    )


def multi_end_requests(begins: DataFrame, ends: DataFrame) -> DataFrame:
    """Requests closed by two or more distinct end calls: what the first and the winning call said."""
    calls = ends.dropDuplicates(["call_id"]).join(begins.select("log_id"), "log_id", "left_semi")
    fields = F.struct("ended_at", "call_id", "errors", "latest_destination_id")
    agg = calls.groupBy("log_id").agg(
        F.count(F.lit(1)).alias("n_calls"), F.min(fields).alias("f"), F.max(fields).alias("w")
    )
    return agg.filter(F.col("n_calls") >= 2).select(
        "log_id",
        "n_calls",
        F.col("f.errors").alias("first_errors"),
        F.col("f.latest_destination_id").alias("first_latest_id"),
        F.col("w.errors").alias("final_errors"),
        F.col("w.latest_destination_id").alias("final_latest_id"),
        (F.col("f.latest_destination_id").isNotNull() & F.col("w.latest_destination_id").isNull()).alias("range_cleared"),
    )

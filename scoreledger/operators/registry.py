"""The model registry, derived from the append-only publication feed.

A publication is one call that published a model by name. Valid publications of one name key are that
model's versions, ordered by (published_at, pub_id); each version is in force over the half-open period
[sys_start, sys_end) until the next one starts. Registry ids number the name keys by their first version.
Everything here is a DataFrame over the feed -- there is no mutable registry table to keep in sync.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.artifacts import parse_artifact, unreadable_reason
from ..functions.jsontext import is_strict_json
from ..functions.keys import name_key, ntz, utc_day
from .ordered import total_before, with_block_context, with_positions

# Declared widths of the registry table.
NAME_WIDTH = 50
KEY_METRIC_WIDTH = 50

# Versions of one model that a task compares with each other.
VERSION_BLOCK = 4096

PAYLOAD = [
    "model",
    "training_observations",
    "test_observations",
    "key_metric",
    "key_metric_value",
    "metrics",
    "info",
]


def refusal_reason(pubs: DataFrame):
    """The first rule a publication breaks, or NULL when it is valid."""
    return (
        F.when(F.col("name").isNull(), F.lit("name_required"))
        .when(F.char_length(F.rtrim("name")) > NAME_WIDTH, F.lit("name_too_long"))
        .when(F.col("model").isNull(), F.lit("model_required"))
        .when(F.char_length("key_metric") > KEY_METRIC_WIDTH, F.lit("key_metric_too_long"))
        .when(~is_strict_json("metrics"), F.lit("metrics_not_json"))
        .when(~is_strict_json("info"), F.lit("info_not_json"))
    )


def validate_publications(pubs: DataFrame) -> DataFrame:
    """The feed with ``name_key`` and ``refusal`` (NULL for valid publications)."""
    return pubs.withColumn("name_key", name_key("name")).withColumn("refusal", refusal_reason(pubs))


def refused_publications(pubs: DataFrame) -> DataFrame:
    return validate_publications(pubs).filter(F.col("refusal").isNotNull())


def _numbered(df: DataFrame, group: list[str], name: str) -> DataFrame:
    """Number rows from 1 within ``group`` by (published_at, pub_id), and add the next row's stamp as
    ``next_at``. A task orders one day of a group; days are put together by their row counts."""
    days = with_block_context(
        df, group, utc_day("published_at"),
        [F.count(F.lit(1)).alias("_n"), F.min("published_at").alias("_first_at")],
        {"_earlier": total_before("_n"), "_next_day_at": lambda w: F.lead("_first_at").over(w)},
    )
    w = Window.partitionBy(*group, "_block").orderBy("published_at", "pub_id")
    following = F.coalesce(F.lead(F.struct(F.col("published_at").alias("at"))).over(w), F.struct(F.col("_next_day_at").alias("at")))
    return days.withColumn(name, (F.col("_earlier") + F.row_number().over(w)).cast("bigint")).withColumn(
        "next_at", following["at"]
    ).drop("_block", "_earlier", "_next_day_at")


def model_history(pubs: DataFrame) -> DataFrame:
    """Every valid version: id, version, pub_id, name, payload, sys_start, sys_end (+ name_key).

    Versions number the publications of a model, and ids number the models by their first publication.
    Both are counted day by day, so a model with very many publications is spread over tasks.
    """
    valid = validate_publications(pubs).filter(F.col("refusal").isNull()).drop("refusal")
    versions = _numbered(valid, ["name_key"], "version").withColumnRenamed("next_at", "sys_end")
    firsts = valid.groupBy("name_key").agg(F.min(F.struct("published_at", "pub_id")).alias("first")).select("name_key", "first.*")
    ids = _numbered(firsts, [], "id").select("name_key", "id")
    return versions.join(ids, "name_key").select(
        "id",
        "version",
        "pub_id",
        "name",
        *PAYLOAD,
        F.col("published_at").alias("sys_start"),
        "sys_end",
        "name_key",
    )


def current_registry(history: DataFrame) -> DataFrame:
    """One row per model: first spelling, the latest version's payload, version count and sys_start."""
    latest = F.max(F.struct("version", *PAYLOAD, "sys_start")).alias("latest")
    first_name = F.min_by("name", "version").alias("name")
    agg = history.groupBy("id", "name_key").agg(first_name, latest)
    return agg.select(
        "id",
        "name",
        *[F.col(f"latest.{c}").alias(c) for c in PAYLOAD],
        F.col("latest.version").alias("version"),
        F.col("latest.sys_start").alias("sys_start"),
        "name_key",
    )


def registry_changes(valid: DataFrame) -> DataFrame:
    """What some valid publications add to the registry: per model their number, the first and the latest.

    Changes of several batches add up in any order, see ``merge_changes``.
    """
    stamp = ["published_at", "pub_id"]
    return valid.groupBy(name_key("name").alias("name_key")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*stamp, "name")).alias("first"), F.max(F.struct(*stamp, *PAYLOAD)).alias("latest")
    )


def merge_changes(changes: DataFrame) -> DataFrame:
    """The registry, as ``current_registry`` gives it, from the changes of all batches."""
    models = changes.groupBy("name_key").agg(F.sum("n").alias("version"), F.min("first").alias("first"), F.max("latest").alias("latest"))
    ids = _numbered(models.select("name_key", "first.published_at", "first.pub_id"), [], "id").select("name_key", "id")
    payload = [F.col(f"latest.{c}").alias(c) for c in PAYLOAD]
    return models.join(ids, "name_key").select("id", "first.name", *payload, "version", F.col("latest.published_at").alias("sys_start"), "name_key")


def first_spellings(history: DataFrame) -> DataFrame:
    """id, name (spelling of version 1), name_key."""
    return history.filter(F.col("version") == 1).select("id", "name", "name_key")


def in_force_at(t) -> "F.Column":
    t = ntz(t) if isinstance(t, datetime) else t
    return (F.col("sys_start") <= t) & (F.col("sys_end").isNull() | (F.col("sys_end") > t))


def model_as_of(history: DataFrame, t: datetime) -> DataFrame:
    """The version of each model in force at instant ``t`` (zero-length versions never are)."""
    names = first_spellings(history).select("id", F.col("name").alias("first_name"))
    live = history.filter(in_force_at(t))
    return live.join(names, "id").select(
        "id",
        F.col("first_name").alias("name"),
        "version",
        "pub_id",
        "key_metric",
        "key_metric_value",
        "model",
        "sys_start",
        "sys_end",
    )


def versions_in_period(history: DataFrame, a: datetime, b: datetime, mode: str = "from_to") -> DataFrame:
    """Versions overlapping a period, in the temporal-query senses FROM..TO, BETWEEN..AND, CONTAINED IN.

    A NULL sys_end is infinite; zero-length versions are skipped in every mode.
    """
    start, end = F.col("sys_start"), F.col("sys_end")
    nonzero = end.isNull() | (end != start)
    ends_after_a = end.isNull() | (end > ntz(a))
    if mode == "from_to":
        cond = (start < ntz(b)) & ends_after_a
    elif mode == "between":
        cond = (start <= ntz(b)) & ends_after_a
    elif mode == "contained":
        cond = (start >= ntz(a)) & end.isNotNull() & (end <= ntz(b))
    else:
        raise ValueError(f"unknown period mode: {mode}")
    return history.filter(nonzero & cond).select("id", "version", "pub_id", "sys_start", "sys_end")


def model_lookup(registry: DataFrame, requested: DataFrame) -> DataFrame:
    """Current id, name, version and artifact for each requested name (column ``requested``)."""
    req = requested.withColumn("name_key", name_key("requested"))
    return req.join(registry.select("name_key", "id", "name", "version", "model"), "name_key", "left").select(
        "requested", "id", "name", "version", "model"
    )


def name_variants(history: DataFrame) -> DataFrame:
    """Per model with more than one spelling: each exact spelling, its publications and first use."""
    per_spelling = history.groupBy("id", F.col("name").alias("spelling")).agg(
        F.count(F.lit(1)).alias("n_publications"), F.min("sys_start").alias("first_published")
    )
    multi = per_spelling.groupBy("id").count().filter(F.col("count") > 1).select("id")
    return per_spelling.join(multi, "id", "left_semi").select(
        "id", "spelling", "n_publications", "first_published"
    )


def model_summary(pubs: DataFrame, history: DataFrame) -> DataFrame:
    """One overview row per model, with the number of refused publications under its name key."""
    latest = F.max_by(F.struct("key_metric", "key_metric_value"), "version").alias("latest")
    per_id = history.groupBy("id", "name_key").agg(
        F.min_by("name", "version").alias("name"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("name").alias("spellings"),
        F.min("sys_start").alias("first_published"),
        F.max("sys_start").alias("last_published"),
        latest,
    )
    refused = (
        refused_publications(pubs)
        .filter(F.col("name_key").isNotNull())
        .groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("n_invalid"))
    )
    return per_id.join(refused, "name_key", "left").select(
        "id",
        "name",
        "versions",
        "spellings",
        "first_published",
        "last_published",
        F.col("latest.key_metric").alias("key_metric"),
        F.col("latest.key_metric_value").alias("key_metric_value"),
        F.coalesce("n_invalid", F.lit(0)).cast("bigint").alias("n_invalid"),
    )


def metric_drift(history: DataFrame) -> DataFrame:
    """Change of the key metric from the previous and from the first version with the same metric name.

    A task looks at ``VERSION_BLOCK`` versions of a model; the values at the edges of blocks link them.
    """
    rows = history.filter(F.col("key_metric").isNotNull()).select("id", "version", "key_metric", "key_metric_value")
    blocks = with_block_context(
        rows, ["id", "key_metric"], F.expr(f"version div {VERSION_BLOCK}"),
        [F.min_by("key_metric_value", "version").alias("_start"), F.max_by("key_metric_value", "version").alias("_last")],
        {"_first": lambda w: F.first("_start").over(w), "_before": lambda w: F.lag("_last").over(w)},
    )
    w = Window.partitionBy("id", "key_metric", "_block").orderBy("version")
    previous = F.coalesce(F.lag(F.struct(F.col("key_metric_value").alias("v"))).over(w), F.struct(F.col("_before").alias("v")))
    return blocks.select(
        "id",
        "version",
        "key_metric",
        "key_metric_value",
        (F.col("key_metric_value") - previous["v"]).alias("delta_prev"),
        (F.col("key_metric_value") - F.col("_first")).alias("delta_first"),
    )


def unreadable_artifacts(history: DataFrame) -> DataFrame:
    """Versions whose artifact is not a UTF-8 JSON object of a known kind."""
    return (
        history.withColumn("reason", unreadable_reason("model"))
        .filter(F.col("reason").isNotNull())
        .select("id", "version", "pub_id", F.octet_length("model").cast("bigint").alias("n_bytes"), "reason")
    )


def model_parameters(history: DataFrame) -> DataFrame:
    """Artifacts unpacked into (id, version, kind, component, term, value) rows."""
    return parameter_rows(history).drop("position")


def current_artifact(registry: DataFrame, model_name: str):
    """(id, version, artifact bytes) of the current version of one model, or None.

    Only the parameters of one model reach the driver, never data rows.
    """
    rows = (
        registry.filter(F.col("name_key") == name_key(F.lit(model_name)))
        .select("id", "version", "model")
        .limit(2)
        .collect()
    )
    if not rows:
        return None
    r = rows[0]
    return r["id"], r["version"], bytes(r["model"]) if r["model"] is not None else None


def artifact_at(history: DataFrame, model_name: str, t: datetime):
    """(version, artifact bytes) of one model's version in force at ``t``, or None."""
    key = name_key(F.lit(model_name))
    rows = history.filter((F.col("name_key") == key) & in_force_at(t)).select("version", "model").limit(2).collect()
    if not rows:
        return None
    return rows[0]["version"], bytes(rows[0]["model"]) if rows[0]["model"] is not None else None


def model_upsert(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a batch of publications into a current registry table, by name key.

    A known name keeps its id and first spelling and takes the payload of its latest update in the
    batch (omitted fields become NULL); its version count grows by the number of valid updates. A new
    name gets the next id, in order of its first update. Models without updates are unchanged.
    """
    valid = validate_publications(updates).filter(F.col("refusal").isNull())
    order = F.struct("published_at", "pub_id")
    per_key = valid.groupBy("name_key").agg(
        F.max_by(F.struct(*PAYLOAD, "published_at"), order).alias("latest"),
        F.min_by("name", order).alias("first_name"),
        F.min(order).alias("first"),
        F.count(F.lit(1)).alias("n"),
    )
    cols = ["id", "name", *PAYLOAD, "version", "sys_start", "name_key"]
    matched = per_key.join(current.select("id", "name", "version", "name_key"), "name_key").select(
        "id", "name", *[F.col(f"latest.{c}").alias(c) for c in PAYLOAD],
        (F.col("version") + F.col("n")).alias("version"), F.col("latest.published_at").alias("sys_start"), "name_key",
    )
    fresh = per_key.join(current.select("name_key"), "name_key", "left_anti").select(
        "name_key", "latest", "first_name", "n", F.col("first.published_at").alias("_fp"), F.col("first.pub_id").alias("_fi")
    )
    last_id = current.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    added = with_positions(fresh, ["_fp", "_fi"], name="id", start=last_id).select(
        "id", F.col("first_name").alias("name"), *[F.col(f"latest.{c}").alias(c) for c in PAYLOAD],
        F.col("n").cast("bigint").alias("version"), F.col("latest.published_at").alias("sys_start"), "name_key",
    )
    untouched = current.join(per_key.select("name_key"), "name_key", "left_anti").select(*cols)
    return untouched.unionByName(matched.select(*cols)).unionByName(added.select(*cols))


_PARAM = "struct<component: string, term: string, value: double, position: int>"


def parameter_rows(history: DataFrame) -> DataFrame:
    """``model_parameters`` plus ``position``: the 1-based place of a centre coordinate or map entry.

    Each artifact is parsed once and turned into one array of parameter structs (by kind), which is
    then inlined: a single pass over the versions.
    """
    readable = history.filter(unreadable_reason("model").isNull()).select(
        "id", "version", parse_artifact("model").alias("a")
    )
    empty = F.array().cast(f"array<{_PARAM}>")

    def entries(m, component):
        return F.coalesce(F.transform(F.map_entries(m), lambda e, i: F.struct(
            F.lit(component).alias("component"), e["key"].alias("term"), e["value"].alias("value"),
            (i + 1).alias("position"),
        )), empty)

    centres = F.coalesce(F.flatten(F.transform(F.col("a.centers"), lambda centre, ci: F.transform(
        centre, lambda v, pos: F.struct(
            F.concat(F.lit("centre_"), (ci + 1).cast("string")).alias("component"),
            F.try_element_at(F.col("a.features"), pos + 1).alias("term"),
            v.alias("value"), (pos + 1).alias("position"),
        )))), empty)
    intercept = F.array(F.struct(
        F.lit("intercept").alias("component"), F.lit(None).cast("string").alias("term"),
        F.col("a.intercept").alias("value"), F.lit(1).alias("position"),
    ))
    kind = F.col("a.kind")
    params = (
        F.when(kind == "recipe", entries(F.col("a.scale"), "scale"))
        .when(kind == "kmeans", centres)
        .when(kind == "linear", F.concat(intercept, entries(F.col("a.coefficients"), "coefficient")))
    )
    return readable.select("id", "version", kind.alias("kind"), F.inline(params)).select(
        "id", "version", "kind", "component", "term", "value", "position"
    )


def pack_parameters(rows: DataFrame) -> DataFrame:
    """Parameter rows (id, version, kind, component, term, value, position) back into one artifact per
    model version: UTF-8 JSON bytes of the same shape ``parse_artifact`` reads.

    Groups are model versions, whose size is the parameter count of one model, not data rows.
    """
    entry = F.struct("position", "term", "value")
    g = rows.groupBy("id", "version", "kind").agg(
        F.sort_array(F.collect_list(F.when(F.col("component") == "scale", entry))).alias("scale"),
        F.sort_array(F.collect_list(F.when(F.col("component") == "coefficient", entry))).alias("coef"),
        F.max(F.when(F.col("component") == "intercept", F.col("value"))).alias("intercept"),
        F.sort_array(F.collect_list(F.when(F.col("component").startswith("centre_"), F.struct(
            F.expr("CAST(substring(component, 8) AS INT)").alias("c"), "position", "term", "value"))
        )).alias("cells"),
    )
    def as_map(c):
        return F.map_from_entries(F.transform(c, lambda e: F.struct(e["term"], e["value"])))

    n_centres = F.array_max(F.transform("cells", lambda e: e["c"]))
    centres = F.transform(
        F.sequence(F.lit(1), F.coalesce(n_centres, F.lit(0))),
        lambda i: F.transform(F.filter("cells", lambda e: e["c"] == i), lambda e: e["value"]),
    )
    features = F.transform(F.filter("cells", lambda e: e["c"] == 1), lambda e: e["term"])
    recipe = F.to_json(F.struct(F.col("kind"), as_map(F.col("scale")).alias("scale")))
    linear = F.to_json(F.struct(F.col("kind"), F.col("intercept"), as_map(F.col("coef")).alias("coefficients")))
    kmeans = F.to_json(F.struct(F.col("kind"), features.alias("features"), centres.alias("centers")))
    text = F.when(F.col("kind") == "recipe", recipe).when(F.col("kind") == "linear", linear).when(
        F.col("kind") == "kmeans", kmeans
    )
    return g.select("id", "version", "kind", F.encode(text, "UTF-8").alias("model"))


def version_parameter_changes(history: DataFrame) -> DataFrame:
    """Per model version, the parameters that differ from the model's previous readable version.

    Each readable version is paired with the one before it (over readable versions only); parameters
    are matched on (component, term). A parameter present on one side only shows a NULL on the other.
    Both inputs are parameter tables (a few rows per version), never data rows.
    """
    rows = parameter_rows(history).select("id", "version", "kind", "component", "term", "value")
    versions = rows.select("id", "version").distinct()
    w = Window.partitionBy("id").orderBy("version")
    pairs = versions.withColumn("previous_version", F.lag("version").over(w)).filter(
        F.col("previous_version").isNotNull()
    )
    cur = rows.join(pairs, ["id", "version"]).select("id", "version", "previous_version", "component", "term", "value")
    prev = rows.select(
        F.col("id").alias("p_id"), F.col("version").alias("p_prev"), F.col("component").alias("p_component"),
        F.col("term").alias("p_term"), F.col("value").alias("previous_value"),
    ).join(pairs.select(F.col("id").alias("p_id"), F.col("previous_version").alias("p_prev"),
                        F.col("version").alias("p_version")), ["p_id", "p_prev"])
    cond = (
        (F.col("id") == F.col("p_id")) & (F.col("version") == F.col("p_version"))
        & F.col("component").eqNullSafe(F.col("p_component")) & F.col("term").eqNullSafe(F.col("p_term"))
    )
    both = cur.join(prev, cond, "full_outer").select(
        F.coalesce("id", "p_id").alias("id"), F.coalesce("version", "p_version").alias("version"),
        F.coalesce("previous_version", "p_prev").alias("previous_version"),
        F.coalesce("component", "p_component").alias("component"),
        F.when(F.col("component").isNotNull(), F.col("term")).otherwise(F.col("p_term")).alias("term"),
        "previous_value", "value",
    )
    return both.filter(~F.col("previous_value").eqNullSafe(F.col("value"))).withColumn(
        "change", F.col("value") - F.col("previous_value")
    )

"""End-to-end jobs: publish, train, score and load.

Jobs keep their state in a ``LedgerStore``. Model parameters (a few numbers) are the only thing read
back to the driver; data rows stay in Spark from the read to the write. Clock and seed are arguments
so that a run can be repeated exactly.
"""

from __future__ import annotations

import json
import platform
import uuid
from collections.abc import Callable
from datetime import date, datetime, timezone

import pyspark
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.artifacts import artifact_kind, kmeans_artifact, linear_artifact, logistic_artifact, parse_artifact, recipe_artifact
from ..functions.errors import DELIMITER, exception_code, format_error
from ..functions.jsontext import features_json
from ..functions.keys import account_key, ntz, segment_key
from ..operators import checks, features as feat, kmeans as km, linear as lin, registry as reg
from ..operators.classification import classification_metrics
from ..operators.logistic import likelihood, logistic_fit
from ..operators.ordered import numbered_as_written, with_positions
from ..session import stored
from ..sources.tables import DEFAULT_DESTINATION, SCHEMAS
from .store import LedgerStore

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def run_info(seed: int, **params) -> str:
    """The ``info`` JSON of a training run: seed, runtime and parameters."""
    return json.dumps({
        "seed": seed,
        "runtime": f"pyspark-{pyspark.__version__}",
        "python": platform.python_version(),
        "parameters": params,
    })


# ---------------------------------------------------------------------- registry

class ModelChanged(RuntimeError):
    """A model got a new version while its replacement was being judged against the old one."""


def publish(store: LedgerStore, rows: list[dict], clock: Clock = utc_now) -> list[int]:
    """Append publications in one write, all with one stamp; returns their pub_ids.

    A publication stamped before the model's latest version is refused, which keeps arrival order and
    version order the same. With ``replaces`` a row also names the version it was compared with (0 for none), and
    is refused if the model has another one by now.
    """
    stamp = clock()
    spark = store.spark
    history = reg.model_history(store.read("model_publications"))
    latest = history.groupBy("name_key").agg(F.max("sys_start").alias("latest"), F.max("version").alias("version"))
    asked = spark.createDataFrame([(r["name"], r.get("replaces")) for r in rows], "name STRING, replaces BIGINT").withColumn(
        "name_key", reg.name_key("name")
    )
    for r in asked.join(latest, "name_key", "left").collect():
        if r["latest"] is not None and stamp < r["latest"]:
            raise ValueError(f"publication of {r['name']!r} at {stamp} is older than version at {r['latest']}")
        if r["replaces"] is not None and r["replaces"] != (r["version"] or 0):
            raise ModelChanged(f"{r['name']!r} is at version {r['version']} now, not at version {r['replaces']}")
    first = store.max_of("model_publications", "pub_id") + 1
    out = []
    for i, r in enumerate(rows):
        out.append((
            first + i, r["name"], r["model"], r.get("training_observations"), r.get("test_observations"),
            r.get("key_metric"), r.get("key_metric_value"), r.get("metrics"), r.get("info"), stamp,
        ))
    store.append_rows("model_publications", out)
    return [first + i for i in range(len(rows))]


def publish_models(feed: DataFrame, out_root: str) -> DataFrame:
    """Merge a publication feed into the registry: current table, version history and quarantine."""
    spark = feed.sparkSession
    history = reg.model_history(feed)
    current = reg.current_registry(history)
    current.drop("name_key").write.parquet(f"{out_root}/registry")
    history.drop("name_key").write.parquet(f"{out_root}/registry_history")
    reg.refused_publications(feed).drop("name_key").write.parquet(
        f"{out_root}/quarantine/model_publications"
    )
    return spark.read.parquet(f"{out_root}/registry")


def current_models(store: LedgerStore, *names: str) -> dict:
    """Per name: (id, version, parsed artifact dict) of its current version, or None; one registry
    build for all names. An artifact that is not readable JSON gives None in place of the dict."""
    spark = store.spark
    registry = reg.current_registry(reg.model_history(store.read("model_publications")))
    requested = spark.createDataFrame([(n,) for n in names], "requested STRING")
    rows = {r["requested"]: r for r in reg.model_lookup(registry, requested).collect()}
    out = {}
    for name in names:
        r = rows.get(name)
        if r is None or r["id"] is None:
            out[name] = None
            continue
        try:
            params = json.loads(bytes(r["model"]).decode("utf-8"))
        except (UnicodeDecodeError, ValueError, TypeError):
            params = None
        out[name] = (r["id"], r["version"], params if isinstance(params, dict) else None)
    return out


def current_model(store: LedgerStore, name: str):
    """(id, version, parsed artifact dict) of the current version of ``name``, or None."""
    return current_models(store, name)[name]


# ---------------------------------------------------------------------- predictions and requests

# The prediction table's declared rules: JSON text columns and the width of the string prediction.
PREDICTION_JSON = ["features", "extra"]
PREDICTION_COLUMNS = [("string_prediction", False, 50, False)]


def destination_table(destination: str) -> str:
    """Store table that holds a destination's rows: the default prediction table or a named one."""
    if destination == DEFAULT_DESTINATION:
        return "predictions"
    return "dest_" + "".join(ch if ch.isalnum() else "_" for ch in destination)


class RefusedBatch(ValueError):
    """A batch broke a declared rule of its table and was not written."""


def prediction_violations(rows: DataFrame, row_id: str) -> DataFrame:
    """Rule violations of a batch of prediction rows (JSON text columns, declared widths)."""
    json_bad = checks.check_json(rows, "predictions", row_id, PREDICTION_JSON).select("column_name", "row_id")
    width_bad = checks.check_columns(rows, "predictions", row_id, PREDICTION_COLUMNS).select("column_name", "row_id")
    return json_bad.unionByName(width_bad)


def prediction_append(store: LedgerStore, rows: DataFrame, key: str, batch: str,
                      destination: str = DEFAULT_DESTINATION) -> DataFrame:
    """Append predictions with consecutive new ids after the destination's largest id.

    ``rows`` may carry numeric and/or string predictions, features, extra and row_key; omitted columns
    are NULL. The batch is computed once, into the work folder. It is checked there and refused whole when any row
    breaks a rule; the error names the row by its ``key``. Returns the rows as stored.
    """
    for c, t in [("numeric_prediction", "double"), ("string_prediction", "string"), ("features", "string"),
                 ("extra", "string"), ("row_key", "string")]:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast(t))
    table = destination_table(destination)
    last = store.max_of(table, "id", schema=SCHEMAS["predictions"])
    ided = numbered_as_written(rows, "id", last, "predictions")
    bad = prediction_violations(ided, key).limit(1).collect()
    if bad:
        raise RefusedBatch(f"batch refused: {bad[0]['column_name']} of row {bad[0]['row_id']} breaks its rule")
    store.append(table, ided, batch=batch, sort_by="id", schema=SCHEMAS["predictions"])
    return store.read_appended(table, batch=batch, schema=SCHEMAS["predictions"])


def open_requests(store: LedgerStore, requests: DataFrame, order_by: list[str], clock: Clock = utc_now,
                  batch: str | None = None) -> DataFrame:
    """Open one request per row of ``requests`` (model_id, optional destination_table): new log ids
    in ``order_by`` order, the default destination when none is given, one start time. Returns the
    begin rows written."""
    if "destination_table" not in requests.columns:
        requests = requests.withColumn("destination_table", F.lit(None).cast("string"))
    last = store.max_of("request_begins", "log_id")
    begins = with_positions(requests, order_by, name="log_id", start=last).select(
        "log_id", "model_id", F.coalesce("destination_table", F.lit(DEFAULT_DESTINATION)).alias("destination_table"),
        ntz(clock()).alias("started_at"),
    )
    label = batch or f"open-{uuid.uuid4().hex[:12]}"
    store.append("request_begins", begins, batch=label)
    return store.read_appended("request_begins", batch=label)


def close_requests(store: LedgerStore, outcomes: DataFrame, clock: Clock = utc_now, batch: str | None = None) -> DataFrame:
    """Append one end call per outcome (log_id, earliest and latest destination id, errors). All four
    values are written, NULL included; the latest call of a request wins when the log is read."""
    for c, t in [("earliest_destination_id", "bigint"), ("latest_destination_id", "bigint"), ("errors", "string")]:
        if c not in outcomes.columns:
            outcomes = outcomes.withColumn(c, F.lit(None).cast(t))
    last = store.max_of("request_ends", "call_id")
    ends = with_positions(outcomes, ["log_id"], name="call_id", start=last).select(
        "call_id", "log_id", "earliest_destination_id", "latest_destination_id", ntz(clock()).alias("ended_at"), "errors"
    )
    label = batch or f"close-{uuid.uuid4().hex[:12]}"
    store.append("request_ends", ends, batch=label)
    return store.read_appended("request_ends", batch=label)


def fail_requests(store: LedgerStore, failures: DataFrame, clock: Clock = utc_now) -> DataFrame:
    """Close failed requests (log_id, code, message) with no range and the text ``<code>-|-<message>-|-``."""
    errors = F.concat_ws("", F.col("code"), F.lit(DELIMITER), F.col("message"), F.lit(DELIMITER))
    return close_requests(store, failures.select("log_id", errors.alias("errors")), clock)


def logged_request(store: LedgerStore, model_id, build: Callable[[], DataFrame], key: str,
                   clock: Clock = utc_now, destination: str = DEFAULT_DESTINATION, on_error: str = "raise") -> DataFrame:
    """Open a request, append the predictions ``build()`` returns with consecutive new ids, close it.

    The begin call is written before any scoring. On failure the request is closed with the error text
    and no range; then the error is raised again or, with ``on_error='log'``, no rows are returned.
    Otherwise returns the rows as stored.
    """
    if on_error not in ("raise", "log"):
        raise ValueError(f"on_error must be 'raise' or 'log', not {on_error!r}")
    log_id = store.max_of("request_begins", "log_id") + 1
    store.append_rows("request_begins", [(log_id, model_id, destination, clock())], batch=f"log-{log_id}")
    try:
        written = prediction_append(store, build(), key, f"log-{log_id}", destination)
        lo, hi = written.agg(F.min("id"), F.max("id")).collect()[0]
        _end(store, log_id, lo, hi, clock(), None)
        return written
    except Exception as exc:
        _end(store, log_id, None, None, clock(), format_error(exception_code(exc), str(exc)))
        if on_error == "raise":
            raise
        return store.spark.createDataFrame([], SCHEMAS["predictions"])


def _end(store: LedgerStore, log_id: int, lo, hi, at: datetime, errors: str | None) -> None:
    call_id = store.max_of("request_ends", "call_id") + 1
    store.append_rows("request_ends", [(call_id, log_id, lo, hi, at, errors)], batch=f"end-{call_id}")


def require_model(found, name: str):
    """The (id, version, parameters) of a model, raising inside a logged request when it is missing
    or its artifact cannot be read."""
    if found is None:
        raise LookupError(f"no model named {name!r}")
    if found[2] is None:
        raise ValueError(f"artifact of model {name!r} is not readable")
    return found


def score_linear(store: LedgerStore, observations: DataFrame, name: str = "spend_forecast",
                 clock: Clock = utc_now, key: str = "obs_id", row_key: str = "account_key", on_error: str = "raise") -> DataFrame:
    """Score every distinct row with the current linear model as one logged request.

    The rows may come from any query: ``key`` names their unique column and ``row_key`` the one stored with
    each prediction. See ``logged_request`` for ``on_error``.
    """
    found = current_model(store, name)
    model_id = found[0] if found else None

    def build():
        mid, version, params = require_model(found, name)
        coefficients = params.get("coefficients") or {}
        pred = lin.linear_prediction(params.get("intercept"), coefficients)
        rows = feat.distinct_rows(observations, key)
        extra = F.to_json(F.struct(F.lit(version).alias("model_version")))
        return rows.select(
            F.col(key).alias("scored_key"),
            pred.alias("numeric_prediction"),
            F.lit(None).cast("string").alias("string_prediction"),
            features_json(list(coefficients)).alias("features"),
            extra.alias("extra"),
            F.col(row_key).cast("string").alias("row_key"),
        )

    return logged_request(store, model_id, build, "scored_key", clock, on_error=on_error)


def score_cluster(store: LedgerStore, observations: DataFrame | Callable[[], DataFrame], recipe_name: str = "acct_scaling",
                  model_name: str = "acct_segments", mode: str = "assign", clock: Clock = utc_now, key: str = "obs_id",
                  row_key: str = "account_key", on_error: str = "raise") -> DataFrame:
    """Scale with the current recipe and cluster with the current centres, as one logged request.

    ``mode='assign'`` scores each row alone (nearest stored centre); ``mode='refit'`` re-clusters the
    whole batch from the stored centres first, so a label depends on the batch.

    The rows may come from any query: ``key`` names their unique column and ``row_key`` the one stored with
    each prediction. A function that returns them is called once the request is open, so that its errors are
    logged too. See ``logged_request`` for ``on_error``.
    """
    current = current_models(store, model_name, recipe_name)
    found, recipe = current[model_name], current[recipe_name]
    model_id = found[0] if found else None

    def build():
        _, version, params = require_model(found, model_name)
        _, recipe_version, rparams = require_model(recipe, recipe_name)
        cols = params.get("features") or feat.ACCOUNT_FEATURES
        centres = params.get("centers")
        if not centres:
            raise KeyError("model artifact has no centres")
        scale = rparams.get("scale") or {}
        rows = feat.distinct_rows(observations() if callable(observations) else observations, key)
        scaled = feat.recipe_apply(rows, scale, cols, keep=[F.col(key).alias("scored_key"), F.col(row_key).cast("string").alias("row_key")])
        if mode == "refit":
            labelled, _, _ = km.kmeans_refit(scaled, cols, centres, key="scored_key")
            scaled = scaled.join(labelled.select("scored_key", "cluster"), "scored_key", "left")
            cluster = F.col("cluster")
        else:
            cluster = km.nearest(cols, centres)["cluster"]
        extra = F.to_json(F.struct(F.lit(version).alias("model_version"), F.lit(recipe_version).alias("recipe_version"),
                                   F.lit(mode).alias("mode")))
        return scaled.select(
            "scored_key",
            cluster.cast("double").alias("numeric_prediction"),
            F.lit(None).cast("string").alias("string_prediction"),
            features_json(cols).alias("features"),
            extra.alias("extra"),
            "row_key",
        )

    return logged_request(store, model_id, build, "scored_key", clock, on_error=on_error)


def score_in_batches(store: LedgerStore, observations: DataFrame, name: str = "spend_forecast",
                     size: int = 1000, clock: Clock = utc_now) -> DataFrame:
    """Score a whole table as consecutive logged requests of ``size`` rows (ids m+1..m+size, ...).

    Batches are a column, not a driver loop: predictions, begin calls and end calls are each one write.
    Returns one row per batch with its id range and first and last obs_id. A failure before any batch is open
    is logged as one failed request, a later one closes every batch with the error text; both raise.
    """
    found = current_model(store, name)
    try:
        return _score_batches(store, observations, require_model(found, name), size, clock)
    except _Logged as failure:
        raise failure.__cause__ from None
    except Exception as exc:
        log_id = store.max_of("request_begins", "log_id") + 1
        store.append_rows("request_begins", [(log_id, found and found[0], DEFAULT_DESTINATION, clock())], batch=f"log-{log_id}")
        _end(store, log_id, None, None, clock(), format_error(exception_code(exc), str(exc)))
        raise


class _Logged(Exception):
    """Carries an error whose requests are closed already."""


def _score_batches(store: LedgerStore, observations: DataFrame, model: tuple, size: int, clock: Clock) -> DataFrame:
    mid, version, params = model
    coefficients = params.get("coefficients") or {}
    pred = lin.linear_prediction(params.get("intercept"), coefficients)
    last_id = store.max_of("predictions", "id")
    last_log = store.max_of("request_begins", "log_id")
    last_call = store.max_of("request_ends", "call_id")
    rows = feat.distinct_rows(observations)
    ranked = with_positions(rows, ["obs_id"], name="pos")
    batch = (F.expr(f"(pos - 1) div {int(size)}") + 1).cast("bigint")
    scored = ranked.select(
        "obs_id",
        (F.col("pos") + F.lit(last_id)).alias("id"),
        batch.alias("batch"),
        pred.alias("numeric_prediction"),
        F.lit(None).cast("string").alias("string_prediction"),
        features_json(list(coefficients)).alias("features"),
        F.to_json(F.struct(F.lit(version).alias("model_version"), batch.alias("batch"))).alias("extra"),
        F.col("account_key").alias("row_key"),
    )
    bad = prediction_violations(scored, "obs_id")
    if not bad.isEmpty():
        first = bad.limit(1).collect()[0]
        raise RefusedBatch(f"batch refused: {first['column_name']} of row {first['row_id']} breaks its rule")
    tag = f"batches-{last_log + 1}"
    started = clock()
    summary = scored.groupBy("batch").agg(
        F.min("id").alias("earliest_destination_id"), F.max("id").alias("latest_destination_id"),
        F.count(F.lit(1)).alias("n_rows"), F.min("obs_id").alias("first_obs_id"), F.max("obs_id").alias("last_obs_id"),
    )
    begins = summary.select(
        (F.col("batch") + F.lit(last_log)).alias("log_id"), F.lit(mid).alias("model_id"),
        F.lit(DEFAULT_DESTINATION).alias("destination_table"), ntz(started).alias("started_at"),
    )
    store.append("request_begins", begins, batch=tag)
    try:
        store.append("predictions", scored, batch=tag, sort_by="id")
        ended = clock()
        written = store.read_appended("predictions", batch=tag)
        done = written.select(F.expr(f"(id - {last_id} - 1) div {int(size)} + 1").alias("batch"), "id").groupBy("batch").agg(
            F.min("id").alias("lo"), F.max("id").alias("hi")
        )
        ends = done.select(
            (F.col("batch") + F.lit(last_call)).alias("call_id"), (F.col("batch") + F.lit(last_log)).alias("log_id"),
            F.col("lo").alias("earliest_destination_id"), F.col("hi").alias("latest_destination_id"),
            ntz(ended).alias("ended_at"), F.lit(None).cast("string").alias("errors"),
        )
        store.append("request_ends", ends, batch=tag)
    except Exception as exc:
        failed = begins.select(
            (F.col("log_id") - last_log + last_call).alias("call_id"), "log_id",
            F.lit(None).cast("bigint").alias("earliest_destination_id"), F.lit(None).cast("bigint").alias("latest_destination_id"),
            ntz(clock()).alias("ended_at"), F.lit(format_error(exception_code(exc), str(exc))).alias("errors"),
        )
        store.append("request_ends", failed, batch=f"{tag}-failed")
        raise _Logged from exc
    return summary


# ---------------------------------------------------------------------- training

def fit_linear(observations: DataFrame, name: str, label: str, feature: str, seed: int, proportion: float) -> tuple[dict, DataFrame]:
    """The publication of a line fitted on the training rows, and the test rows with its predictions."""
    rows = feat.with_split(observations, "obs_id", proportion, seed).filter(feat.all_finite([feature, label]))
    train = rows.filter(F.col("part") == "train")
    fit = lin.linear_fit(train, label, feature).collect()[0]
    if fit["intercept"] is None:
        raise ValueError(f"{feature} takes fewer than two distinct values; no linear fit")
    pred_col = f"{label}_pred"
    scored = rows.withColumn(pred_col, lin.linear_prediction(fit["intercept"], {feature: fit["slope"]}))
    m = {r["part"]: r for r in lin.linear_metrics(scored, label, pred_col).collect()}
    test = m.get("test")
    metrics = {
        "r.squared.test": test["r_squared"] if test else None,
        "rmse": test["rmse"] if test else None,
        "mae": test["mae"] if test else None,
    }
    publication = {
        "name": name,
        "model": linear_artifact(fit["intercept"], {feature: fit["slope"]}, label),
        "training_observations": int(fit["n"]),
        "test_observations": int(test["n"]) if test else 0,
        "key_metric": "r.squared",
        "key_metric_value": fit["r_squared"],
        "metrics": json.dumps(metrics),
        "info": run_info(seed, proportion=proportion, label=label, feature=feature),
    }
    return publication, scored.filter(F.col("part") == "test")


def train_linear(store: LedgerStore, observations: DataFrame, name: str = "spend_forecast",
                 label: str = "spend_next", feature: str = "spend_monthly", seed: int = 42,
                 proportion: float = 0.75, clock: Clock = utc_now) -> DataFrame:
    """Split, fit ``label`` on ``feature`` on training rows, publish with R squared; return test rows."""
    publication, test = fit_linear(observations, name, label, feature, seed, proportion)
    publish(store, [publication], clock)
    return test.select("obs_id", feature, label, f"{label}_pred")


def retrain_if_better(store: LedgerStore, observations: DataFrame, name: str = "spend_forecast", label: str = "spend_next",
                      feature: str = "spend_monthly", seed: int = 42, proportion: float = 0.75, clock: Clock = utc_now) -> DataFrame:
    """Fit a challenger, judge it and the current model on the same test rows, publish it if its R squared is higher.

    Returns one row per model: role, n_rows, r_squared, rmse and whether it is the current one from now on. Without a
    readable linear model of that name whose inputs the rows have, the challenger is published unopposed. If
    someone publishes another version in the meantime, nothing is published and ``ModelChanged`` is raised.
    """
    registry = reg.current_registry(reg.model_history(store.read("model_publications"))).where(F.col("name_key") == reg.name_key(F.lit(name)))
    current = registry.select("version", artifact_kind("model").alias("kind"), parse_artifact("model").alias("m")).first()
    publication, test = fit_linear(observations, name, label, feature, seed, proportion)
    predictions = {"challenger": F.col(f"{label}_pred")}
    if current is not None and current["kind"] == "linear" and set(current["m"]["coefficients"] or {}) <= set(test.columns):
        predictions["champion"] = lin.linear_prediction(current["m"]["intercept"], current["m"]["coefficients"] or {})
    both = test.select(label, F.inline(F.array(*[F.struct(F.lit(role).alias("role"), p.alias("p")) for role, p in predictions.items()])))
    judged = {r["role"]: r for r in lin.linear_metrics(both, label, "p", by="role").collect()}
    r2 = {role: judged[role]["r_squared"] if role in judged else None for role in predictions}
    if "champion" not in predictions or (r2["challenger"] is not None and (r2["champion"] is None or r2["challenger"] > r2["champion"])):
        chosen = "challenger"
        publish(store, [{**publication, "replaces": current["version"] if current else 0}], clock)
    else:
        chosen = "champion"
    rows = [(role, judged[role]["n"] if role in judged else 0, r2[role], judged[role]["rmse"] if role in judged else None, role == chosen) for role in predictions]
    return store.spark.createDataFrame(rows, "role STRING, n_rows BIGINT, r_squared DOUBLE, rmse DOUBLE, chosen BOOLEAN")


def train_likelihood(store: LedgerStore, observations: DataFrame, name: str = "churn_likelihood", label: str = "churned",
                     cols: list[str] | None = None, seed: int = 42, proportion: float = 0.75, clock: Clock = utc_now) -> DataFrame:
    """Split, fit how likely ``label`` is 1 on training rows, publish with its AUC on test rows; return the test rows."""
    cols = cols or feat.ACCOUNT_FEATURES
    usable = feat.all_finite(cols) & F.col(label).isNotNull()
    rows = stored(feat.with_split(observations, "obs_id", proportion, seed).where(usable).select("obs_id", "part", label, *cols), "likelihood-rows")
    fit = logistic_fit(rows.where("part = 'train'"), label, cols)
    test = rows.where("part = 'test'").select("obs_id", label, likelihood(fit["intercept"], fit["coefficients"]).alias(name))
    judged = classification_metrics(test.withColumn("part", F.lit("test")), "part", name, label).where("segment = 'test'").first()
    metrics = {"accuracy": judged["accuracy"], "false.negative.rate": judged["fnr"]} if judged else {}
    publish(store, [{
        "name": name,
        "model": logistic_artifact(fit["intercept"], fit["coefficients"], label),
        "training_observations": fit["n"],
        "test_observations": judged["n"] if judged else 0,
        "key_metric": "auc",
        "key_metric_value": judged["auc"] if judged else None,
        "metrics": json.dumps(metrics),
        "info": run_info(seed, proportion=proportion, label=label, features=cols),
    }], clock)
    return test


def train_cluster(store: LedgerStore, observations: DataFrame, recipe_name: str = "acct_scaling",
                  model_name: str = "acct_segments", k: int = 3, seed: int = 42, proportion: float = 0.75,
                  clock: Clock = utc_now, key: str = "obs_id", drop: list[str] = feat.NOT_CLUSTERED) -> DataFrame:
    """Split, fit the scaling recipe and k-means on training rows, evaluate on test rows and publish
    the recipe and the clusters together. Returns the scaled test rows with their nearest centre.

    Works on any table: ``key`` is its unique column, and all numeric columns but the key and those in ``drop``
    are features. Lloyd rounds run until no training row changes cluster, so the published centres are a fixed
    point: each is the mean of the training rows nearest to it.
    """
    cols = feat.select_features(observations, [key, *drop]).columns
    table = observations.select(key, *[F.col(c).cast("double").alias(c) for c in cols])
    rows = stored(feat.with_split(table, key, proportion, seed).filter(feat.all_finite(cols)), "split-rows")
    train = rows.filter(F.col("part") == "train")
    test = rows.filter(F.col("part") == "test")
    sd = {r["feature"]: r["sd"] for r in feat.scale_fit(train, cols).collect()}
    scaled_train = feat.recipe_apply(train, sd, cols, keep=[key])
    centres, rounds, fitted = km.kmeans_fit(scaled_train, cols, k=k, key=key, seed=seed)
    n_train = fitted.count()
    scaled_test = feat.recipe_apply(test, sd, cols, keep=[key])
    refit_rows, refit_centres, refit_rounds = km.kmeans_refit(scaled_test, cols, centres, key=key)
    summary = km.kmeans_metrics(refit_rows, cols, refit_centres).collect()
    n_test = sum(int(r["size"]) for r in summary)
    tot_within = summary[0]["tot_withinss"] if summary else None
    metrics = {
        "tot.withinss": tot_within,
        "totss": summary[0]["totss"] if summary else None,
        "betweenss": summary[0]["betweenss"] if summary else None,
        "withinss": [r["withinss"] for r in sorted(summary, key=lambda r: r["cluster"])],
        "iterations": refit_rounds,
    }
    info = run_info(seed, proportion=proportion, k=k, features=cols, training_rounds=rounds)
    common = {"training_observations": n_train, "test_observations": n_test, "info": info}
    publish(store, [
        {"name": recipe_name, "model": recipe_artifact([key, *drop], sd),
         **common},
        {"name": model_name, "model": kmeans_artifact(cols, centres, rounds), "key_metric": "tot.withinss",
         "key_metric_value": tot_within, "metrics": json.dumps(metrics), **common},
    ], clock)
    best = km.nearest(cols, centres)["cluster"].cast("int")
    return scaled_test.select(key, *cols, best.alias("cluster"))


def retrain_by_period(store: LedgerStore | None, observations: DataFrame, first_month: date = date(2026, 1, 1),
                      last_month: date = date(2026, 6, 1), name_prefix: str = "spend_forecast_",
                      label: str = "spend_next", feature: str = "spend_monthly") -> DataFrame:
    """A linear model per segment and month on all data up to the month's end; publishes one version
    per segment and month, stamped at the month's end, in month order (when a store is given)."""
    rows = feat.distinct_rows(observations).withColumn("segment", segment_key("segment"))
    fits = lin.retrain_by_period(rows, "segment", "observed_at", label, feature, first_month, last_month)
    if store is not None:
        first = store.max_of("model_publications", "pub_id")
        artifact = F.encode(F.to_json(F.struct(
            F.lit("linear").alias("kind"), F.lit(label).alias("label"), F.col("intercept").alias("intercept"),
            F.create_map(F.lit(feature), F.col("slope")).alias("coefficients"),
        )), "UTF-8")
        pubs = with_positions(fits, ["month", "segment"], name="pub_id", start=first).select(
            "pub_id",
            F.concat(F.lit(name_prefix), F.col("segment")).alias("name"),
            artifact.alias("model"),
            F.col("n_rows").alias("training_observations"),
            F.lit(0).cast("bigint").alias("test_observations"),
            F.lit("r.squared").alias("key_metric"),
            F.col("r_squared").alias("key_metric_value"),
            F.lit(None).cast("string").alias("metrics"),
            F.lit(run_info(0, first_month=str(first_month), last_month=str(last_month))).alias("info"),
            F.add_months(F.col("month"), 1).cast("timestamp_ntz").alias("published_at"),
        )
        store.append("model_publications", pubs, sort_by="pub_id")
    return fits


# ---------------------------------------------------------------------- inputs

def normalise_observations(observations: DataFrame) -> DataFrame:
    return feat.distinct_rows(
        observations.withColumn("segment", segment_key("segment")).withColumn("account_key", account_key("account_key"))
    )


def load_observations(observations: DataFrame, rules: list[dict], out_root: str, suite: str = "inputs") -> DataFrame:
    """Normalise keys, drop repeated loads, apply the declared input rules, write the clean table and
    quarantine rejected rows with the ids of the rules they broke (one pass, one write).

    Rules whose column does not exist are reported as errored in ``out_root/errored_rules``.
    """
    spark = observations.sparkSession
    norm = normalise_observations(observations)
    mine = [r for r in rules if r["suite"] == suite and r["target_table"] == "observations"]
    status = checks.rule_status(mine, {"observations": norm})
    runnable = [r for r in status if r["runnable"]]
    broken = F.filter(
        F.array(*[F.when(checks.rule_violation(r["rule_kind"], r["target_column"], r["argument"]),
                         F.lit(int(r["rule_id"])).cast("bigint")) for r in runnable]) if runnable
        else F.array().cast("array<bigint>"),
        lambda x: x.isNotNull(),
    )
    tagged = norm.withColumn("broken_rules", broken).withColumn("accepted", F.size("broken_rules") == 0)
    tagged.write.partitionBy("accepted").parquet(f"{out_root}/observations_checked")
    errored = [(int(r["rule_id"]), r["target_column"]) for r in status if not r["runnable"]]
    spark.createDataFrame(errored, "rule_id BIGINT, target_column STRING").coalesce(1).write.parquet(
        f"{out_root}/errored_rules"
    )
    checked = spark.read.schema(tagged.schema).parquet(f"{out_root}/observations_checked")
    return checked.where("accepted").select(*observations.columns)


def request_log_table(begins: DataFrame, ends: DataFrame, out_root: str) -> DataFrame:
    """Write the merged request log and the end calls that match no begin call; return the log."""
    from ..operators.requests import request_log, unmatched_end_calls

    spark = begins.sparkSession
    request_log(begins, ends).write.parquet(f"{out_root}/request_log")
    unmatched_end_calls(begins, ends).write.parquet(f"{out_root}/unmatched_end_calls")
    return spark.read.parquet(f"{out_root}/request_log")


__all__ = [
    "publish", "publish_models", "current_model", "logged_request", "score_linear",
    "score_cluster", "score_in_batches", "train_linear", "train_cluster", "retrain_by_period",
    "load_observations", "request_log_table", "normalise_observations", "utc_now", "prediction_append",
    "open_requests", "close_requests", "fail_requests", "RefusedBatch",
]

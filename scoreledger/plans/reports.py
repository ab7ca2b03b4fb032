"""Ready-made reports: each takes (spark, root) where ``root`` holds the ledger tables as
``<table>.parquet``, and returns a DataFrame. Jobs that write (publish, train, score, load) write into a
new folder under the session's work folder and return what they wrote.

Fixed parameters (instants, model names, k) are keyword arguments with the defaults used in the
documentation, so callers can ask the same question for another day or model.
"""

from __future__ import annotations

import json
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.jsontext import features_json
from ..functions.keys import segment_key
from ..operators import accuracy, asof, audit, backtest, checks, classification, decisions, features as feat, kmeans as km, linear as lin
from ..operators import monitor, registry as reg, requests as rq, shift, training
from ..session import configure, fresh_dir
from ..sources.query import fallback_source as _fallback, query_source as _query
from ..sources.tables import PRIMARY_KEYS, read_table
from . import erasure, jobs
from .store import LedgerStore

CLUSTER_RECIPE = "acct_scaling"
CLUSTER_MODEL = "acct_segments"
LINEAR_MODEL = "spend_forecast"
SUBJECT_ACCOUNT = "AC-000000001"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, name)


def _history(spark, root) -> DataFrame:
    return reg.model_history(_t(spark, root, "model_publications"))


def _registry(spark, root) -> DataFrame:
    return reg.current_registry(_history(spark, root))


def _log(spark, root) -> DataFrame:
    return rq.request_log(_t(spark, root, "request_begins"), _t(spark, root, "request_ends"))


def _store(spark, root) -> LedgerStore:
    configure(spark)
    return LedgerStore(spark, fresh_dir(spark, "ledger"), base=root)


def _all_params(spark, root, *names: str) -> dict:
    """Parsed artifacts of the current versions of several models, from one registry build.

    Only these few parameters reach the driver; unreadable or missing artifacts give None.
    """
    configure(spark)
    requested = spark.createDataFrame([(n,) for n in names], "requested STRING")
    rows = reg.model_lookup(_registry(spark, root), requested).select("requested", "model").collect()
    by_name = {r["requested"]: r["model"] for r in rows}
    out = {}
    for name in names:
        blob = by_name.get(name)
        try:
            out[name] = json.loads(bytes(blob).decode("utf-8")) if blob is not None else None
        except (UnicodeDecodeError, ValueError):
            out[name] = None
    return out


def _params(spark, root, name: str):
    return _all_params(spark, root, name)[name]


def _scaled_observations(spark, root, finite_only: bool, params: dict | None = None) -> DataFrame:
    params = params if params is not None else _all_params(spark, root, CLUSTER_RECIPE)
    rows = feat.distinct_rows(_t(spark, root, "observations"))
    scale = (params.get(CLUSTER_RECIPE) or {}).get("scale") or {}
    scaled = feat.recipe_apply(rows, scale, feat.ACCOUNT_FEATURES, keep=["obs_id"])
    return feat.finite_rows(scaled, feat.ACCOUNT_FEATURES) if finite_only else scaled


def _cluster_inputs(spark, root, finite_only: bool):
    """Scaled observations and the stored centres, from one registry build."""
    params = _all_params(spark, root, CLUSTER_RECIPE, CLUSTER_MODEL)
    centres = (params.get(CLUSTER_MODEL) or {}).get("centers") or []
    return _scaled_observations(spark, root, finite_only, params), centres


# ---------------------------------------------------------------------- registry

def publish_models(spark: SparkSession, root: str) -> DataFrame:
    """Merge the publication feed into the registry: writes the current table, the history and the
    refused publications, and returns the current table."""
    out = fresh_dir(spark, "registry")
    return jobs.publish_models(_t(spark, root, "model_publications"), out)


def model_history(spark: SparkSession, root: str) -> DataFrame:
    """Every valid model version with its validity period [sys_start, sys_end)."""
    return _history(spark, root).drop("name_key")


def model_as_of(spark: SparkSession, root: str, t: datetime = datetime(2026, 3, 1)) -> DataFrame:
    """The version of each model in force at instant ``t``."""
    return reg.model_as_of(_history(spark, root), t)


def model_versions_from_to(spark, root, a: datetime = datetime(2026, 2, 1), b: datetime = datetime(2026, 3, 1)):
    """Versions in force at any moment of [a, b) (FROM a TO b)."""
    return reg.versions_in_period(_history(spark, root), a, b, "from_to")


def model_versions_between(spark, root, a: datetime = datetime(2026, 2, 1), b: datetime = datetime(2026, 3, 1)):
    """Versions in force at any moment of [a, b] (BETWEEN a AND b)."""
    return reg.versions_in_period(_history(spark, root), a, b, "between")


def model_versions_contained(spark, root, a: datetime = datetime(2026, 2, 1), b: datetime = datetime(2026, 3, 1)):
    """Versions that began and ended inside [a, b] (CONTAINED IN)."""
    return reg.versions_in_period(_history(spark, root), a, b, "contained")


def model_lookup(spark, root, names=("acct_segments", "Spend_Forecast  ", "acct_scaling", "no_such_model")):
    """Current id, first spelling, version and artifact for each requested name; NULLs when unknown."""
    configure(spark)
    requested = spark.createDataFrame([(n,) for n in names], "requested STRING")
    return reg.model_lookup(_registry(spark, root), requested)


def model_parameters(spark, root):
    """Every readable artifact unpacked into parameter rows."""
    return reg.model_parameters(_history(spark, root))


def unreadable_artifacts(spark, root):
    """Versions whose artifact is not a UTF-8 JSON object of a known kind."""
    return reg.unreadable_artifacts(_history(spark, root))


def metric_drift(spark, root):
    """Change of each version's key metric from the previous and the first version."""
    return reg.metric_drift(_history(spark, root))


def model_summary(spark, root):
    """One overview row per model: spelling, versions, spellings, span, latest metric, refusals."""
    pubs = _t(spark, root, "model_publications")
    return reg.model_summary(pubs, reg.model_history(pubs))


def name_variants(spark, root):
    """Every exact spelling of models published under more than one."""
    return reg.name_variants(_history(spark, root))


def table_diff(spark, root, expected_at: datetime = datetime(2026, 3, 1), actual_at: datetime = datetime(2026, 6, 1)):
    """The registry at one instant against another, compared as multisets of (id, version, key_metric)."""
    h = _history(spark, root)
    cols = ["id", "version", "key_metric"]
    return checks.table_diff(reg.model_as_of(h, expected_at), reg.model_as_of(h, actual_at), cols)


# ---------------------------------------------------------------------- request log

def request_log(spark, root):
    """The merged request log (written with the end calls that match no request); returns the log."""
    out = fresh_dir(spark, "request-log")
    return jobs.request_log_table(_t(spark, root, "request_begins"), _t(spark, root, "request_ends"), out)


def request_predictions(spark, root):
    """Each stored prediction with the request whose id range covers it."""
    pairs = rq.covering_pairs(
        _log(spark, root).select("log_id", "model_id", "status", "started_at", "destination_table",
                                 "earliest_destination_id", "latest_destination_id"),
        _t(spark, root, "predictions").select("id", "numeric_prediction", "string_prediction", "row_key"),
    )
    return pairs.select("log_id", "model_id", "status", "started_at", "id", "numeric_prediction",
                        "string_prediction", "row_key")


def request_model_version(spark, root):
    """The model version in force when each request started."""
    return rq.request_model_version(_log(spark, root), _history(spark, root))


def request_row_counts(spark, root):
    """Per request of the default destination: rows promised by its range against rows stored."""
    return rq.request_row_counts(_log(spark, root), _t(spark, root, "predictions"))


def request_workload(spark, root):
    """Per model and day: requests by status, rows scored and durations."""
    return rq.request_workload(_log(spark, root))


def request_error_summary(spark, root):
    """Failed requests per model and error code, with first and last occurrence."""
    return rq.request_error_summary(_log(spark, root))


def request_report(spark, root, k: int = 5):
    """The k slowest finished requests per model and status, numbered."""
    return rq.request_report(_log(spark, root), k)


def stale_open_requests(spark, root):
    """Requests still open more than an hour after they started."""
    b, e = _t(spark, root, "request_begins"), _t(spark, root, "request_ends")
    return rq.stale_open_requests(rq.request_log(b, e), b, e)


def overlapping_ranges(spark, root):
    """Pairs of requests claiming the same prediction ids in one destination."""
    return rq.overlapping_ranges(_log(spark, root))


def orphan_predictions(spark, root):
    """Predictions no successful request accounts for."""
    return rq.orphan_predictions(_log(spark, root), _t(spark, root, "predictions"))


def id_gaps(spark, root):
    """Runs of missing ids between stored prediction ids."""
    return rq.id_gaps(_t(spark, root, "predictions"))


def version_usage(spark, root):
    """Per model version: requests, outcomes and rows scored while it was in force."""
    return rq.version_usage(_log(spark, root), _history(spark, root))


def multi_end_requests(spark, root):
    """Requests closed more than once: what the first and the winning call said."""
    return rq.multi_end_requests(_t(spark, root, "request_begins"), _t(spark, root, "request_ends"))


# ---------------------------------------------------------------------- audit and monitoring

def _pairs(spark, root, pred_cols):
    log = _log(spark, root)
    pairs = rq.covering_pairs(
        log.select("log_id", "model_id", "status", "started_at", "destination_table", "earliest_destination_id",
                   "latest_destination_id"),
        _t(spark, root, "predictions").select("id", *pred_cols),
    )
    return pairs, log


def decision_audit(spark, root):
    """Each stored decision with its features, request, model version and metric at the time."""
    return audit.decision_audit(_log(spark, root), _t(spark, root, "predictions"), _history(spark, root))


def subject_predictions(spark, root, account: str = SUBJECT_ACCOUNT):
    """Every stored prediction about one account, with its request and model version."""
    return audit.subject_predictions(_log(spark, root), _t(spark, root, "predictions"), _history(spark, root), account)


def predictions_by_ids(spark, root):
    """The first and last stored prediction of every successful request."""
    ok = _log(spark, root).where((F.col("status") == "ok") & (F.col("destination_table") == "ledger.predictions"))
    ids = ok.select(F.explode(F.array("earliest_destination_id", "latest_destination_id")).alias("id"))
    return rq.predictions_by_ids(_t(spark, root, "predictions"), ids)


def split_leakage(spark, root):
    """Model versions with the rows they were trained on, tested on, and both."""
    return training.split_leakage(_t(spark, root, "training_rows"), _history(spark, root))


def model_input_ranges(spark, root):
    """The range of each input feature that each model version saw in training."""
    return training.input_ranges(_t(spark, root, "training_rows"), _t(spark, root, "observations"), _history(spark, root))


def input_shift(spark, root):
    """How far each current model's inputs have moved since it was trained, to decide which models to retrain."""
    return shift.input_shift(_t(spark, root, "training_rows"), _t(spark, root, "observations"), _history(spark, root))


def backtest_forecast(spark, root):
    """What the spend forecast's errors would have been, per segment and month, had it used all account features."""
    rows = feat.distinct_rows(_t(spark, root, "observations")).withColumn("segment", segment_key("segment"))
    return backtest.backtest(rows, "segment", "observed_at", "spend_next", training.FEATURES)


def account_history_features(spark, root):
    """Features of each observation from its account's history as it was known at the time."""
    return asof.account_history_features(_t(spark, root, "observations"))


def forecast_outcomes(spark, root, label: str = "spend_next"):
    """Each stored forecast of ``label`` beside what the account then turned out to spend."""
    history = _history(spark, root)
    models = decisions.version_parameters(history).where((F.col("model.kind") == "linear") & (F.col("model.label") == label))
    requests = rq.versions_at(_log(spark, root).select(*decisions.REQUEST), history).join(models.select("pub_id"), "pub_id", "left_semi")
    pairs = rq.covering_pairs(requests, _t(spark, root, "predictions").select("id", "numeric_prediction", "row_key"))
    forecasts = pairs.select("id", "log_id", "model_id", "version", "started_at", "numeric_prediction", "row_key")
    return asof.forecast_outcomes(forecasts, _t(spark, root, "observations"), label)


def reproduce_decisions(spark, root):
    """Every stored prediction recomputed from its logged features by the model version of the time."""
    return decisions.reproduce_decisions(_log(spark, root), _t(spark, root, "predictions"), _history(spark, root))


def explain_decisions(spark, root):
    """What each feature contributed to each stored prediction."""
    return decisions.explain_decisions(_log(spark, root), _t(spark, root, "predictions"), _history(spark, root))


def inputs_outside_range(spark, root):
    """Inputs of stored linear predictions outside the range that their model version was trained on."""
    history = _history(spark, root)
    ranges = training.input_ranges(_t(spark, root, "training_rows"), _t(spark, root, "observations"), history)
    return decisions.inputs_outside_range(_log(spark, root), _t(spark, root, "predictions"), history, ranges)


def live_accuracy(spark, root):
    """Per version of each spend model: its error on what was observed while it was in force."""
    return accuracy.live_accuracy(_t(spark, root, "observations"), _history(spark, root))


def prediction_drift(spark, root):
    """Daily mean and spread of predictions per model version, and the shift from the day before."""
    reqs = audit.request_versions(_log(spark, root), _history(spark, root))
    pairs = rq.covering_pairs(reqs, _t(spark, root, "predictions").select("id", "numeric_prediction"))
    return monitor.prediction_drift(pairs)


def feature_drift(spark, root):
    """Daily mean and spread of each logged feature per model, and the shift from the day before."""
    pairs, _ = _pairs(spark, root, ["features"])
    return monitor.feature_drift(pairs)


def prediction_mix(spark, root, model_name: str = CLUSTER_MODEL):
    """Daily share of each cluster among the cluster model's successful predictions."""
    pairs, _ = _pairs(spark, root, ["numeric_prediction"])
    ids = _registry(spark, root).filter(F.col("name_key") == reg.name_key(F.lit(model_name))).select(F.max("id"))
    return monitor.prediction_mix(pairs, ids.scalar()).select("day", "cluster", "n", "share")


def prediction_latency(spark, root):
    """Daily scoring latency per model from the latency stored with each prediction."""
    pairs, _ = _pairs(spark, root, ["extra"])
    return monitor.prediction_latency(pairs)


def approx_distinct_accounts(spark, root):
    """Estimated distinct accounts scored per model and day (HyperLogLog++)."""
    pairs, _ = _pairs(spark, root, ["row_key"])
    return monitor.approx_distinct_accounts(pairs)


def hot_accounts(spark, root, k: int = 10):
    """The k accounts with the most stored predictions and their share."""
    return monitor.hot_accounts(_t(spark, root, "predictions"), k)


def request_duration_percentiles(spark, root):
    """Nearest-rank median, 95th and 99th percentile of request duration per model."""
    return monitor.request_duration_percentiles(_log(spark, root))


def late_observations(spark, root):
    """Per day: observations, those loaded more than a day late, and the largest delay."""
    return monitor.late_observations(feat.distinct_rows(_t(spark, root, "observations")))


def approx_feature_quantiles(spark, root):
    """Approximate median, 90th and 99th percentile of each account feature."""
    return monitor.approx_feature_quantiles(feat.distinct_rows(_t(spark, root, "observations")), feat.ACCOUNT_FEATURES)


# ---------------------------------------------------------------------- checks

def _all_tables(spark, root) -> dict[str, DataFrame]:
    return {name: _t(spark, root, name) for name in PRIMARY_KEYS}


def check_json(spark, root):
    """Stored values that must be JSON objects or arrays but are not."""
    pubs, preds = _t(spark, root, "model_publications"), _t(spark, root, "predictions")
    return checks.check_json(pubs, "model_publications", "pub_id", ["metrics", "info"]).unionByName(
        checks.check_json(preds, "predictions", "id", ["features", "extra"])
    )


def check_unique(spark, root):
    """Repeated primary keys in every ledger table, with their counts."""
    tables = _all_tables(spark, root)
    out = None
    for name, key in PRIMARY_KEYS.items():
        part = checks.check_unique(tables[name], name, key)
        out = part if out is None else out.unionByName(part)
    return out


def check_foreign_key(spark, root):
    """Requests naming unknown models, and end calls for requests never begun."""
    begins, ends = _t(spark, root, "request_begins"), _t(spark, root, "request_ends")
    ids = _registry(spark, root).select("id")
    a = checks.check_foreign_key(begins, "request_begins.model_id", "log_id", "model_id", ids, "id")
    b = checks.check_foreign_key(ends.dropDuplicates(["call_id"]), "request_ends.log_id", "call_id", "log_id",
                                 begins, "log_id")
    return a.unionByName(b)


# Declared columns of the registry tables: (column, required, width, trailing spaces ignored).
REGISTRY_COLUMNS = {
    "model_publications": ("pub_id", [("name", True, 50, True), ("model", True, None, False),
                                      ("key_metric", False, 50, False)]),
    "request_begins": ("log_id", [("destination_table", False, 126, False), ("started_at", True, None, False)]),
    "predictions": ("id", [("string_prediction", False, 50, False)]),
}


def check_columns(spark, root):
    """NULLs in required columns and text wider than declared, per the registry tables."""
    out = None
    for table, (row_id, declared) in REGISTRY_COLUMNS.items():
        part = checks.check_columns(_t(spark, root, table), table, row_id, declared)
        out = part if out is None else out.unionByName(part)
    return out


def check_history(spark, root):
    """Publications that arrived after a later-stamped version of the same model."""
    h = _history(spark, root)
    return checks.check_history(h.select("id", "pub_id", F.col("sys_start").alias("published_at")))


def _rules(spark, root) -> list[dict]:
    """The declared rule set: a small, fixed configuration table read once."""
    return [r.asDict() for r in _t(spark, root, "column_rules").collect()]


def check_values(spark, root):
    """Every row that breaks a declared column rule."""
    return checks.check_values(_rules(spark, root), _all_tables(spark, root), PRIMARY_KEYS)


def check_summary(spark, root):
    """Rule checks per suite and overall: succeeded, failed, errored and violations."""
    rules, tables = _rules(spark, root), _all_tables(spark, root)
    return checks.check_summary(rules, tables, checks.check_values(rules, tables, PRIMARY_KEYS))


def observation_duplicates(spark, root):
    """Observations loaded more than once, and whether the copies agree."""
    return checks.observation_duplicates(_t(spark, root, "observations"))


def load_observations(spark, root):
    """Normalise, de-duplicate and check observations: writes the clean table and the quarantine, and
    returns the clean rows."""
    out = fresh_dir(spark, "inputs")
    return jobs.load_observations(_t(spark, root, "observations"), _rules(spark, root), out)


# ---------------------------------------------------------------------- features and models

def train_test_split(spark, root):
    """The seeded three-quarters training split of the observations."""
    return feat.train_test_split(_t(spark, root, "observations"))


def split_counts(spark, root):
    """Training and test row counts of the seeded split."""
    return feat.split_counts(feat.train_test_split(_t(spark, root, "observations")))


def select_features(spark, root, drop=("obs_id", "spend_next", "churned", "risk_score")):
    """The numeric model inputs, after dropping identifiers and labels."""
    return feat.select_features(_t(spark, root, "observations"), list(drop))


def scale_fit(spark, root):
    """Sample standard deviation of each feature over the training rows."""
    rows = feat.with_split(_t(spark, root, "observations")).filter(F.col("part") == "train")
    return feat.scale_fit(rows, feat.ACCOUNT_FEATURES)


def recipe_apply(spark, root):
    """Every observation divided by the current recipe's stored deviations."""
    scale = (_params(spark, root, CLUSTER_RECIPE) or {}).get("scale") or {}
    return feat.recipe_apply(_t(spark, root, "observations"), scale, feat.ACCOUNT_FEATURES, keep=["obs_id"])


def features_to_json(spark, root):
    """Each observation's features as one JSON object."""
    obs = _t(spark, root, "observations")
    return obs.select("obs_id", features_json(feat.ACCOUNT_FEATURES).alias("features"))


def kmeans_fit(spark, root, k: int = 3):
    """Three k-means clusters fitted on the scaled observations."""
    rows = _scaled_observations(spark, root, finite_only=True)
    centres, _, cached = km.kmeans_fit(rows, feat.ACCOUNT_FEATURES, k=k)
    return km.cluster_table(cached, feat.ACCOUNT_FEATURES, centres)


def kmeans_refit(spark, root):
    """Batch re-clustering of the scaled observations from the stored centres."""
    rows, centres = _cluster_inputs(spark, root, finite_only=True)
    out, _, _ = km.kmeans_refit(rows, feat.ACCOUNT_FEATURES, centres)
    return out.select("obs_id", "cluster")


def kmeans_assign(spark, root):
    """Nearest stored centre and squared distance for each observation."""
    rows, centres = _cluster_inputs(spark, root, finite_only=False)
    return km.kmeans_assign(rows, feat.ACCOUNT_FEATURES, centres, keep=["obs_id"])


def kmeans_metrics(spark, root):
    """Within, total and between sums of squares of the stored clusters on the observations."""
    rows, centres = _cluster_inputs(spark, root, finite_only=True)
    return km.kmeans_metrics(rows, feat.ACCOUNT_FEATURES, centres)


def linear_fit(spark, root):
    """Least-squares fit of next month's spend on this month's spend over all observations."""
    return lin.linear_fit(feat.distinct_rows(_t(spark, root, "observations")), "spend_next", "spend_monthly")


def _linear_model(spark, root, name=LINEAR_MODEL):
    p = _params(spark, root, name) or {}
    return p.get("intercept"), p.get("coefficients") or {}, p.get("label") or "spend_next"


def linear_predict(spark, root):
    """The current linear model's prediction for each observation."""
    a, coef, label = _linear_model(spark, root)
    rows = feat.distinct_rows(_t(spark, root, "observations"))
    return rows.select("obs_id", "spend_monthly", lin.linear_prediction(a, coef).alias(f"{label}_pred"))


def linear_metrics(spark, root):
    """R squared, RMSE and MAE of the current linear model on the training and test parts."""
    a, coef, label = _linear_model(spark, root)
    rows = feat.with_split(_t(spark, root, "observations"))
    scored = rows.withColumn("_pred", lin.linear_prediction(a, coef))
    return lin.linear_metrics(scored, label, "_pred", "part")


def classification_metrics(spark, root):
    """Accuracy, false negative rate and AUC of the churn score per segment and overall."""
    rows = feat.distinct_rows(_t(spark, root, "observations")).withColumn("segment", segment_key("segment"))
    return classification.classification_metrics(rows, "segment", "risk_score", "churned")


def retrain_by_period(spark, root, first_month: date = date(2026, 1, 1), last_month: date = date(2026, 6, 1)):
    """A linear model per segment and month on all earlier data; publishes each version."""
    return jobs.retrain_by_period(_store(spark, root), _t(spark, root, "observations"), first_month, last_month)


def what_if(spark, root, name: str = LINEAR_MODEL, t1: datetime = datetime(2026, 2, 1),
            t2: datetime = datetime(2026, 6, 1)):
    """Each observation scored by two versions of a model, and the difference."""
    h = _history(spark, root)

    def version(t):
        found = reg.artifact_at(h, name, t)
        if found is None:
            return None, lin.linear_prediction(None, {})
        v, blob = found
        try:
            p = json.loads(blob.decode("utf-8"))
        except (UnicodeDecodeError, ValueError, AttributeError):
            return v, lin.linear_prediction(None, {})
        return v, lin.linear_prediction(p.get("intercept"), p.get("coefficients") or {})

    v1, p1 = version(t1)
    v2, p2 = version(t2)
    rows = feat.distinct_rows(_t(spark, root, "observations"))
    out = rows.select(
        "obs_id", F.lit(v1).cast("bigint").alias("version_t1"), F.lit(v2).cast("bigint").alias("version_t2"),
        p1.alias("pred_t1"), p2.alias("pred_t2"),
    )
    return out.withColumn("diff", F.col("pred_t2") - F.col("pred_t1"))


# ---------------------------------------------------------------------- jobs

def train_linear(spark, root):
    """Split, fit and publish the spend model; returns the test rows with predictions."""
    return jobs.train_linear(_store(spark, root), _t(spark, root, "observations"))


def train_cluster(spark, root):
    """Split, fit and publish the scaling recipe and clusters; returns scaled test rows with clusters."""
    return jobs.train_cluster(_store(spark, root), _t(spark, root, "observations"))


def train_churn(spark, root):
    """Fit and publish how likely an account leaves; returns the test rows with their likelihoods."""
    return jobs.train_likelihood(_store(spark, root), _t(spark, root, "observations"))


def retrain_if_better(spark, root):
    """Fit the spend model again and publish it only if it beats the current one on the same unseen rows."""
    return jobs.retrain_if_better(_store(spark, root), _t(spark, root, "observations"))


# One row per customer: balance, number of orders and what they came to.
CUSTOMER_ORDERS = """
SELECT c_custkey, c_nationkey, c_mktsegment, c_acctbal, coalesce(n_orders, 0) AS n_orders, coalesce(total_spend, 0) AS total_spend
FROM {customer} LEFT JOIN (
    SELECT o_custkey, count(*) AS n_orders, sum(o_totalprice) AS total_spend FROM {orders} GROUP BY o_custkey
) ON o_custkey = c_custkey
"""


def train_customer_segments(spark, root):
    """Cluster customers by balance and orders: scaling and clusters trained on the rows of a query."""
    store = _store(spark, root)
    tables = {name: spark.read.parquet(f"{root}/{name}.parquet") for name in ("customer", "orders")}
    return jobs.train_cluster(store, _query(spark, CUSTOMER_ORDERS, tables), "customer_scaling", "customer_segments",
                              key="c_custkey", drop=["c_nationkey", "c_mktsegment"])


def erase_subject(spark, root, account: str = SUBJECT_ACCOUNT):
    """Erase an account from observations and predictions; returns the model versions fitted on its data."""
    return erasure.erase_subject(_store(spark, root), account, fresh_dir(spark, "erasure"))


def retrain_without_subject(spark, root, account: str = SUBJECT_ACCOUNT):
    """Fit the current linear models that learned from an account again, without its data."""
    return erasure.retrain_without_subject(_store(spark, root), account)


def score_linear(spark, root):
    """Score all observations with the current linear model as one logged request; returns the stored rows."""
    return jobs.score_linear(_store(spark, root), _t(spark, root, "observations"))


# One row per account with the mean of each feature; repeated loads of an observation count once.
ACCOUNT_MEANS = r"""
SELECT account, avg(nanvl(tenure_months, NULL)) AS tenure_months, avg(nanvl(spend_monthly, NULL)) AS spend_monthly,
       avg(nanvl(visits_weekly, NULL)) AS visits_weekly, avg(nanvl(tickets_open, NULL)) AS tickets_open
FROM (SELECT DISTINCT obs_id, upper(btrim(account_key, ' \t\n\u000B\u000C\r')) AS account,
             tenure_months, spend_monthly, visits_weekly, tickets_open
      FROM {observations} WHERE observed_at >= TIMESTAMP_NTZ '2026-06-01 00:00:00')
GROUP BY account
"""


def score_query(spark, root, sql: str = ACCOUNT_MEANS, key: str = "account", recipe_name: str = CLUSTER_RECIPE,
                model_name: str = CLUSTER_MODEL, args: dict | None = None):
    """Scale and cluster what a caller's query over ``{observations}`` returns; returns the stored rows.

    ``key`` names the query's unique column, which is stored with each prediction. If the query or its scoring
    fails, the request log holds the error and no rows are returned.
    """
    observations = _t(spark, root, "observations")
    return jobs.score_cluster(_store(spark, root), lambda: _query(spark, sql, {"observations": observations}, args),
                              recipe_name, model_name, key=key, row_key=key, on_error="log")


def score_cluster(spark, root):
    """Scale and cluster all observations as one logged request; returns the stored rows."""
    return jobs.score_cluster(_store(spark, root), _t(spark, root, "observations"))


def score_in_batches(spark, root, size: int = 1000):
    """Score all observations as consecutive logged requests of ``size`` rows; one row per batch."""
    return jobs.score_in_batches(_store(spark, root), _t(spark, root, "observations"), size=size)


def assign_ids(spark, root):
    """New consecutive ids for the observations, continuing after the last prediction id."""
    from ..operators.ordered import with_positions

    obs = feat.distinct_rows(_t(spark, root, "observations"))
    last = _t(spark, root, "predictions").select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return with_positions(obs.select("obs_id", "observed_at"), ["observed_at", "obs_id"], name="new_id",
                          start=last).select("obs_id", "new_id")


def query_source(spark, root, account: str = SUBJECT_ACCOUNT, since: datetime = datetime(2026, 6, 1)):
    """Rows to score from a parameterised query over the observations."""
    configure(spark)
    return _query(
        spark,
        "SELECT * FROM {observations} WHERE account_key = :account AND observed_at >= CAST(:since AS TIMESTAMP_NTZ)",
        {"observations": read_table(spark, root, "observations")},
        {"account": account, "since": since.strftime("%Y-%m-%d %H:%M:%S.%f")},
    )


def fallback_source(spark, root, account: str = "AC-999999999", default_day: date = date(2026, 6, 30)):
    """The query's rows, or the default rows when the query returns nothing."""
    obs = _t(spark, root, "observations")
    query = obs.filter(F.col("account_key") == F.lit(account))
    default = obs.filter(F.to_date("observed_at") == F.lit(default_day))
    return _fallback(query, default)


# ---------------------------------------------------------------------- user code and streams

def apply_script(spark, root, name: str = LINEAR_MODEL):
    """User code scoring every distinct observation with the current linear model, in pandas batches."""
    from ..operators.script import apply_script as run, linear_score_script

    params = _params(spark, root, name) or {}
    rows = feat.distinct_rows(_t(spark, root, "observations"))
    cols = ["obs_id", *sorted((params.get("coefficients") or {}).keys())]
    return run(rows.select(*cols), linear_score_script, "obs_id BIGINT, prediction DOUBLE",
               {"intercept": params.get("intercept"), "coefficients": params.get("coefficients") or {}})


def score_stream(spark, root, name: str = LINEAR_MODEL):
    """Score observations as a stream, one logged request per micro-batch; returns the stored rows."""
    from ..sources.streams import read_stream
    from ..streaming.scoring import score_stream as run, stream_predictions

    store = _store(spark, root)
    run(read_stream(spark, root, "observations"), store, fresh_dir(spark, "checkpoint"), name)
    return stream_predictions(store)


def request_log_stream(spark, root):
    """The request log kept current from streams of begin and end calls."""
    from ..sources.streams import read_stream
    from ..streaming.ledger_streams import read_request_log, request_log_stream as run

    configure(spark)
    out = fresh_dir(spark, "request-log-stream")
    run(read_stream(spark, root, "request_begins"), read_stream(spark, root, "request_ends"), out,
        fresh_dir(spark, "checkpoint"))
    return read_request_log(spark, out)


def publication_stream(spark, root):
    """The registry kept current from a stream of publications."""
    from ..sources.streams import read_stream
    from ..streaming.ledger_streams import publication_stream as run, read_registry

    configure(spark)
    out = fresh_dir(spark, "registry-stream")
    run(read_stream(spark, root, "model_publications"), out, fresh_dir(spark, "checkpoint"))
    return read_registry(spark, out)


def request_workload_stream(spark, root):
    """Hourly requests opened per model, kept current from the stream of begin calls."""
    from ..sources.streams import read_stream
    from ..streaming.ledger_streams import read_request_workload, request_workload_stream as run

    configure(spark)
    out = fresh_dir(spark, "workload-stream")
    run(read_stream(spark, root, "request_begins"), out, fresh_dir(spark, "checkpoint"))
    return read_request_workload(spark, out)


# ---------------------------------------------------------------------- quarantines

def refused_publications(spark, root):
    """Publications the registry refuses, with the first rule each one breaks."""
    return reg.refused_publications(_t(spark, root, "model_publications")).select(
        "pub_id", "name", "published_at", "refusal"
    )


def unmatched_end_calls(spark, root):
    """End calls (one per call) for requests that were never begun."""
    return rq.unmatched_end_calls(_t(spark, root, "request_begins"), _t(spark, root, "request_ends")).select(
        "call_id", "log_id", "ended_at", "errors"
    )


def version_parameter_changes(spark, root):
    """Parameters that changed between consecutive readable versions of each model."""
    return reg.version_parameter_changes(_history(spark, root))


def score_cluster_refit(spark, root):
    """Cluster scoring in batch-refit mode: the batch is re-clustered from the stored centres before
    labels are stored, so a row's label depends on the rest of the batch."""
    return jobs.score_cluster(_store(spark, root), _t(spark, root, "observations"), mode="refit")


def missing_rows_by_model(spark, root):
    """Per model and day: prediction rows promised by logged ranges but not stored."""
    return rq.missing_rows_by_model(_log(spark, root), _t(spark, root, "predictions"))

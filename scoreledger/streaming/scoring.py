"""Score observations as they arrive; each micro-batch is one logged request.

Restarts and replays are safe without a state store:

* the stream's checkpoint resumes after the last finished micro-batch;
* every write of a batch goes to a folder named after the batch and attempt and happens at most once,
  so a replayed batch that already committed adds nothing;
* a batch whose request ended without error is skipped; one that crashed resumes its own attempt with
  the same request id and ids; one that ended with an error is retried as a new request;
* observations already scored by an earlier batch are skipped (anti-join on the scored keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.errors import exception_code, format_error
from ..functions.jsontext import features_json
from ..operators import features as feat, linear as lin
from ..operators.ordered import numbered_as_written
from ..operators.requests import covering_pairs, request_log
from ..plans.jobs import Clock, require_model, current_model, utc_now
from ..plans.store import LedgerStore
from ..sources.tables import DEFAULT_DESTINATION

ATTEMPTS = "stream_attempts"
ATTEMPTS_SCHEMA = "batch_id BIGINT, attempt BIGINT, log_id BIGINT, first_id BIGINT"
SCORED = "stream_scored_keys"
SCORED_SCHEMA = "obs_id BIGINT, batch_id BIGINT"


def _already_scored(store: LedgerStore, keys: DataFrame, batch_id: int) -> DataFrame:
    """Keys of this micro-batch that an earlier micro-batch scored.

    Adaptive execution broadcasts the batch's keys when it measures them to be small; the growing table of
    scored keys is then only scanned.
    """
    scored = store.read_appended(SCORED, schema=SCORED_SCHEMA).filter(F.col("batch_id") != batch_id).select("obs_id")
    return scored.join(keys, "obs_id", "left_semi")


def _attempt(store: LedgerStore, batch_id: int):
    """The latest attempt of a batch and the outcome of its request: None, 'open', 'ok' or 'error'."""
    rows = store.read_appended(ATTEMPTS, schema=ATTEMPTS_SCHEMA).filter(F.col("batch_id") == batch_id).collect()
    if not rows:
        return None, None
    last = max(rows, key=lambda r: r["attempt"])
    ends = store.read("request_ends").filter(F.col("log_id") == last["log_id"])
    won = ends.agg(F.max(F.struct("ended_at", "call_id", "errors")).alias("w")).collect()[0]["w"]
    outcome = "open" if won is None else ("error" if won["errors"] is not None else "ok")
    return last, outcome


def score_micro_batch(store: LedgerStore, batch: DataFrame, batch_id: int, name: str = "spend_forecast",
                      clock: Clock = utc_now) -> None:
    """Score one micro-batch as one logged request (see the module notes for replays)."""
    last, outcome = _attempt(store, batch_id)
    if outcome == "ok":
        return
    if last is None or outcome == "error":
        attempt = 0 if last is None else last["attempt"] + 1
        log_id = store.max_of("request_begins", "log_id") + 1
        first_id = store.max_of("predictions", "id")
        store.append_rows(ATTEMPTS, [(batch_id, attempt, log_id, first_id)], batch=f"{batch_id}-{attempt}",
                          schema=ATTEMPTS_SCHEMA)
    else:
        attempt, log_id, first_id = last["attempt"], last["log_id"], last["first_id"]
    tag = f"stream-{batch_id}-{attempt}"
    found = current_model(store, name)
    store.append_rows("request_begins", [(log_id, found[0] if found else None, DEFAULT_DESTINATION, clock())],
                      batch=tag)
    try:
        _, version, params = require_model(found, name)
        coefficients = params.get("coefficients") or {}
        rows = feat.distinct_rows(batch)
        rows = rows.join(_already_scored(store, rows.select("obs_id"), batch_id), "obs_id", "left_anti")
        scored = rows.select(
            "obs_id",
            lin.linear_prediction(params.get("intercept"), coefficients).alias("numeric_prediction"),
            F.lit(None).cast("string").alias("string_prediction"),
            features_json(list(coefficients)).alias("features"),
            F.to_json(F.struct(F.lit(version).alias("model_version"), F.lit(batch_id).alias("batch"))).alias("extra"),
            F.col("account_key").alias("row_key"),
        )
        ided = numbered_as_written(scored, "id", first_id, "scored")
        store.append("predictions", ided, batch=tag, sort_by="id")
        store.append(SCORED, ided.select("obs_id", F.lit(batch_id).cast("bigint").alias("batch_id")), batch=tag,
                     schema=SCORED_SCHEMA)
        lo, hi = store.read_appended("predictions", batch=tag).agg(F.min("id"), F.max("id")).collect()[0]
        errors = None
    except Exception as exc:
        lo = hi = None
        errors = format_error(exception_code(exc), str(exc))
        _close(store, log_id, lo, hi, clock(), errors, tag)
        raise
    _close(store, log_id, lo, hi, clock(), errors, tag)


def _close(store, log_id, lo, hi, at, errors, tag):
    call_id = store.max_of("request_ends", "call_id") + 1
    store.append_rows("request_ends", [(call_id, log_id, lo, hi, at, errors)], batch=f"{tag}-end")


def score_stream(stream: DataFrame, store: LedgerStore, checkpoint: str, name: str = "spend_forecast",
                 clock: Clock = utc_now, available_now: bool = True):
    """Start the scoring stream; with ``available_now`` it processes what has arrived and stops."""
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: score_micro_batch(store, df, bid, name, clock)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_predictions(store: LedgerStore) -> DataFrame:
    """Predictions written by the stream whose request ended without error.

    Only the stream's own requests (those in its attempts table) are considered, and rows are tied
    to them with the bucketed range join.
    """
    own = store.read_appended(ATTEMPTS, schema=ATTEMPTS_SCHEMA).select("log_id")
    log = request_log(store.read_appended("request_begins"), store.read_appended("request_ends"))
    ok = log.join(own, "log_id", "left_semi").filter(F.col("status") == "ok").select(
        "destination_table", "earliest_destination_id", "latest_destination_id"
    )
    preds = store.read_appended("predictions")
    return covering_pairs(ok, preds).select(*preds.columns)

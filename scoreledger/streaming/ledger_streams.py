"""The request log, the model registry and hourly workload kept current from streams of calls.

Each micro-batch writes into a folder named after its batch id, at most once, so a replayed batch
changes nothing; the readers below give the current state from those folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import registry as reg
from ..operators.requests import request_log
from ..plans.store import write_once


def _read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(path)


def _latest(df: DataFrame, key: list[str]) -> DataFrame:
    """The row of each key from the latest batch (partial aggregation per task)."""
    cols = [c for c in df.columns if c not in key]
    return df.groupBy(*key).agg(F.max_by(F.struct(*cols), "batch_id").alias("r")).select(*key, "r.*").drop("batch_id")


def _run(df: DataFrame, handler, checkpoint: str, available_now: bool, mode: str = "append"):
    writer = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# ---------------------------------------------------------------------- request log

LOG_SCHEMA = (
    "log_id BIGINT, model_id BIGINT, destination_table STRING, earliest_destination_id BIGINT, "
    "latest_destination_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, errors STRING, status STRING, "
    "n_rows BIGINT, duration_ms BIGINT, batch_id BIGINT"
)


def call_events(begins: DataFrame, ends: DataFrame) -> DataFrame:
    """Begin and end calls as one stream of per-request partial states."""
    b = begins.select(
        "log_id", F.struct("model_id", "destination_table", "started_at").alias("b"),
        F.lit(None).cast("struct<ended_at: timestamp_ntz, call_id: bigint, earliest_destination_id: bigint, "
                         "latest_destination_id: bigint, errors: string>").alias("e"),
    )
    e = ends.select(
        "log_id", F.lit(None).cast("struct<model_id: bigint, destination_table: string, started_at: timestamp_ntz>").alias("b"),
        F.struct("ended_at", "call_id", "earliest_destination_id", "latest_destination_id", "errors").alias("e"),
    )
    return b.unionByName(e)


def _merge(states: DataFrame) -> DataFrame:
    """Merge partial states: the begin, and the end call with the greatest (ended_at, call_id)."""
    return states.groupBy("log_id").agg(F.max("b").alias("b"), F.max("e").alias("e"))


def _as_log(merged: DataFrame) -> DataFrame:
    begun = merged.filter(F.col("b").isNotNull())
    begins = begun.select("log_id", "b.*")
    ends = begun.filter(F.col("e").isNotNull()).select("log_id", "e.*")
    return request_log(begins, ends)


def request_log_batch(merged: DataFrame, batch_id: int, out_root: str) -> None:
    """Write the log rows of the requests a micro-batch changed (merged state from the stream)."""
    write_once(_as_log(merged).withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{out_root}/log/batch={batch_id}")


def request_log_stream(begins: DataFrame, ends: DataFrame, out_root: str, checkpoint: str, available_now: bool = True):
    """Keep the request log current from streams of begin and end calls.

    The merge is a streaming aggregation per log_id (the begin, and the end call with the greatest
    (ended_at, call_id)), held in Structured Streaming's state store; in update mode each micro-batch
    sees only the requests it changed and writes their log rows. End calls that arrive before their
    begin wait in the state and appear once the begin arrives; repeated deliveries change nothing.
    """
    merged = _merge(call_events(begins, ends))
    return _run(merged, lambda df, bid: request_log_batch(df, bid, out_root), checkpoint, available_now, mode="update")


def read_request_log(spark: SparkSession, out_root: str) -> DataFrame:
    """The current request log: each request's row from the latest batch that touched it."""
    return _latest(_read_parts(spark, f"{out_root}/log", LOG_SCHEMA), ["log_id"])


# ---------------------------------------------------------------------- registry

FEED_SCHEMA = (
    "pub_id BIGINT, name STRING, model BINARY, training_observations BIGINT, test_observations BIGINT, "
    "key_metric STRING, key_metric_value DOUBLE, metrics STRING, info STRING, published_at TIMESTAMP_NTZ"
)
_STAMP = "published_at: TIMESTAMP_NTZ, pub_id: BIGINT"
CHANGES_SCHEMA = (
    f"name_key STRING, n BIGINT, first STRUCT<{_STAMP}, name: STRING>, latest STRUCT<{_STAMP}, model: BINARY, "
    "training_observations: BIGINT, test_observations: BIGINT, key_metric: STRING, key_metric_value: DOUBLE, metrics: STRING, info: STRING>"
)


def publication_batch(pubs: DataFrame, batch_id: int, out_root: str) -> None:
    """Quarantine refused publications, append valid ones to the history feed, and note what they change.

    A micro-batch writes one row for each model it names and reads nothing else, however long the history
    is. Ids and version numbers depend on stamps, not arrival, and follow when the changes are put together.
    """
    checked = reg.validate_publications(pubs)
    feed = f"{out_root}/history_feed/batch={batch_id}"
    write_once(checked.filter(F.col("refusal").isNull()).drop("refusal", "name_key"), feed)
    write_once(checked.filter(F.col("refusal").isNotNull()).drop("name_key"), f"{out_root}/quarantine/batch={batch_id}")
    valid = _read_parts(pubs.sparkSession, feed, FEED_SCHEMA)
    write_once(reg.registry_changes(valid), f"{out_root}/registry_changes/batch={batch_id}")


def publication_stream(pubs: DataFrame, out_root: str, checkpoint: str, available_now: bool = True):
    return _run(pubs, lambda df, bid: publication_batch(df, bid, out_root), checkpoint, available_now)


def read_registry(spark: SparkSession, out_root: str) -> DataFrame:
    """The current registry, put together from the changes of all batches."""
    return reg.merge_changes(_read_parts(spark, f"{out_root}/registry_changes", CHANGES_SCHEMA)).drop("name_key")


def read_model_history(spark: SparkSession, out_root: str) -> DataFrame:
    return reg.model_history(_read_parts(spark, f"{out_root}/history_feed", FEED_SCHEMA)).drop("name_key")


# ---------------------------------------------------------------------- workload

COUNTS_SCHEMA = "model_id BIGINT, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, n_requests BIGINT, batch_id BIGINT"


def hourly_request_counts(begins: DataFrame) -> DataFrame:
    """Requests opened per model and clock hour, as a stateful streaming aggregation.

    No watermark is set, so no begin is ever dropped as late; the state holds one count per model and
    hour seen.
    """
    return begins.groupBy("model_id", F.window("started_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_requests")
    ).select("model_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_requests")


def request_workload_stream(begins: DataFrame, out_root: str, checkpoint: str, available_now: bool = True):
    counts = hourly_request_counts(begins)

    def handle(df, bid):
        write_once(df.withColumn("batch_id", F.lit(bid).cast("bigint")), f"{out_root}/counts/batch={bid}")

    return _run(counts, handle, checkpoint, available_now, mode="update")


def read_request_workload(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest running count of each model and hour."""
    return _latest(_read_parts(spark, f"{out_root}/counts", COUNTS_SCHEMA), ["model_id", "window_start"]).select(
        "model_id", "window_start", "window_end", "n_requests"
    )



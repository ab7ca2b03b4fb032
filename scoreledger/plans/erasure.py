"""Erasing one account from append-only tables, and from the models that learned from it.

Files are never changed in place. Erasure reads the files that hold the account, writes their other rows anew,
and lists which files make up the table from then on. The replaced files still hold the account, so whoever runs the
erasure deletes them once nothing reads them any more; their paths are listed for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.artifacts import linear_artifact_column
from ..functions.keys import account_key, ntz
from ..operators import registry as reg, training
from ..operators.ordered import with_positions
from ..sources.tables import SCHEMAS
from .jobs import Clock, run_info, utc_now
from .store import LedgerStore

FILES = "table_name STRING, path STRING, n_rows BIGINT, n_lost BIGINT"


def erase_rows(store: LedgerStore, table: str, key: str, account: str, out: str) -> None:
    """Write ``table`` without the account's rows: ``out/<table>/rows`` and the list of files ``out/<table>/files``.

    Each file is listed with its rows and how many of them were the account's. Files without any are kept as they
    are; only the others are read and written again. All other rows keep every value, ids included.
    """
    mine = F.coalesce(account_key(key) == F.lit(account), F.lit(False))
    listed = None
    for part in store.parts(table):
        files = part.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(mine).alias("n_lost"))
        listed = files if listed is None else listed.unionByName(files)
    spark = store.spark
    if listed is None:
        listed = spark.createDataFrame([], "path STRING, n_rows BIGINT, n_lost BIGINT")
    listed.select(F.lit(table).alias("table_name"), "path", "n_rows", "n_lost").coalesce(1).write.parquet(f"{out}/{table}/files")
    replaced = [r["path"] for r in erased_files(spark, out, table).where("n_lost > 0").collect()]  # one short row per file
    rows = spark.read.schema(SCHEMAS[table]).parquet(*replaced) if replaced else spark.createDataFrame([], SCHEMAS[table])
    rows.where(~mine).write.parquet(f"{out}/{table}/rows")


def erased_files(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The files that ``table`` had before the erasure; those with ``n_lost`` above 0 are replaced."""
    return spark.read.schema(FILES).parquet(f"{out}/{table}/files")


def read_after_erasure(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The table as it is after the erasure: the files kept and the rows written anew."""
    kept = [r["path"] for r in erased_files(spark, out, table).where("n_lost = 0").collect()]
    return spark.read.schema(SCHEMAS[table]).parquet(f"{out}/{table}/rows", *kept)


def erase_subject(store: LedgerStore, account: str, out: str) -> DataFrame:
    """Erase an account from observations and predictions; return the model versions that were fitted on its data.

    ``account`` is compared with trimmed, upper-cased keys. How many rows each table lost is written to ``out/losses``.
    """
    erase_rows(store, "observations", "account_key", account, out)
    erase_rows(store, "predictions", "row_key", account, out)
    both = erased_files(store.spark, out, "observations").unionByName(erased_files(store.spark, out, "predictions"))
    both.groupBy("table_name").agg(
        F.sum("n_rows").alias("n_before"), F.sum("n_lost").alias("n_lost"), F.count_if(F.col("n_lost") > 0).alias("files_replaced")
    ).coalesce(1).write.parquet(f"{out}/losses")
    return training.versions_fitted_on(store.read("training_rows"), _own(store, account), reg.model_history(store.read("model_publications")))


def _own(store: LedgerStore, account: str) -> DataFrame:
    return store.read("observations").where(account_key("account_key") == F.lit(account)).select("obs_id")


def retrain_without_subject(store: LedgerStore, account: str, clock: Clock = utc_now) -> DataFrame:
    """Fit every current linear model that learned from the account again without its rows, and publish the new versions.

    Returns one row per model and term (NULL for the intercept) with the old and the new value. A model whose new
    coefficients aren't unique keeps its version, and its new values are NULL.
    """
    refitted = training.refit_without(
        store.read("training_rows"), _own(store, account), store.read("observations"), reg.model_history(store.read("model_publications"))
    )
    batch = f"refit-{store.max_of('model_publications', 'pub_id') + 1}"
    new = with_positions(refitted.where("intercept IS NOT NULL"), ["pub_id"], name="new_pub_id", start=store.max_of("model_publications", "pub_id"))
    terms = F.transform(F.map_entries("old"), lambda e: F.struct(
        e["key"].alias("term"), e["value"].alias("old_value"), F.try_element_at("coefficients", e["key"]).alias("new_value")))
    intercept = F.array(F.struct(F.lit(None).cast("string").alias("term"), F.col("old_intercept").alias("old_value"), F.col("intercept").alias("new_value")))
    result = refitted.select("id", "pub_id", "n_rows", F.inline(F.concat(intercept, terms))).select("id", "pub_id", "term", "n_rows", "old_value", "new_value")
    store.append("model_publications", new.select(
        F.col("new_pub_id").alias("pub_id"), "name", linear_artifact_column("spend_next", "intercept", "coefficients").alias("model"),
        F.col("n_rows").alias("training_observations"), F.lit(0).alias("test_observations"), F.lit("r.squared").alias("key_metric"),
        F.col("r_squared").alias("key_metric_value"), F.lit(None).alias("metrics"),
        F.lit(run_info(0, reason="fitted without an erased account")).alias("info"), ntz(clock()).alias("published_at"),
    ), batch=batch)
    return result

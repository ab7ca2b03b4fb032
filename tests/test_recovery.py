"""Retries and failures: nothing is stored twice, nothing goes unlogged, nothing disappears."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from scoreledger import session
from scoreledger.functions.keys import account_key
from scoreledger.operators.linear import retrain_by_period
from scoreledger.plans import jobs
from scoreledger.plans.store import LedgerStore, write_once


@pytest.fixture
def store(spark, data_root, tmp_path):
    return LedgerStore(spark, str(tmp_path / "store"), base=f"{data_root}/sf0.001")


def test_replay_without_success_marker_adds_nothing(spark, store, tmp_path):
    rows = spark.createDataFrame([(1, 5, "t", None)], "log_id bigint, model_id bigint, destination_table string, started_at timestamp_ntz")
    for _ in range(2):
        path = store.append("request_begins", rows, batch="one")
        if os.path.exists(f"{path}/_SUCCESS"):
            os.remove(f"{path}/_SUCCESS")
    assert store.read_appended("request_begins").count() == 1
    folder = str(tmp_path / "stream" / "batch=0")
    write_once(rows, folder)
    write_once(rows, folder)
    assert spark.read.parquet(folder).count() == 1


def test_unfinished_write_is_not_read(spark, store):
    rows = spark.createDataFrame([(1, 5, "t", None)], "log_id bigint, model_id bigint, destination_table string, started_at timestamp_ntz")
    rows.write.parquet(f"{store.table_dir('request_begins')}/_writing-crashed")
    assert store.read_appended("request_begins").count() == 0


def test_load_with_every_row_rejected_is_empty(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/sf0.001/observations.parquet")
    rule = {"rule_id": 1, "suite": "inputs", "target_table": "observations", "target_column": "account_key", "rule_kind": "equals", "argument": "nobody"}
    clean = jobs.load_observations(raw, [rule], str(tmp_path / "load"))
    assert clean.columns == raw.columns and clean.count() == 0


def test_segment_without_usable_rows_keeps_its_months(spark):
    rows = spark.createDataFrame([("a", date(2026, 1, 5), 1.0, 2.0), ("a", date(2026, 1, 6), 2.0, 4.0), ("b", date(2026, 1, 5), None, 1.0)], "g string, at date, x double, y double")
    out = {(r["g"], r["month"].month): r["n_rows"] for r in retrain_by_period(rows, "g", "at", "y", "x", date(2026, 1, 1), date(2026, 2, 1)).collect()}
    assert out == {("a", 1): 2, ("a", 2): 2, ("b", 1): 0, ("b", 2): 0}


def test_batch_scoring_logs_its_failures(spark, store, monkeypatch):
    raw = spark.read.parquet(f"{store.base}/observations.parquet").limit(50)
    with pytest.raises(LookupError):
        jobs.score_in_batches(store, raw, name="no such model")
    assert [bool(r["errors"]) for r in store.read_appended("request_ends").collect()] == [True]
    append = store.append

    def full(name, *args, **kwargs):
        if name == "predictions":
            raise OSError("disk full")
        return append(name, *args, **kwargs)

    monkeypatch.setattr(store, "append", full)
    with pytest.raises(OSError):
        jobs.score_in_batches(store, raw, size=20)
    opened = store.read_appended("request_begins").select("log_id")
    closed = store.read_appended("request_ends").where(F.col("errors").contains("disk full")).select("log_id")
    assert closed.count() >= 2 and opened.join(store.read_appended("request_ends"), "log_id", "left_anti").count() == 0


def test_account_keys_lose_all_outer_white_space(spark):
    assert spark.range(1).select(account_key(F.lit("\t ac-1 \r\n"))).first()[0] == "AC-1"


def test_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.work_dir(Session)

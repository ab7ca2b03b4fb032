"""Properties that hold whatever the data: splits, ids, clusters, failures and replays."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from scoreledger.operators import features, kmeans, registry
from scoreledger.operators.ordered import with_positions
from scoreledger.plans import jobs, reports
from scoreledger.plans.store import LedgerStore
from scoreledger.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def test_split_is_disjoint_complete_and_partition_independent(spark, root):
    obs = read_table(spark, root, "observations")
    a = {r["obs_id"]: r["part"] for r in features.train_test_split(obs).collect()}
    b = {r["obs_id"]: r["part"] for r in features.train_test_split(obs.repartition(13)).collect()}
    assert a == b
    n = obs.select("obs_id").distinct().count()
    assert len(a) == n and sum(p == "train" for p in a.values()) == int(0.75 * n)


def test_positions_are_dense_and_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"))
    one = {r["k"]: r["position"] for r in with_positions(df.coalesce(1), ["k"], start=100).collect()}
    many = {r["k"]: r["position"] for r in with_positions(df.repartition(17), ["k"], start=100, partitions=11).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(101, 5101))
    ordered = [one[k] for k in sorted(one)]
    assert ordered == sorted(ordered)


def test_positions_of_empty_input(spark):
    assert with_positions(spark.range(0).select("id"), ["id"]).count() == 0


def _fixed_point(rows, cols, centres, sizes):
    """Each centre is the mean of the rows nearest to it, and sizes add up."""
    table = kmeans.cluster_table(rows, cols, centres).orderBy("cluster").collect()
    for r, c in zip(table, centres):
        for got, want in zip(r["centre"], c):
            assert got == pytest.approx(want, rel=1e-6, abs=1e-9)
    assert sum(r["size"] for r in table) == sizes


def test_kmeans_fit_reaches_a_fixed_point(spark, root):
    out = reports.kmeans_fit(spark, root).orderBy("cluster").collect()
    assert [r["cluster"] for r in out] == [1, 2, 3] and all(r["size"] > 0 for r in out)
    rows = reports._scaled_observations(spark, root, finite_only=True)
    centres = [r["centre"] for r in out]
    _fixed_point(rows, features.ACCOUNT_FEATURES, centres, rows.count())


def test_kmeans_refit_from_stored_centres_is_deterministic(spark, root):
    a = {r["obs_id"]: r["cluster"] for r in reports.kmeans_refit(spark, root).collect()}
    b = {r["obs_id"]: r["cluster"] for r in reports.kmeans_refit(spark, root).collect()}
    assert a == b and set(a.values()) <= {1, 2, 3}


def _clock(t):
    return lambda: t


def test_train_cluster_publishes_two_models_at_one_stamp(spark, root, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "ledger"), base=root)
    stamp = datetime(2026, 7, 1)
    out = jobs.train_cluster(store, read_table(spark, root, "observations"), clock=_clock(stamp))
    new = store.read_appended("model_publications").orderBy("pub_id").collect()
    assert [r["name"] for r in new] == ["acct_scaling", "acct_segments"]
    assert {r["published_at"] for r in new} == {stamp}
    assert new[0]["training_observations"] == new[1]["training_observations"]
    assert new[0]["metrics"] is None and new[1]["key_metric"] == "tot.withinss"
    assert json.loads(new[1]["metrics"])["tot.withinss"] == pytest.approx(new[1]["key_metric_value"])
    centres = json.loads(new[1]["model"])["centers"]
    scale = json.loads(new[0]["model"])["scale"]
    split = features.with_split(read_table(spark, root, "observations"))
    train = features.finite_rows(split.filter("part = 'train'"), features.ACCOUNT_FEATURES)
    scaled = features.recipe_apply(train, scale, features.ACCOUNT_FEATURES, keep=["obs_id"])
    _fixed_point(scaled, features.ACCOUNT_FEATURES, centres, scaled.count())
    assert out.count() == new[1]["test_observations"]


def test_score_linear_logs_one_request_and_continues_ids(spark, root, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "ledger"), base=root)
    last = read_table(spark, root, "predictions").agg(F.max("id")).collect()[0][0]
    out = jobs.score_linear(store, read_table(spark, root, "observations"), clock=_clock(datetime(2026, 7, 2)))
    ids = sorted(r["id"] for r in out.collect())
    n = read_table(spark, root, "observations").select("obs_id").distinct().count()
    assert ids == list(range(last + 1, last + n + 1))
    begins = store.read_appended("request_begins").collect()
    ends = store.read_appended("request_ends").collect()
    assert len(begins) == 1 and len(ends) == 1
    assert (ends[0]["earliest_destination_id"], ends[0]["latest_destination_id"]) == (last + 1, last + n)
    assert begins[0]["destination_table"] == "ledger.predictions"


def test_missing_model_is_logged_as_failed_request(spark, root, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "ledger"), base=root)
    with pytest.raises(LookupError):
        jobs.score_linear(store, read_table(spark, root, "observations"), name="no_such_model")
    b = store.read_appended("request_begins").collect()
    e = store.read_appended("request_ends").collect()
    assert b[0]["model_id"] is None
    assert e[0]["earliest_destination_id"] is None and e[0]["errors"].startswith("LookupError-|-")
    assert store.read_appended("predictions").count() == 0


def test_stream_replay_adds_no_rows(spark, root, tmp_path):
    from scoreledger.streaming.scoring import score_micro_batch, stream_predictions

    store = LedgerStore(spark, str(tmp_path / "ledger"), base=root)
    obs = read_table(spark, root, "observations")
    first, second = obs.filter("obs_id % 2 = 0"), obs
    score_micro_batch(store, first, 0)
    score_micro_batch(store, first, 0)
    score_micro_batch(store, second, 1)
    preds = stream_predictions(store)
    n = obs.select("obs_id").distinct().count()
    assert preds.count() == n and preds.select("id").distinct().count() == n
    assert store.read_appended("request_begins").count() == 2


def test_stream_restart_resumes_from_checkpoint(spark, root, tmp_path):
    from scoreledger.sources.streams import read_stream
    from scoreledger.streaming.scoring import score_stream, stream_predictions

    src = tmp_path / "incoming"
    obs = read_table(spark, root, "observations")
    obs.filter("obs_id % 3 = 0").write.parquet(str(src / "observations.parquet" / "part=a"))
    store = LedgerStore(spark, str(tmp_path / "ledger"), base=root)
    ck = str(tmp_path / "ck")
    score_stream(read_stream(spark, str(src), "observations"), store, ck)
    obs.write.parquet(str(src / "observations.parquet" / "part=b"))
    score_stream(read_stream(spark, str(src), "observations"), store, ck)
    score_stream(read_stream(spark, str(src), "observations"), store, ck)
    n = obs.select("obs_id").distinct().count()
    assert stream_predictions(store).count() == n
    assert store.read_appended("request_begins").count() == 2


def test_request_log_stream_applies_early_end_calls(spark, root, tmp_path):
    from scoreledger.operators.requests import request_log
    from scoreledger.sources.streams import read_stream
    from scoreledger.streaming.ledger_streams import read_request_log, request_log_stream

    b, e = read_table(spark, root, "request_begins"), read_table(spark, root, "request_ends")
    src = tmp_path / "src"
    e.write.parquet(str(src / "request_ends.parquet" / "part=0"))
    b.limit(0).write.parquet(str(src / "request_begins.parquet" / "part=0"))
    out, ck = str(tmp_path / "log"), str(tmp_path / "ck")
    request_log_stream(read_stream(spark, str(src), "request_begins"), read_stream(spark, str(src), "request_ends"), out, ck)
    assert read_request_log(spark, out).count() == 0
    b.write.parquet(str(src / "request_begins.parquet" / "part=1"))
    request_log_stream(read_stream(spark, str(src), "request_begins"), read_stream(spark, str(src), "request_ends"), out, ck)
    request_log_stream(read_stream(spark, str(src), "request_begins"), read_stream(spark, str(src), "request_ends"), out, ck)
    got = read_request_log(spark, out)
    want = request_log(b, e).select(*got.columns)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_publish_refuses_out_of_order_stamp(spark, root, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "ledger"), base=root)
    with pytest.raises(ValueError):
        jobs.publish(store, [{"name": "spend_forecast", "model": b"{}"}], clock=_clock(datetime(2025, 1, 1)))
    h = registry.model_history(store.read("model_publications"))
    assert h.count() == registry.model_history(read_table(spark, root, "model_publications")).count()


def _feed_in_parts(spark, df, folder, order_col, parts=3, descending=True):
    """Write a table as several files, newest rows first, to arrive out of order."""
    ordered = df.orderBy(F.col(order_col).desc() if descending else F.col(order_col))
    rows = ordered.collect()
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part={i}")


def test_publication_stream_out_of_order_equals_batch_registry(spark, root, tmp_path):
    from scoreledger.sources.streams import read_stream
    from scoreledger.streaming.ledger_streams import publication_stream, read_registry

    pubs = read_table(spark, root, "model_publications")
    src = tmp_path / "src"
    _feed_in_parts(spark, pubs, str(src / "model_publications.parquet"), "published_at")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    publication_stream(read_stream(spark, str(src), "model_publications"), out, ck)
    publication_stream(read_stream(spark, str(src), "model_publications"), out, ck)
    cols = ["id", "name", "version", "sys_start", "key_metric_value"]
    got = sorted(tuple(r) for r in read_registry(spark, out).select(*cols).collect())
    want = sorted(tuple(r) for r in registry.current_registry(registry.model_history(pubs)).select(*cols).collect())
    assert got == want


def test_late_publication_changes_only_its_own_model(spark, tmp_path):
    from datetime import datetime

    from scoreledger.streaming.ledger_streams import FEED_SCHEMA, publication_batch, read_registry

    def publish(batch, *pubs):
        rows = [(n, name, blob, 1, 1, None, None, None, info, datetime(2026, 1, day)) for n, name, blob, info, day in pubs]
        publication_batch(spark.createDataFrame(rows, FEED_SCHEMA), batch, str(tmp_path))
        return {r["id"]: (r["name"], bytes(r["model"]), r["version"], r["sys_start"].day) for r in read_registry(spark, str(tmp_path)).collect()}

    assert publish(0, (1, "spend", b"a", None, 5), (2, "churn", b"b", None, 6)) == {1: ("spend", b"a", 1, 5), 2: ("churn", b"b", 1, 6)}
    # Stamped before everything else: it is the first version of its model, which now comes first.
    late = {1: ("Churn ", b"b", 2, 6), 2: ("spend", b"a", 1, 5)}
    assert publish(1, (3, "Churn ", b"c", None, 1), (4, "spend", b"d", "not json", 9)) == late
    changed = spark.read.parquet(f"{tmp_path}/registry_changes/batch=1").select("name_key").collect()
    assert [r["name_key"] for r in changed] == ["churn"]
    # A batch that is delivered again adds nothing, and one without valid publications changes nothing.
    assert publish(1, (3, "Churn ", b"c", None, 1)) == late
    assert publish(2, (5, None, b"e", None, 2)) == late


def test_workload_stream_counts_late_begins(spark, root, tmp_path):
    from scoreledger.sources.streams import read_stream
    from scoreledger.streaming.ledger_streams import read_request_workload, request_workload_stream

    begins = read_table(spark, root, "request_begins")
    src = tmp_path / "src"
    _feed_in_parts(spark, begins, str(src / "request_begins.parquet"), "started_at", parts=4)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    request_workload_stream(read_stream(spark, str(src), "request_begins"), out, ck)
    got = {(r["model_id"], r["window_start"]): r["n_requests"] for r in read_request_workload(spark, out).collect()}
    want = {
        (r["model_id"], r["h"]): r["n"]
        for r in begins.groupBy("model_id", F.date_trunc("hour", "started_at").alias("h")).count()
        .withColumnRenamed("count", "n").collect()
    }
    assert got == want


def test_request_log_stream_equals_batch_log(spark, root, tmp_path):
    from scoreledger.operators.requests import request_log
    from scoreledger.sources.streams import read_stream
    from scoreledger.streaming.ledger_streams import read_request_log, request_log_stream

    b, e = read_table(spark, root, "request_begins"), read_table(spark, root, "request_ends")
    src = tmp_path / "src"
    _feed_in_parts(spark, b, str(src / "request_begins.parquet"), "started_at", parts=2, descending=False)
    _feed_in_parts(spark, e, str(src / "request_ends.parquet"), "ended_at", parts=3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    request_log_stream(read_stream(spark, str(src), "request_begins"), read_stream(spark, str(src), "request_ends"), out, ck)
    got = read_request_log(spark, out)
    want = request_log(b, e).select(*got.columns)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_approximate_distinct_accounts_within_five_percent(spark, root):
    from scoreledger.functions.keys import account_key, utc_day

    approx = {(r["model_id"], r["day"]): r["n_accounts"] for r in reports.approx_distinct_accounts(spark, root).collect()}
    pairs = reports.request_predictions(spark, root)
    exact = {
        (r["model_id"], r["day"]): r["n"]
        for r in pairs.groupBy("model_id", utc_day("started_at").alias("day"))
        .agg(F.count_distinct(account_key("row_key")).alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_approximate_quantiles_within_rank_error(spark, root):
    obs = features.distinct_rows(read_table(spark, root, "observations"))
    out = reports.approx_feature_quantiles(spark, root).collect()
    assert len(out) == 12
    for r in out:
        col = F.col(r["feature"])
        vals = obs.filter(col.isNotNull() & ~F.isnan(col))
        n = vals.count()
        at_or_below = vals.filter(col <= r["value"]).count()
        assert abs(at_or_below - r["q"] * n) <= 0.01 * n, (r["feature"], r["q"])


def test_refit_scoring_stores_the_batch_refit_labels(spark, root, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "ledger"), base=root)
    obs = read_table(spark, root, "observations")
    stored = jobs.score_cluster(store, obs, mode="refit", clock=_clock(datetime(2026, 7, 3)))
    keys = features.distinct_rows(obs).select("obs_id", "account_key")
    by_key = {r["id"]: r["numeric_prediction"] for r in stored.collect()}
    assert len(by_key) == keys.count()
    refit = {r["obs_id"]: r["cluster"] for r in reports.kmeans_refit(spark, root).collect()}
    last = read_table(spark, root, "predictions").agg(F.max("id")).collect()[0][0]
    ordered = [r["obs_id"] for r in keys.orderBy("obs_id").collect()]
    for pos, obs_id in enumerate(ordered, start=1):
        label = by_key[last + pos]
        if obs_id in refit:
            assert label == refit[obs_id]
        else:
            assert label is None


def test_periods_never_overlap_and_one_is_open(spark, root):
    h = registry.model_history(read_table(spark, root, "model_publications")).collect()
    by_id = {}
    for r in h:
        by_id.setdefault(r["id"], []).append(r)
    for versions in by_id.values():
        versions.sort(key=lambda r: r["version"])
        assert sum(r["sys_end"] is None for r in versions) == 1
        assert versions[-1]["sys_end"] is None
        for a, b in zip(versions, versions[1:]):
            assert a["sys_end"] == b["sys_start"] and a["sys_start"] <= a["sys_end"]


def test_within_cluster_sum_never_rises_across_rounds(spark):
    df = spark.range(400).select(
        F.col("id").alias("obs_id"), (F.rand(1) * 10).alias("x"), (F.rand(2) * 10 + (F.col("id") % 3) * 8).alias("y")
    )
    rows = kmeans._usable(df, ["x", "y"], "obs_id")
    start = [[0.0, 0.0], [1.0, 1.0], [2.0, 2.0]]
    totals = []
    for n in range(1, 7):
        centres, _ = kmeans.lloyd(rows, ["x", "y"], start, max_assignments=n)
        totals.append(kmeans.kmeans_metrics(rows, ["x", "y"], centres).collect()[0]["tot_withinss"])
    assert all(b <= a + 1e-9 for a, b in zip(totals, totals[1:]))


def test_audit_reproduces_stored_predictions(spark, root, tmp_path):
    from scoreledger.operators.audit import decision_audit
    from scoreledger.operators.requests import request_log

    store = LedgerStore(spark, str(tmp_path / "ledger"), base=root)
    jobs.score_linear(store, read_table(spark, root, "observations"), clock=_clock(datetime(2026, 7, 4)))
    log = request_log(store.read("request_begins"), store.read("request_ends"))
    history = registry.model_history(store.read("model_publications"))
    audit = decision_audit(log, store.read_appended("predictions"), history)
    params = {
        (r["id"], r["version"]): json.loads(bytes(r["model"]).decode("utf-8"))
        for r in history.filter(F.col("name_key") == "spend_forecast").collect()
    }
    rows = audit.collect()
    assert rows
    for r in rows:
        p = params[(r["model_id"], r["version"])]
        x = json.loads(r["features"])["spend_monthly"]
        if x is None:
            assert r["numeric_prediction"] is None
        else:
            want = p["intercept"] + p["coefficients"]["spend_monthly"] * x
            assert r["numeric_prediction"] == pytest.approx(want, rel=1e-12)


def test_missing_input_column_is_logged_as_failed_request(spark, root, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "ledger"), base=root)
    obs = read_table(spark, root, "observations").drop("spend_monthly")
    with pytest.raises(Exception):
        jobs.score_linear(store, obs, clock=_clock(datetime(2026, 7, 5)))
    ends = store.read_appended("request_ends").collect()
    assert len(ends) == 1 and ends[0]["earliest_destination_id"] is None
    assert ends[0]["errors"].endswith("-|-") and "-|-" in ends[0]["errors"][:-3]
    assert store.read_appended("predictions").count() == 0


def test_user_script_scoring_equals_built_in_scoring(spark, root):
    script = {r["obs_id"]: r["prediction"] for r in reports.apply_script(spark, root).collect()}
    built_in = {r["obs_id"]: r["spend_next_pred"] for r in reports.linear_predict(spark, root).collect()}
    assert script.keys() == built_in.keys()
    for k, v in built_in.items():
        assert (v is None and script[k] is None) or script[k] == pytest.approx(v, rel=1e-12)


def test_unreadable_artifact_is_logged_as_failed_request(spark, root, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "ledger"), base=root)
    # A made-up opaque artifact published as the current linear model.
    jobs.publish(store, [{"name": "spend_forecast", "model": b"\x89opaque"}], clock=_clock(datetime(2026, 7, 6)))
    with pytest.raises(ValueError):
        jobs.score_linear(store, read_table(spark, root, "observations"), clock=_clock(datetime(2026, 7, 7)))
    b = store.read_appended("request_begins").collect()
    e = store.read_appended("request_ends").collect()
    assert b[0]["model_id"] is not None
    assert e[0]["errors"].startswith("ValueError-|-") and e[0]["latest_destination_id"] is None


def test_retraining_publishes_a_version_per_segment_and_month(spark, root, tmp_path):
    from datetime import date

    store = LedgerStore(spark, str(tmp_path / "ledger"), base=root)
    fits = jobs.retrain_by_period(store, read_table(spark, root, "observations"), date(2026, 1, 1), date(2026, 6, 1))
    pubs = store.read_appended("model_publications").orderBy("pub_id").collect()
    assert len(pubs) == fits.count() == 3 * 6
    assert {p["name"] for p in pubs} == {f"spend_forecast_{s}" for s in ("retail", "smb", "enterprise")}
    stamps = [p["published_at"] for p in pubs]
    assert stamps == sorted(stamps)
    assert {s.day for s in stamps} == {1} and min(stamps) == datetime(2026, 2, 1) and max(stamps) == datetime(2026, 7, 1)
    h = registry.model_history(store.read("model_publications")).filter(F.col("name").startswith("spend_forecast_"))
    assert sorted(r["version"] for r in h.filter(F.col("name") == "spend_forecast_smb").collect()) == list(range(1, 7))

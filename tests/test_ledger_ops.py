"""Registry merge, parameter packing, several-predictor fits, checked appends and request events."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from scoreledger.functions.artifacts import parse_artifact
from scoreledger.operators import linear, registry, requests
from scoreledger.plans import jobs
from scoreledger.plans.store import LedgerStore
from scoreledger.sources.tables import SCHEMAS, read_table


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def test_upsert_in_two_batches_equals_registry_of_all(spark, root):
    pubs = read_table(spark, root, "model_publications")
    cut = datetime(2026, 4, 1)
    early, late = pubs.filter(F.col("published_at") < cut), pubs.filter(F.col("published_at") >= cut)
    current = registry.current_registry(registry.model_history(early))
    merged = registry.model_upsert(current, late)
    whole = registry.current_registry(registry.model_history(pubs))
    cols = ["id", "name", "version", "sys_start", "key_metric", "key_metric_value", "metrics", "info"]
    assert sorted(tuple(r) for r in merged.select(*cols).collect()) == sorted(tuple(r) for r in whole.select(*cols).collect())


def test_pack_parameters_round_trip(spark, root):
    h = registry.model_history(read_table(spark, root, "model_publications"))
    rows = registry.parameter_rows(h)
    packed = registry.pack_parameters(rows).select("id", "version", parse_artifact("model").alias("p"))
    original = h.join(rows.select("id", "version").distinct(), ["id", "version"]).select(
        "id", "version", parse_artifact("model").alias("p")
    )
    fields = ["kind", "scale", "features", "centers", "intercept", "coefficients"]

    def key(df):
        return sorted((r["id"], r["version"], json.dumps({f: r["p"][f] for f in fields}, sort_keys=True, default=str))
                      for r in df.collect())

    assert key(packed) == key(original)
    assert packed.count() > 0


def test_model_parameters_has_the_documented_columns(spark, root):
    h = registry.model_history(read_table(spark, root, "model_publications"))
    assert registry.model_parameters(h).columns == ["id", "version", "kind", "component", "term", "value"]


def test_fit_with_several_predictors(spark):
    rows = [(float(a), float(b), 1.0 + 2.0 * a - 3.0 * b) for a in range(5) for b in range(4)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    fit = linear.linear_fit_many(df, "y", ["a", "b"])
    assert fit["intercept"] == pytest.approx(1.0)
    assert fit["coefficients"]["a"] == pytest.approx(2.0) and fit["coefficients"]["b"] == pytest.approx(-3.0)
    assert fit["r_squared"] == pytest.approx(1.0)
    one = linear.linear_fit(df, "y", "a").collect()[0]
    many = linear.linear_fit_many(df, "y", ["a"])
    assert many["coefficients"]["a"] == pytest.approx(one["slope"]) and many["intercept"] == pytest.approx(one["intercept"])
    assert many["r_squared"] == pytest.approx(one["r_squared"])
    same = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, 2.0, 3.0), (3.0, 3.0, 5.0)], "a double, b double, y double")
    assert linear.linear_fit_many(same, "y", ["a", "b"])["intercept"] is None


def test_checked_append_refuses_bad_batch(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "ledger"))
    good = spark.createDataFrame([(1, 1.0, '{"x": 1}'), (2, 2.0, None)], "k long, numeric_prediction double, features string")
    out = jobs.prediction_append(store, good, "k", "b1")
    assert sorted(r["id"] for r in out.collect()) == [1, 2]
    # Made-up malformed JSON, to see the whole batch refused.
    bad = spark.createDataFrame([(3, 3.0, "{'x': 1}")], "k long, numeric_prediction double, features string")
    with pytest.raises(jobs.RefusedBatch):
        jobs.prediction_append(store, bad, "k", "b2")
    assert store.read("predictions").count() == 2
    again = jobs.prediction_append(store, good, "k", "b3", destination="ledger.shadow")
    assert sorted(r["id"] for r in again.collect()) == [1, 2]


def test_request_events_as_tables(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "ledger"))
    def clock():
        return datetime(2026, 1, 1)

    reqs = spark.createDataFrame([(10, 1), (11, None), (12, 2)], "k long, model_id long")
    begins = jobs.open_requests(store, reqs, ["k"], clock).orderBy("log_id").collect()
    assert [r["log_id"] for r in begins] == [1, 2, 3]
    assert {r["destination_table"] for r in begins} == {"ledger.predictions"}
    jobs.close_requests(store, spark.createDataFrame([(1, 1, 5)], "log_id long, earliest_destination_id long, latest_destination_id long"), clock)
    jobs.fail_requests(store, spark.createDataFrame([(2, "KeyError", "no centres")], "log_id long, code string, message string"), clock)
    log = {r["log_id"]: r for r in requests.request_log(store.read("request_begins"), store.read("request_ends")).collect()}
    assert log[1]["status"] == "ok" and log[1]["n_rows"] == 5
    assert log[2]["status"] == "error" and log[2]["errors"] == "KeyError-|-no centres-|-"
    assert log[3]["status"] == "open"


def test_batch_id_range_and_lookup_by_ids(spark):
    preds = spark.createDataFrame([(1, 7), (2, 7), (5, 8)], "id long, log_id long")
    reqs = spark.createDataFrame([(7,), (8,), (9,)], "log_id long")
    got = {r["log_id"]: (r["n_rows"], r["earliest_destination_id"], r["latest_destination_id"])
           for r in requests.batch_id_range(preds, reqs).collect()}
    assert got == {7: (2, 1, 2), 8: (1, 5, 5), 9: (0, None, None)}
    ids = spark.createDataFrame([(2,), (5,), (6,)], "id long")
    assert sorted(r["id"] for r in requests.predictions_by_ids(preds, ids).collect()) == [2, 5]


def test_parameter_changes_rebuild_each_version(spark, root):
    h = registry.model_history(read_table(spark, root, "model_publications"))
    rows = registry.parameter_rows(h).select("id", "version", "component", "term", "value").collect()
    params = {}
    for r in rows:
        params.setdefault((r["id"], r["version"]), {})[(r["component"], r["term"])] = r["value"]
    changes = registry.version_parameter_changes(h).collect()
    by_version = {}
    for c in changes:
        by_version.setdefault((c["id"], c["version"], c["previous_version"]), []).append(c)
    readable = sorted(params)
    for (mid, v), (pid, pv) in zip(readable[1:], readable[:-1]):
        if mid != pid:
            continue
        rebuilt = dict(params[(mid, pv)])
        for c in by_version.get((mid, v, pv), []):
            if c["value"] is None:
                rebuilt.pop((c["component"], c["term"]), None)
            else:
                rebuilt[(c["component"], c["term"])] = c["value"]
        assert rebuilt == params[(mid, v)], (mid, v)
    assert changes


def test_user_script_per_group_and_per_batch(spark):
    import pandas as pd

    from scoreledger.operators.script import apply_script, linear_score_script

    df = spark.createDataFrame([("a", 1.0, 3.0), ("a", 2.0, 5.0), ("b", 1.0, 1.0), ("b", 3.0, 1.0)], "g string, x double, y double")

    def fit(pdf: pd.DataFrame, params: dict) -> pd.DataFrame:
        slope = ((pdf.x - pdf.x.mean()) * (pdf.y - pdf.y.mean())).sum() / ((pdf.x - pdf.x.mean()) ** 2).sum()
        return pd.DataFrame({"g": [pdf.g.iloc[0]], "slope": [float(slope) * params["scale"]]})

    got = {r["g"]: r["slope"] for r in apply_script(df, fit, "g string, slope double", {"scale": 2.0}, by=["g"]).collect()}
    assert got == {"a": pytest.approx(4.0), "b": pytest.approx(0.0)}
    rows = spark.createDataFrame([(1, 2.0), (2, None), (3, float("nan"))], "obs_id long, x double")
    out = {r["obs_id"]: r["prediction"] for r in apply_script(
        rows, linear_score_script, "obs_id long, prediction double", {"intercept": 1.0, "coefficients": {"x": 3.0}}
    ).collect()}
    assert out[1] == pytest.approx(7.0) and out[2] is None and out[3] is None


def test_workload_at_an_hourly_grain(spark, root):
    b, e = read_table(spark, root, "request_begins"), read_table(spark, root, "request_ends")
    hourly = requests.request_workload(requests.request_log(b, e), grain="hour")
    got = {(r["model_id"], r["period"]): r["n_requests"] for r in hourly.collect()}
    want = {(r["model_id"], r["h"]): r["count"]
            for r in b.groupBy("model_id", F.date_trunc("hour", "started_at").alias("h")).count().collect()}
    assert got == want


def test_split_without_exact_counts_is_stable_and_near_the_proportion(spark, root):
    from scoreledger.operators.features import train_test_split

    obs = read_table(spark, root, "observations")
    a = {r["obs_id"]: r["part"] for r in train_test_split(obs, exact=False).collect()}
    b = {r["obs_id"]: r["part"] for r in train_test_split(obs.repartition(5), exact=False).collect()}
    assert a == b
    share = sum(p == "train" for p in a.values()) / len(a)
    assert 0.70 < share < 0.80


def test_kmeans_hash_initialisation_reaches_a_fixed_point(spark):
    from scoreledger.operators import kmeans

    df = spark.range(300).select(F.col("id").alias("obs_id"), (F.col("id") % 3 * 10 + F.rand(5)).alias("x"))
    centres, n, rows = kmeans.kmeans_fit(df, ["x"], k=3, init="hash")
    table = kmeans.cluster_table(rows, ["x"], centres).orderBy("cluster").collect()
    for r, c in zip(table, centres):
        assert r["centre"][0] == pytest.approx(c[0], rel=1e-9)
    assert sorted(r["size"] for r in table) == [100, 100, 100]


def test_request_report_by_model_only(spark, root):
    log = requests.request_log(read_table(spark, root, "request_begins"), read_table(spark, root, "request_ends"))
    out = requests.request_report(log, k=2, by=("model_id",)).collect()
    per = {}
    for r in out:
        per.setdefault(r["model_id"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 2 for v in per.values())


def test_ids_follow_files_without_gaps(spark):
    from scoreledger.operators.ordered import numbered_as_written

    rows = spark.range(1000).withColumn("_file", F.lit("kept")).repartition(7)
    found = numbered_as_written(rows, "number", 50)
    assert sorted(r["number"] for r in found.collect()) == list(range(51, 1051))
    assert found.collect() == found.collect()
    assert numbered_as_written(rows.limit(0), "number", 50).count() == 0

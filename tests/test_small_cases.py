"""Hand-worked cases: scaling, regression, clustering, classification, versions, requests, JSON, diffs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from scoreledger.functions.jsontext import features_json, is_strict_json
from scoreledger.functions.errors import error_code
from scoreledger.operators import checks, classification, features, kmeans, linear, registry, requests


def test_scaling_divides_by_sample_deviation_without_centring(spark):
    df = spark.createDataFrame([(1, 2.0, 10.0), (2, 4.0, 20.0), (3, 6.0, 30.0)], "obs_id long, a double, b double")
    fit = {r["feature"]: r for r in features.scale_fit(df, ["a", "b"]).collect()}
    assert fit["a"]["sd"] == pytest.approx(2.0) and fit["b"]["sd"] == pytest.approx(10.0)
    assert fit["a"]["n"] == 3
    scaled = features.recipe_apply(df, {"a": 2.0, "b": 10.0}, ["a", "b"], keep=["obs_id"]).orderBy("obs_id").collect()
    assert [(r["a"], r["b"]) for r in scaled] == [(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)]


def test_scaling_leaves_zero_or_missing_deviation_unscaled_and_keeps_nan(spark):
    df = spark.createDataFrame([(1, 5.0, float("nan")), (2, None, 4.0)], "obs_id long, a double, b double")
    out = features.recipe_apply(df, {"a": 0.0}, ["a", "b"], keep=["obs_id"]).orderBy("obs_id").collect()
    assert out[0]["a"] == 5.0 and out[0]["b"] != out[0]["b"]
    assert out[1]["a"] is None and out[1]["b"] == 4.0


def test_scale_fit_ignores_null_and_nan_per_feature(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), 2.0), (3.0, 4.0)], "a double, b double")
    fit = {r["feature"]: r for r in features.scale_fit(df, ["a", "b"]).collect()}
    assert fit["a"]["n"] == 2 and fit["b"]["n"] == 2
    one = spark.createDataFrame([(1.0,)], "a double")
    assert features.scale_fit(one, ["a"]).collect()[0]["sd"] is None


def test_regression_fit_prediction_and_metrics(spark):
    train = [(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0)]
    test = [(6.0, 6.0), (7.0, 7.0)]
    df = spark.createDataFrame([(x, y, "train") for x, y in train] + [(x, y, "test") for x, y in test],
                               "x double, y double, part string")
    fit = linear.linear_fit(df.filter("part = 'train'"), "y", "x").collect()[0]
    assert fit["slope"] == pytest.approx(0.6) and fit["intercept"] == pytest.approx(2.2)
    assert fit["r_squared"] == pytest.approx(0.6)
    scored = df.withColumn("p", linear.linear_prediction(fit["intercept"], {"x": fit["slope"]}))
    m = {r["part"]: r for r in linear.linear_metrics(scored, "y", "p").collect()}
    assert m["test"]["r_squared"] == pytest.approx(0.2)
    assert m["test"]["rmse"] == pytest.approx(0.447214, rel=1e-5)
    assert m["test"]["mae"] == pytest.approx(0.4)


def test_regression_on_constant_feature_gives_null_fit(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    r = linear.linear_fit(df, "y", "x").collect()[0]
    assert r["n"] == 2 and r["slope"] is None and r["intercept"] is None and r["r_squared"] is None


def test_prediction_is_null_for_non_finite_inputs(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (float("inf"),)], "x double")
    got = [r["p"] for r in df.select(linear.linear_prediction(1.0, {"x": 2.0}).alias("p")).collect()]
    assert got == [3.0, None, None, None]


POINTS = [(1, 0.0), (2, 4.0), (3, 6.0), (4, 20.0), (5, 22.0)]


def test_cluster_assign_scores_rows_alone(spark):
    df = spark.createDataFrame(POINTS, "obs_id long, x double")
    out = kmeans.kmeans_assign(df, ["x"], [[0.0], [10.0]], keep=["obs_id"]).orderBy("obs_id").collect()
    assert [r["cluster"] for r in out] == [1, 1, 2, 2, 2]
    assert sum(r["distance"] for r in out) == pytest.approx(276.0)


def test_cluster_refit_depends_on_the_batch(spark):
    df = spark.createDataFrame(POINTS, "obs_id long, x double")
    out, centres, _ = kmeans.kmeans_refit(df, ["x"], [[0.0], [10.0]])
    assert [r["cluster"] for r in out.orderBy("obs_id").collect()] == [1, 1, 1, 2, 2]
    assert centres[0][0] == pytest.approx(10 / 3) and centres[1][0] == pytest.approx(21.0)
    m = kmeans.kmeans_metrics(df, ["x"], centres).collect()
    assert m[0]["tot_withinss"] == pytest.approx(20.666667, rel=1e-6)
    assert m[0]["totss"] == pytest.approx(395.2)


def test_cluster_ties_go_to_the_lower_number_and_nan_gives_null(spark):
    df = spark.createDataFrame([(1, 5.0), (2, float("nan"))], "obs_id long, x double")
    out = kmeans.kmeans_assign(df, ["x"], [[0.0], [10.0]], keep=["obs_id"]).orderBy("obs_id").collect()
    assert out[0]["cluster"] == 1 and out[1]["cluster"] is None and out[1]["distance"] is None


def test_classification_metrics_with_tied_scores(spark):
    rows = [(0.9, 1), (0.7, 1), (0.7, 0), (0.4, 1), (0.2, 0)]
    df = spark.createDataFrame([("a", s, y) for s, y in rows], "segment string, s double, y int")
    m = {r["segment"]: r for r in classification.classification_metrics(df, "segment", "s", "y").collect()}
    for seg in ("a", "all"):
        assert m[seg]["n"] == 5
        assert m[seg]["accuracy"] == pytest.approx(0.6)
        assert m[seg]["fnr"] == pytest.approx(1 / 3)
        assert m[seg]["auc"] == pytest.approx(0.75)


def _jan(day):
    return datetime(2024, 1, day)


@pytest.fixture()
def publications(spark):
    # Made-up publications of two models, stamped in January 2024.
    art = b'{"kind": "linear", "label": "y", "intercept": 1.0, "coefficients": {"x": 2.0}}'
    rows = [
        (1, "churn", art, 10, 5, "auc", 0.7, "{}", "{}", _jan(1)),
        (2, "price", art, 10, 5, "auc", 0.5, "{}", "{}", _jan(2)),
        (3, "CHURN", art, 10, 5, "auc", 0.8, "{}", "{}", _jan(3)),
        (4, "churn ", art, None, None, None, None, None, None, _jan(5)),
        (5, "x" * 51, art, 1, 1, None, None, None, None, _jan(6)),
        (6, "bad_json", art, 1, 1, None, None, "{'a': 1}", None, _jan(6)),
    ]
    from scoreledger.sources.tables import SCHEMAS

    return spark.createDataFrame(rows, SCHEMAS["model_publications"])


def test_versions_ids_and_periods(publications):
    h = {(r["id"], r["version"]): r for r in registry.model_history(publications).collect()}
    assert set(h) == {(1, 1), (2, 1), (1, 2), (1, 3)}
    assert h[(1, 1)]["sys_end"] == _jan(3) and h[(1, 2)]["sys_end"] == _jan(5) and h[(1, 3)]["sys_end"] is None
    assert h[(2, 1)]["sys_end"] is None


def test_current_registry_keeps_first_spelling_and_copies_nulls(publications):
    cur = {r["id"]: r for r in registry.current_registry(registry.model_history(publications)).collect()}
    assert cur[1]["name"] == "churn" and cur[1]["version"] == 3 and cur[1]["key_metric_value"] is None
    assert cur[2]["name"] == "price"


def test_as_of_at_exact_boundary(publications):
    h = registry.model_history(publications)
    at3 = {r["id"]: r["version"] for r in registry.model_as_of(h, _jan(3)).collect()}
    assert at3 == {1: 2, 2: 1}
    assert registry.model_as_of(h, datetime(2023, 12, 31)).count() == 0


def test_refused_publications_and_summary(publications):
    refused = {r["pub_id"]: r["refusal"] for r in registry.refused_publications(publications).collect()}
    assert refused == {5: "name_too_long", 6: "metrics_not_json"}


def test_metric_drift(publications):
    d = {(r["id"], r["version"]): r for r in registry.metric_drift(registry.model_history(publications)).collect()}
    assert d[(1, 2)]["delta_prev"] == pytest.approx(0.1) and d[(1, 2)]["delta_first"] == pytest.approx(0.1)
    assert d[(1, 1)]["delta_first"] == 0 and d[(1, 1)]["delta_prev"] is None
    assert (1, 3) not in d


def test_request_log_status_counts_versions(spark, publications):
    from scoreledger.sources.tables import SCHEMAS

    # Made-up requests and end calls, including a failure text.
    begins = spark.createDataFrame([
        (1, 1, None, _jan(2)), (2, 1, None, _jan(3)), (3, None, None, _jan(4)), (4, 2, None, _jan(4)),
        (5, 2, None, _jan(5)),
    ], SCHEMAS["request_begins"])
    ends = spark.createDataFrame([
        (1, 1, 1, 3, datetime(2024, 1, 2, 0, 0, 2), None),
        (2, 2, 4, 5, datetime(2024, 1, 3, 0, 0, 1), None),
        (3, 3, None, None, datetime(2024, 1, 4, 0, 0, 1), "LookupError-|-no model-|-"),
        (5, 5, None, None, datetime(2024, 1, 5, 0, 0, 1), None),
        (5, 5, None, None, datetime(2024, 1, 5, 0, 0, 1), None),
    ], SCHEMAS["request_ends"])
    log = requests.request_log(begins, ends)
    by = {r["log_id"]: r for r in log.collect()}
    assert [by[i]["status"] for i in range(1, 6)] == ["ok", "ok", "error", "open", "ok"]
    assert [by[i]["n_rows"] for i in range(1, 6)] == [3, 2, 0, 0, 0]
    assert by[1]["duration_ms"] == 2000 and by[4]["duration_ms"] is None
    assert by[1]["destination_table"] == "ledger.predictions"
    v = {r["log_id"]: r["version"] for r in requests.request_model_version(log, registry.model_history(publications)).collect()}
    assert v == {1: 1, 2: 2, 3: None, 4: 1, 5: 1}
    preds = spark.createDataFrame([(i,) for i in range(1, 6)], "id long")
    pairs = {(r["log_id"], r["id"]) for r in requests.covering_pairs(log, preds).collect()}
    assert pairs == {(1, 1), (1, 2), (1, 3), (2, 4), (2, 5)}
    err = requests.request_error_summary(log).collect()
    assert [(r["error_code"], r["n_requests"]) for r in err] == [("LookupError", 1)]


def test_last_end_call_wins_even_when_it_clears_the_range(spark):
    from scoreledger.sources.tables import SCHEMAS

    # Made-up calls: a success, then a later failure that clears the range, then a call for no request.
    begins = spark.createDataFrame([(1, 1, None, _jan(1))], SCHEMAS["request_begins"])
    ends = spark.createDataFrame([
        (1, 1, 1, 10, datetime(2024, 1, 1, 0, 0, 1), None),
        (2, 1, None, None, datetime(2024, 1, 1, 0, 0, 2), "E-|-late failure-|-"),
        (3, 9, 1, 1, datetime(2024, 1, 1, 0, 0, 3), None),
    ], SCHEMAS["request_ends"])
    r = requests.request_log(begins, ends).collect()
    assert len(r) == 1 and r[0]["status"] == "error" and r[0]["earliest_destination_id"] is None
    assert [x["log_id"] for x in requests.unmatched_end_calls(begins, ends).collect()] == [9]
    m = requests.multi_end_requests(begins, ends).collect()[0]
    assert m["n_calls"] == 2 and m["range_cleared"] and m["first_latest_id"] == 10


def test_overlapping_ranges_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(1, 120):
        lo = rnd.randint(-50, 5000)
        hi = lo + rnd.choice([0, 1, 3, 17, 200, 1500])
        rows.append((i, "d" if i % 3 else "e", lo, hi))
    rows.append((500, "d", 7, 3))  # an empty range overlaps nothing
    df = spark.createDataFrame(rows, "log_id long, destination_table string, earliest_destination_id long, latest_destination_id long")
    got = {tuple(r) for r in requests.overlapping_ranges(df).collect()}
    want = set()
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] == b[1] and a[2] <= a[3] and b[2] <= b[3] and max(a[2], b[2]) <= min(a[3], b[3]):
                want.add((a[0], b[0], a[1], max(a[2], b[2]), min(a[3], b[3])))
    assert got == want


def test_id_gaps(spark):
    df = spark.createDataFrame([(i,) for i in [3, 4, 5, 9, 10, 12, 12]], "id long")
    got = sorted(tuple(r) for r in requests.id_gaps(df).collect())
    assert got == [(6, 8, 3), (11, 11, 1)]


# Made-up JSON texts, the failing ones deliberately malformed.
JSON_PASS = ['{"a":1}', "[1]", "[]", " {} ", '{"a":1,"a":2}', None, '\t{"a": [1, {"b": null}]}\n']
JSON_FAIL = ["1", '"x"', "null", "", "{'a':1}", '{"a":1} x', '{"a":1}{"b":2}', '{"a":1,}', '{"a":NaN}',
             "{},{}", "{}]", "{},1]", "[1", "[[1]"]


def test_strict_json(spark):
    df = spark.createDataFrame([(v,) for v in JSON_PASS + JSON_FAIL], "v string")
    got = {r["v"]: r["ok"] for r in df.select("v", is_strict_json("v").alias("ok")).collect()}
    for v in JSON_PASS:
        assert got[v] is True, v
    for v in JSON_FAIL:
        assert got[v] is False, v


def test_features_json_keeps_every_key_and_nulls_nan(spark):
    import json

    df = spark.createDataFrame([(1.5, float("nan"), None)], "a double, b double, c double")
    text = df.select(features_json(["a", "b", "c"]).alias("j")).collect()[0]["j"]
    assert json.loads(text) == {"a": 1.5, "b": None, "c": None}


def test_table_diff_multiset(spark):
    e = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string")
    a = spark.createDataFrame([("a",), ("c",), (None,), (None,)], "v string")
    got = sorted((r["status"], r["v"] or "") for r in checks.table_diff(e, a, ["v"]).collect())
    assert got == sorted([("=", "a"), ("=", ""), ("<", "a"), ("<", "b"), (">", "c"), (">", "")])


def test_error_code(spark):
    # Made-up error texts.
    df = spark.createDataFrame([(" KeyError -|-x-|-",), ("plain text  ",), (None,)], "e string")
    assert [r["c"] for r in df.select(error_code("e").alias("c")).collect()] == ["KeyError", "plain text", None]


def test_rules(spark):
    # Made-up rows and rules, with a malformed account key and a NaN.
    df = spark.createDataFrame([(1, "AC-000000001", 5.0), (2, "AC-1", float("nan")), (3, None, None)],
                               "k long, key string, x double")
    rules = [
        {"rule_id": 1, "suite": "s", "target_table": "t", "target_column": "key", "rule_kind": "like", "argument": "AC-_________"},
        {"rule_id": 2, "suite": "s", "target_table": "t", "target_column": "x", "rule_kind": "range", "argument": "[0, 10]"},
        {"rule_id": 3, "suite": "s", "target_table": "t", "target_column": "key", "rule_kind": "in_set", "argument": '["AC-1"]'},
        {"rule_id": 4, "suite": "s", "target_table": "t", "target_column": "nope", "rule_kind": "not_null", "argument": None},
        {"rule_id": 5, "suite": "s", "target_table": "t", "target_column": "key", "rule_kind": "equals", "argument": "AC-1"},
    ]
    v = checks.check_values(rules, {"t": df}, {"t": "k"})
    got = sorted((r["rule_id"], r["row_id"]) for r in v.collect())
    assert got == [(1, 2), (2, 2), (3, 1), (3, 3), (5, 1), (5, 3)]
    s = {r["suite"]: r for r in checks.check_summary(rules, {"t": df}, v).collect()}
    assert (s[None]["n_checks"], s[None]["n_failed"], s[None]["n_errored"], s[None]["n_violations"]) == (5, 4, 1, 6)


def test_id_gaps_matches_brute_force_across_partitions(spark):
    import random

    rnd = random.Random(3)
    ids = sorted({rnd.randint(1, 3000) for _ in range(900)})
    rows = [(i,) for i in ids] + [(ids[5],), (ids[6],), (None,)]
    df = spark.createDataFrame(rows, "id long")
    got = sorted(tuple(r) for r in requests.id_gaps(df, partitions=7).collect())
    want = [(p + 1, q - 1, q - p - 1) for p, q in zip(ids, ids[1:]) if q > p + 1]
    assert got == want


def test_hot_model_is_numbered_across_days_and_metrics_across_blocks(spark, monkeypatch):
    from datetime import timedelta

    from scoreledger.sources.tables import SCHEMAS

    monkeypatch.setattr(registry, "VERSION_BLOCK", 3)
    monkeypatch.setattr(checks, "ARRIVAL_BLOCK", 4)
    start = datetime(2024, 1, 1)
    # One model with many publications, some on one day, and a second model in between.
    stamps = [start + timedelta(hours=7 * (i * 5 % 23)) for i in range(23)]
    rows = [(i, "hot" if i % 6 else "cold", b"x", 1, 1, "m", None if i == 9 else float(i), None, None, t) for i, t in enumerate(stamps)]
    pubs = spark.createDataFrame(rows, SCHEMAS["model_publications"])
    history = registry.model_history(pubs)
    got = sorted((r["name"], r["version"], r["pub_id"], r["sys_end"]) for r in history.collect())
    want, drift, late = [], [], []
    for name in ("cold", "hot"):
        mine = sorted((r for r in rows if r[1] == name), key=lambda r: (r[-1], r[0]))
        want += [(name, v + 1, r[0], mine[v + 1][-1] if v + 1 < len(mine) else None) for v, r in enumerate(mine)]
        values = [r[6] for r in mine]
        minus = lambda a, b: None if a is None or b is None else a - b
        drift += [(r[0], minus(r[6], values[v - 1]) if v else None, minus(r[6], values[0])) for v, r in enumerate(mine)]
        for r in mine:
            before = [o[-1] for o in mine if o[0] < r[0]]
            late += [(r[0], max(before))] if before and r[-1] < max(before) else []
    by_name = lambda r: (r[0], r[1])
    assert sorted(got, key=by_name) == sorted(want, key=by_name)
    found = {r["pub_id"]: (r["delta_prev"], r["delta_first"]) for r in registry.metric_drift(history).join(history.select("id", "version", "pub_id"), ["id", "version"]).collect()}
    assert found == {p: (a, b) for p, a, b in drift}
    stamped = history.select("id", "pub_id", F.col("sys_start").alias("published_at"))
    assert sorted((r["pub_id"], r["latest_before"]) for r in checks.check_history(stamped).collect()) == sorted(late)


def test_range_join_does_not_depend_on_the_width_of_a_range(spark):
    log = spark.createDataFrame(
        [(1, "ledger.predictions", 1, 10 ** 12), (2, "ledger.predictions", 5, 5), (3, "ledger.predictions", 4_000, 3_000_000), (4, "ledger.predictions", -(2 ** 62), 2 ** 62)],
        "log_id long, destination_table string, earliest_destination_id long, latest_destination_id long",
    )
    ids = [-7, 0, 1, 5, 4_095, 4_096, 3_000_000, 3_000_001, 10 ** 12, 10 ** 12 + 1]
    found = requests.covering_pairs(log, spark.createDataFrame([(i,) for i in ids], "id long"))
    want = {(r["log_id"], i) for r in log.collect() for i in ids if r["earliest_destination_id"] <= i <= r["latest_destination_id"]}
    assert sorted((r["log_id"], r["id"]) for r in found.collect()) == sorted(want)


def test_split_trains_the_first_share_of_keys_by_hash(spark):
    import hashlib

    keys = [*range(1, 402), 7, 7, None]
    df = spark.createDataFrame([(k,) for k in keys], "obs_id long")
    order = sorted({k for k in keys if k is not None}, key=lambda k: (hashlib.md5(f"42:{k}".encode()).hexdigest(), k))
    for share in (0.0, 0.001, 0.75, 1.0):
        parts = {r["obs_id"]: r["part"] for r in features.with_split(df, "obs_id", share).collect()}
        assert parts == {k: "train" if i < int(len(order) * share) else "test" for i, k in enumerate(order)}
    assert features.with_split(df.limit(0)).count() == 0


def test_failed_scoring_of_a_query_is_logged_and_returns_no_rows(spark, tmp_path):
    from scoreledger.plans import jobs
    from scoreledger.plans.store import LedgerStore

    store = LedgerStore(spark, str(tmp_path / "ledger"))
    rows = spark.createDataFrame([(1, "a", 2.0)], "reading long, customer string, spend_monthly double")
    assert jobs.score_linear(store, rows, key="reading", row_key="customer", on_error="log").count() == 0
    assert store.read("request_ends").first()["errors"].startswith("LookupError")


def test_query_scoring_gives_every_account_its_cluster(spark, data_root):
    import json
    import math
    from collections import defaultdict

    from scoreledger.functions.keys import account_key
    from scoreledger.plans import reports
    from scoreledger.sources.tables import read_table

    root, names = f"{data_root}/sf0.001", ["tenure_months", "spend_monthly", "visits_weekly", "tickets_open"]
    scale = reports._params(spark, root, "acct_scaling")["scale"]
    centres = reports._params(spark, root, "acct_segments")["centers"]
    rows = read_table(spark, root, "observations").where("observed_at >= TIMESTAMP_NTZ '2026-06-01 00:00:00'")
    values = defaultdict(lambda: {n: [] for n in names})
    for r in {r["obs_id"]: r for r in rows.withColumn("account", account_key("account_key")).collect()}.values():
        for n in names:
            values[r["account"]][n] += [] if r[n] is None or math.isnan(r[n]) else [r[n]]
    found = {r["row_key"]: r for r in reports.score_query(spark, root).collect()}
    assert len(found) > 10 and set(found) == set(values)
    for account, of in values.items():
        means = [sum(of[n]) / len(of[n]) / scale[n] if of[n] else None for n in names]
        stored = json.loads(found[account]["features"])
        assert [stored[n] for n in names] == [m if m is None else pytest.approx(m) for m in means]
        apart = None if None in means else [sum((a - b) ** 2 for a, b in zip(means, c)) for c in centres]
        assert found[account]["numeric_prediction"] == (apart and apart.index(min(apart)) + 1)


def test_query_scoring_logs_failures_and_empty_results(spark, tmp_path, data_root):
    from scoreledger.plans import jobs
    from scoreledger.plans.store import LedgerStore

    store = LedgerStore(spark, str(tmp_path / "ledger"), base=f"{data_root}/sf0.001")
    last = store.max_of("request_begins", "log_id")
    none = "SELECT 'a' AS customer, 1D AS tenure_months, 1D AS spend_monthly, 1D AS visits_weekly, 1D AS tickets_open WHERE false"
    for sql in (none, "SELECT no_such_column"):
        assert jobs.score_cluster(store, lambda: spark.sql(sql), key="customer", row_key="customer", on_error="log").count() == 0
    ends = {r["log_id"] - last: r for r in store.read("request_ends").where(F.col("log_id") > last).collect()}
    assert ends[1]["errors"] is None and "no_such_column" in ends[2]["errors"]
    assert all(r["earliest_destination_id"] is None and r["latest_destination_id"] is None for r in ends.values())


def test_range_join_with_no_predictions(spark):
    log = spark.createDataFrame([(1, "ledger.predictions", 1, 10 ** 15)],
                                "log_id long, destination_table string, earliest_destination_id long, latest_destination_id long")
    none = spark.createDataFrame([], "id long")
    assert requests.covering_pairs(log, none).count() == 0
    assert requests.covering_pairs(log, none, how="left").count() == 0

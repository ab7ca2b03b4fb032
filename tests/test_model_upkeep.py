"""Fitting, judging, explaining and erasing: compared with plain Python over the same rows, and hand-worked cases."""

import json
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreledger.operators import accuracy, decisions, kmeans, logistic, moments, registry, requests, shift
from scoreledger.plans import erasure, jobs, reports
from scoreledger.plans.store import LedgerStore
from scoreledger.sources.tables import SCHEMAS, read_table

FEATURES = ["tenure_months", "spend_monthly", "visits_weekly", "tickets_open"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def close(a, b, rel=1e-6):
    return (a is None and b is None) or (a is not None and b is not None and a == pytest.approx(b, rel=rel, abs=1e-9))


def publication(n, name, artifact, at, **more):
    row = {"training_observations": None, "test_observations": None, "key_metric": None, "key_metric_value": None, "metrics": None, "info": None, **more}
    return (n, name, json.dumps(artifact).encode(), *row.values(), at)


# ---------------------------------------------------------------------- fits

def test_likelihood_is_at_its_maximum(spark):
    rng = np.random.default_rng(5)
    x = rng.normal([50, 0.001], [20, 0.0005], size=(800, 2))
    y = (rng.random(800) < 1 / (1 + np.exp(-(x[:, 0] / 20 - 3000 * x[:, 1])))).astype(int)
    rows = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "a double, b double, left int")
    fit = logistic.logistic_fit(rows, "left", ["a", "b"])
    p = 1 / (1 + np.exp(-(fit["intercept"] + x @ [fit["coefficients"]["a"], fit["coefficients"]["b"]])))
    # The likelihood is concave, so it is highest where its slope is zero.
    assert np.abs((y - p) @ np.column_stack([np.ones(800), x / x.std(axis=0)])).max() < 1e-5
    scored = rows.select(logistic.likelihood(fit["intercept"], fit["coefficients"]).alias("p")).toPandas()["p"]
    assert np.allclose(np.sort(scored), np.sort(p))


def test_likelihood_with_dependent_features_or_perfect_separation(spark):
    rows = spark.createDataFrame([(float(i), 2.0 * i, 1.0, int(i % 3 == 0)) for i in range(60)], "a double, b double, c double, y int")
    fit = logistic.logistic_fit(rows, "y", ["a", "b", "c"])
    alone = logistic.logistic_fit(rows, "y", ["a"])
    both = rows.select(logistic.likelihood(fit["intercept"], fit["coefficients"]).alias("p"), logistic.likelihood(alone["intercept"], alone["coefficients"]).alias("q"))
    assert both.where("abs(p - q) > 1e-6").isEmpty()
    parted = logistic.logistic_fit(rows.withColumn("y", (F.col("a") > 30).cast("int")), "y", ["a"])
    assert parted["coefficients"]["a"] > 1
    with pytest.raises(ValueError):
        logistic.logistic_fit(rows.limit(0), "y", ["a"])


def test_churn_model_ranks_unseen_accounts(spark, root, tmp_path):
    store = LedgerStore(spark, str(tmp_path), base=root)
    test = jobs.train_likelihood(store, read_table(spark, root, "observations")).toPandas()
    made = store.read_appended("model_publications").first()
    wins = [(p > q) + 0.5 * (p == q) for p in test.churn_likelihood[test.churned == 1] for q in test.churn_likelihood[test.churned != 1]]
    assert made["name"] == "churn_likelihood" and made["key_metric"] == "auc"
    assert made["key_metric_value"] == pytest.approx(np.mean(wins)) and made["test_observations"] == len(test)
    assert json.loads(made["metrics"])["accuracy"] == pytest.approx(((test.churn_likelihood >= 0.5) == (test.churned == 1)).mean())


def test_sums_of_products_give_the_fit_of_each_group(spark):
    rng = np.random.default_rng(1)
    rows = [(g, *map(float, 1000 + rng.normal(size=2)), float(rng.normal())) for g in range(3) for _ in range(40)]
    rows += [(3, 1.0, 2.0, 3.0)] * 5  # constant columns have no unique fit
    df = spark.createDataFrame(rows, "g int, a double, b double, y double")
    shift = moments.references(df, ["a", "b", "y"])
    fits = {r["g"]: r for r in moments.solve(df.groupBy("g").agg(*moments.product_sums(["a", "b", "y"], shift)), ["g"], ["a", "b"], shift).collect()}
    for g in range(3):
        own = np.array([r[1:] for r in rows if r[0] == g])
        b, sse, *_ = np.linalg.lstsq(np.column_stack([np.ones(40), own[:, :2]]), own[:, 2], rcond=None)
        assert fits[g]["intercept"] == pytest.approx(b[0], rel=1e-6) and fits[g]["coefficients"] == pytest.approx({"a": b[1], "b": b[2]}, rel=1e-6)
        assert fits[g]["r_squared"] == pytest.approx(1 - sse[0] / (own[:, 2].var() * 40), rel=1e-6)
    assert fits[3]["n_rows"] == 5 and fits[3]["coefficients"] is None


def test_clusters_settle_however_many_rounds_that_takes(spark):
    rows = spark.range(4000).select(F.col("id").alias("obs_id"), (F.col("id") / 4000.0).alias("x"), (F.pmod(F.col("id") * 7919, F.lit(4001)) / 4001.0).alias("y"))
    centres, assignments, fitted = kmeans.kmeans_fit(rows, ["x", "y"], k=3)
    table = kmeans.cluster_table(fitted, ["x", "y"], centres).orderBy("cluster").collect()
    assert assignments > 11
    assert all(r["centre"] == pytest.approx(c, rel=1e-9) for r, c in zip(table, centres))


def test_clusters_of_any_table(spark, tmp_path):
    rows = spark.createDataFrame([(i, i % 2, "x", i % 4 // 2 * 100 + i / 50, None if i == 7 else i % 3) for i in range(100)], "who long, skip int, kind string, a double, b int")
    store = LedgerStore(spark, str(tmp_path))
    test = jobs.train_cluster(store, rows, "scales", "groups", k=2, key="who", drop=["skip"])
    assert test.columns == ["who", "a", "b", "cluster"] and 24 <= test.count() <= 25
    scales, groups = store.read("model_publications").orderBy("pub_id").collect()
    assert (scales["name"], groups["name"]) == ("scales", "groups") and scales["published_at"] == groups["published_at"]
    assert json.loads(groups["model"])["features"] == ["a", "b"] and json.loads(scales["model"])["drop"] == ["who", "skip"]


# ---------------------------------------------------------------------- champion and challenger

def test_only_a_better_model_is_published(spark, tmp_path, monkeypatch):
    rows = [(i, "A", datetime(2026, 1, 1), datetime(2026, 1, 1), "smb", 1.0, float(i), 1.0, 1.0, 3.0 * i + i % 5, 0, 0.5) for i in range(200)]
    obs = spark.createDataFrame(rows, SCHEMAS["observations"])
    store = LedgerStore(spark, str(tmp_path))
    first = jobs.retrain_if_better(store, obs).collect()
    assert [(r["role"], r["chosen"]) for r in first] == [("challenger", True)]
    again = {r["role"]: r for r in jobs.retrain_if_better(store, obs).collect()}
    assert again["champion"]["chosen"] and again["champion"]["r_squared"] == again["challenger"]["r_squared"]
    assert store.read("model_publications").count() == 1
    jobs.publish(store, [{"name": "Spend_Forecast ", "model": json.dumps({"kind": "linear", "label": "spend_next", "intercept": 9.0, "coefficients": {"spend_monthly": 1}}).encode()}])
    worse = {r["role"]: r for r in jobs.retrain_if_better(store, obs).collect()}
    assert worse["challenger"]["chosen"] and not worse["champion"]["chosen"] and worse["challenger"]["n_rows"] == worse["champion"]["n_rows"] == 50
    assert store.read("model_publications").count() == 3


def test_publication_notices_a_changed_model(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path))
    model = {"name": "m", "model": b"{}"}
    jobs.publish(store, [{**model, "replaces": 0}])
    with pytest.raises(jobs.ModelChanged):
        jobs.publish(store, [{**model, "replaces": 0}])
    jobs.publish(store, [{**model, "replaces": 1}])
    assert store.read("model_publications").count() == 2


# ---------------------------------------------------------------------- stored decisions

def recompute(model, logged):
    """The prediction of one artifact for logged features, or None."""
    try:
        model, logged = json.loads(bytes(model)), json.loads(logged)
        number = lambda f: logged[f] + 0.0 if not isinstance(logged[f], bool) else None
        if model["kind"] == "linear":
            return model["intercept"] + sum(b * number(f) for f, b in model["coefficients"].items())
        if model["kind"] == "kmeans":
            d = [sum((number(f) - v) ** 2 for f, v in zip(model["features"], c)) for c in model["centers"]]
            return d.index(min(d)) + 1.0
    except (ValueError, TypeError, KeyError):
        pass
    return None


@pytest.fixture(scope="module")
def decided(spark, root):
    """Every pair of request and prediction with the artifact and features, as plain rows."""
    log = requests.request_log(read_table(spark, root, "request_begins"), read_table(spark, root, "request_ends"))
    history = registry.model_history(read_table(spark, root, "model_publications"))
    pairs = reports.request_predictions(spark, root).select("id", "log_id", "model_id", "numeric_prediction")
    versions = requests.request_model_version(log, history).select("log_id", "version", "pub_id")
    rows = pairs.join(versions, "log_id").join(history.select("pub_id", "model"), "pub_id", "left").join(read_table(spark, root, "predictions").select("id", "features"), "id")
    return rows.collect()


def test_decisions_are_reproduced(spark, root, decided):
    got = {(r["id"], r["log_id"]): r for r in reports.reproduce_decisions(spark, root).collect()}
    assert len(got) == len(decided)
    seen = set()
    for r in decided:
        mine, expected, stored = got[r["id"], r["log_id"]], recompute(r["model"], r["features"]), r["numeric_prediction"]
        assert close(mine["recomputed"], expected) and mine["version"] == r["version"]
        same = expected is not None and stored is not None and abs(stored - expected) <= 1e-9 * max(1, abs(stored))
        assert mine["outcome"] == ("unverifiable" if expected is None else "same" if same else "different")
        seen.add(mine["outcome"])
    assert {"unverifiable", "same"} <= seen


def test_contributions_add_up(spark, root, decided):
    total, models = {}, {(r["id"], r["log_id"]): r for r in decided}
    for r in reports.explain_decisions(spark, root).collect():
        total[r["id"], r["log_id"]] = total.get((r["id"], r["log_id"]), 0.0) + r["contribution"]
        assert r["value"] == json.loads(models[r["id"], r["log_id"]]["features"])[r["feature"]]
    assert len(total) == sum(recompute(r["model"], r["features"]) is not None for r in decided)
    for pair, amount in total.items():
        model = json.loads(bytes(models[pair]["model"]))
        if model["kind"] == "linear":
            assert amount + model["intercept"] == pytest.approx(recompute(models[pair]["model"], models[pair]["features"]))
        else:
            assert amount > -1e-9


def test_inputs_outside_the_trained_range(spark, root, decided):
    ranges = {(r["id"], r["version"], r["feature"]): r for r in reports.model_input_ranges(spark, root).collect()}
    expected = set()
    for r in decided:
        try:
            linear, logged = json.loads(bytes(r["model"]))["kind"] == "linear", json.loads(r["features"])
        except (ValueError, TypeError, KeyError):
            continue
        for f, v in logged.items() if linear and isinstance(logged, dict) else []:
            bound = ranges.get((r["model_id"], r["version"], f))
            if isinstance(v, (int, float)) and bound and bound["n"] and not bound["min_value"] <= v <= bound["max_value"]:
                expected.add((r["id"], r["log_id"], f, v))
    got = reports.inputs_outside_range(spark, root).collect()
    assert {(r["id"], r["log_id"], r["feature"], r["value"]) for r in got} == expected and len(got) == len(expected) > 0


# ---------------------------------------------------------------------- accuracy over time

def judge(versions, observations):
    """Error of each linear version on the rows of its time, row by row."""
    out = {}
    for v in versions:
        try:
            m = json.loads(bytes(v["model"]))
        except (ValueError, TypeError):
            continue
        if not isinstance(m, dict) or m.get("kind") != "linear" or m.get("label") != "spend_next":
            continue
        used = ["spend_next", *m["coefficients"]]
        rows = [o for o in observations if v["sys_start"] <= o["observed_at"] and (v["sys_end"] is None or o["observed_at"] < v["sys_end"])]
        rows = [o for o in rows if all(o[c] is not None and np.isfinite(o[c]) for c in used)]
        y = np.array([o["spend_next"] for o in rows])
        p = np.array([m["intercept"] + sum(b * o[c] for c, b in m["coefficients"].items()) for o in rows])
        sst = ((y - y.mean()) ** 2).sum() if len(y) else 0
        out[v["id"], v["version"]] = (len(y), 1 - ((y - p) ** 2).sum() / sst if len(y) > 1 and sst else None,
                                      np.sqrt(((y - p) ** 2).mean()) if len(y) else None, (p - y).mean() if len(y) else None)
    return out


def test_live_accuracy_equals_row_by_row_errors(spark, root):
    history = registry.model_history(read_table(spark, root, "model_publications"))
    expected = judge(history.collect(), read_table(spark, root, "observations").dropDuplicates(["obs_id"]).collect())
    got = {(r["id"], r["version"]): r for r in reports.live_accuracy(spark, root).collect()}
    assert got.keys() == expected.keys() and expected
    for k, (n, r2, rmse, bias) in expected.items():
        assert got[k]["n_rows"] == n and close(got[k]["r_squared"], r2) and close(got[k]["rmse"], rmse) and close(got[k]["bias"], bias)


def test_live_accuracy_of_many_versions_and_partly_missing_columns(spark):
    rng = np.random.default_rng(2)
    at = lambda minute: datetime.fromtimestamp(1767225600 + 60 * int(minute))
    value = lambda: None if rng.random() < 0.2 else float("nan") if rng.random() < 0.1 else float(rng.normal(500, 90))
    rows = [(i, "A", at(rng.integers(0, 9000)), at(9000), "smb", value(), value(), value(), value(), value(), 0, 0.5) for i in range(400)]
    obs = spark.createDataFrame(rows, SCHEMAS["observations"])
    pubs = [publication(i, f"m{i % 3}", {"kind": "linear", "label": "spend_next", "intercept": float(i), "coefficients": {f: 0.1 * i for f in FEATURES[: i % 4]}}, at(i * 200 // 3 * 3)) for i in range(1, 40)]
    pubs.append(publication(50, "m0", {"kind": "linear", "label": "spend_next", "intercept": 0.0, "coefficients": {"no_such_column": 1.0}}, at(8500)))
    history = registry.model_history(spark.createDataFrame(pubs, SCHEMAS["model_publications"]))
    versions = [v for v in history.collect() if b"no_such" not in bytes(v["model"])]
    expected = judge(versions, obs.collect())
    got = {(r["id"], r["version"]): r for r in accuracy.live_accuracy(obs, history).collect()}
    assert len(got) == 40 and sum(r["n_rows"] for r in got.values()) > 300
    assert [r["n_rows"] for k, r in got.items() if k not in expected] == [0]
    for k, (n, r2, rmse, bias) in expected.items():
        assert got[k]["n_rows"] == n and close(got[k]["r_squared"], r2) and close(got[k]["rmse"], rmse) and close(got[k]["bias"], bias)


# ---------------------------------------------------------------------- erasure

ACCOUNT = "AC-000000001"


def of_account(key):
    return key is not None and key.strip(" \t\n\x0b\f\r").upper() == ACCOUNT


def test_erasure_takes_only_the_account(spark, root, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "ledger"), base=root)
    kept = [(900_001, 1.0, None, None, None, "AC-000000002"), (900_002, 2.0, None, None, None, None)]
    store.append_rows("predictions", kept)
    affected = {r["pub_id"]: r for r in erasure.erase_subject(store, ACCOUNT, str(tmp_path / "out")).collect()}
    lost = {r["table_name"]: r["n_lost"] for r in spark.read.parquet(str(tmp_path / "out" / "losses")).collect()}
    for table, key in (("observations", "account_key"), ("predictions", "row_key")):
        before = [tuple(map(str, r)) for r in store.read(table).collect() if not of_account(r[key])]
        after = [tuple(map(str, r)) for r in erasure.read_after_erasure(spark, str(tmp_path / "out"), table).collect()]
        assert sorted(after) == sorted(before) and lost[table] == store.read(table).count() - len(after) > 0
    files = erasure.erased_files(spark, str(tmp_path / "out"), "predictions").collect()
    assert sum(r["n_lost"] == 0 for r in files) == 1  # the file appended above isn't written again
    own = {r["obs_id"] for r in store.read("observations").collect() if of_account(r["account_key"])}
    trained = {}
    for r in store.read("training_rows").where("part = 'train'").collect():
        trained.setdefault(r["pub_id"], set()).add(r["obs_id"])
    history = registry.model_history(store.read("model_publications")).collect()
    expected = {h["pub_id"]: (len(trained[h["pub_id"]]), len(trained[h["pub_id"]] & own)) for h in history if trained.get(h["pub_id"], set()) & own}
    assert {k: (r["n_train"], r["n_subject"]) for k, r in affected.items()} == expected
    latest = {h["id"]: h["version"] for h in sorted(history, key=lambda h: h["version"])}
    assert all(r["is_current"] == (latest[r["id"]] == r["version"]) for r in affected.values())


def test_models_are_fitted_again_without_the_account(spark, root, tmp_path):
    store = LedgerStore(spark, str(tmp_path), base=root)
    before = {h["id"]: h for h in registry.model_history(store.read("model_publications")).orderBy("version").collect()}
    rows = {r["obs_id"]: r for r in store.read("observations").collect()}
    used = {}
    for r in store.read("training_rows").where("part = 'train'").collect():
        used.setdefault(r["pub_id"], set()).add(r["obs_id"])
    got = {}
    for r in erasure.retrain_without_subject(store, ACCOUNT).collect():
        got.setdefault(r["id"], {})[r["term"]] = r
    expected = 0
    for model_id, h in before.items():
        try:
            m = json.loads(bytes(h["model"]))
        except ValueError:
            continue
        own = [rows[i] for i in used.get(h["pub_id"], ()) if i in rows]
        if m.get("kind") != "linear" or m.get("label") != "spend_next" or not any(of_account(o["account_key"]) for o in own):
            continue
        names, expected = list(m["coefficients"]), expected + 1
        rest = [[1.0, *(o[c] for c in names), o["spend_next"]] for o in own if not of_account(o["account_key"])]
        rest = np.array([r for r in rest if None not in r and np.isfinite(r).all()])
        b = np.linalg.lstsq(rest[:, :-1], rest[:, -1], rcond=None)[0]
        assert got[model_id][None]["n_rows"] == len(rest)
        assert [got[model_id][t]["new_value"] for t in [None, *names]] == pytest.approx(list(b), rel=1e-6)
    assert len(got) == expected
    after = registry.model_history(store.read("model_publications")).groupBy("id").agg(F.max("version").alias("v")).collect()
    assert all(r["v"] == before[r["id"]]["version"] + (r["id"] in got) for r in after)


def test_seeding_takes_the_same_passes_for_any_number_of_clusters(spark, monkeypatch):
    rng = np.random.default_rng(2)
    middles = rng.uniform(-100, 100, size=(25, 2))
    points = [(i, *map(float, middles[i % 25] + rng.normal(0, 0.1, 2))) for i in range(5000)]
    rows = spark.createDataFrame(points, "k bigint, a double, b double").repartition(4)
    passes, collect = [], type(rows).collect
    monkeypatch.setattr(type(rows), "collect", lambda df: passes.append(1) or collect(df))
    centres = kmeans.seed_centres(rows, ["a", "b"], 25, "k")
    assert len(passes) == kmeans.SEED_PASSES + 1
    nearest = {int(np.argmin(((middles - c) ** 2).sum(axis=1))) for c in centres}
    assert len(nearest) >= 23  # k rows drawn at random would hit about 16 of the 25 groups
    few = spark.createDataFrame([(i, float(i % 3), 0.0) for i in range(50)], "k bigint, a double, b double")
    assert sorted(kmeans.seed_centres(few, ["a", "b"], 3, "k")) == [[0.0, 0.0], [1.0, 0.0], [2.0, 0.0]]
    with pytest.raises(ValueError):
        kmeans.seed_centres(few, ["a", "b"], 4, "k")


# ---------------------------------------------------------------------- moved inputs

def farthest(a, b):
    """Largest difference between the shares of two lists up to any number."""
    a, b = np.sort(a), np.sort(b)
    at = np.concatenate([a, b])
    return np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()


def test_input_shift_equals_exact_distances(spark, root):
    obs = read_table(spark, root, "observations").toPandas().drop_duplicates("obs_id").set_index("obs_id")
    entries = read_table(spark, root, "training_rows").where("part = 'train'").toPandas()
    history = registry.model_history(read_table(spark, root, "model_publications")).select("id", "version", "pub_id", "sys_start").toPandas()
    latest = history.sort_values("version").groupby("id").tail(1)
    got = {(r["id"], r["feature"]): r for r in reports.input_shift(spark, root).collect()}
    assert len(got) == 4 * len(latest)
    for v in latest.itertuples():
        rows = obs.loc[obs.index.intersection(entries.loc[entries["pub_id"] == v.pub_id, "obs_id"].unique())]
        live = obs[obs["observed_at"] >= v.sys_start]
        for f in FEATURES:
            r, a, b = got[v.id, f], rows[f].dropna().to_numpy(), live[f].dropna().to_numpy()
            assert (r["version"], r["n_train"], r["n_live"]) == (v.version, len(a), len(b))
            if len(a) and len(b):
                assert r["shift"] == pytest.approx(farthest(a, b), abs=0.003)
            else:
                assert r["shift"] is None


def test_input_shift_of_equal_apart_and_missing_distributions(spark):
    day = lambda n: datetime(2026, 1, n)
    # The first ten rows are trained on; those of 2 January repeat the values of `a`, while `b` has moved out of its range.
    rows = [(i, day(1), float(i % 5), float(i), None, float("nan")) for i in range(10)]
    rows += [(10 + i, day(2), float(i % 5), 100.0 + i, 1.0, 1.0) for i in range(20)]
    obs = spark.createDataFrame(rows + rows[:3], "obs_id long, observed_at timestamp_ntz, a double, b double, c double, d double")
    entries = spark.createDataFrame([(7, i, "train") for i in range(10)] + [(7, 3, "train"), (7, 12, "test"), (7, 999, "train")], "pub_id long, obs_id long, part string")
    history = spark.createDataFrame(
        [(1, 1, 6, day(1)), (1, 2, 7, day(2)), (2, 1, 8, day(2)), (3, 1, 9, day(3))], "id long, version long, pub_id long, sys_start timestamp_ntz"
    )
    got = {(r["id"], r["feature"]): tuple(r)[3:] for r in shift.input_shift(entries, obs, history, ["a", "b", "c", "d"]).collect()}
    assert got[1, "a"] == (10, 20, 0.0) and got[1, "b"] == (10, 20, 1.0)
    assert got[1, "c"] == got[1, "d"] == (0, 20, None)
    assert got[2, "a"] == (0, 20, None) and got[3, "a"] == (0, 0, None)
    assert len(got) == 12
    assert {tuple(r)[3:] for r in shift.input_shift(entries, obs.limit(0), history, ["a"]).collect()} == {(0, 0, None)}
    assert shift.input_shift(entries, obs, history.limit(0), ["a"]).isEmpty()

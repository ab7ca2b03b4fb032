"""Backtests, features known at the time and outcomes of forecasts, against plain Python over the same rows."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from scoreledger.operators import asof
from scoreledger.plans import reports
from scoreledger.sources.tables import read_table

FEATURES = ["tenure_months", "spend_monthly", "visits_weekly", "tickets_open"]
WHITE = " \t\n\x0b\f\r"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def observations(spark, root):
    return list({r["obs_id"]: r for r in read_table(spark, root, "observations").collect()}.values())


def number(v):
    return v is not None and math.isfinite(v)


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and a == pytest.approx(b, rel=1e-6, abs=1e-7))


def test_backtest_equals_a_fit_per_month(spark, root):
    groups = defaultdict(list)
    for r in observations(spark, root):
        if r["segment"] is not None and all(number(r[c]) for c in [*FEATURES, "spend_next"]):
            at = r["observed_at"]
            groups[r["segment"].strip(WHITE).lower()].append((at.year * 12 + at.month - 1, [1.0, *[r[c] for c in FEATURES]], r["spend_next"]))
    found = {(r["segment"], r["month"].year * 12 + r["month"].month - 1): r for r in reports.backtest_forecast(spark, root).collect()}
    assert found.keys() == {(s, m) for s, rows in groups.items() for m, _, _ in rows}
    for (segment, month), r in found.items():
        train = [(x, y) for m, x, y in groups[segment] if m < month - 1]
        test = [(x, y) for m, x, y in groups[segment] if m == month]
        assert (r["n_train"], r["n_test"]) == (len(train), len(test))
        x = np.array([x for x, _ in train]).reshape(-1, 5)
        if len(x) < 5 or np.linalg.matrix_rank(x) < 5:
            assert r["rmse"] is r["mae"] is r["r_squared"] is None
            continue
        b = np.linalg.lstsq(x, np.array([y for _, y in train]), rcond=None)[0]
        y = np.array([y for _, y in test])
        error = y - np.array([x for x, _ in test]) @ b
        assert close(r["rmse"], float(np.sqrt((error**2).mean()))) and close(r["mae"], float(np.abs(error).mean()))
        sst = float(((y - y.mean()) ** 2).sum())
        assert close(r["r_squared"], 1 - float((error**2).sum()) / sst if len(set(y)) > 1 else None)


def test_history_features_use_only_what_was_known(spark, root):
    rows = observations(spark, root)
    accounts = defaultdict(list)
    for r in rows:
        accounts[r["account_key"].strip(WHITE).upper()].append(r)
    found = {r["obs_id"]: r for r in reports.account_history_features(spark, root).collect()}
    assert len(found) == len(rows)
    for x in rows[:3000]:
        account = x["account_key"].strip(WHITE).upper()
        known = [r for r in accounts[account] if r["loaded_at"] < x["observed_at"]]
        recent = [r for r in known if r["loaded_at"] >= x["observed_at"] - timedelta(hours=720)]
        spends = [r["spend_monthly"] for r in recent if number(r["spend_monthly"])]
        last = max(known, key=lambda r: (r["observed_at"], r["obs_id"]), default=None)
        got = found[x["obs_id"]]
        assert (got["account"], got["n_recent"], got["previous_obs_id"]) == (account, len(recent), last and last["obs_id"])
        assert close(got["mean_spend_recent"], sum(spends) / len(spends) if spends else None)
        both = last and number(last["spend_monthly"]) and number(x["spend_monthly"])
        assert close(got["spend_change"], x["spend_monthly"] - last["spend_monthly"] if both else None)


def test_outcomes_are_the_latest_observations(spark, root):
    accounts = defaultdict(list)
    for r in observations(spark, root):
        accounts[r["account_key"].strip(WHITE).upper()].append(r)
    starts = {r["log_id"]: r["started_at"] for r in reports.request_log(spark, root).collect()}
    keys = {r["id"]: r["row_key"] for r in read_table(spark, root, "predictions").collect()}
    found = reports.forecast_outcomes(spark, root).collect()
    models = {(r["id"], r["version"]) for r in reports.model_parameters(spark, root).collect() if r["kind"] == "linear"}
    versions = {r["log_id"]: (r["model_id"], r["version"]) for r in reports.request_model_version(spark, root).collect()}
    expected = {(r["id"], r["log_id"]) for r in reports.request_predictions(spark, root).collect() if versions[r["log_id"]] in models}
    assert {(r["id"], r["log_id"]) for r in found} == expected and len(found) == len(expected)
    for r in found:
        account = keys[r["id"]] and keys[r["id"]].strip(WHITE).upper()
        past = [o for o in accounts.get(account, []) if o["observed_at"] <= starts[r["log_id"]]]
        last = max(past, key=lambda o: (o["observed_at"], o["obs_id"]), default=None)
        assert (r["account"], r["obs_id"], r["actual"]) == (account, last and last["obs_id"], last and last["spend_next"])
        both = last and number(last["spend_next"]) and number(r["numeric_prediction"])
        assert close(r["error"], r["numeric_prediction"] - last["spend_next"] if both else None)


def test_facts_of_the_same_instant(spark):
    noon = datetime(2026, 3, 1, 12)
    questions = spark.createDataFrame([("a", noon, 1), ("b", noon, 2), (None, noon, 3), ("a", noon + timedelta(days=9), 4)], "g string, at timestamp_ntz, q int")
    facts = spark.createDataFrame([("a", noon, 5, 7), ("a", noon - timedelta(days=2), 4, 1)], "g string, at timestamp_ntz, last int, n int")
    answers = lambda inclusive: sorted((r["q"], r["last"], r["n"]) for r in asof.as_known(questions, facts, "g", "at", ["last"], ["n"], inclusive).collect())
    assert answers(True) == [(1, 5, 8), (2, None, 0), (3, None, 0), (4, 5, 8)]
    assert answers(False) == [(1, 4, 1), (2, None, 0), (3, None, 0), (4, 5, 8)]


def test_history_features_of_odd_accounts(spark):
    """Made-up rows: copies, missing and huge amounts, a blank account and one without a history."""
    day = lambda n: datetime(2026, 1, 1, 12) + timedelta(days=n)
    rows = [
        (1, "a", day(0), day(0), 1e22), (2, " A ", day(1), day(1), 3e21), (3, "a", day(40), day(40), 5.0), (3, "a", day(40), day(40), 5.0),
        (4, "a", day(45), day(45), None), (5, "a", day(70), day(71), 9.0), (6, "", day(3), day(2), 1.0), (7, "b", day(3), day(3), float("nan")),
    ]
    columns = "obs_id bigint, account_key string, observed_at timestamp_ntz, loaded_at timestamp_ntz, spend_monthly double"
    features = asof.account_history_features(spark.createDataFrame(rows, columns))
    # One shuffle for the days, one to put them in order, and one that brings rows and days together.
    assert features._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
    # An observation loaded exactly 30 days before is recent; one loaded at the same instant isn't known yet.
    assert {r["obs_id"]: tuple(r)[1:] for r in features.collect()} == {
        1: ("A", 0, None, None, None), 2: ("A", 1, 1e22, 1, 3e21 - 1e22), 3: ("A", 0, None, 2, 5.0 - 3e21), 4: ("A", 1, 5.0, 3, None),
        5: ("A", 2, 5.0, 4, None), 6: ("", 1, 1.0, 6, 0.0), 7: ("B", 0, None, None, None),
    }

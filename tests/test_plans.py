"""Plan shapes that matter at scale."""

import pytest

from scoreledger.plans import reports


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_built_in_scoring_has_no_python_evaluation(spark, root):
    for name in ["kmeans_assign", "linear_predict", "recipe_apply", "features_to_json", "what_if"]:
        plan = _plan(getattr(reports, name)(spark, root))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_range_join_is_an_equi_join(spark, root):
    plan = _plan(reports.request_predictions(spark, root))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_overlap_and_as_of_joins_are_equi_joins(spark, root):
    for name in ["overlapping_ranges", "request_model_version", "decision_audit"]:
        plan = _plan(getattr(reports, name)(spark, root))
        assert "NestedLoop" not in plan and "CartesianProduct" not in plan, name


def test_scan_prunes_columns(spark, root):
    df = reports.hot_accounts(spark, root)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<row_key:string>" in text

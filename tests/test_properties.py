"""Property checks with generated inputs (few examples each: every example runs Spark jobs)."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scoreledger.operators.checks import table_diff
from scoreledger.operators.ordered import with_positions

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"])), max_size=12)


@SETTINGS
@given(expected=values, actual=values)
def test_table_diff_is_a_multiset_comparison(spark, expected, actual):
    e = spark.createDataFrame([(v,) for v in expected], "v string")
    a = spark.createDataFrame([(v,) for v in actual], "v string")
    got = Counter((r["status"], r["v"]) for r in table_diff(e, a, ["v"]).collect())
    ce, ca = Counter(expected), Counter(actual)
    want = Counter()
    for v in set(ce) | set(ca):
        want[("=", v)] += min(ce[v], ca[v])
        want[("<", v)] += max(ce[v] - ca[v], 0)
        want[(">", v)] += max(ca[v] - ce[v], 0)
    assert got == +want


@SETTINGS
@given(keys=st.lists(st.integers(-10_000, 10_000), unique=True, max_size=60), start=st.integers(0, 1000),
       parts=st.integers(1, 9))
def test_positions_are_dense_and_follow_the_order(spark, keys, start, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r["k"]: r["position"] for r in with_positions(df, ["k"], start=start, partitions=parts).collect()}
    assert got == {k: start + i + 1 for i, k in enumerate(sorted(keys))}

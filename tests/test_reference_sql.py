"""Every report with reference SQL must return the same multiset of rows as DuckDB does."""

import pytest

from scoreledger.plans import reports
from scoreledger.plans.reference_sql import reference_sql
from tests.oracle import compare, duck

NAMES = sorted(reference_sql())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    root = f"{data_root}/{request.param}"
    return root, duck(root)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, folder, name):
    root, con = folder
    problems = compare(getattr(reports, name)(spark, root), con, reference_sql()[name])
    assert not problems, "\n".join(problems)

"""Every analysis with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from mercato import jobs
from mercato.plans.reference_sql import reference_sql, reference_sql_names
from tests.compare import assert_same, duck

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), reference_sql(name))

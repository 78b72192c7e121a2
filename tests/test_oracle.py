"""Every query that has a SQL statement matches DuckDB running it over the same extracts."""

import pytest

from clinicstar import jobs
from clinicstar.operators import sql as statements
from oracle import assert_same_rows

NAMES = statements.names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_sample(spark, small_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, small_dir), small_dir, statements.statement(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, statements.statement(name))

"""Test that every query with a SQL definition exactly matches DuckDB's result for that SQL."""

import inspect

import pytest

from linklex.plans.catalog import QUERIES
from tests.support import assert_matches_sql

SQL_DEFINITIONS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="class")
def sample_results(spark, small_site, compute_ahead):
    return compute_ahead(lambda name: QUERIES[name](spark, small_site).toArrow())


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
class TestOnTheSampleSite:
    def test_matches_sql_definition(self, sample_results, small_site, name):
        assert_matches_sql(
            sample_results[name].result(), small_site, SQL_DEFINITIONS[name]
        )

"""Test that queries on a site with empty tables return empty results instead of failing."""

import pytest

from linklex.plans.catalog import QUERIES
from tests.support import rows

NON_EMPTY_QUERIES = {"all_jobs_run", "word_frequency_fit"}


@pytest.fixture(scope="class")
def results(spark, empty_site, compute_ahead):
    return compute_ahead(lambda name: rows(QUERIES[name](spark, empty_site)))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in NON_EMPTY_QUERIES]
)
class TestEachQuery:
    def test_returns_no_rows(self, results, name):
        assert results[name].result() == []


def test_all_jobs_report_empty_outputs(spark, empty_site):
    report = rows(QUERIES["all_jobs_run"](spark, empty_site))
    assert [metrics for _, *metrics in report] == [[0, 0]] * 8


def test_word_frequency_fit_returns_null_estimates(spark, empty_site):
    assert rows(QUERIES["word_frequency_fit"](spark, empty_site)) == [
        (0, None, None, None)
    ]

"""Test that every query with a reference SQL statement matches DuckDB's result for that statement."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import offerlake
from offerlake.cli import available_queries
from tests.support import LARGE_INPUT_OPTIONS, assert_matches_sql

QUERIES = available_queries()
STATEMENTS = {
    path.stem: path.stem for path in Path(offerlake.__file__).parent.glob("*/sql/*.sql")
}
STATEMENTS |= {
    "land_ndjson": "count_landed",
    "approx_frequent_title_words": "frequent_title_words",
}
QUERIES_WITH_SQL = sorted(QUERIES.keys() & STATEMENTS.keys())


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, empty_dir, awkward_dir):
    """Run the selected comparisons concurrently, since scheduling overhead dominates on small tables."""
    large_input_session = spark.newSession()
    for key, value in LARGE_INPUT_OPTIONS.items():
        large_input_session.conf.set(key, value)
    scenarios = {
        "sample": (spark.newSession(), small_dir),
        "empty": (spark.newSession(), empty_dir),
        "awkward_as_if_large": (large_input_session, awkward_dir),
    }

    def compare_with_sql(name: str, tables: str) -> None:
        session, data_dir = scenarios[tables]
        assert_matches_sql(QUERIES[name](session, data_dir), data_dir, STATEMENTS[name])

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            item: pool.submit(compare_with_sql, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "empty", "awkward_as_if_large"])
def test_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node].result()

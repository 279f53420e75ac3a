"""Check that each query with a single expected result matches its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.analytics import duckdb_sql as analytics_sql
from tallyhouse.cli import discover_queries
from tallyhouse.feeds import duckdb_sql as feeds_sql
from tallyhouse.plans import duckdb_sql as plans_sql
from tallyhouse.quality import duckdb_sql as quality_sql
from tests.support import assert_matches_sql, collect_rows, sample_data_dir, sql_rows

QUERIES = discover_queries()
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (quality_sql, analytics_sql, feeds_sql, plans_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def comparisons(request, session_and_data):
    """Run the selected comparisons concurrently, since a single comparison leaves most cores idle."""
    spark, data_dir = session_and_data

    def compare_query(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_rows
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare_query, name)
            for name in dict.fromkeys(query_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_rows(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "revenue_by_category",
        "top_customers",
        "order_status_counts",
        "monthly_revenue_change",
    ],
)
def test_report_queries_are_sorted(spark, name):
    data_dir = sample_data_dir("sf0.01")
    assert collect_rows(QUERIES[name](spark, data_dir)) == sql_rows(
        STATEMENTS[name], data_dir
    )


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(STATEMENTS)))
def test_queries_without_reference_sql_return_no_rows_for_empty_input(
    spark, empty_data, name
):
    assert collect_rows(QUERIES[name](spark, empty_data)) == []

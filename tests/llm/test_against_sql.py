import duckdb
import pytest

from tallyhouse.llm import duckdb_sql, queries
from tests.support import assert_rows, sample_data_dir


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_dedup, duckdb_sql.EXACT_DEDUP),
        (queries.url_verdicts, duckdb_sql.URL_VERDICTS),
    ],
    ids=["exact_dedup", "url_verdicts"],
)
def test_queries_match_duckdb_reference(spark, query, sql):
    data_dir = sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        result = query(spark, data_dir)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())

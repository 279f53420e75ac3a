"""Test helpers for comparing Spark results with DuckDB results or explicit expected rows."""

from __future__ import annotations

import datetime
import os
import time
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import DATA_FOLDER
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import literal_table


def sample_data_dir(name: str) -> str:
    """Return the path of a dataset under TEST_DATA_DIR, or skip the test if that variable is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def table(spark: SparkSession, name: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from rows, using the schema of the named DATA_FOLDER table."""
    return literal_table(spark, rows, DATA_FOLDER[name].schema)


def collect_rows(df: DataFrame) -> list[tuple]:
    return _to_tuples(df.toArrow())


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(tuple(map(_normalize_value, row)) for row in expected)
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, lacking {missing[:3]}"


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans of the queries run in the block."""
    plans, start_ms = [], time.time() * 1000
    yield plans
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    recent_executions = status_store.executionsList(
        max(status_store.executionsCount() - 200, 0), 200
    )
    executions = (
        recent_executions.apply(index) for index in range(recent_executions.size())
    )
    plans += (
        execution.physicalPlanDescription()
        for execution in executions
        if execution.submissionTime() >= start_ms
    )
    assert plans


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in DATA_FOLDER:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_rows(df, _to_tuples(expected))


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(
                map(_normalize_value, column.to_pylist())
                for column in arrow_table.columns
            )
        )
    )


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


class Stopped(Exception):
    """Raised to simulate a killed job."""


def make_failing_store(table_name: str, store: TableStore) -> TableStore:
    """Return a store with the same root that raises Stopped when the given table is staged."""

    class FailingStore(TableStore):
        def stage(self, name: str, df: DataFrame) -> str:
            if name == table_name:
                raise Stopped
            return super().stage(name, df)

    return FailingStore(store.spark, store.root)

"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import duckdb
import pytest

from tallyhouse.schemas import DATA_FOLDER, TableSpec
from tallyhouse.session import build_session, session_settings
from tallyhouse.sources.store import TableStore
from tests.support import sample_data_dir


def _skew_column_sql(column: str, hot_value: str, id_column: str) -> str:
    return f"CASE WHEN hash({id_column}, '{column}') % 3 = 0 THEN {hot_value} ELSE {column} END AS {column}"


# Skew the sample tables so that one hot key or duplicated row makes up about a third of the rows.
SKEW_STATEMENTS = {
    "orders_raw": f"""SELECT * REPLACE (
        {_skew_column_sql("order_id", "'7.0'", "line_no")}, {_skew_column_sql("customer_id", "'1'", "line_no")},
        {_skew_column_sql("product_id", "NULL", "line_no")}) FROM source""",
    "shop_orders": f"""SELECT * REPLACE (
        {_skew_column_sql("customer_id", "1", "order_id")}, {_skew_column_sql("product_id", "2", "order_id")},
        {_skew_column_sql("total_amount", "9.99", "order_id")}) FROM source""",
    "shop_payments": f"""SELECT * REPLACE (
        {_skew_column_sql("order_id", "1", "payment_id")}, {_skew_column_sql("payment_date", "NULL", "payment_id")})
        FROM source""",
    "shop_products": f"SELECT * REPLACE ({_skew_column_sql('price', '5.00', 'product_id')}) FROM source",
    "new_customers": f"""SELECT * REPLACE ({_skew_column_sql("phone", "'0-000'", "id")}) FROM source
        UNION ALL SELECT source.* FROM source, range(100) WHERE id = 3""",
    "new_payments": f"""SELECT * REPLACE ({_skew_column_sql("customer_id", "NULL", "payment_id")}) FROM source
        UNION ALL SELECT 5, 5, 2, 12.50, 'Cash', 'Completed' FROM range(300)""",
    "orders_new": "SELECT * REPLACE (if(line_no % 900 < 300, 'bulk', file_name) AS file_name) FROM source",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast so that joins are salted and windows are sliced, as they are at full scale."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def skewed_data(tmp_path_factory):
    null_statements = {
        name: _inject_nulls_sql(spec) for name, spec in DATA_FOLDER.items()
    }
    with_nulls_dir = _derive_dataset(
        sample_data_dir("sf0.001"), tmp_path_factory.mktemp("gappy"), null_statements
    )
    return _derive_dataset(
        with_nulls_dir, tmp_path_factory.mktemp("skewed"), SKEW_STATEMENTS
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    statements = dict.fromkeys(DATA_FOLDER, "FROM source LIMIT 0")
    return _derive_dataset(
        sample_data_dir("sf0.001"), tmp_path_factory.mktemp("empty"), statements
    )


@pytest.fixture(scope="module", params=["sample", "skewed", "empty"])
def session_and_data(request, spark):
    """Return a session and a data directory: sample, skewed (with nulls, auto-broadcast disabled) or empty."""
    if request.param == "sample":
        return spark, sample_data_dir("sf0.001")
    session = spark.newSession()
    if request.param == "skewed":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session, request.getfixturevalue(f"{request.param}_data")


def _inject_nulls_sql(spec: TableSpec) -> str:
    """Build a query that sets about 5% of the values in each nullable column to null."""
    required = {
        "line_no",
        "received_at",
        "file_name",
        "page_id",
        "feed",
        "url",
        "fetched_at",
    }
    if spec.name.startswith("shop_"):
        required.add(spec.key)
    columns = (
        (
            column
            if column in required
            else f"if(hash(nth, '{column}') % 20 = 0, NULL, {column}) AS {column}"
        )
        for column in spec.columns
    )
    return f"SELECT {', '.join(columns)} FROM (SELECT *, row_number() OVER () AS nth FROM source)"


def _derive_dataset(source_dir: str, output_dir, statements) -> str:
    for name in DATA_FOLDER:
        source = duckdb.read_parquet(f"{source_dir}/{name}.parquet")
        derived = source.query("source", statements.get(name, "FROM source"))
        derived.write_parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)

"""Load the four shop tables into a Spark catalog database for SQL analysis."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit, zeroifnull

from tallyhouse.operators.merge import union_by_name
from tallyhouse.schemas import ANALYSIS_DATABASE, TableSpec
from tallyhouse.scratch import scratch_path, unique_name


def set_up_shop_database(
    tables: Mapping[str, DataFrame], database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist, recreate its tables, and insert all rows."""
    spark = tables["customers"].sparkSession
    create_database(spark, database, location)
    recreate_tables(spark, database, ANALYSIS_DATABASE)
    for name, spec in ANALYSIS_DATABASE.items():
        tables[name].select(*spec.columns).write.insertInto(
            _quote_qualified_name(database, name)
        )


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, at `location` or the catalog's default location."""
    escaped_location = (location or "").replace("\\", "\\\\").replace("'", "\\'")
    location_clause = f"LOCATION '{escaped_location}'" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_qualified_name(database)} {location_clause}"
    )


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary database in scratch space, yield its name, and drop it on exit."""
    database = unique_name("trial")
    create_database(spark, database, scratch_path(spark, "database"))
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {_quote_qualified_name(database)} CASCADE")


def recreate_tables(
    spark: SparkSession, database: str, specs: Mapping[str, TableSpec]
) -> None:
    """Create empty tables from `specs`, first dropping any existing tables with the same names."""
    for name in reversed(list(specs)):
        spark.sql(f"DROP TABLE IF EXISTS {_quote_qualified_name(database, name)}")
    for name, spec in specs.items():
        spark.sql(
            f"CREATE TABLE {_quote_qualified_name(database, name)} ({spec.schema}) USING parquet"
        )


def describe_shop_database(spark: SparkSession, database: str) -> DataFrame:
    """Return the column names, row count and orphan row count of each table in the database."""
    catalog_tables = (
        spark.sql(f"SHOW TABLES IN {_quote_qualified_name(database)}")
        .filter("NOT isTemporary")
        .collect()
    )
    metrics = []
    for name in (table.tableName for table in catalog_tables):
        df = spark.table(_quote_qualified_name(database, name))
        table_name = lit(name).alias("table_name")
        column_names = lit(",".join(df.columns)).alias("column_names")
        metrics.append(df.agg(table_name, column_names, count("*").alias("row_count")))
        foreign_keys = (
            ANALYSIS_DATABASE[name].references if name in ANALYSIS_DATABASE else {}
        )
        for column, parent in foreign_keys.items():
            key_counts_df = df.filter(isnotnull(column)).groupBy(column).count()
            orphans_df = key_counts_df.join(
                spark.table(_quote_qualified_name(database, parent)),
                column,
                "left_anti",
            )
            metrics.append(
                orphans_df.agg(table_name, F.sum("count").alias("orphan_rows"))
            )
    return (
        union_by_name(metrics)
        .groupBy("table_name")
        .agg(
            F.max("column_names").alias("column_names"),
            F.sum("row_count").alias("row_count"),
            zeroifnull(F.sum("orphan_rows")).alias("orphan_rows"),
        )
    )


def _quote_qualified_name(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)

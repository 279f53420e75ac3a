"""Read and write raw deliveries: `customers_raw.csv`, `products_raw.csv` and `orders_raw.csv`.

Each is a single CSV file or a folder of CSV files ordered by file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import WAREHOUSE
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.ordered_csv import read_ordered_csv


def read_delivered_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one raw table, returning `line_no` and the table's columns as strings."""
    return read_ordered_csv(
        spark, _raw_csv_path(folder, table), list(WAREHOUSE[table].columns)
    )


def read_delivery(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the raw customers, products and orders tables concurrently."""
    return run_concurrently(
        spark, lambda table: read_delivered_table(spark, folder, table), WAREHOUSE
    )


def write_delivery(df: DataFrame, folder: str, table: str) -> None:
    """Write the table's columns from `df` to a delivery folder, preserving row order."""
    write_csv(df.select(*WAREHOUSE[table].columns), _raw_csv_path(folder, table))


def _raw_csv_path(folder: str, table: str) -> str:
    return f"{folder}/{table}_raw.csv"

"""Read and write Parquet tables, including the data folder used by the named queries."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.schemas import DATA_FOLDER, WAREHOUSE
from tallyhouse.sources.files import safe_overwrite_writer
from tallyhouse.sources.store import TableStore


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder of files, with its declared schema.

    `data_dir` may also be a `TableStore` root, in which case `shop_*` names resolve to warehouse tables.
    """
    spec = DATA_FOLDER[name]
    try:
        return spark.read.schema(spec.schema).parquet(f"{data_dir}/{name}.parquet")
    except AnalysisException as error:
        store = TableStore(spark, data_dir)
        stored_name = name.removeprefix("shop_")
        if error.getCondition() != "PATH_NOT_FOUND" or stored_name not in store:
            raise
        return store.read(stored_name).select(*spec.columns)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw customers, products and orders tables, keyed by warehouse table name."""
    return {name: read_table(spark, data_dir, f"{name}_raw") for name in WAREHOUSE}


def read_shop_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str] = tuple(WAREHOUSE)
) -> dict[str, DataFrame]:
    """Read the typed `shop_*` tables, keyed by warehouse table name."""
    return {name: read_table(spark, data_dir, f"shop_{name}") for name in names}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` as Parquet, overwriting any previous output, and read it back."""
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Using Arrow embeds them in the plan with a known size."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)

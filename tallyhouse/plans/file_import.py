"""Import CSV exports from external systems into typed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    raise_error,
    when,
    zeroifnull,
)

from tallyhouse.feeds.carts import PAGE_COLUMNS
from tallyhouse.operators.profile import FIELD, copies_where, value_counts
from tallyhouse.plans.analysis_run import (
    list_available_analyses,
    profile_results,
    write_analyses,
)
from tallyhouse.schemas import IMPORTED, TableSpec
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_header_columns
from tallyhouse.sources.ordered_csv import read_records
from tallyhouse.sources.store import StagedTable, TableStore

_ALIASES = {field: column for column, field in PAGE_COLUMNS.items()}


def import_files(
    input_dir: str, store: TableStore, specs: Mapping[str, TableSpec] = IMPORTED
) -> DataFrame:
    """Overwrite each table from `<input_dir>/<table>.csv` and return a profile of the stored data.

    Only empty fields are read as null; 'NA' stays a string. A header mismatch or a value that cannot
    be cast fails the import and leaves all tables unchanged.
    """

    def stage_table(name: str) -> StagedTable:
        return store.draft(
            name, read_export(store.spark, f"{input_dir}/{name}.csv", specs[name])
        )

    store.publish(replace=run_concurrently(store.spark, stage_table, specs))
    return profile_tables(store.read_all(list(specs)))


def import_and_analyse(input_dir: str, store: TableStore, output_dir: str) -> DataFrame:
    """Import the CSV exports, write all available analyses to `output_dir`, and profile the results."""
    import_files(input_dir, store)
    tables = store.read_all(list(IMPORTED))
    return profile_results(
        write_analyses(tables, output_dir, list_available_analyses(tables))
    )


def read_export(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a table's CSV export, matching header columns regardless of order and case.

    A cart export may omit `line_no` and `file_name`, which are then derived from the source files,
    and may use the feed's field names for its pagination columns.
    """
    header = read_header_columns(spark, path) or list(spec.columns)
    columns = [_ALIASES.get(name, name) for name in map(str.lower, header)]
    omits_lineage_columns = sorted([*columns, "line_no", "file_name"]) == sorted(
        spec.columns
    )
    if not omits_lineage_columns and sorted(columns) != sorted(spec.columns):
        raise ValueError(f"{path} has the columns {header}, not {list(spec.columns)}")
    raw_df = read_records(spark, path, header, [f"_{column}" for column in columns])
    completeness_check = assert_true(
        isnotnull(f"_{columns[-1]}"), _format_record_error("ends early")
    )
    cast_exprs = {
        column: _cast_or_raise(column, spec.columns[column]) for column in columns
    }
    return raw_df.filter(completeness_check.isNull()).select(
        *(cast_exprs.get(column, column) for column in spec.columns)
    )


def _cast_or_raise(column: str, sql_type: str) -> Column:
    raw_value = nullif(col(f"_{column}"), lit(""))
    cast_error = raise_error(
        _format_record_error(
            f"has the {column} '%s', which is no {sql_type}", raw_value
        )
    )
    return when(
        raw_value.isNotNull(), coalesce(raw_value.try_cast(sql_type), cast_error)
    ).alias(column)


def _format_record_error(message: str, *format_args: Column) -> Column:
    return format_string(
        f"Record %d, in %s, {message}", "line_no", "file_name", *format_args
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts per column, plus the total length of each string column."""
    text_columns = [
        f"{name}.{column}"
        for name, df in tables.items()
        for column, sql_type in df.dtypes
        if sql_type == "string"
    ]
    total_length = zeroifnull(F.sum(length("value") * col("copies")))
    return (
        value_counts(tables)
        .groupBy(FIELD)
        .agg(
            F.sum("copies").alias("row_count"),
            copies_where(isnull("value")).alias("null_count"),
            count("value").alias("distinct_count"),
            when(concat_ws(".", *FIELD).isin(text_columns), total_length).alias(
                "text_length"
            ),
        )
    )

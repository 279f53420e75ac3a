"""Read and write UTF-8 CSV files with headers, preserving field contents exactly."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import SharedPath, safe_overwrite_writer

# RFC 4180: a quote inside a quoted field is doubled, and a backslash is an ordinary character.
DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MAX_HEADER_BYTES = 16_384


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV with a header per partition, overwriting any previous export. Nulls become empty fields."""
    safe_overwrite_writer(df, path).options(**DIALECT).csv(
        path, header=True, lineSep="\n"
    )


def read_csv(spark: SparkSession, path: str, schema: str, **options: str) -> DataFrame:
    """Read a CSV file or folder with an explicit schema. Empty fields are read as null.

    A byte-order mark is skipped. All files must use the same line ending, LF or CRLF. The read fails
    if a header does not match the schema or, unless overridden in `options`, a record is malformed.
    Fields may contain line breaks, so each file is read by a single task.
    This suits the output of `write_csv`; use `ordered_csv` for arbitrarily large files.
    """
    # Set the line separator explicitly: auto-detection alters line breaks inside fields.
    line_sep = "\r\n" if _read_header_line(spark, path).endswith(b"\r") else "\n"
    reader = (
        spark.read.schema(schema).options(**DIALECT, mode="FAILFAST").options(**options)
    )
    return reader.csv(
        path, header=True, enforceSchema=False, multiLine=True, lineSep=line_sep
    )


def read_header_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file, or of an arbitrary data file in a folder."""
    return next(csv.reader([_read_header_line(spark, path).decode("utf-8-sig")]))


def _read_header_line(spark: SparkSession, path: str) -> bytes:
    location = SharedPath(spark, path)
    sample_file = location.any_data_file() if location.exists() else None
    return (
        sample_file.read_bytes(_MAX_HEADER_BYTES).partition(b"\n")[0]
        if sample_file
        else b""
    )

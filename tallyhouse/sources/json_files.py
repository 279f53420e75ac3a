"""Read JSON files that each contain a single, possibly multiline, document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, ltrim, xxhash64


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read one row per object in a top-level array, or one row for a file containing a single object."""
    return spark.read.schema(schema).options(multiLine=True, mode="FAILFAST").json(path)


def read_json_as_pages(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read JSON files as `feed_pages` rows, so that feed jobs can also run on files."""
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("page_id"),
        lit(feed).alias("feed"),
        col("_metadata.file_path").alias("url"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(200).alias("http_status"),
        ltrim("value", lit("\N{BYTE ORDER MARK}")).alias("body"),
    )

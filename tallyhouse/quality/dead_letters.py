"""The dead-letter table: all rejected rows with their raw values, source table and rejection reason."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.merge import union_by_name
from tallyhouse.quality.validation import ValidationResult
from tallyhouse.schemas import WAREHOUSE, TableSpec
from tallyhouse.scratch import materialize
from tallyhouse.sources.csv_files import read_csv, write_csv

TAG_COLUMNS = ["source_table", "rejection_reason"]
SOURCE_COLUMNS = [column for spec in WAREHOUSE.values() for column in spec.columns]

# Source columns are merged by name, so `name`, `customer_id` and `product_id` are shared across tables.
DEAD_LETTERS = TableSpec(
    "dead_letters", dict.fromkeys([*TAG_COLUMNS, *SOURCE_COLUMNS], "string")
)


def dead_letters(results: Iterable[ValidationResult]) -> DataFrame:
    """Union the rejected rows of several tables, keeping `line_no`. Missing columns are filled with null."""
    return to_dead_letter_schema(union_by_name(result.rejected() for result in results))


def to_dead_letter_schema(rejected_df: DataFrame) -> DataFrame:
    """Align tagged rejected rows to the dead-letter schema, adding missing columns as null."""
    missing_columns = [
        column for column in SOURCE_COLUMNS if column not in rejected_df.columns
    ]
    filled_df = rejected_df.withColumns(
        dict.fromkeys(missing_columns, lit(None).cast("string"))
    )
    return filled_df.select(*DEAD_LETTERS.columns, "line_no")


def match_dead_letters(letters: DataFrame, other_df: DataFrame) -> DataFrame:
    """Add a `matched` column indicating whether each row also exists in `other_df`.

    The rejection reason is ignored because a replay may have changed it. The join sorts by a hash
    first, so full records are compared only when their hashes match.
    """
    columns = letters.drop("rejection_reason").columns
    join_keys = xxhash64(*columns), struct(*columns)
    left_df = letters.select(*join_keys, "rejection_reason").toDF(
        "digest", "record", "rejection_reason"
    )
    right_df = other_df.select(*join_keys).toDF("other_digest", "other_record")
    same_hash, same_record = (
        col(f"other_{key}") == col(key).outer() for key in ("digest", "record")
    )
    flagged_df = left_df.withColumn(
        "matched", right_df.filter(same_hash & same_record).exists()
    )
    return flagged_df.select("record.*", "rejection_reason", "matched").select(
        *letters.columns, "matched"
    )


def export_dead_letters(letters: DataFrame, path: str) -> None:
    """Write a delivery's dead letters as CSV, overwriting the previous export even if no rows were rejected."""
    write_csv(letters.select(*DEAD_LETTERS.columns), path)


def read_exported_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, DEAD_LETTERS.schema)


def sample_dead_letters(
    letters: DataFrame, rows_per_reason: int = 20, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample stratified by rejection reason, with each reason's total row count.

    The rows with the lowest hashes are selected. Spark applies the limit within each task before
    the shuffle, so the rows of a frequent reason are never all sent to one partition.
    """
    raw_id = coalesce(
        *(
            when(col("source_table") == name, col(spec.key))
            for name, spec in WAREHOUSE.items()
        )
    )
    candidates_df = materialize(
        letters.select(*TAG_COLUMNS, "line_no", raw_id.alias("raw_id")), "candidates"
    )
    window = Window.partitionBy(TAG_COLUMNS).orderBy(
        xxhash64(lit(seed), "source_table", "line_no"), "line_no"
    )
    sampled_df = candidates_df.withColumn("draw", row_number().over(window)).filter(
        col("draw") <= rows_per_reason
    )
    # Small enough to broadcast: one row per rule.
    counts_df = broadcast(
        candidates_df.groupBy(TAG_COLUMNS).agg(count("*").alias("reason_rows"))
    )
    return sampled_df.join(counts_df, TAG_COLUMNS).select(
        "source_table", "line_no", "rejection_reason", "raw_id", "reason_rows"
    )

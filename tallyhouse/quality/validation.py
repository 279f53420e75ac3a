"""Validate every row of a raw delivery and cast the accepted rows to the warehouse schema.

A raw table holds the source columns as strings, plus a unique `line_no` that increases in record order.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    when,
)

from tallyhouse.functions.dates import to_date
from tallyhouse.functions.numbers import (
    number_key,
    to_exact_integer,
    to_integer,
    to_money,
)
from tallyhouse.functions.text import null_if_missing
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.selection import first_per_key
from tallyhouse.operators.sizing import Sampler, make_cached_sampler
from tallyhouse.operators.windows import ordered_groups
from tallyhouse.quality.rules import (
    RULES,
    first_failure_reason,
    parent_flag_name,
    duplicate_flag_name,
)
from tallyhouse.schemas import MONEY, ORDERS, WAREHOUSE, TableSpec
from tallyhouse.scratch import materialize, scratch_path
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import safe_overwrite_writer

# Helper column used as the grouping and join key for raw ids.
KEY = "_key"
# Bitmap column with one bit for each of the 64 consecutive ids in a `KEY` bucket.
_BITMAP = "_members"

_CONVERTERS = {
    "string": col,
    "bigint": to_integer,
    "int": lambda column: to_integer(column, "int"),
    "date": to_date,
    MONEY: to_money,
}


@dataclass(frozen=True)
class ValidationResult:
    """A validated raw table with a `rejection_reason` column that is null for accepted rows."""

    spec: TableSpec
    rows: DataFrame

    def accepted(self) -> DataFrame:
        """Return the accepted rows with their raw string values."""
        return self.rows.filter("outcome = 'accepted'").select(
            "line_no", *self.spec.columns
        )

    def rejected(self) -> DataFrame:
        """Return the rejected rows with their raw values, source table and rejection reason."""
        return self.rows.filter("outcome = 'rejected'").select(
            "source_table", "rejection_reason", "line_no", *self.spec.columns
        )

    def accepted_keys(self) -> DataFrame:
        """Return a bitmap of the accepted ids for foreign key checks."""
        return build_key_bitmap(self.accepted(), self.spec.key)

    def typed(self) -> DataFrame:
        """Return the accepted rows cast to the warehouse schema."""
        return cast_to_schema(self.accepted(), self.spec)

    def typed_by_key(self) -> DataFrame:
        """Return the accepted rows cast to the warehouse schema and deduplicated by id."""
        return deduplicate_by_id(self.typed(), self.spec)

    def write(self, output_dir: str) -> ValidationResult:
        """Write `<folder>/<table>/outcome=accepted` and `outcome=rejected` in one pass.

        The returned verdicts read those outputs, so using them again validates nothing twice.
        """
        path = f"{output_dir}/{self.spec.name}"
        safe_overwrite_writer(self.rows, path).partitionBy("outcome").parquet(path)
        return ValidationResult(
            self.spec,
            self.rows.sparkSession.read.schema(self.rows.schema).parquet(path),
        )


def validate_delivery(
    raw_tables: Mapping[str, DataFrame], output_dir: str | None = None
) -> dict[str, ValidationResult]:
    """Validate customers and products, then validate orders against the accepted parent rows.

    If `output_dir` is set, each table's results are written there before use. Otherwise, only the
    parent tables' results are written, to scratch space.
    """
    parent_results = validate_parents(raw_tables, output_dir)
    orders_result = validate_table(
        raw_tables["orders"], ORDERS, accepted_keys(parent_results)
    )
    return {
        **parent_results,
        "orders": orders_result.write(output_dir) if output_dir else orders_result,
    }


def validate_parents(
    raw_tables: Mapping[str, DataFrame], output_dir: str | None = None
) -> dict[str, ValidationResult]:
    """Validate the tables that orders reference, writing each result once to `output_dir` or scratch space."""
    spark = raw_tables["customers"].sparkSession
    output_dir = output_dir or scratch_path(spark, "verdicts")

    def validate(name: str) -> ValidationResult:
        return validate_table(raw_tables[name], WAREHOUSE[name]).write(output_dir)

    return run_concurrently(spark, validate, ORDERS.references.values())


def accepted_keys(results: Mapping[str, ValidationResult]) -> dict[str, DataFrame]:
    """Return the bitmap of accepted ids for each table that orders reference."""
    return {name: results[name].accepted_keys() for name in ORDERS.references.values()}


def validate_table(
    raw_df: DataFrame,
    spec: TableSpec,
    parent_keys: Mapping[str, DataFrame] | None = None,
) -> ValidationResult:
    """Apply a table's validation rules. `parent_keys` maps each referenced table to its key bitmap."""
    df = normalize_missing_values(raw_df, spec)
    sampler = make_key_sampler(df, spec)
    key = normalize_id(spec.key)
    key_groups = ordered_groups(
        df.withColumn(KEY, key), [KEY], ["line_no"], _make_keyed_sampler(sampler, key)
    )
    is_duplicate = (col("copy_no") > 1).alias(duplicate_flag_name(spec.key))
    flagged_df = key_groups.row_number("copy_no").select(*df.columns, is_duplicate)
    return apply_rules(
        flag_parent_matches(flagged_df, spec, parent_keys or {}, sampler), spec
    )


def make_key_sampler(df: DataFrame, spec: TableSpec) -> Sampler:
    """Create a cached sampler of a table's primary and foreign keys for hot-key detection."""
    return make_cached_sampler(df.select("line_no", spec.key, *spec.references))


def normalize_missing_values(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select `line_no` and the table's columns, replacing missing-value tokens with null."""
    return raw_df.select(
        "line_no", *(null_if_missing(name).alias(name) for name in spec.columns)
    )


def normalize_id(column: str) -> Column:
    """Return the deduplication key for a raw id: its numeric value if parseable, otherwise its exact text.

    Each null id gets a unique key, which also avoids skew from rows with missing ids.
    """
    # The trailing literal makes the key non-nullable, so Spark can skip the null check.
    fallback_key = expr(
        f"coalesce(concat('text ', `{column}`), concat('line ', line_no), '?')"
    )
    return coalesce(number_key(column), fallback_key)


def build_key_bitmap(df: DataFrame, column: str) -> DataFrame:
    """Materialize a bitmap of the ids in a string or integer column, truncated toward zero as on load.

    Nearby ids share a row, so even many millions of dense ids may be small enough to broadcast.
    Sparse ids take one row each and fall back to a shuffle join.
    """
    ids_df = df.select(col(column).cast("string"))
    bucket = _bitmap_bucket(col("_id"), number_key(column, whole=True))
    buckets = (
        ids_df.withColumn("_id", to_integer(column))
        .withColumn(KEY, bucket)
        .groupBy(KEY)
    )
    return materialize(buckets.agg(bit_or(_bit_mask("_id")).alias(_BITMAP)), "key_set")


def flag_parent_matches(
    df: DataFrame,
    spec: TableSpec,
    parent_keys: Mapping[str, DataFrame],
    sampler: Sampler,
) -> DataFrame:
    """For each foreign key, flag the rows whose numeric value is in the parent's key bitmap."""
    id_columns = {
        f"_id_{column}": to_exact_integer(column) for column in spec.references
    }
    bucket_columns = {
        f"_block_{column}": _bitmap_bucket(col(f"_id_{column}"), number_key(column))
        for column in spec.references
    }
    df = df.withColumns(id_columns).withColumns(bucket_columns)
    for column, parent in spec.references.items():
        bucket_sampler = _make_keyed_sampler(
            sampler, _bitmap_bucket(to_exact_integer(column), number_key(column))
        )
        keyed_df = df.withColumn(KEY, col(f"_block_{column}"))
        joined_df = lookup_join(
            keyed_df, parent_keys[parent], KEY, "left", keys_from=bucket_sampler
        )
        has_parent = col(_BITMAP).bitwiseAND(_bit_mask(f"_id_{column}")) != 0
        df = joined_df.withColumn(
            parent_flag_name(column), when(has_parent, True)
        ).drop(KEY, _BITMAP)
    return df.drop(*id_columns, *bucket_columns)


def apply_rules(flagged_df: DataFrame, spec: TableSpec) -> ValidationResult:
    """Evaluate a table's rules in one projection. The duplicate and parent flags must already be present."""
    validated_df = flagged_df.select(
        lit(spec.name).alias("source_table"),
        first_failure_reason(RULES[spec.name]).alias("rejection_reason"),
        "line_no",
        *spec.columns,
    )
    outcome = when(isnull("rejection_reason"), "accepted").otherwise("rejected")
    return ValidationResult(spec, validated_df.withColumn("outcome", outcome))


def cast_to_schema(df: DataFrame, spec: TableSpec, *extra_columns: Column) -> DataFrame:
    """Select `line_no`, the table's columns cast to their declared types, and any `extra_columns`.

    Values that cannot be cast become null; no rows are dropped.
    """
    typed_columns = (
        _CONVERTERS[sql_type](name).alias(name)
        for name, sql_type in spec.columns.items()
    )
    return df.select("line_no", *typed_columns, *extra_columns)


def deduplicate_by_id(typed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep the first row for each non-null id.

    Validation accepts unparseable ids, which cast to null, and ids like `7` and `7.5`, which cast to the same value.
    """
    return first_per_key(
        typed_df.filter(isnotnull(spec.key)), [spec.key], ["line_no"]
    ).drop("line_no")


def _bitmap_bucket(integer_id: Column, fallback_key: Column) -> Column:
    """Return an id's bitmap bucket `KEY`. A number that is not a valid bigint gets its own bucket."""
    return coalesce(shiftright(integer_id, 6).cast("string"), fallback_key)


def _bit_mask(id_column: str) -> Column:
    """Return the mask for an id's bit in its bucket's `_BITMAP`."""
    return expr(f"shiftleft(1L, int(zeroifnull(`{id_column}`) & 63))")


def _make_keyed_sampler(sampler: Sampler, key: Column) -> Sampler:
    return lambda: sampler().withColumn(KEY, key)

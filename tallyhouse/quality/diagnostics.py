"""Data-quality metrics for reporting a delivery's issues to its upstream provider."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    isnotnull,
    isnull,
    length,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import is_number, number_key
from tallyhouse.functions.text import is_blank, null_if_missing
from tallyhouse.operators.merge import union_by_name
from tallyhouse.operators.profile import FIELD, copies_where, value_counts
from tallyhouse.quality.rules import RULES
from tallyhouse.quality.validation import ValidationResult
from tallyhouse.schemas import ORDERS, WAREHOUSE
from tallyhouse.sources.tables import literal_table


def rule_scorecard(results: Mapping[str, ValidationResult]) -> DataFrame:
    """Return the number of rows checked and rejected by each rule, and its rejection rate."""
    group_keys = ["source_table", "rejection_reason"]
    counts_df = (
        union_by_name(result.rows.select(group_keys) for result in results.values())
        .groupBy(group_keys)
        .count()
    )
    # Treat acceptance as a final step with a null reason, so each rule checked the rows ending at or after its step.
    steps = [
        (name, reason, rule_no)
        for name in results
        for rule_no, reason in enumerate(
            [*(rule.reason for rule in RULES[name]), None], start=1
        )
    ]
    steps = literal_table(
        counts_df.sparkSession,
        steps,
        "source_table string, rejection_reason string, rule_no int",
    )
    remaining_steps_window = Window.partitionBy("source_table").orderBy(desc("rule_no"))
    return (
        union_by_name([steps, counts_df])
        .groupBy(group_keys)
        .agg(
            F.max("rule_no").alias("rule_no"),
            zeroifnull(F.sum("count")).alias("rows_rejected"),
        )
        .withColumn("rows_checked", F.sum("rows_rejected").over(remaining_steps_window))
        .filter(isnotnull("rejection_reason"))
        .select(
            "source_table",
            "rule_no",
            "rejection_reason",
            "rows_checked",
            "rows_rejected",
        )
        .withColumn("reject_rate", try_divide("rows_rejected", "rows_checked"))
    )


def classify_orphans(
    raw_orders: DataFrame, parent_results: Mapping[str, ValidationResult]
) -> DataFrame:
    """Count all orders by the lookup outcome of each foreign key.

    This distinguishes orphans recoverable by fixing the parent delivery ('parent rejected') from
    those caused by the order itself ('missing', 'unreadable', 'unknown').
    """
    return union_by_name(
        _classify_foreign_key(raw_orders, column, parent_results[parent])
        for column, parent in ORDERS.references.items()
    )


def _classify_foreign_key(
    raw_orders: DataFrame, column: str, parent: ValidationResult
) -> DataFrame:
    raw_counts_df = raw_orders.groupBy(null_if_missing(column).alias("text")).count()
    key_counts_df = (
        raw_counts_df.withColumn("id", number_key("text"))
        .groupBy("id", when(isnull("id"), col("text")).alias("unreadable"))
        .agg(F.sum("count").alias("orders"))
    )
    parent_ids_df = parent.rows.groupBy(
        number_key(parent.spec.key, whole=True).alias("parent_id")
    ).agg(bool_or(isnull("rejection_reason")).alias("accepted"))
    # Unparseable ids never match. Join on their raw text instead of null to avoid skew.
    join_key = coalesce("id", concat(lit("text:"), "unreadable"))
    cause = (
        when(join_key.isNull(), "missing")
        .when(isnull("id"), "unreadable")
        .when(col("accepted"), "matched")
        .when(~col("accepted"), "parent rejected")
        .otherwise("unknown")
    )
    return (
        key_counts_df.join(parent_ids_df, join_key == col("parent_id"), "left")
        .groupBy(lit(parent.spec.name).alias("parent_table"), cause.alias("cause"))
        .agg(
            F.sum("orders").alias("order_rows"), count(join_key).alias("distinct_keys")
        )
    )


def profile_raw_columns(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the missing, blank, numeric and distinct counts and the maximum length of each raw column."""
    tables = {
        name: df.select(*WAREHOUSE[name].columns) for name, df in raw_tables.items()
    }
    # Aggregate first so that each distinct value is checked only once.
    counts_df = value_counts(tables).withColumn("value", null_if_missing("value"))
    return counts_df.groupBy(FIELD).agg(
        F.sum("copies").alias("row_count"),
        copies_where(isnull("value")).alias("missing_count"),
        copies_where(isnotnull("value") & is_blank("value")).alias("blank_count"),
        copies_where(is_number("value")).alias("number_count"),
        count("value").alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
    )


def find_frequent_keys(
    raw_orders: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Return each column's raw values that occur in at least a `min_support` fraction of orders.

    A fixed-size frequent-items sketch finds candidates with no false negatives. A second pass
    counts only those candidates, so the long tail of rare keys is never shuffled.
    """
    keys_df = raw_orders.select(
        *(null_if_missing(column).alias(column) for column in columns)
    )
    frequent_items = keys_df.freqItems(list(columns), min_support * 0.9).first()
    # Small enough to broadcast: at most slightly over `1 / min_support` rows per column.
    candidates_df = literal_table(
        keys_df.sparkSession,
        [
            (column, value, value)
            for column, values in zip(columns, frequent_items)
            for value in values
        ],
        "column_name string, value string, key_text string",
    )
    return (
        keys_df.unpivot([], list(columns), "column_name", "value")
        .join(broadcast(candidates_df), ["column_name", "value"], "left")
        .groupBy("column_name", "key_text")
        .agg(count("*").alias("order_rows"))
        .withColumn(
            "total_rows", F.sum("order_rows").over(Window.partitionBy("column_name"))
        )
        .filter(
            isnotnull("key_text")
            & (col("order_rows") / col("total_rows") >= min_support)
        )
    )

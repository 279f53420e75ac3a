"""Upsert a delivery into existing tables, or preview the changes from a full refresh.

See `writes` for the constraint checks and related table updates that every merge performs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from tallyhouse.functions.numbers import to_integer
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import diff_tables, union_by_name
from tallyhouse.operators.selection import first_per_key
from tallyhouse.plans.restatement import (
    compare_monthly_revenue,
    read_current_monthly_revenue,
)
from tallyhouse.plans.writes import WriteResult, merge_rows
from tallyhouse.quality.dead_letters import (
    DEAD_LETTERS,
    to_dead_letter_schema,
    dead_letters,
    match_dead_letters,
)
from tallyhouse.quality.validation import (
    ValidationResult,
    cast_to_schema,
    validate_delivery,
    validate_table,
)
from tallyhouse.schemas import CUSTOMERS, ORDERS
from tallyhouse.scratch import materialize, scratch_path
from tallyhouse.sources.store import TableStore

EMAIL_IN_USE = "Email already in use"


def merge_orders(
    raw_tables: Mapping[str, DataFrame], warehouse: TableStore, *, enforce: bool = False
) -> WriteResult:
    """Upsert a delivery's accepted orders and quarantine all its rejected rows. No rows are deleted."""
    validations = validate_delivery(
        raw_tables, scratch_path(warehouse.spark, "verdicts")
    )
    new_dead_letters = _get_new_dead_letters(
        dead_letters(validations.values()), warehouse
    )
    incoming_df = validations[ORDERS.name].typed_by_key()
    return merge_rows(
        warehouse, ORDERS, incoming_df, enforce=enforce, append=new_dead_letters
    )


def merge_and_restate(
    raw_tables: Mapping[str, DataFrame], warehouse: TableStore
) -> DataFrame:
    """Run `merge_orders` and return the revenue ledger's monthly totals before and after the merge."""
    before_df = read_current_monthly_revenue(warehouse)
    merge_orders(raw_tables, warehouse)
    return compare_monthly_revenue(
        before_df, read_current_monthly_revenue(warehouse)
    ).drop("old_revision")


def merge_customers(
    raw_customers_df: DataFrame, warehouse: TableStore, *, enforce: bool = False
) -> WriteResult:
    """Validate and upsert raw customers; see `merge_accepted_customers`."""
    validation = validate_table(raw_customers_df, CUSTOMERS).write(
        scratch_path(warehouse.spark, "verdicts")
    )
    return merge_accepted_customers(validation, warehouse, enforce=enforce)


def merge_accepted(
    validation: ValidationResult, warehouse: TableStore, *, enforce: bool = False
) -> WriteResult:
    """Upsert one table's accepted rows and quarantine its rejected rows."""
    new_dead_letters = _get_new_dead_letters(dead_letters([validation]), warehouse)
    return merge_rows(
        warehouse,
        validation.spec,
        validation.typed_by_key(),
        enforce=enforce,
        append=new_dead_letters,
    )


def merge_accepted_customers(
    validation: ValidationResult, warehouse: TableStore, *, enforce: bool = False
) -> WriteResult:
    """Upsert customers like `merge_accepted`, also quarantining rows that would violate email uniqueness."""
    existing_df = warehouse.read(CUSTOMERS.name)
    incoming_df = materialize(
        _flag_email_conflicts(validation.accepted(), existing_df), "incoming_customers"
    )
    rejection_columns = {
        "source_table": lit(CUSTOMERS.name),
        "rejection_reason": lit(EMAIL_IN_USE),
    }
    dead_letters_df = to_dead_letter_schema(
        union_by_name(
            [
                validation.rejected(),
                incoming_df.filter("refused").withColumns(rejection_columns),
            ]
        )
    )
    valid_df = cast_to_schema(incoming_df.filter("NOT refused"), CUSTOMERS)
    return merge_rows(
        warehouse,
        CUSTOMERS,
        valid_df,
        enforce=enforce,
        append=_get_new_dead_letters(dead_letters_df, warehouse),
    )


def preview_full_refresh(
    raw_tables: Mapping[str, DataFrame], current_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """List the rows that a full load of this delivery would add, remove or change."""
    return union_by_name(
        diff_tables(
            current_tables[name], validation.typed_by_key(), validation.spec.key
        ).select(
            lit(name).alias("table_name"),
            col(validation.spec.key).alias("row_id"),
            "change_type",
            "changed_columns",
        )
        for name, validation in validate_delivery(raw_tables).items()
    )


def _get_new_dead_letters(
    dead_letters_df: DataFrame, warehouse: TableStore
) -> dict[str, DataFrame]:
    """Return the dead letters to append, excluding any stored by an earlier merge of the same delivery."""
    if DEAD_LETTERS.name in warehouse:
        dead_letters_df = (
            match_dead_letters(dead_letters_df, warehouse.read(DEAD_LETTERS.name))
            .filter("NOT matched")
            .drop("matched")
        )
    return {DEAD_LETTERS.name: dead_letters_df}


def _flag_email_conflicts(accepted_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Keep the first raw row per `id` and flag it as `refused` if its email is already in use."""
    keyed_df = accepted_df.withColumn("id", to_integer(CUSTOMERS.key)).filter(
        isnotnull("id")
    )
    incoming_df = first_per_key(keyed_df, ["id"], ["line_no"])
    # Another stored customer uses an email if and only if its min or max customer_id differs from `id`.
    email_usage_df = (
        union_by_name(
            [
                existing_df.select("email", "customer_id"),
                incoming_df.select("email", "line_no"),
            ]
        )
        .groupBy("email")
        .agg(
            F.min("customer_id").alias("lowest_holder"),
            F.max("customer_id").alias("highest_holder"),
            F.min("line_no").alias("first_line"),
        )
    )
    has_conflict = expr(
        "(lowest_holder != id OR highest_holder != id OR first_line < line_no) IS TRUE"
    )
    joined_df = lookup_join(incoming_df, email_usage_df, "email", keys_from=accepted_df)
    return joined_df.select(*accepted_df.columns, has_conflict.alias("refused"))

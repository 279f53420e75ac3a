"""Merge a delivery into an existing warehouse: customers, products, orders, then recovered orphan orders."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.functions.money import money_sum_or_zero
from tallyhouse.operators.merge import union_by_name
from tallyhouse.plans.merges import merge_accepted, merge_accepted_customers
from tallyhouse.plans.replay import get_parent_ids, replay_orphans
from tallyhouse.plans.restatement import (
    MONTHLY_REVENUE,
    read_current_monthly_revenue,
    init_monthly_revenue,
)
from tallyhouse.plans.warehouse_load import read_warehouse
from tallyhouse.plans.writes import WriteResult
from tallyhouse.quality.dead_letters import dead_letters
from tallyhouse.quality.validation import validate_delivery
from tallyhouse.schemas import MONEY_TOTAL
from tallyhouse.scratch import scratch_path
from tallyhouse.sources.store import TableStore


@dataclass(frozen=True)
class IncrementalLoadResult:
    """Results of the four writes, keyed by name, and a `summary` of the warehouse state after each."""

    writes: Mapping[str, WriteResult]
    summary: DataFrame


def load_increment(
    raw_tables: Mapping[str, DataFrame], warehouse: TableStore, *, enforce: bool = False
) -> IncrementalLoadResult:
    """Validate a delivery once and merge it table by table, initializing the revenue ledger if missing.

    Each write commits separately, and an interrupted load is safe to rerun. With `enforce`, a write that
    violates a constraint leaves its table unchanged, and later writes are checked against the stored data.
    """
    validations = validate_delivery(
        raw_tables, scratch_path(warehouse.spark, "verdicts")
    )
    if MONTHLY_REVENUE not in warehouse:
        init_monthly_revenue(warehouse)
    writes, summaries = {}, []

    def record_write(name: str, result: WriteResult) -> None:
        writes[name] = result
        summaries.append(_summarize_write(name, result, warehouse))

    record_write(
        "customers",
        merge_accepted_customers(validations["customers"], warehouse, enforce=enforce),
    )
    for name in ("products", "orders"):
        record_write(
            name, merge_accepted(validations[name], warehouse, enforce=enforce)
        )
    accepted_tables = {
        name: validation.accepted() for name, validation in validations.items()
    }
    parent_ids = get_parent_ids(accepted_tables, read_warehouse(warehouse))
    dead_letters_df = dead_letters([validations["orders"]])
    record_write(
        "replay",
        replay_orphans(
            warehouse, parent_ids, latest=dead_letters_df, enforce=enforce
        ).write,
    )
    return IncrementalLoadResult(writes, union_by_name(summaries))


def _summarize_write(
    name: str, result: WriteResult, warehouse: TableStore
) -> DataFrame:
    revenue = (
        read_current_monthly_revenue(warehouse)
        .agg(money_sum_or_zero("revenue"))
        .first()[0]
    )
    action = col("merge_action") if result.published else lit("kept")
    return warehouse.read(result.table).agg(
        lit(name).alias("write_name"),
        count_if(action == "inserted").alias("rows_inserted"),
        count_if(action == "updated").alias("rows_updated"),
        count("*").alias("row_count"),
        lit(sum(result.broken.values())).cast("bigint").alias("violations"),
        lit(revenue).cast(MONEY_TOTAL).alias("completed_revenue"),
    )

"""Reprocess quarantined orphan orders against late-arriving customers and products."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from tallyhouse.operators.merge import union_by_name
from tallyhouse.plans.writes import WriteResult, merge_rows
from tallyhouse.quality.dead_letters import DEAD_LETTERS, match_dead_letters
from tallyhouse.quality.rules import ORPHAN_RULES, first_failure_reason
from tallyhouse.quality.validation import (
    cast_to_schema,
    make_key_sampler,
    build_key_bitmap,
    flag_parent_matches,
    deduplicate_by_id,
)
from tallyhouse.schemas import ORDERS, WAREHOUSE
from tallyhouse.scratch import materialize
from tallyhouse.sources.store import TableStore

RECOVERED_ORDERS = "recovered_orders"


@dataclass(frozen=True)
class ReplayResult:
    """Each row's old and new rejection reason (null if recovered), and the orders write result, if any."""

    rows: DataFrame
    write: WriteResult | None


def replay_orphans(
    warehouse: TableStore,
    parent_tables: Mapping[str, DataFrame],
    *,
    latest: DataFrame | None = None,
    enforce: bool = False,
) -> ReplayResult:
    """Revalidate quarantined orphan orders against `parent_tables` (raw or typed customers and products).

    Orders that now pass move atomically from the dead letters to `recovered_orders`, so none is
    recovered twice. If the orders table exists, those with new ids are also inserted into it.
    If `latest` (the latest delivery's dead letters) is given, only those rows are replayed, and they
    overwrite stored orders with the same id because they are newer.
    """
    dead_letters_df = warehouse.read(DEAD_LETTERS.name)
    is_orphan = col("rejection_reason").isin([rule.reason for rule in ORPHAN_RULES])
    orphans_df = dead_letters_df.filter(is_orphan)
    skipped_df = dead_letters_df.filter(~is_orphan)
    if latest is not None:
        flagged_df = materialize(match_dead_letters(orphans_df, latest), "orphans")
        skipped_df = skipped_df.union(flagged_df.filter("NOT matched").drop("matched"))
        orphans_df = flagged_df.filter("matched").drop("matched")
    key_bitmaps = {
        name: build_key_bitmap(df, WAREHOUSE[name].key)
        for name, df in parent_tables.items()
    }
    replayed_df = (
        flag_parent_matches(
            orphans_df, ORDERS, key_bitmaps, make_key_sampler(orphans_df, ORDERS)
        )
        .withColumnRenamed("rejection_reason", "old_reason")
        .withColumn("rejection_reason", first_failure_reason(ORPHAN_RULES))
        .select(*dead_letters_df.columns, "old_reason")
    )
    replayed_df = materialize(replayed_df, "replayed")
    report_df = replayed_df.selectExpr(
        "line_no", "order_id", "old_reason", "rejection_reason AS new_reason"
    )

    is_valid = isnull("rejection_reason")
    recovered_df = newly_recovered_df = cast_to_schema(
        replayed_df.filter(is_valid), ORDERS
    )
    if RECOVERED_ORDERS in warehouse:
        newly_recovered_df = recovered_df.subtract(warehouse.read(RECOVERED_ORDERS))
    changes = {
        "replace": {
            DEAD_LETTERS.name: union_by_name(
                [skipped_df, replayed_df.filter(~is_valid).drop("old_reason")]
            )
        },
        "append": {RECOVERED_ORDERS: newly_recovered_df},
    }
    if ORDERS.name not in warehouse:
        warehouse.publish(**changes)
        return ReplayResult(report_df, None)
    incoming_df = deduplicate_by_id(recovered_df, ORDERS)
    if latest is None:
        incoming_df = incoming_df.join(
            warehouse.read(ORDERS.name), ORDERS.key, "left_anti"
        )
    return ReplayResult(
        report_df,
        merge_rows(warehouse, ORDERS, incoming_df, enforce=enforce, **changes),
    )


def get_parent_ids(*sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return customer and product ids as strings, unioned across sets of raw or typed tables."""
    return {
        name: union_by_name(
            tables[name].select(col(key).cast("string")) for tables in sources
        )
        for key, name in ORDERS.references.items()
    }

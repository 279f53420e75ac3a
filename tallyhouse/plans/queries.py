"""Entry points that run the jobs against a data directory.

The data directory is never modified. Jobs that change tables work on a copy of the shop tables in
`output_dir`, or in scratch space if no output directory is given.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import merges, restatement
from tallyhouse.plans.analysis_run import SOURCE_TABLES, run_analysis
from tallyhouse.plans.incremental_load import load_increment
from tallyhouse.plans.replay import get_parent_ids, replay_orphans
from tallyhouse.plans.shop_database import (
    describe_shop_database,
    set_up_shop_database,
    trial_database,
)
from tallyhouse.quality.dead_letters import DEAD_LETTERS, dead_letters
from tallyhouse.quality.validation import validate_delivery
from tallyhouse.schemas import ANALYSIS_DATABASE, WAREHOUSE
from tallyhouse.scratch import materialize, output_path
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_raw_tables, read_table, read_shop_tables


def analysis_script_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the results of all standard analyses and return the size of each."""
    tables = {name: read_table(spark, data_dir, name) for name in SOURCE_TABLES}
    return run_analysis(tables, output_path(spark, output_dir, "analysis"))


def shop_database_setup(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Set up a catalog database with the four shop tables and return a summary of its tables.

    If `database` is omitted, use a temporary database that is dropped afterwards.
    """
    with nullcontext(database) if database else trial_database(spark) as name:
        set_up_shop_database(
            read_shop_tables(spark, data_dir, list(ANALYSIS_DATABASE)), name
        )
        return materialize(describe_shop_database(spark, name), "listing")


def orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the raw delivery into the shop's orders and return the merged table."""
    warehouse = _copy_shop_tables(spark, data_dir, output_dir, "orders")
    merges.merge_orders(read_raw_tables(spark, data_dir), warehouse)
    return warehouse.read("orders")


def customers_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the raw delivery into the shop's customers and return the merged table."""
    warehouse = _copy_shop_tables(spark, data_dir, output_dir, "customers")
    merges.merge_customers(read_table(spark, data_dir, "customers_raw"), warehouse)
    return warehouse.read("customers")


def warehouse_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shop table rows that a full load of the raw delivery would add, remove or change."""
    return merges.preview_full_refresh(
        read_raw_tables(spark, data_dir), read_shop_tables(spark, data_dir)
    )


def monthly_revenue_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the shop's monthly revenue before and after merging the raw delivery."""
    warehouse = _copy_shop_tables(spark, data_dir, output_dir, "orders")
    restatement.init_monthly_revenue(warehouse)
    return merges.merge_and_restate(read_raw_tables(spark, data_dir), warehouse)


def dead_letter_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected rows, then replay orphan orders against both accepted and existing parent ids."""
    validations = validate_delivery(read_raw_tables(spark, data_dir))
    warehouse = TableStore(spark, output_path(spark, output_dir, "warehouse"))
    warehouse.publish(replace={DEAD_LETTERS.name: dead_letters(validations.values())})
    accepted_tables = {
        name: validation.accepted() for name, validation in validations.items()
    }
    return replay_orphans(
        warehouse, get_parent_ids(accepted_tables, read_shop_tables(spark, data_dir))
    ).rows


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the whole raw delivery into the shop tables and summarize their state after each write."""
    warehouse = _copy_shop_tables(spark, data_dir, output_dir, *WAREHOUSE)
    return load_increment(read_raw_tables(spark, data_dir), warehouse).summary


def _copy_shop_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None, *tables: str
) -> TableStore:
    warehouse = TableStore(spark, output_path(spark, output_dir, "warehouse"))
    warehouse.publish(replace=read_shop_tables(spark, data_dir, tables))
    return warehouse

"""Maintain a monthly revenue table that is restated for late-arriving and updated orders.

The table is an append-only ledger. A changed month gets a new row with the next `revision`, so
previously reported totals remain queryable. Once the ledger exists, every load, merge and replay
restates it in the same commit that changes the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, zeroifnull

from tallyhouse.analytics.sales import filter_by_status
from tallyhouse.functions.dates import month_key
from tallyhouse.functions.money import money_sum_or_zero
from tallyhouse.operators.merge import union_by_name
from tallyhouse.operators.selection import last_per_key
from tallyhouse.schemas import ORDERS
from tallyhouse.sources.store import TableStore

MONTHLY_REVENUE = "monthly_revenue"


def aggregate_monthly_revenue(orders_df: DataFrame) -> DataFrame:
    """Return the count and total revenue of completed orders per month."""
    return (
        filter_by_status(orders_df)
        .groupBy(month_key("order_date").alias("month"))
        .agg(
            count("*").alias("orders"),
            money_sum_or_zero("total_amount").alias("revenue"),
        )
    )


def init_monthly_revenue(warehouse: TableStore) -> None:
    """Initialize the ledger from the stored orders, overwriting any existing ledger."""
    summary_df = aggregate_monthly_revenue(warehouse.read(ORDERS.name))
    warehouse.publish(
        replace={MONTHLY_REVENUE: summary_df.withColumn("revision", lit(1))}
    )


def read_current_monthly_revenue(warehouse: TableStore) -> DataFrame:
    """Return the latest revision for each month."""
    return last_per_key(warehouse.read(MONTHLY_REVENUE), ["month"], ["revision"])


def build_ledger_appends(
    warehouse: TableStore, orders_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the ledger rows to commit together with `orders_df`, or an empty dict if there is no ledger."""
    if MONTHLY_REVENUE not in warehouse:
        return {}
    restated_df = compare_monthly_revenue(
        read_current_monthly_revenue(warehouse), aggregate_monthly_revenue(orders_df)
    ).filter("restated")
    ledger_exprs = [
        "month",
        "new_orders AS orders",
        "new_revenue AS revenue",
        "old_revision + 1 AS revision",
    ]
    return {MONTHLY_REVENUE: restated_df.selectExpr(*ledger_exprs)}


def compare_monthly_revenue(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return old and new totals and a `restated` flag for each month with orders in either input."""
    old_totals_df = before_df.selectExpr(
        "month", "orders AS old_orders", "revenue AS old_revenue", "revision"
    )
    return (
        union_by_name([old_totals_df, after_df.select("month", "orders", "revenue")])
        .groupBy("month")
        .agg(
            zeroifnull(F.sum("old_orders")).alias("old_orders"),
            money_sum_or_zero("old_revenue").alias("old_revenue"),
            zeroifnull(F.sum("orders")).alias("new_orders"),
            money_sum_or_zero("revenue").alias("new_revenue"),
            zeroifnull(F.max("revision")).alias("old_revision"),
        )
        .withColumn(
            "restated", expr("old_orders != new_orders OR old_revenue != new_revenue")
        )
        .filter("old_orders > 0 OR new_orders > 0")
    )

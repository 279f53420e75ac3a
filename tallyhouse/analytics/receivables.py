"""Accounts receivable aging: outstanding balances at each month end, grouped by order age."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_diff,
    date_from_unix_date,
    explode,
    greatest,
    isnotnull,
    lag,
    last_day,
    lit,
    unix_date,
    when,
)

from tallyhouse.functions.money import money_sum

# Inclusive upper bound, in days, of each age band except the oldest.
AGE_BANDS = {"0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BAND = "over 90"


def receivables_aging(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute open order counts and balances per `month_end` and `age_band` for each month with orders.

    A non-cancelled order is open while its balance is at least one currency unit; a refund can reopen
    it. To avoid exploding every order across all months, only balance deltas are emitted. These are
    aggregated by order date and then carried forward to subsequent month ends.
    """
    billable = orders.dropna(subset=["order_date", "total_amount"]).filter(
        "status IS DISTINCT FROM 'cancelled'"
    )
    # Safe to collect to the driver: there is only one value per month.
    month_ends = billable.agg(collect_set(unix_date(last_day("order_date")))).first()[0]
    affected_month_ends = F.filter(
        lit(month_ends).cast("array<int>"), lambda end: end >= unix_date("since")
    )

    age_days = date_diff("month_end", "order_date")
    age_band = lit(OLDEST_BAND)
    for label, max_days in reversed(AGE_BANDS.items()):
        age_band = when(age_days <= max_days, label).otherwise(age_band)
    return (
        _compute_balance_changes(billable, payments)
        .groupBy("order_date", "since")
        .agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
        .withColumn("end", explode(affected_month_ends))
        .withColumn("month_end", date_from_unix_date("end"))
        .groupBy("month_end", age_band.alias("age_band"))
        .agg(
            F.sum("orders").alias("open_orders"),
            money_sum("amount").alias("open_amount"),
        )
        .filter("open_orders > 0")
    )


def _compute_balance_changes(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each order's deltas to the open `orders` count and `amount`, effective at month end `since`."""
    monthly_payments = (
        payments.dropna(subset=["order_id", "payment_date", "amount"])
        .groupBy("order_id", last_day("payment_date").alias("month"))
        .agg((-F.sum("amount")).alias("change"))
    )
    charges = orders.select(
        "order_id",
        last_day("order_date").alias("month"),
        orders.total_amount.alias("change"),
        "order_date",
    )
    # Payments are pre-aggregated by month, so window partitions stay small regardless of payment count.
    order_window = Window.partitionBy("order_id")
    running_window = order_window.orderBy("month", "order_date")
    balance = F.sum("change").over(running_window)
    entries = (
        charges.unionByName(monthly_payments, allowMissingColumns=True)
        .withColumn("ordered", F.max("order_date").over(order_window))
        .withColumn("open", when(balance >= 1, balance).otherwise(0))
    )
    open_balance = col("open")
    prev_open_balance = lag("open", 1, 0).over(running_window)
    return entries.filter(isnotnull("ordered")).select(
        col("ordered").alias("order_date"),
        greatest("month", last_day("ordered")).alias("since"),
        ((open_balance > 0).cast("int") - (prev_open_balance > 0).cast("int")).alias(
            "orders"
        ),
        (open_balance - prev_open_balance).alias("amount"),
    )

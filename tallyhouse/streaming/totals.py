"""Streaming aggregations. Late rows are never dropped, and results do not depend on arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.analytics.sales import monthly_category_revenue
from tallyhouse.feeds.products import get_latest_products
from tallyhouse.functions.dates import to_date, utc_day
from tallyhouse.functions.money import money_sum
from tallyhouse.functions.numbers import is_negative
from tallyhouse.functions.text import null_if_missing
from tallyhouse.quality.rules import is_invalid_status
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.runtime import KeyedTable, deduplicate_stream, start

CATEGORY_REVENUE = "category_revenue"
CUSTOMER_TOTALS = KeyedTable("customer_totals", ["customer_id"])
DAILY_DEFECTS = KeyedTable("daily_defects", ["received_day"])
LATEST_PRODUCTS = KeyedTable("latest_products", ["product_id"])


def follow_category_revenue(
    orders: DataFrame,
    products: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains `category_revenue`: completed orders and revenue per month and category.

    The table is small, so it doubles as the state. Each micro-batch is aggregated as a static DataFrame
    before the join to products, then merged into the totals unless it was already committed.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch():
            return
        totals = monthly_category_revenue(batch, products)
        if CATEGORY_REVENUE in store:
            totals = (
                totals.unionByName(store.read(CATEGORY_REVENUE))
                .groupBy("month", "category")
                .agg(
                    F.sum("order_count").alias("order_count"),
                    money_sum("total_revenue").alias("total_revenue"),
                )
            )
        store.publish(replace={CATEGORY_REVENUE: totals}, batch_id=batch_id)

    projected_orders = orders.select(
        "product_id", "order_date", "status", "total_amount"
    )
    return start(
        projected_orders.writeStream.foreachBatch(merge_batch), store, interval
    )


def customer_totals(payments: DataFrame, threshold: int = 200) -> DataFrame:
    """Count and sum payments per customer. Exact duplicate rows are redeliveries and count once."""
    return (
        deduplicate_stream(payments)
        .groupBy("customer_id")
        .agg(count("*").alias("payment_count"), money_sum("amount").alias("total_paid"))
        .withColumn(
            "over_threshold", coalesce(col("total_paid") > threshold, lit(False))
        )
    )


def follow_customer_totals(
    payments: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `CUSTOMER_TOTALS`."""
    return CUSTOMER_TOTALS.follow(customer_totals(payments), store, interval)


def daily_defects(raw_orders: DataFrame) -> DataFrame:
    """Count defective and late orders per day received. A row counts toward every defect it has."""
    defects = {
        "null_ids": null_if_missing("order_id").isNull(),
        "null_quantities": null_if_missing("quantity").isNull(),
        "invalid_statuses": is_invalid_status("status"),
        "negative_totals": is_negative("total_amount"),
    }
    return (
        raw_orders.withColumns({**defects, "received_day": utc_day("received_at")})
        .groupBy("received_day")
        .agg(
            count("*").alias("line_count"),
            *(count_if(defect).alias(defect) for defect in defects),
            (count_if(greatest(*defects)) / count("*")).alias("defect_rate"),
            count_if(to_date("order_date") < col("received_day")).alias("late_orders"),
        )
    )


def follow_daily_defects(
    raw_orders: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `DAILY_DEFECTS`."""
    return DAILY_DEFECTS.follow(daily_defects(raw_orders), store, interval)


def follow_product_feed(
    pages: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `LATEST_PRODUCTS`. Late-arriving pages never overwrite newer data."""
    return LATEST_PRODUCTS.follow(get_latest_products(pages), store, interval)

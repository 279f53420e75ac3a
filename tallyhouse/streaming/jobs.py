"""Streaming job entry points. Each runs its query, resuming from any checkpoint, and returns its output table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.quality.validation import accepted_keys, validate_parents
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming import totals
from tallyhouse.streaming.order_validation import (
    follow_order_validation,
    read_routed_orders,
)
from tallyhouse.streaming.payment_match import (
    follow_payment_matches,
    read_payment_matches,
)
from tallyhouse.streaming.runtime import FILES_PER_BATCH, read_file_stream


@dataclass(frozen=True)
class StreamSetup:
    """Source, sink and trigger settings for a streaming job.

    Input files arrive in `<inbox>/<table>.parquet/`, and static tables are read from `data_dir`.
    With a trigger `interval` the job runs indefinitely; otherwise it stops after processing the available data.
    """

    inbox: str
    data_dir: str
    store: TableStore
    interval: str | None = None
    files_per_batch: int = FILES_PER_BATCH

    def arriving(self, table: str) -> DataFrame:
        return read_file_stream(
            self.store.spark,
            f"{self.inbox}/{table}.parquet",
            table,
            self.files_per_batch,
        )

    def fixed(self, table: str) -> DataFrame:
        return read_table(self.store.spark, self.data_dir, table)


def order_validation(config: StreamSetup) -> DataFrame:
    """Validate incoming raw orders and route each to the clean table or the dead-letter table."""
    parents = {name: config.fixed(f"{name}_raw") for name in ("customers", "products")}
    orders = config.arriving("orders_raw")
    parent_keys = accepted_keys(validate_parents(parents))
    follow_order_validation(
        orders, parent_keys, config.store, config.interval
    ).awaitTermination()
    return read_routed_orders(config.store)


def daily_defects(config: StreamSetup) -> DataFrame:
    """Count defective and late raw orders by arrival date."""
    totals.follow_daily_defects(
        config.arriving("orders_raw"), config.store, config.interval
    ).awaitTermination()
    return totals.DAILY_DEFECTS.read(config.store)


def category_revenue(config: StreamSetup) -> DataFrame:
    """Incrementally aggregate revenue by month and category."""
    orders = config.arriving("shop_orders")
    products = config.fixed("shop_products")
    totals.follow_category_revenue(
        orders, products, config.store, config.interval
    ).awaitTermination()
    return config.store.read(totals.CATEGORY_REVENUE)


def customer_totals(config: StreamSetup) -> DataFrame:
    """Maintain a running payment total for each customer."""
    payments = config.arriving("new_payments")
    totals.follow_customer_totals(
        payments, config.store, config.interval
    ).awaitTermination()
    return totals.CUSTOMER_TOTALS.read(config.store)


def matched_payments(config: StreamSetup) -> DataFrame:
    """Match incoming payments to incoming orders."""
    orders = config.arriving("shop_orders")
    payments = config.arriving("shop_payments")
    follow_payment_matches(
        orders, payments, config.store, interval=config.interval
    ).awaitTermination()
    return read_payment_matches(config.store)


def latest_products(config: StreamSetup) -> DataFrame:
    """Maintain the latest feed record for each product."""
    totals.follow_product_feed(
        config.arriving("feed_pages"), config.store, config.interval
    ).awaitTermination()
    return totals.LATEST_PRODUCTS.read(config.store)

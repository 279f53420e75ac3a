"""Approximate aggregations that use mergeable sketches to avoid shuffling every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from tallyhouse.analytics.sales import filter_by_status
from tallyhouse.functions.dates import month_key
from tallyhouse.operators.joins import lookup_join

# 2^14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
HLL_LOG_REGISTERS = 14

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def monthly_buyers(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month and category, per month, and overall.

    HyperLogLog sketches are built from the orders at the finest grain only. Rollups merge those
    sketches, so a customer who appears in several groups is still counted once.
    """
    completed_orders = (
        filter_by_status(orders)
        .select("customer_id", "product_id", "order_date")
        .dropna(subset=["customer_id", "order_date"])
    )
    sketches = (
        lookup_join(
            completed_orders, products.select("product_id", "category"), "product_id"
        )
        .groupBy(month_key("order_date").alias("month"), "category")
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    grain = when(grouping("month") == 1, "all").when(grouping("category") == 1, "month")
    return (
        sketches.rollup("month", "category")
        .agg(
            grain.otherwise("month_category").alias("grain"),
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
        .select("grain", "month", "category", "order_count", "buyers")
    )


def payment_quantiles(
    payments: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per payment method. Values are observed amounts, not interpolated."""
    quantiles = percentile_approx(
        "amount", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    amount_by_percentile = map_from_arrays(lit(list(percentiles)), "amounts")
    return (
        payments.filter(isnotnull("amount"))
        .groupBy("method")
        .agg(count("*").alias("payment_count"), quantiles.alias("amounts"))
        .select(
            "method",
            "payment_count",
            explode(amount_by_percentile).alias("pct", "amount"),
        )
        .select("method", "pct", "payment_count", "amount")
    )

"""Revenue by category, customer, product and period.

Only orders whose status is exactly 'completed' count toward revenue, and revenue is their stored
`total_amount`, never price times quantity. Orders are aggregated before being joined to products or
customers, so each join sees one row per key regardless of key skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    date_diff,
    desc,
    desc_nulls_first,
    isnotnull,
    lag,
    months_between,
    trunc,
    try_divide,
    when,
)

from tallyhouse.functions.dates import month_key, week_start
from tallyhouse.functions.money import money_sum, pct_change
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.selection import top_k_per_group
from tallyhouse.operators.windows import descending, ordered_groups

COMPLETED = "completed"


def filter_by_status(orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Return orders with the given status. The match is case- and whitespace-sensitive."""
    return orders.filter(col("status") == status)


def revenue_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue per product category in descending order."""
    totals = _aggregate_by_category(filter_by_status(orders), products)
    return totals.select("category", "total_revenue").sort(category_sort_keys())


def top_customers(orders: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` known customers by total spend, breaking ties by lowest id."""
    customer_spend = (
        filter_by_status(orders)
        .groupBy("customer_id")
        .agg(money_sum("total_amount").alias("total_spent"))
    )
    enriched = customer_spend.join(customers, "customer_id").select(
        "customer_id", "name", "total_spent"
    )
    return enriched.sort(customer_sort_keys()).limit(n)


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Count orders per raw status value, most frequent first."""
    return (
        orders.groupBy("status")
        .agg(count("*").alias("order_count"))
        .sort(status_sort_keys())
    )


def monthly_revenue_change(orders: DataFrame) -> DataFrame:
    """Return monthly revenue and its change from the most recent prior month with completed orders."""
    monthly_revenue = (
        filter_by_status(orders)
        .groupBy(month_key("order_date").alias("month"))
        .agg(money_sum("total_amount").alias("monthly_revenue"))
    )
    return with_monthly_change(monthly_revenue)


def with_monthly_change(monthly_revenue: DataFrame) -> DataFrame:
    """Sort by `month`, adding the previous row's `monthly_revenue` and the percentage change."""
    # An unpartitioned window is safe here because there is only one row per month.
    prev_revenue = lag("monthly_revenue").over(Window.orderBy(month_sort_keys()))
    change_pct = pct_change(col("monthly_revenue"), col("prev_month_revenue"))
    return (
        monthly_revenue.withColumn("prev_month_revenue", prev_revenue)
        .withColumn("revenue_change_pct", change_pct)
        .sort(month_sort_keys())
    )


def category_sort_keys() -> list[Column]:
    """Return the sort keys for category revenue. Null totals sort first, as in `customer_sort_keys`."""
    return [desc_nulls_first("total_revenue"), asc_nulls_last("category")]


def customer_sort_keys() -> list[Column]:
    return [desc_nulls_first("total_spent"), asc("customer_id")]


def status_sort_keys() -> list[Column]:
    return [desc("order_count"), asc_nulls_last("status")]


def month_sort_keys() -> list[Column]:
    return [asc_nulls_last("month")]


def completed_orders_sorted(orders: DataFrame) -> DataFrame:
    """Sort and number completed orders by amount descending (nulls first), then by id."""
    columns = ["order_id", "customer_id", "order_date", "total_amount"]
    sort_keys = [*descending("total_amount", nulls_first=True), "order_id"]
    ordered = ordered_groups(filter_by_status(orders).select(columns), [], sort_keys)
    return (
        ordered.row_number("sort_position")
        .select("sort_position", *columns)
        .sort("sort_position")
    )


def monthly_category_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the completed order count and revenue per month and category."""
    return _aggregate_by_category(
        filter_by_status(orders), products, month=month_key("order_date")
    )


def weekly_category_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return weekly revenue per category and its change from the previous calendar week."""
    dated_orders = filter_by_status(orders).filter(isnotnull("order_date"))
    weekly_revenue = _aggregate_by_category(
        dated_orders, products, week_start=week_start("order_date")
    ).select(
        "category", "week_start", "order_count", col("total_revenue").alias("revenue")
    )
    category_window = Window.partitionBy("category").orderBy("week_start")
    is_consecutive_week = (
        date_diff("week_start", lag("week_start").over(category_window)) == 7
    )
    prev_revenue = when(is_consecutive_week, lag("revenue").over(category_window))
    return weekly_revenue.withColumn("prev_week_revenue", prev_revenue).withColumn(
        "revenue_change_pct", pct_change(col("revenue"), col("prev_week_revenue"))
    )


def top_products_by_category(
    orders: DataFrame, products: DataFrame, k: int = 3
) -> DataFrame:
    """Return each category's top `k` products by revenue, including ties, with their revenue share."""
    product_revenue = (
        filter_by_status(orders)
        .filter(isnotnull("total_amount"))
        .groupBy("product_id")
        .agg(money_sum("total_amount").alias("revenue"))
        .join(products.select("product_id", "name", "category"), "product_id")
    )
    category_totals = product_revenue.groupBy("category").agg(
        F.sum("revenue").cast("double").alias("total")
    )
    top_products = top_k_per_group(
        product_revenue, ["category"], "revenue", k, "revenue_rank"
    )
    revenue_share = try_divide("revenue", "total").alias("revenue_share")
    return null_safe_join(top_products, category_totals, ["category"]).select(
        "category", "product_id", "name", "revenue", "revenue_rank", revenue_share
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first-purchase month."""
    monthly_activity = (
        filter_by_status(orders)
        .dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("spent"))
    )
    # Both windows have one row per month in each partition, regardless of a customer's order count.
    cohorts = (
        monthly_activity.withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("first_month", "month")
        .agg(count("*").alias("active_customers"), money_sum("spent").alias("revenue"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("first_month")),
        )
    )
    return cohorts.select(
        month_key("first_month").alias("cohort_month"),
        F.round(months_between("month", "first_month"))
        .cast("int")
        .alias("months_since"),
        "active_customers",
        "cohort_size",
        (col("active_customers") / col("cohort_size")).alias("retention"),
        "revenue",
    )


def _aggregate_by_category(
    orders: DataFrame, products: DataFrame, **periods: Column
) -> DataFrame:
    """Compute `order_count` and `total_revenue` per period and category, excluding unknown products."""
    return (
        orders.groupBy(
            "product_id", *(period.alias(name) for name, period in periods.items())
        )
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
        .join(products.select("product_id", "category"), "product_id")
        .groupBy(*periods, "category")
        .agg(
            F.sum("orders").alias("order_count"),
            money_sum("revenue").alias("total_revenue"),
        )
    )

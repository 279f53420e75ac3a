"""Analytics for shop orders and their payments.

Results include refunds and orders of every status, including cancelled orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.analytics.sales import COMPLETED
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.selection import top_k_per_group
from tallyhouse.operators.windows import descending, ordered_groups
from tallyhouse.schemas import MONEY_TOTAL
from tallyhouse.scratch import materialize

TOP_RANKS = 3


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Join orders to customer names, dropping orders with no matching customer."""
    return lookup_join(
        orders.select("customer_id", "order_id", "order_date"),
        customers.select("customer_id", "name"),
        "customer_id",
    ).select("name", "order_id", "order_date")


def order_stage(orders: DataFrame) -> DataFrame:
    """Map each order to a fulfilment stage. Stages track shipping, so 'completed' maps to 'Other'."""
    status = col("status")
    stage = when(status == "shipped", "Completed").when(
        status == "pending", "In Progress"
    )
    return orders.select("order_id", stage.otherwise("Other").alias("order_stage"))


def order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's orders chronologically."""
    window = ordered_groups(orders, ["customer_id"], ["order_date", "order_id"])
    return window.row_number("row_num").select(
        "customer_id", "order_id", "order_date", "row_num"
    )


def customer_spending(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum the payments on each customer's orders."""
    paid_orders = orders.join(_aggregate_payments_by_order(payments), "order_id")
    return paid_orders.groupBy("customer_id").agg(F.sum("paid").alias("total_spent"))


def spending_rank(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Rank customers by total amount paid."""
    return rank_spenders(materialize(customer_spending(orders, payments), "spending"))


def rank_spenders(spending: DataFrame) -> DataFrame:
    """Compute `spending_rank` from a materialized `customer_spending` result."""
    ranked = ordered_groups(spending, [], descending("total_spent")).rank(
        "rank_spending"
    )
    return ranked.select("customer_id", "total_spent", "rank_spending")


def top_ranked_spenders(
    orders: DataFrame, payments: DataFrame, k: int = TOP_RANKS
) -> DataFrame:
    """Return the top `k` customers by total amount paid, including ties."""
    return top_k_per_group(
        customer_spending(orders, payments), [], "total_spent", k, "rank_spending"
    )


def running_total_by_order(payments: DataFrame) -> DataFrame:
    """Compute each order's running total by payment date. Same-day payments share a total."""
    window = ordered_groups(payments, ["order_id"], ["payment_date"])
    return window.running_sum("running_total", "amount").select(
        "order_id", "payment_date", "amount", "running_total"
    )


def order_payment_neighbors(payments: DataFrame) -> DataFrame:
    """Return each payment with its order's next payment date (lead) and previous amount (lag)."""
    return (
        ordered_groups(payments, ["order_id"], ["payment_date", "payment_id"])
        .neighbors(
            previous={"prev_amount": "amount"},
            following={"next_payment": "payment_date"},
        )
        .select(
            "payment_id",
            "order_id",
            "payment_date",
            "amount",
            "next_payment",
            "prev_amount",
        )
    )


def order_payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile order totals against payments, including payments with no matching order."""
    balance = col("balance")
    outcome = (
        when(isnull("is_order"), "no order")
        .when(isnull("total_amount"), "no total")
        # Payments are whole currency units, so they cannot clear an absolute balance below one unit.
        .when(F.abs(balance) < 1, "settled")
        .when(col("payment_count") == 0, "unpaid")
        .when(balance > 0, "underpaid")
        .otherwise("overpaid")
    )
    return (
        orders.select("order_id", "total_amount", lit(True).alias("is_order"))
        .join(_aggregate_payments_by_order(payments), "order_id", "full")
        .fillna(0, ["payment_count", "paid"])
        .withColumn(
            "balance", (col("total_amount") - col("paid")).try_cast(MONEY_TOTAL)
        )
        .withColumn("outcome", outcome)
        .drop("is_order")
    )


def duplicate_charges(payments: DataFrame) -> DataFrame:
    """Find refund candidates: repeated charges with the same order, date, method and amount."""
    charge_keys = ["order_id", "payment_date", "method", "amount"]
    return (
        payments.filter(
            "amount > 0 AND order_id IS NOT NULL AND payment_date IS NOT NULL"
        )
        .groupBy(charge_keys)
        .agg(F.min("payment_id").alias("first_payment_id"), count("*").alias("charges"))
        .filter("charges > 1")
        .withColumn("overcharged", (col("charges") - 1) * col("amount"))
    )


def customer_order_summary(
    customers: DataFrame, products: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Summarize each customer's orders, revenue, payments and most-ordered category in one row."""
    revenue = when(col("status") == COMPLETED, col("total_amount")).alias("revenue")
    order_revenue = orders.select(
        "order_id", "customer_id", "product_id", "order_date", revenue
    )
    per_category = (
        lookup_join(
            order_revenue,
            products.select("product_id", "category"),
            "product_id",
            "left",
        )
        .join(_aggregate_payments_by_order(payments), "order_id", "left")
        .groupBy("customer_id", "category")
        .agg(
            count("*").alias("orders"),
            F.min("order_date").alias("first"),
            F.max("order_date").alias("last"),
            F.sum("revenue").alias("revenue"),
            F.sum("paid").alias("paid"),
        )
    )
    category_sort_key = when(isnotnull("category"), struct(-col("orders"), "category"))
    per_customer = per_category.groupBy("customer_id").agg(
        F.sum("orders").alias("orders"),
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
        F.sum("revenue").alias("revenue"),
        F.sum("paid").alias("paid"),
        min_by("category", category_sort_key).alias("top_category"),
    )
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        zeroifnull("orders").alias("order_count"),
        "first_order_date",
        "last_order_date",
        zeroifnull("revenue").try_cast(MONEY_TOTAL).alias("completed_revenue"),
        zeroifnull("paid").alias("total_paid"),
        "top_category",
    )


def _aggregate_payments_by_order(payments: DataFrame) -> DataFrame:
    """Aggregate payments to one row per order to avoid fan-out and key skew when joining to orders."""
    return payments.groupBy("order_id").agg(
        count("*").alias("payment_count"), F.sum("amount").alias("paid")
    )

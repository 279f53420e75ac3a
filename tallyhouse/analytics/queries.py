"""Entry points that run the analytical queries on the tables in a data directory.

Queries that write output accept an `output_dir` and default to scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    accounts,
    estimates,
    orders,
    payments,
    prices,
    receivables,
    sales,
)
from tallyhouse.schemas import ANALYSIS_DATABASE
from tallyhouse.scratch import output_path
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.tables import (
    read_table,
    read_tables,
    read_shop_tables,
    write_table,
)

_ORDERS_AND_PRODUCTS = ("shop_orders", "shop_products")
_ORDERS_AND_PAYMENTS = ("shop_orders", "shop_payments")
_USERS_AND_PAYMENTS = ("new_customers", "new_payments")


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue from completed orders per product category."""
    return sales.revenue_by_category(
        *read_tables(spark, data_dir, *_ORDERS_AND_PRODUCTS)
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by spending on completed orders."""
    return sales.top_customers(
        *read_tables(spark, data_dir, "shop_orders", "shop_customers")
    )


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per raw status value."""
    return sales.order_status_counts(read_table(spark, data_dir, "shop_orders"))


def monthly_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and its percentage change."""
    return sales.monthly_revenue_change(read_table(spark, data_dir, "shop_orders"))


def completed_orders_sorted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export completed orders to CSV by descending amount. File names follow the sort order."""
    sorted_orders = sales.completed_orders_sorted(
        read_table(spark, data_dir, "shop_orders")
    )
    path = output_path(spark, output_dir, "completed_orders")
    write_csv(sorted_orders, path)
    return read_csv(spark, path, sorted_orders.schema.toDDL())


def weekly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly revenue per category and its week-over-week change."""
    return sales.weekly_category_revenue(
        *read_tables(spark, data_dir, *_ORDERS_AND_PRODUCTS)
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue in each category."""
    return sales.top_products_by_category(
        *read_tables(spark, data_dir, *_ORDERS_AND_PRODUCTS)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by cohort month and months since first purchase."""
    return sales.cohort_retention(read_table(spark, data_dir, "shop_orders"))


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to customer names."""
    return orders.customer_orders(
        *read_tables(spark, data_dir, "shop_customers", "shop_orders")
    )


def order_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each order to a fulfilment stage."""
    return orders.order_stage(read_table(spark, data_dir, "shop_orders"))


def order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders chronologically."""
    return orders.order_sequence(read_table(spark, data_dir, "shop_orders"))


def customer_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the payments on each customer's orders."""
    return orders.customer_spending(
        *read_tables(spark, data_dir, *_ORDERS_AND_PAYMENTS)
    )


def spending_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by total amount paid."""
    return orders.spending_rank(*read_tables(spark, data_dir, *_ORDERS_AND_PAYMENTS))


def top_ranked_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three customers by total amount paid, including ties."""
    return orders.top_ranked_spenders(
        *read_tables(spark, data_dir, *_ORDERS_AND_PAYMENTS)
    )


def running_total_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's running total by payment date."""
    return orders.running_total_by_order(read_table(spark, data_dir, "shop_payments"))


def order_payment_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its order's next payment date and previous amount."""
    return orders.order_payment_neighbors(read_table(spark, data_dir, "shop_payments"))


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orders as settled, unpaid, underpaid or overpaid, and flag unmatched payments."""
    return orders.order_payment_reconciliation(
        *read_tables(spark, data_dir, *_ORDERS_AND_PAYMENTS)
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges and the amount to refund."""
    return orders.duplicate_charges(read_table(spark, data_dir, "shop_payments"))


def customer_order_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table with one summary row per customer."""
    summary = orders.customer_order_summary(
        **read_shop_tables(spark, data_dir, list(ANALYSIS_DATABASE))
    )
    return write_table(
        summary, output_path(spark, output_dir, "customer_order_summary")
    )


def customer_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imported payments with the user's name, payment method and status."""
    return payments.customer_payment_status(
        *read_tables(spark, data_dir, *_USERS_AND_PAYMENTS)
    )


def customer_payments_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join imported users to payments, dropping unmatched rows from both sides."""
    return payments.customer_payments_inner(
        *read_tables(spark, data_dir, *_USERS_AND_PAYMENTS)
    )


def customer_payments_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join imported users to payments, keeping users with no payments."""
    return payments.customer_payments_left(
        *read_tables(spark, data_dir, *_USERS_AND_PAYMENTS)
    )


def customer_payments_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join imported users to payments, keeping payments with no matching user."""
    return payments.customer_payments_right(
        *read_tables(spark, data_dir, *_USERS_AND_PAYMENTS)
    )


def customer_payments_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct imported user and amount combinations, including unmatched rows from both sides."""
    return payments.customer_payments_union(
        *read_tables(spark, data_dir, *_USERS_AND_PAYMENTS)
    )


def customer_total_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount paid by each imported user."""
    return payments.customer_total_paid(
        *read_tables(spark, data_dir, *_USERS_AND_PAYMENTS)
    )


def customers_over_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imported users whose total amount paid exceeds 200."""
    return payments.customers_over_threshold(
        *read_tables(spark, data_dir, *_USERS_AND_PAYMENTS)
    )


def paid_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by the total of their imported payments."""
    return payments.paid_rank(read_table(spark, data_dir, "new_payments"))


def total_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts per payment method."""
    return payments.total_by_method(read_table(spark, data_dir, "new_payments"))


def payment_amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each imported payment using two sets of amount bands."""
    return payments.payment_amount_bands(read_table(spark, data_dir, "new_payments"))


def running_total_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's running total of imported payments, ordered by payment id."""
    return payments.running_total_by_customer(
        read_table(spark, data_dir, "new_payments")
    )


def payment_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's imported payments in descending order of amount."""
    return payments.payment_sequence(read_table(spark, data_dir, "new_payments"))


def customer_payment_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each imported payment with the same customer's next and previous amounts."""
    return payments.customer_payment_neighbors(
        read_table(spark, data_dir, "new_payments")
    )


def rank_in_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank imported payments by descending amount within each payment method."""
    return payments.rank_in_method(read_table(spark, data_dir, "new_payments"))


def product_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dense rank of shop products by price."""
    return prices.product_price_rank(read_table(spark, data_dir, "shop_products"))


def feed_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dense rank of imported products by price."""
    return prices.feed_price_rank(read_table(spark, data_dir, "new_products"))


def avg_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price of imported products per category."""
    return prices.avg_price_by_category(read_table(spark, data_dir, "new_products"))


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month and category, per month, and overall."""
    return estimates.monthly_buyers(
        *read_tables(spark, data_dir, *_ORDERS_AND_PRODUCTS)
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of imported payment amounts per method."""
    return estimates.payment_quantiles(read_table(spark, data_dir, "new_payments"))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group imported accounts linked by a shared email or phone number."""
    return accounts.linked_accounts(read_table(spark, data_dir, "new_customers"))


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outstanding balances at each month end, grouped by order age."""
    return receivables.receivables_aging(
        *read_tables(spark, data_dir, *_ORDERS_AND_PAYMENTS)
    )

"""Analytics for imported payments and users.

These tables have no constraints, so ids may be duplicated or null. Every row is included as is,
regardless of status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.functions.money import money_sum
from tallyhouse.operators.joins import lookup_join, skewed_many_to_many_join
from tallyhouse.operators.merge import union_by_name
from tallyhouse.operators.windows import descending, ordered_groups
from tallyhouse.schemas import MONEY_TOTAL
from tallyhouse.scratch import materialize

THRESHOLD = 200
NAME_COLUMNS = ["name__firstname", "name__lastname"]
HISTORY_COLUMNS = ["customer_id", "payment_id", "amount"]


def customer_payment_status(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Inner join users to payments, returning the name, amount, method and status."""
    return _join_customer_names(users, payments, ["amount", "method", "status"])


def customer_payments_inner(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Inner join users to payments, returning the name, amount and method."""
    return _join_customer_names(users, payments, ["amount", "method"])


def customer_payments_left(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join users to payments, keeping one row for each user with no payments.

    An outer join cannot split a skewed key on its nullable side, so this unions an inner and an anti join.
    """
    payer_ids = payments.select("customer_id").distinct()
    unmatched_users = lookup_join(
        _select_customer_names(users), payer_ids, "customer_id", "left_anti"
    )
    return union_by_name(
        [customer_payments_inner(users, payments), unmatched_users.select(NAME_COLUMNS)]
    )


def customer_payments_right(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Right join users to payments. `customer_id` comes from `users` and is null for unmatched payments."""
    user_names = users.select(col("id").alias("customer_id"), "id", "name__firstname")
    payment_amounts = payments.select("customer_id", "amount")
    joined = skewed_many_to_many_join(
        payment_amounts, user_names, "customer_id", keep_left=True
    )
    return joined.select(col("id").alias("customer_id"), "name__firstname", "amount")


def customer_payments_union(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Return distinct user and amount combinations, including unmatched rows from both sides."""
    distinct_users = users.select("id", "name__firstname").distinct()
    payer_ids = payments.select(col("customer_id").alias("id")).distinct()
    unmatched_users = lookup_join(
        distinct_users, payer_ids, "id", "left_anti", keys_from=users
    )
    joined = customer_payments_right(distinct_users, payments)
    return union_by_name(
        [joined, unmatched_users.withColumnRenamed("id", "customer_id")]
    ).distinct()


def customer_total_paid(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each user's name and total amount paid. Users with the same name remain separate rows."""
    totals = lookup_join(
        _select_customer_names(users),
        _sum_payments_by_customer(payments),
        "customer_id",
    )
    return totals.select(*NAME_COLUMNS, "total_paid")


def customers_over_threshold(
    users: DataFrame, payments: DataFrame, threshold: int = THRESHOLD
) -> DataFrame:
    """Return users whose total amount paid is strictly greater than `threshold`."""
    return over_threshold(customer_total_paid(users, payments), threshold)


def over_threshold(totals: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Compute `customers_over_threshold` from a materialized `customer_total_paid` result."""
    return totals.filter(col("total_paid") > threshold)


def paid_rank(payments: DataFrame) -> DataFrame:
    """Rank customers by total amount paid."""
    totals = materialize(_sum_payments_by_customer(payments), "total_paid")
    ranked = ordered_groups(totals, [], descending("total_paid")).rank("rank_position")
    return ranked.select("customer_id", "total_paid", "rank_position")


def total_by_method(payments: DataFrame) -> DataFrame:
    """Sum amounts per payment method. Methods are not normalized, so 'Cash' and 'cash' are distinct."""
    return payments.groupBy("method").agg(money_sum("amount").alias("total_amount"))


def payment_amount_bands(payments: DataFrame) -> DataFrame:
    """Classify each payment using two sets of amount bands.

    The first set's middle band ends at 199, so amounts strictly between 199 and 200 are 'Low'.
    """
    amount = col("amount")
    amount_category = when(amount >= 200, "High").when(
        amount.between(100, 199), "Medium"
    )
    payment_category = when(amount > 300, "High Value").when(
        amount >= 100, "Medium Value"
    )
    return payments.select(
        "payment_id",
        "amount",
        amount_category.otherwise("Low").alias("amount_category"),
        payment_category.otherwise("Low Value").alias("payment_category"),
    )


def running_total_by_customer(payments: DataFrame) -> DataFrame:
    """Compute each customer's running total by payment id. Rows with the same id share a total."""
    window = ordered_groups(
        payments.select(HISTORY_COLUMNS), ["customer_id"], ["payment_id"]
    )
    running_total = col("so_far").try_cast(MONEY_TOTAL).alias("running_total")
    return window.running_sum("so_far", "amount").select(
        *HISTORY_COLUMNS, running_total
    )


def payment_sequence(payments: DataFrame) -> DataFrame:
    """Number each customer's payments in descending order of amount."""
    sort_keys = [*descending("amount"), "payment_id"]
    window = ordered_groups(
        payments.select(HISTORY_COLUMNS), ["customer_id"], sort_keys
    )
    return window.row_number("row_num").select(*HISTORY_COLUMNS, "row_num")


def customer_payment_neighbors(payments: DataFrame) -> DataFrame:
    """Return each payment with the same customer's next (lead) and previous (lag) amounts."""
    return (
        ordered_groups(
            payments.select(HISTORY_COLUMNS), ["customer_id"], ["payment_id", "amount"]
        )
        .neighbors(
            previous={"previous_payment": "amount"},
            following={"next_payment": "amount"},
        )
        .select(*HISTORY_COLUMNS, "next_payment", "previous_payment")
    )


def rank_in_method(payments: DataFrame) -> DataFrame:
    """Rank payments by descending amount within each payment method."""
    columns = ["method", "payment_id", "amount"]
    window = ordered_groups(payments.select(columns), ["method"], descending("amount"))
    return window.rank("rank_in_method").select(*columns, "rank_in_method")


def _select_customer_names(users: DataFrame) -> DataFrame:
    return users.select(col("id").alias("customer_id"), *NAME_COLUMNS)


def _join_customer_names(
    users: DataFrame, payments: DataFrame, columns: list[str]
) -> DataFrame:
    projected = payments.select("customer_id", *columns)
    return skewed_many_to_many_join(
        projected, _select_customer_names(users), "customer_id"
    ).select(*NAME_COLUMNS, *columns)


def _sum_payments_by_customer(payments: DataFrame) -> DataFrame:
    return payments.groupBy("customer_id").agg(money_sum("amount").alias("total_paid"))

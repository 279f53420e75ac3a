"""Edge case tests for analytics queries, using inputs small enough to verify manually."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal

from tallyhouse.analytics import accounts, orders, payments, queries, sales
from tallyhouse.sources.tables import literal_table, read_table
from tests.support import assert_rows, collect_rows, sample_data_dir, sql_rows


def make_orders(spark, *rows):
    """Create an orders DataFrame from (customer_id, month of 2026, status, integer total) tuples."""
    schema = "customer_id long, month int, status string, total int"
    return literal_table(spark, rows, schema).selectExpr(
        "*",
        "make_date(2026, month, 9) AS order_date",
        "CAST(total AS decimal(10,2)) AS total_amount",
    )


def test_monthly_change_skips_gaps_and_avoids_division_by_zero(spark):
    months = [
        (1, "completed", 100),
        (2, "Completed", 7),
        (3, "completed", 0),
        (4, "completed", 50),
    ]
    orders_df = make_orders(
        spark, *((1, *month) for month in [*months, (None, "completed", 75)])
    )
    assert collect_rows(sales.monthly_revenue_change(orders_df)) == [
        ("2026-01", 100, None, None),
        ("2026-03", 0, 100, -100),
        ("2026-04", 50, 0, None),
        (None, 75, 50, 50),
    ]


def test_top_customers_sorts_null_totals_first(spark):
    totals = {1: 5, 2: 9, 3: None, 4: 9, 99: 1000}
    orders_df = make_orders(
        spark,
        *((customer_id, 1, "completed", total) for customer_id, total in totals.items())
    )
    customers_df = spark.range(1, 5).selectExpr("id AS customer_id", "'Ana' AS name")
    assert collect_rows(sales.top_customers(orders_df, customers_df, 2)) == [
        (3, "Ana", None),
        (2, "Ana", 9),
    ]


def test_same_day_payments_share_a_running_total(spark):
    jan_1, jan_2 = date(2026, 1, 1), date(2026, 1, 2)
    rows = [(1, None, None), (1, jan_1, 10), (1, jan_1, 20), (1, jan_2, 5)]
    payments_df = literal_table(
        spark, rows, "order_id long, payment_date date, amount int"
    )
    expected = [(*row, total) for row, total in zip(rows, [None, 30, 30, 35])]
    assert_rows(orders.running_total_by_order(payments_df), expected)


def test_amount_band_boundaries(spark):
    expected = [
        (1, None, "Low", "Low Value"),
        (2, Decimal("99.99"), "Low", "Low Value"),
        (3, Decimal("100"), "Medium", "Medium Value"),
        (4, Decimal("199"), "Medium", "Medium Value"),
        (5, Decimal("199.50"), "Low", "Medium Value"),
        (6, Decimal("300"), "High", "Medium Value"),
        (7, Decimal("300.01"), "High", "High Value"),
    ]
    payments_df = literal_table(
        spark, [row[:2] for row in expected], "payment_id long, amount decimal(10,2)"
    )
    assert_rows(payments.payment_amount_bands(payments_df), expected)


def test_union_deduplicates_and_keeps_unmatched_rows(spark):
    users_df = literal_table(
        spark, [(1, "Ana"), (1, "ana"), (2, "Bo")], "id long, name__firstname string"
    )
    payments_df = literal_table(
        spark, [(1, 5), (1, 5), (9, 7), (None, 7)], "customer_id long, amount int"
    )
    expected = [(1, "Ana", 5), (1, "ana", 5), (2, "Bo", None), (None, None, 7)]
    assert_rows(payments.customer_payments_union(users_df, payments_df), expected)


def test_accounts_link_transitively_and_ignore_blank_identifiers(spark):
    # All contact details are synthetic test data.
    rows = [
        (5, "A@x.example ", "1"),
        (3, "a@x.example", "2"),
        (3, None, "3"),
        (9, " ", "\t3"),
        (7, "", None),
        (8, "1", " "),
        (None, "1", "2"),
    ]
    users_df = literal_table(spark, rows, "id long, email string, phone string")
    expected = [(3, 3, 3), (5, 3, 3), (9, 3, 3), (7, 7, 1), (8, 8, 1)]
    assert_rows(accounts.linked_accounts(users_df), expected)


def test_approx_buyer_counts_are_within_tolerance(spark):
    data_dir = sample_data_dir("sf0.1")
    exact_sql = """
        SELECT ['month_category', 'month', '', 'all'][grouping(month, category) + 1],
            month, category, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM shop_orders)
            JOIN shop_products USING (product_id)
        WHERE status = 'completed' AND customer_id IS NOT NULL AND month IS NOT NULL
        GROUP BY ROLLUP (month, category)"""
    exact_counts = {row[:4]: row[4] for row in sql_rows(exact_sql, data_dir)}
    estimates = {
        row[:4]: row[4]
        for row in collect_rows(queries.approx_monthly_buyers(spark, data_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[group] - n) <= max(1, 0.03 * n)
        for group, n in exact_counts.items()
    )


def test_approx_quantiles_are_within_tolerance(spark):
    data_dir = sample_data_dir("sf0.1")
    amounts = defaultdict(list)
    payments_df = (
        read_table(spark, data_dir, "new_payments")
        .filter("amount IS NOT NULL")
        .sort("amount")
    )
    for method, amount in collect_rows(payments_df.select("method", "amount")):
        amounts[method].append(amount)
    estimates = collect_rows(queries.approx_payment_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(amounts)
    for method, pct, count, amount in estimates:
        min_rank = bisect_left(amounts[method], amount) + 1
        max_rank = bisect_right(amounts[method], amount)
        tolerance = 0.001 * count + 1
        assert count == len(amounts[method]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance

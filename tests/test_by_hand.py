"""Check named queries against manually computed results on a small shop dataset. All customer data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.cli import discover_queries
from tests.deliveries import make_raw_delivery
from tests.support import assert_rows, table

# All four dates are Mondays.
JAN_5 = date(2026, 1, 5)
JAN_12 = date(2026, 1, 12)
JAN_26 = date(2026, 1, 26)
MAR_2 = date(2026, 3, 2)
N = None

TABLES = {
    "shop_customers": [
        (1, "Ana", "1@shop.example", "Here"),
        (2, "Bo", "x@shop.example", N),
        (7, "Cy", "x@shop.example", N),
    ],
    "shop_products": [
        (1, "Mug", "Home", Decimal(5)),
        (2, "Pan", "Home", Decimal(5)),
        (3, "Pen", N, Decimal(2)),
        (4, "Ink", N, N),
    ],
    "shop_orders": [
        (1, 1, 1, 1, JAN_12, "completed", Decimal("7.50")),
        (2, 1, 2, 1, JAN_5, "completed", Decimal(10)),
        (3, 2, 1, 1, JAN_26, "completed", Decimal("2.50")),
        (4, 3, 1, 1, JAN_5, "shipped", N),
        (5, 4, 1, 1, JAN_5, "Shipped", Decimal(8)),
        (6, 5, 1, 1, N, "pending", Decimal(6)),
        (7, 1, 3, 1, MAR_2, "completed", Decimal(4)),
    ],
    # Payment totals for customers 1 to 5 are 9, 8, 7, 7 and 6.
    "shop_payments": [
        (1, 1, 4, JAN_12, "Cash"),
        (2, 1, 4, JAN_12, "Cash"),
        (3, 1, -1, JAN_26, "Cash"),
        (4, 2, 2, MAR_2, "Card"),
        (5, 3, 8, JAN_26, "Card"),
        (6, 4, 7, JAN_5, "Card"),
        (7, 5, 7, date(2025, 12, 1), "Card"),
        (8, 6, 6, N, "Card"),
        (9, 99, 3, JAN_5, "A method with too long a name"),
    ],
    "new_customers": [
        (key, *[N] * 9, first_name, "Lee", N, N)
        for key, first_name in [(1, "Ana"), (2, "Bo"), (3, "Cy")]
    ],
    "new_payments": [
        (1, N, 1, Decimal(50), "Cash", "Failed"),
        (2, N, 1, Decimal(150), "cash", "Completed"),
        (3, N, 2, Decimal("200.01"), "Cash", N),
        (4, N, 9, Decimal(50), "Cash", "Pending"),
        (5, N, 9, N, "Cash", N),
    ],
    "new_products": [
        (1, "a", Decimal(3), "x"),
        (1, "b", Decimal(3), "x"),
        (2, "c", Decimal(0), "x"),
        (3, "d", N, "y"),
    ],
}
DELIVERY = {
    "customers": [{}, {"email": " "}, {"customer_id": "1.0"}],
    "products": [{"price": "6"}],
    "orders": [
        {"order_id": str(10 + n), "customer_id": key}
        for n, key in enumerate(["1", "2", "9", "x", "NA"])
    ],
}
PAYMENT_ROWS = [
    ("Ana", "Lee", 50, "Cash"),
    ("Ana", "Lee", 150, "cash"),
    ("Bo", "Lee", Decimal("200.01"), "Cash"),
]
BO_TOTAL = Decimal("200.01")

EXPECTED_RESULTS = {
    "weekly_category_revenue": [
        ("Home", JAN_5, 1, 10, N, N),
        ("Home", JAN_12, 1, 7.5, 10, -25),
        ("Home", JAN_26, 1, 2.5, N, N),
        (N, MAR_2, 1, 4, N, N),
    ],
    "top_products_by_category": [
        ("Home", 1, "Mug", 10, 1, 0.5),
        ("Home", 2, "Pan", 10, 1, 0.5),
        (N, 3, "Pen", 4, 1, 1.0),
    ],
    "cohort_retention": [("2026-01", 0, 2, 2, 1.0, 20), ("2026-01", 2, 1, 2, 0.5, 4)],
    "customer_orders": [
        ("Ana", 1, JAN_12),
        ("Ana", 2, JAN_5),
        ("Bo", 3, JAN_26),
        ("Ana", 7, MAR_2),
    ],
    "order_stage": [
        (4, "Completed"),
        (6, "In Progress"),
        *((key, "Other") for key in (1, 2, 3, 5, 7)),
    ],
    "order_sequence": [
        *[(1, 2, JAN_5, 1), (1, 1, JAN_12, 2), (1, 7, MAR_2, 3)],
        *[(2, 3, JAN_26, 1), (3, 4, JAN_5, 1), (4, 5, JAN_5, 1), (5, 6, N, 1)],
    ],
    "customer_spending": [(1, 9), (2, 8), (3, 7), (4, 7), (5, 6)],
    "spending_rank": [(1, 9, 1), (2, 8, 2), (3, 7, 3), (4, 7, 3), (5, 6, 5)],
    "top_ranked_spenders": [(1, 9, 1), (2, 8, 2), (3, 7, 3), (4, 7, 3)],
    "order_payment_neighbors where order_id < 3": [
        (1, 1, JAN_12, 4, JAN_12, N),
        (2, 1, JAN_12, 4, JAN_26, 4),
        (3, 1, JAN_26, -1, N, 4),
        (4, 2, MAR_2, 2, N, N),
    ],
    "order_payment_reconciliation": [
        (1, 7.5, 3, 7, 0.5, "settled"),
        (2, 10, 1, 2, 8, "underpaid"),
        (3, 2.5, 1, 8, -5.5, "overpaid"),
        (4, N, 1, 7, N, "no total"),
        (5, 8, 1, 7, 1, "underpaid"),
        (6, 6, 1, 6, 0, "settled"),
        (7, 4, 0, 0, 4, "unpaid"),
        (99, N, 1, 3, N, "no order"),
    ],
    "duplicate_charges": [(1, JAN_12, "Cash", 4, 1, 2, 4)],
    "customer_order_summary": [
        (1, 3, JAN_5, MAR_2, 21.5, 9, "Home"),
        (2, 1, JAN_26, JAN_26, 2.5, 8, "Home"),
        (7, 0, N, N, 0, 0, N),
    ],
    "receivables_aging": [
        (date(2026, 1, 31), "0-30", 2, 11),
        (date(2026, 3, 31), "61-90", 2, 9),
        (date(2026, 3, 31), "0-30", 1, 4),
    ],
    "customer_payment_status": [
        (*row, status) for row, status in zip(PAYMENT_ROWS, ["Failed", "Completed", N])
    ],
    "customer_payments_inner": PAYMENT_ROWS,
    "customer_payments_left": [*PAYMENT_ROWS, ("Cy", "Lee", N, N)],
    "customer_payments_right": [
        (1, "Ana", 50),
        (1, "Ana", 150),
        (2, "Bo", BO_TOTAL),
        (N, N, 50),
        (N, N, N),
    ],
    "customer_total_paid": [("Ana", "Lee", 200), ("Bo", "Lee", BO_TOTAL)],
    "customers_over_threshold": [("Bo", "Lee", BO_TOTAL)],
    "paid_rank": [(2, BO_TOTAL, 1), (1, 200, 2), (9, 50, 3)],
    "total_by_method": [("Cash", BO_TOTAL + 100), ("cash", 150)],
    "running_total_by_customer": [
        (1, 1, 50, 50),
        (1, 2, 150, 200),
        (2, 3, BO_TOTAL, BO_TOTAL),
        (9, 4, 50, 50),
        (9, 5, N, 50),
    ],
    "payment_sequence": [
        (1, 2, 150, 1),
        (1, 1, 50, 2),
        (2, 3, BO_TOTAL, 1),
        (9, 4, 50, 1),
        (9, 5, N, 2),
    ],
    "customer_payment_neighbors": [
        (1, 1, 50, 150, N),
        (1, 2, 150, N, 50),
        (2, 3, BO_TOTAL, N, N),
        (9, 4, 50, N, N),
        (9, 5, N, N, 50),
    ],
    "rank_in_method": [
        ("Cash", 3, BO_TOTAL, 1),
        ("Cash", 1, 50, 2),
        ("Cash", 4, 50, 2),
        ("Cash", 5, N, 4),
        ("cash", 2, 150, 1),
    ],
    "product_price_rank": [
        (1, "Mug", 5, 1),
        (2, "Pan", 5, 1),
        (3, "Pen", 2, 2),
        (4, "Ink", N, 3),
    ],
    "feed_price_rank": [("a", 3, 1), ("b", 3, 1), ("c", 0, 2), ("d", N, 3)],
    "avg_price_by_category": [("x", 2.0), ("y", N)],
    "rejection_reason_counts where rows_rejected > 0 OR rule_no = 7": [
        ("customers", 2, "Duplicate customer_id", 3, 1, 1 / 3),
        ("customers", 3, "Null or empty email", 2, 1, 0.5),
        ("orders", 6, "Orphan customer_id", 5, 4, 0.8),
        ("orders", 7, "Orphan product_id", 1, 0, 0.0),
    ],
    "orphan_order_causes": [
        *(
            ("customers", cause, 1, 1)
            for cause in ("matched", "parent rejected", "unknown", "unreadable")
        ),
        ("customers", "missing", 1, 0),
        ("products", "matched", 5, 1),
    ],
    "raw_column_profile where column_name IN ('customer_id', 'email')": [
        ("customers", "customer_id", 3, 0, 0, 3, 3, 3),
        ("customers", "email", 3, 0, 1, 0, 3, 14),
        ("orders", "customer_id", 5, 1, 0, 3, 4, 1),
    ],
    "shop_constraint_audit where violations > 0": [
        ("customers", "unique:email", 1),
        ("orders", "reference:customer_id", 3),
        ("payments", "reference:order_id", 1),
        ("payments", "length:method", 1),
    ],
    "warehouse_refresh_diff where row_id IN (1, 10)": [
        ("products", 1, "changed", "price"),
        ("orders", 1, "removed", N),
        ("orders", 10, "added", N),
    ],
}


@pytest.fixture(scope="module")
def small_shop(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("small_shop")
    dataframes = {name: table(spark, name, rows) for name, rows in TABLES.items()}
    dataframes |= {
        f"{name}_raw": df for name, df in make_raw_delivery(spark, **DELIVERY).items()
    }
    for name, df in dataframes.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "question", EXPECTED_RESULTS, ids=lambda query_spec: query_spec.split()[0]
)
def test_query_returns_expected_rows(spark, small_shop, question):
    name, _, condition = question.partition(" where ")
    assert_rows(
        discover_queries()[name](spark, small_shop).filter(condition or "true"),
        EXPECTED_RESULTS[question],
    )

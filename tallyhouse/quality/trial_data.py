"""Synthetic shop data at any scale, for testing the warehouse load where real data is not allowed."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, format_string, lit

from tallyhouse.functions.draws import RandomColumnGenerator
from tallyhouse.quality.defects import (
    corrupt_customers,
    corrupt_orders,
    corrupt_products,
)
from tallyhouse.quality.rules import ORDER_STATUSES
from tallyhouse.sources.deliveries import write_delivery

# The shop's product categories.
CATEGORIES = ("Electronics", "Clothing", "Home & Kitchen", "Books", "Sports")


def generate_shop_tables(
    spark: SparkSession,
    customers: int,
    products: int,
    orders: int,
    as_of: datetime.date,
    seed: int,
) -> dict[str, DataFrame]:
    """Generate clean tables with the given row counts. Order dates fall in the year ending on `as_of`."""
    rng = RandomColumnGenerator(seed, "id")
    days_ago = rng.integer("age", 0, 365).cast("int")
    return {
        "customers": spark.range(1, customers + 1).select(
            col("id").alias("customer_id"),
            format_string("Customer %d", "id").alias("name"),
            format_string("customer%d@example.com", "id").alias("email"),
            format_string("%d Trial Street\nTestville", "id").alias("address"),
        ),
        "products": spark.range(1, products + 1).select(
            col("id").alias("product_id"),
            format_string("Product %d", "id").alias("name"),
            rng.choice("shelf", CATEGORIES).alias("category"),
            rng.money("list price", 5, 500).alias("price"),
        ),
        "orders": spark.range(1, orders + 1).select(
            col("id").alias("order_id"),
            rng.integer("buyer", 1, customers).alias("customer_id"),
            rng.integer("item", 1, products).alias("product_id"),
            rng.integer("units", 1, 10).cast("int").alias("quantity"),
            date_sub(lit(as_of), days_ago).alias("order_date"),
            rng.choice("stage", ORDER_STATUSES).alias("status"),
            rng.money("total", 10, 2000).alias("total_amount"),
        ),
    }


def write_synthetic_delivery(
    spark: SparkSession,
    output_dir: str,
    *,
    customers: int = 350,
    products: int = 100,
    orders: int = 500,
    as_of: datetime.date | None = None,
    seed: int = 42,
) -> None:
    """Write synthetic shop data as a raw CSV delivery, with defects injected at the default rates."""
    tables = generate_shop_tables(
        spark, customers, products, orders, as_of or datetime.date.today(), seed
    )
    corrupted_orders = corrupt_orders(
        tables["orders"], tables["customers"], tables["products"], seed
    )
    write_delivery(
        corrupt_customers(tables["customers"], seed).sort("source_id"),
        output_dir,
        "customers",
    )
    write_delivery(corrupt_products(tables["products"], seed), output_dir, "products")
    write_delivery(corrupted_orders, output_dir, "orders")

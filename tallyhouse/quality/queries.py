"""Data-quality queries over a data directory.

Queries that write output take an optional `output_dir`, which defaults to scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.quality import dead_letters, defects, diagnostics
from tallyhouse.quality.validation import (
    normalize_missing_values,
    validate_delivery,
    validate_parents,
    validate_table,
)
from tallyhouse.schemas import ANALYSIS_DATABASE, CUSTOMERS, ORDERS, PRODUCTS, WAREHOUSE
from tallyhouse.scratch import materialize, output_path
from tallyhouse.sources.deliveries import write_delivery
from tallyhouse.sources.tables import read_raw_tables, read_table, read_shop_tables


def validate_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw customers, write accepted and rejected rows separately, and return each row's result."""
    result = validate_table(read_table(spark, data_dir, "customers_raw"), CUSTOMERS)
    written = result.write(output_path(spark, output_dir, "verdicts"))
    return written.rows.select("line_no", "customer_id", "email", "rejection_reason")


def validate_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw products, write accepted and rejected rows separately, and return each row's result."""
    result = validate_table(read_table(spark, data_dir, "products_raw"), PRODUCTS)
    written = result.write(output_path(spark, output_dir, "verdicts"))
    return written.rows.select(
        "line_no", "product_id", "category", "price", "rejection_reason"
    )


def validate_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw orders, write accepted and rejected rows separately, and return each row's result."""
    result = validate_delivery(read_raw_tables(spark, data_dir))["orders"]
    written = result.write(output_path(spark, output_dir, "verdicts"))
    return written.rows.select("line_no", "order_id", "rejection_reason")


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted raw orders cast to the warehouse schema."""
    return validate_delivery(read_raw_tables(spark, data_dir))["orders"].typed()


def dead_letter_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all rejected rows to a single dead-letter CSV table and read it back."""
    results = validate_delivery(read_raw_tables(spark, data_dir))
    path = output_path(spark, output_dir, "dead_letters")
    dead_letters.export_dead_letters(dead_letters.dead_letters(results.values()), path)
    return dead_letters.read_exported_dead_letters(spark, path)


def dead_letter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 rejected rows per reason for manual review."""
    results = validate_delivery(read_raw_tables(spark, data_dir))
    return dead_letters.sample_dead_letters(dead_letters.dead_letters(results.values()))


def rejection_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows checked and rejected by each rule."""
    return diagnostics.rule_scorecard(
        validate_delivery(read_raw_tables(spark, data_dir))
    )


def orphan_order_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched orders, and orphans by cause, for the customer and product foreign keys."""
    raw_tables = read_raw_tables(spark, data_dir)
    return diagnostics.classify_orphans(
        raw_tables["orders"], validate_parents(raw_tables)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw tables."""
    return diagnostics.profile_raw_columns(read_raw_tables(spark, data_dir))


def approx_hot_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer and product ids that occur in at least 0.5% of raw orders."""
    raw_orders = read_table(spark, data_dir, "orders_raw")
    return diagnostics.find_frequent_keys(raw_orders, list(ORDERS.references))


def inject_customer_defects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Corrupt the shop's customers, write them as a raw delivery, and return them with defect labels."""
    customers = read_table(spark, data_dir, "shop_customers")
    corrupted_df = materialize(defects.corrupt_customers(customers), "dirty_customers")
    delivery_dir = output_path(spark, output_dir, "delivery")
    write_delivery(corrupted_df.sort("source_id"), delivery_dir, "customers")
    return corrupted_df


def inject_product_defects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Corrupt the shop's products, write them as a raw delivery, and return them with defect labels."""
    products = read_table(spark, data_dir, "shop_products")
    corrupted_df = materialize(defects.corrupt_products(products), "dirty_products")
    write_delivery(corrupted_df, output_path(spark, output_dir, "delivery"), "products")
    return corrupted_df


def inject_order_defects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Corrupt the shop's orders, write them as a raw delivery, and return them with defect labels."""
    corrupted_df = defects.corrupt_orders(**read_shop_tables(spark, data_dir))
    write_delivery(corrupted_df, output_path(spark, output_dir, "delivery"), "orders")
    return corrupted_df


def _read_raw_fields(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: normalize_missing_values(df, WAREHOUSE[name])
        for name, df in read_raw_tables(spark, data_dir).items()
    }

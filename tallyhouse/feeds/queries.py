"""Feed queries that run against a data directory.

Queries that write output accept an `output_dir`, which defaults to scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import carts, products, sales_mart, users
from tallyhouse.feeds.baskets import (
    extract_baskets,
    find_frequent_itemsets,
    find_product_pairs,
)
from tallyhouse.feeds.pages import parse_valid_pages
from tallyhouse.scratch import materialize, output_path
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table, read_tables, write_table


def product_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the imported product table and append the full product feed to it."""
    store = TableStore(spark, output_path(spark, output_dir, "imported"))
    store.publish(
        replace={products.PRODUCT_TABLE: read_table(spark, data_dir, "new_products")}
    )
    products.ingest_product_feed(read_table(spark, data_dir, "feed_pages"), store)
    return store.read(products.PRODUCT_TABLE)


def product_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the imported products and the feed into a catalogue with one current row per product."""
    store = TableStore(spark, output_path(spark, output_dir, "imported"))
    products.update_catalogue(
        *read_tables(spark, data_dir, "new_products", "feed_pages"), store
    )
    return store.read(products.CATALOGUE_TABLE)


def product_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each product's price history with validity periods."""
    history_df = products.build_price_history(read_table(spark, data_dir, "feed_pages"))
    return write_table(history_df, output_path(spark, output_dir, "price_history"))


def users_json_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the user feed as flat CSV, and return its rows."""
    users_df = materialize(
        users.flat_users(read_table(spark, data_dir, "feed_pages")), "users"
    )
    write_csv(users_df, output_path(spark, output_dir, "users_csv"))
    return users_df


def carts_json_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cart feed as sparse CSV, and return its rows."""
    # Materialize one row per page so that a page's rows cannot be split across partitions on read.
    pages_df = materialize(
        parse_valid_pages(read_table(spark, data_dir, "feed_pages"), "carts"),
        "cart_pages",
    )
    sparse_df = carts.flatten_to_sparse_rows(pages_df)
    write_csv(sparse_df, output_path(spark, output_dir, "carts_csv"))
    return sparse_df


def cart_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a dense table of line items from the latest version of each cart."""
    lines_df = carts.extract_cart_lines(read_table(spark, data_dir, "feed_pages"))
    return write_table(lines_df, output_path(spark, output_dir, "cart_lines"))


def cart_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each cart's totals and flag whether they match the stored totals."""
    return carts.check_cart_totals(read_table(spark, data_dir, "feed_pages"))


def cart_export_fill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the cart and pagination fields of the sparse cart export."""
    return carts.forward_fill_cart_export(read_table(spark, data_dir, "orders_new"))


def cart_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products that are bought together, with their lift."""
    return find_product_pairs(
        extract_baskets(read_table(spark, data_dir, "feed_pages"))
    )


def cart_frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of any size whose products are frequently bought together."""
    return find_frequent_itemsets(
        extract_baskets(read_table(spark, data_dir, "feed_pages"))
    )


def cart_sales_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write line items from the cart export and feed, and their sales by category and buyer city."""
    source_dfs = read_tables(
        spark, data_dir, "orders_new", "feed_pages", "new_products", "new_customers"
    )
    lines_df = write_table(
        sales_mart.build_sales_lines(*source_dfs),
        output_path(spark, output_dir, "sold_lines"),
    )
    summary_df = sales_mart.sales_by_category_and_city(lines_df)
    return write_table(summary_df, output_path(spark, output_dir, "cart_sales"))

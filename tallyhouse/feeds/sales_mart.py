"""Sales mart that combines the cart exports and the cart feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_distinct,
    expr,
    inline,
    isnotnull,
    try_multiply,
    when,
    zeroifnull,
)

from tallyhouse.feeds.carts import get_latest_carts
from tallyhouse.feeds.products import merge_catalogue
from tallyhouse.functions.money import money_sum_or_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.windows import ordered_groups
from tallyhouse.schemas import MONEY_TOTAL
from tallyhouse.scratch import materialize

# Maps line item columns to their field names in the feed.
LINE_FIELDS = {
    "product_id": "id",
    "price": "price",
    "quantity": "quantity",
    "discounted_total": "discountedTotal",
}


def build_sales_lines(
    export_df: DataFrame,
    pages_df: DataFrame,
    products_df: DataFrame,
    users_df: DataFrame,
) -> DataFrame:
    """Return line items of deduplicated carts, with the product's current `category` and the buyer's `city`.

    A cart's latest version in the feed takes precedence, even if it is empty. Carts found only in the
    export use their last occurrence. Monetary amounts are rounded to cents.
    """
    line_items = arrays_zip(
        *(
            col(f"record.products.{field}").alias(name)
            for name, field in LINE_FIELDS.items()
        )
    )
    feed_carts_df = materialize(
        get_latest_carts(pages_df, user_id=col("record.userId"), lines=line_items),
        "fed_carts",
    )
    lines_df = feed_carts_df.select("cart_id", "user_id", inline("lines")).unionByName(
        _get_export_only_lines(export_df, feed_carts_df)
    )
    money_columns = {
        name: col(name).try_cast(MONEY_TOTAL) for name in ("price", "discounted_total")
    }
    lines_df = materialize(
        lines_df.filter(isnotnull("product_id")).withColumns(money_columns),
        "cart_lines",
    )

    categories_df = materialize(
        merge_catalogue(products_df, pages_df).select("product_id", "category"),
        "categories",
    )
    cities_df = users_df.groupBy(col("id").alias("user_id")).agg(
        F.min("address__city").alias("city")
    )
    with_category_df = lookup_join(lines_df, categories_df, "product_id", "left")
    enriched_df = lookup_join(
        with_category_df, cities_df, "user_id", "left", keys_from=lines_df
    )
    return enriched_df.select(*lines_df.columns, "category", "city")


def sales_by_category_and_city(lines_df: DataFrame) -> DataFrame:
    """Aggregate carts, buyers, units, and revenue before and after discounts by category and city."""
    return lines_df.groupBy("category", "city").agg(
        count_distinct("cart_id").alias("carts"),
        count_distinct("user_id").alias("buyers"),
        zeroifnull(F.sum(col("quantity").cast("decimal(20,0)")))
        .try_cast("bigint")
        .alias("units"),
        money_sum_or_zero(try_multiply("price", "quantity")).alias("gross_revenue"),
        money_sum_or_zero("discounted_total").alias("net_revenue"),
    )


def _get_export_only_lines(export_df: DataFrame, feed_carts_df: DataFrame) -> DataFrame:
    """Return line items from the last occurrence of each exported cart that is missing from the feed."""
    cart_header = expr(
        "struct(line_no AS start, carts__id AS cart_id, carts__userid AS user_id)"
    )
    file_groups = ordered_groups(export_df, ["file_name"], ["line_no"])
    filled_df = file_groups.fill_down(
        {"cart": when(isnotnull("carts__id"), cart_header)}
    )
    line_columns = (
        col(f"carts__products__{field.lower()}").alias(name)
        for name, field in LINE_FIELDS.items()
    )
    lines_df = materialize(
        filled_df.select("cart.*", *line_columns).filter(isnotnull("start")),
        "exported_lines",
    )
    latest_df = (
        lines_df.groupBy("cart_id")
        .agg(F.max("start").alias("start"))
        .join(feed_carts_df, "cart_id", "left_anti")
    )
    return lookup_join(lines_df, latest_df.select("start"), "start", "left_semi").drop(
        "start"
    )

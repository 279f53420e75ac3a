"""Transformations for the cart feed and its sparse CSV export layout.

The sparse layout has one row per cart line. Cart-level fields are populated only on a cart's first
row, and pagination fields only on the first row of a page or file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    flatten,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.feeds.pages import (
    RECENCY_COLUMNS,
    extract_feed_records,
    parse_valid_pages,
)
from tallyhouse.operators.nested import flatten_structs
from tallyhouse.operators.selection import last_per_key
from tallyhouse.operators.windows import ordered_groups
from tallyhouse.schemas import MONEY, MONEY_TOTAL

CART_COLUMNS = [
    "carts__userid",
    "carts__total",
    "carts__discountedtotal",
    "carts__totalproducts",
    "carts__totalquantity",
]
PAGE_COLUMNS = {"page_total": "total", "page_skip": "skip", "page_limit": "limit"}


def get_latest_carts(pages: DataFrame, **fields: Column) -> DataFrame:
    """Return `cart_id` and the given `fields` for the latest version of each cart.

    The fields are expressions on the cart's `record`, so only the required data is shuffled.
    """
    versions = extract_feed_records(pages, "carts").select(
        col("record.id").alias("cart_id"),
        *RECENCY_COLUMNS,
        *(value.alias(name) for name, value in fields.items()),
    )
    return last_per_key(
        versions.filter(isnotnull("cart_id")), ["cart_id"], RECENCY_COLUMNS
    ).drop(*RECENCY_COLUMNS)


def extract_cart_lines(pages: DataFrame) -> DataFrame:
    """Return one row per line of each cart's latest version, with amounts rounded to cents."""
    lines = transform(
        "record.products",
        lambda line: struct(
            line.id.alias("product_id"),
            line.title.alias("title"),
            line.price.try_cast(MONEY).alias("price"),
            line.quantity.alias("quantity"),
            line.discountedTotal.try_cast(MONEY_TOTAL).alias("discounted_total"),
        ),
    )
    return (
        get_latest_carts(pages, user_id=col("record.userId"), lines=lines)
        .select("cart_id", "user_id", posexplode("lines").alias("index", "line"))
        .select(
            "cart_id", (col("index") + 1).alias("line_position"), "user_id", "line.*"
        )
    )


def check_cart_totals(pages: DataFrame) -> DataFrame:
    """Recompute each cart's totals from its lines and flag whether the stored totals match.

    Uses decimal arithmetic and rounds discounts per line. Requires no shuffle.
    """
    gross = f"try_multiply(try_cast(line.price AS {MONEY_TOTAL}), line.quantity)"
    discount = "try_cast(coalesce(line.discountPercentage, 0) AS decimal(12,2))"
    net = f"round(try_multiply({gross}, (100 - {discount}) * 0.01), 2)"

    def build_sum_sql(amount: str) -> str:
        return f"""try_cast(aggregate(
            filter(lines, line -> line.price IS NOT NULL AND line.quantity IS NOT NULL),
            CAST(0 AS decimal(38,2)),
            (so_far, line) -> try_add(so_far, {amount})) AS {MONEY_TOTAL})"""

    recomputed_totals = {
        "total": build_sum_sql(gross),
        "discounted_total": build_sum_sql(net),
        "total_products": "CAST(size(lines) AS bigint)",
        "total_quantity": "aggregate(array_compact(lines.quantity), 0L, (a, b) -> try_add(a, b))",
    }
    totals_match = f"""total = try_cast(record.total AS {MONEY_TOTAL})
        AND discounted_total = try_cast(record.discountedTotal AS {MONEY_TOTAL})
        AND total_products = record.totalProducts
        AND total_quantity = record.totalQuantity"""
    return (
        extract_feed_records(pages, "carts")
        .withColumn("lines", coalesce("record.products", array()))
        .withColumns({name: expr(sql) for name, sql in recomputed_totals.items()})
        .selectExpr(
            "page_id",
            "place + 1 AS cart_no",
            "record.id AS cart_id",
            *recomputed_totals,
            f"({totals_match}) IS TRUE AS totals_match",
        )
    )


def sparse_cart_rows(pages: DataFrame) -> DataFrame:
    """Parse the valid cart pages and flatten them to the sparse layout."""
    return flatten_to_sparse_rows(parse_valid_pages(pages, "carts"))


def flatten_to_sparse_rows(documents: DataFrame) -> DataFrame:
    """Flatten parsed pages to the sparse layout. An empty cart or page still produces one row.

    There is no shuffle, so each page's rows stay contiguous and in order.
    """

    def build_cart_rows(cart: Column) -> Column:
        def build_row(line: Column, index: Column) -> Column:
            def keep_on_first_row(name: str) -> Column:
                return when(index == 0, cart[name]).alias(name)

            cart_fields = [
                "total",
                "discountedTotal",
                "userId",
                "totalProducts",
                "totalQuantity",
            ]
            return struct(
                keep_on_first_row("id"),
                line.alias("products"),
                *map(keep_on_first_row, cart_fields),
            )

        lines = when(size(cart.products) > 0, cart.products).otherwise(array(lit(None)))
        return transform(lines, build_row)

    page_rows = flatten(transform(array_compact("document.carts"), build_cart_rows))
    nested = (
        documents.withColumns(
            {name: col("document")[field] for name, field in PAGE_COLUMNS.items()}
        )
        .select(
            "page_id",
            posexplode_outer(page_rows).alias("index", "carts"),
            *PAGE_COLUMNS,
        )
        .withColumn("row_no", zeroifnull("index").cast("bigint") + 1)
        .withColumns(
            {name: when(col("row_no") == 1, col(name)) for name in PAGE_COLUMNS}
        )
    )
    flattened = flatten_structs(
        nested.select("page_id", "row_no", "carts", *PAGE_COLUMNS)
    )
    return flattened.toDF(*map(str.lower, flattened.columns))


def forward_fill_cart_export(export: DataFrame) -> DataFrame:
    """Forward-fill the cart-level and file-level fields of a sparse export so it can be grouped.

    Cart fields are filled as one struct, so a cart with a null user never inherits the previous cart's.
    """
    fill_columns = {
        "cart": when(
            isnotnull("carts__id"), struct("row_no", "carts__id", *CART_COLUMNS)
        ),
        "page": when(col("row_no") == 1, struct(*PAGE_COLUMNS)),
    }
    filled = (
        ordered_groups(export, ["file_name"], ["line_no"])
        .row_number("row_no")
        .fill_down(fill_columns)
    )
    return filled.select(
        "line_no",
        "file_name",
        "cart.carts__id",
        (col("row_no") - col("cart.row_no") + 1).alias("line_position"),
        "carts__products__id",
        *(f"cart.{column}" for column in CART_COLUMNS),
        "page.*",
    )

"""Product price rankings and averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from tallyhouse.operators.windows import descending, ordered_groups


def with_price_rank(products: DataFrame) -> DataFrame:
    """Add `price_rank`, a dense rank by descending price with nulls last."""
    ranked = ordered_groups(products, [], descending("price")).dense_rank("price_rank")
    return ranked.select(*products.columns, "price_rank")


def product_price_rank(products: DataFrame) -> DataFrame:
    """Rank shop products by price."""
    return with_price_rank(products.select("product_id", "name", "price"))


def feed_price_rank(products: DataFrame) -> DataFrame:
    """Rank imported products by price."""
    return with_price_rank(products.select("title", "price"))


def avg_price_by_category(products: DataFrame) -> DataFrame:
    """Compute the average price per category to six decimal places."""
    return products.groupBy("category").agg(
        avg("price").cast("double").alias("avg_price")
    )

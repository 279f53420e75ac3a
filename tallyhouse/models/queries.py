"""Entry points that train and apply each model on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.categories import suggest_categories
from tallyhouse.models.demand import forecast_demand
from tallyhouse.models.payment_risk import score_payments
from tallyhouse.models.recommendations import recommend_products
from tallyhouse.models.segments import segment_customers
from tallyhouse.sources.tables import read_table, read_tables


def product_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every raw product."""
    return suggest_categories(read_table(spark, data_dir, "products_raw"))


def payment_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the failure probability of every imported payment."""
    return score_payments(read_table(spark, data_dir, "new_payments"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with completed orders into five segments."""
    return segment_customers(read_table(spark, data_dir, "shop_orders"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products to each customer."""
    return recommend_products(read_table(spark, data_dir, "shop_orders"))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily orders per category four weeks ahead, with a backtest."""
    return forecast_demand(
        *read_tables(spark, data_dir, "shop_orders", "shop_products")
    )

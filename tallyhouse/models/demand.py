"""Forecast daily orders per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_from_unix_date,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tallyhouse.scratch import materialize

HORIZON_DAYS = 28

# Weekly exponential decay factors, applied over the full history: one for the demand level and one
# for day-of-week seasonality, which changes far more slowly.
LEVEL_DECAY = 0.6
SEASONALITY_DECAY = 0.95

# Prior strength: at this many orders, a category's seasonality has the same weight as the shop-wide one.
SEASONALITY_PRIOR = 2000.0


def forecast_demand(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Forecast the four weeks after the latest order, and backtest on the four weeks up to it.

    A forecast is the category's exponentially weighted weekly order count, distributed by day-of-week
    seasonality. The backtest uses the same method, with only the data from before its start.
    """
    daily_orders = (
        orders.filter(isnotnull("order_date"))
        .groupBy("product_id", unix_date("order_date").alias("day"))
        .count()
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category", "day")
        .agg(F.sum("count").alias("orders"))
    )
    daily_orders = materialize(daily_orders, "daily_orders")
    last_day = daily_orders.agg(F.max("day")).first()[0] or 0
    origins = [last_day - HORIZON_DAYS, last_day]

    global_profiles = daily_orders.agg(*map(_orders_by_weekday, origins)).first()
    weekday_forecasts = [
        _forecast_by_weekday(origin, profile)
        for origin, profile in zip(origins, global_profiles)
    ]
    backtest_actuals = collect_list(
        when(col("day") > origins[0], struct("day", "orders"))
    )
    day = col("day")
    return (
        daily_orders.groupBy("category")
        .agg(
            array(weekday_forecasts).alias("weeks"),
            map_from_entries(backtest_actuals).alias("actuals"),
        )
        .withColumn(
            "day", explode(sequence(lit(origins[0] + 1), lit(last_day + HORIZON_DAYS)))
        )
        .select(
            "category",
            date_from_unix_date(day).alias("forecast_date"),
            when(day <= last_day, zeroifnull(col("actuals")[day])).alias(
                "actual_orders"
            ),
            col("weeks")[(day > last_day).cast("int")][pmod(day, 7)].alias(
                "forecast_orders"
            ),
        )
    )


def _forecast_by_weekday(origin: int, global_profile: list[float]) -> Column:
    """Build an aggregate expression for a category's forecast per weekday, using data through `origin`."""
    weekly_level = _weighted_orders(origin, LEVEL_DECAY) * (1 - LEVEL_DECAY)
    category_profile = _orders_by_weekday(origin)
    category_total = _weighted_orders(origin, SEASONALITY_DECAY)
    forecasts = []
    for weekday, global_orders in enumerate(global_profile):
        global_share = (global_orders + 1) / (sum(global_profile) + 7)
        smoothed_share = (
            category_profile[weekday] + SEASONALITY_PRIOR * global_share
        ) / (category_total + SEASONALITY_PRIOR)
        forecasts.append(weekly_level * smoothed_share)
    return array(forecasts)


def _orders_by_weekday(origin: int) -> Column:
    return array(
        [
            _weighted_orders(origin, SEASONALITY_DECAY, f"pmod(day, 7) = {day}")
            for day in range(7)
        ]
    )


def _weighted_orders(origin: int, decay: float, condition: str = "true") -> Column:
    weight = f"pow({decay}, ({origin} - day) div 7)"
    return expr(
        f"zeroifnull(sum(orders * {weight}) FILTER (WHERE day <= {origin} AND {condition}))"
    )

"""Inject defects into clean tables at known rates to test validation rules at any scale.

Each result has one row per source row, labelled with its injected defects. Output is deterministic
for a given seed, regardless of input order or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    struct,
    try_add,
    when,
)

from tallyhouse.functions.draws import RandomColumnGenerator
from tallyhouse.functions.text import to_single_line
from tallyhouse.operators.windows import ordered_groups

# Statuses that fail order validation.
INVALID_STATUSES = ("refunded", "unknown", "???", "")


@dataclass(frozen=True)
class DefectRates:
    """The fraction of rows affected by each defect."""

    duplicate_customer_id: float = 0.03
    null_email: float = 0.05
    malformed_email: float = 0.03
    reused_product_name: float = 0.04
    null_category: float = 0.05
    negative_price: float = 0.05
    orphan_customer: float = 0.04
    orphan_product: float = 0.04
    null_quantity: float = 0.05
    invalid_status: float = 0.05
    negative_total: float = 0.03


DEFAULT_RATES = DefectRates()


def corrupt_customers(
    customers: DataFrame, seed: int = 42, rates: DefectRates = DEFAULT_RATES
) -> DataFrame:
    """Inject duplicate ids and null or malformed emails. `source_id` holds the original id."""
    rng = RandomColumnGenerator(seed, "customer_id")
    df = _add_duplicate_values(
        customers,
        "customer_id",
        "customer_id",
        rng.chance("id", rates.duplicate_customer_id),
    )
    email_rand = rng.uniform("email")
    email_defect = when(email_rand < rates.null_email, "null").when(
        email_rand < rates.null_email + rates.malformed_email, "malformed"
    )
    email = when(email_defect.isNull(), col("email")).when(
        email_defect == "malformed", concat(lit("user"), "customer_id")
    )
    return df.select(
        col("customer_id").alias("source_id"),
        coalesce("borrowed.value", "customer_id").alias("customer_id"),
        "name",
        email.alias("email"),
        to_single_line("address").alias("address"),
        when(isnotnull("borrowed"), "duplicate").alias("id_defect"),
        email_defect.alias("email_defect"),
    )


def corrupt_products(
    products: DataFrame, seed: int = 42, rates: DefectRates = DEFAULT_RATES
) -> DataFrame:
    """Inject duplicate names, null categories and negative prices, with a flag column for each."""
    rng = RandomColumnGenerator(seed, "product_id")
    df = _add_duplicate_values(
        products, "product_id", "name", rng.chance("name", rates.reused_product_name)
    )
    name_reused = isnotnull("borrowed")
    category_nulled = rng.chance("category", rates.null_category)
    price_negated = rng.chance("price", rates.negative_price)
    negative_price = rng.money("bad price", -50, -1)
    return df.select(
        "product_id",
        when(name_reused, col("borrowed.value")).otherwise(col("name")).alias("name"),
        when(~category_nulled, col("category")).alias("category"),
        when(price_negated, negative_price).otherwise(col("price")).alias("price"),
        name_reused.alias("name_reused"),
        category_nulled.alias("category_nulled"),
        price_negated.alias("price_negated"),
    )


def corrupt_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    seed: int = 42,
    rates: DefectRates = DEFAULT_RATES,
) -> DataFrame:
    """Inject orphan foreign keys, null quantities, invalid statuses and negative totals.

    The `defects` column holds a comma-separated list of the affected columns.
    """
    rng = RandomColumnGenerator(seed, "order_id")

    def generate_orphan_id(
        parent_df: DataFrame, column: str, max_offset: int
    ) -> Column:
        max_id = parent_df.agg(F.max(column)).first()[0] or 0
        return try_add(lit(max_id), rng.integer(f"bad {column}", 1, max_offset))

    defects = {
        "customer_id": (
            rates.orphan_customer,
            generate_orphan_id(customers, "customer_id", 200),
        ),
        "product_id": (
            rates.orphan_product,
            generate_orphan_id(products, "product_id", 100),
        ),
        "quantity": (rates.null_quantity, lit(None)),
        "status": (rates.invalid_status, rng.choice("bad status", INVALID_STATUSES)),
        "total_amount": (rates.negative_total, rng.money("bad total", -500, -1)),
    }
    corrupted_columns, labels = {}, []
    for column, (rate, invalid_value) in defects.items():
        should_corrupt = rng.chance(column, rate)
        corrupted_columns[column] = when(should_corrupt, invalid_value).otherwise(
            col(column)
        )
        labels.append(when(should_corrupt, column))
    return orders.withColumns({**corrupted_columns, "defects": concat_ws(",", *labels)})


def _add_duplicate_values(
    df: DataFrame, key: str, column: str, is_selected: Column
) -> DataFrame:
    """For selected rows, set `borrowed.value` to `column` of the nearest preceding unselected row by `key`.

    The source row keeps its value, so the copy is guaranteed to be a duplicate. Unselected rows get
    null. The row with the lowest key has no predecessor and is never selected.
    """
    is_selected &= col(key) != lit(df.agg(F.min(key)).first()[0])
    source_value = when(~is_selected, struct(col(column).alias("value")))
    filled_df = ordered_groups(df, [], [key]).fill_down({"lent": source_value})
    return filled_df.select(
        *df.columns, when(is_selected, col("lent")).alias("borrowed")
    )

"""The standing analysis of orders and payments, run as one batch job."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, lit, try_sum, when

from tallyhouse.analytics import orders, payments, prices
from tallyhouse.operators.merge import union_by_name
from tallyhouse.operators.profile import FIELD, copies_where, null_cells, value_counts
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import write_table

# For each list of source tables, the analyses that take them. A result has its function's name.
ANALYSES = {
    ("shop_customers", "shop_orders"): [orders.customer_orders],
    ("shop_orders",): [orders.order_stage, orders.order_sequence],
    ("shop_orders", "shop_payments"): [
        orders.customer_spending,
        orders.spending_rank,
        orders.top_ranked_spenders,
    ],
    ("shop_payments",): [orders.running_total_by_order, orders.order_payment_neighbors],
    ("shop_products",): [prices.product_price_rank],
    ("new_customers", "new_payments"): [
        payments.customer_payment_status,
        payments.customer_payments_left,
        payments.customer_payments_right,
        payments.customer_payments_union,
        payments.customer_total_paid,
        payments.customers_over_threshold,
    ],
    ("new_payments",): [
        payments.running_total_by_customer,
        payments.payment_sequence,
        payments.paid_rank,
        payments.rank_in_method,
        payments.customer_payment_neighbors,
        payments.total_by_method,
        payments.payment_amount_bands,
    ],
    ("new_products",): [prices.feed_price_rank, prices.avg_price_by_category],
}
SOURCE_TABLES = sorted({table for sources in ANALYSES for table in sources})

# These results are read off another stored result, instead of being computed from the tables again.
DERIVED_ANALYSES = {
    "spending_rank": ("customer_spending", orders.rank_spenders),
    "top_ranked_spenders": (
        "spending_rank",
        lambda rows: rows[rows.rank_spending <= orders.TOP_RANKS],
    ),
    "customers_over_threshold": ("customer_total_paid", payments.over_threshold),
}


def list_available_analyses(tables: Collection[str]) -> list[str]:
    """The names of the analyses that need no other tables than these."""
    groups = (
        group for sources, group in ANALYSES.items() if set(sources) <= set(tables)
    )
    return [analysis.__name__ for group in groups for analysis in group]


def write_analyses(
    tables: Mapping[str, DataFrame], output_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Store each named result as `<output_dir>/<name>`, in place of an earlier one, and return them."""
    from_tables = {
        analysis.__name__: (analysis, sources)
        for sources, group in ANALYSES.items()
        for analysis in group
    }
    derived = {
        name: DERIVED_ANALYSES[name]
        for name in names
        if name in DERIVED_ANALYSES and DERIVED_ANALYSES[name][0] in names
    }

    def store(name: str, rows: DataFrame) -> dict[str, DataFrame]:
        results = {name: write_table(rows, f"{output_dir}/{name}")}
        for follower, (source, derive) in derived.items():
            if source == name:
                results |= store(follower, derive(results[name]))
        return results

    def compute(name: str) -> dict[str, DataFrame]:
        analysis, sources = from_tables[name]
        return store(name, analysis(*(tables[source] for source in sources)))

    spark = next(iter(tables.values())).sparkSession
    stored = ChainMap(
        *run_concurrently(
            spark, compute, [name for name in names if name not in derived]
        ).values()
    )
    return {name: stored[name] for name in names}


def run_analysis(tables: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Store every result that the tables allow, and report its size."""
    return union_by_name(
        rows.agg(
            lit(name).alias("result_name"),
            count("*").alias("row_count"),
            null_cells(rows.columns).alias("null_cells"),
        )
        for name, rows in write_analyses(
            tables, output_dir, list_available_analyses(tables)
        ).items()
    )


def profile_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, nulls and distinct values of every column of stored results, and the sums of exact numbers."""
    types = {
        f"{name}.{column}": kind
        for name, rows in results.items()
        for column, kind in rows.dtypes
    }

    def has_type(*kinds: str) -> Column:
        return concat_ws(".", *FIELD).isin(
            [column for column in types if types[column].startswith(kinds)]
        )

    exact = when(
        has_type("int", "bigint", "decimal"), col("value").try_cast("decimal(22,2)")
    )
    census = (
        value_counts(results)
        .groupBy(FIELD)
        .agg(
            F.sum("copies").alias("row_count"),
            copies_where(isnull("value")).alias("null_count"),
            when(~has_type("double"), count("value")).alias("distinct_count"),
            try_sum(exact * col("copies").cast("decimal(15,0)"))
            .try_cast("decimal(38,2)")
            .alias("value_sum"),
        )
    )
    return census.withColumnRenamed("table_name", "result_name")

"""Recommend the best-selling products in each customer's cluster.

Clusters (the `taste` column) are communities in the customer-product graph, found by label propagation.
Each product starts in its own cluster. Iterations alternate between assigning each customer the most
common cluster among their products, and each product the most common cluster among its buyers. Every
iteration uses all purchases, and the number of clusters is not fixed. Training and scoring are linear
in the number of purchases: there is no per-customer product self-join or customer-product cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    isnull,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import union_by_name
from tallyhouse.operators.sizing import make_cached_sampler
from tallyhouse.operators.windows import ordered_groups
from tallyhouse.scratch import materialize

# Votes are divided by cluster size raised to this power, so the largest cluster does not absorb the rest.
SIZE_PENALTY = 0.1


def recommend_products(
    orders: DataFrame, top_k: int = 5, *, hold_out: bool = True, num_iterations: int = 6
) -> DataFrame:
    """Return the `top_k` highest-ranked unpurchased products for each customer with orders.

    Falls back to overall best-sellers when the customer's cluster has too few candidates. With
    `hold_out`, customers with at least three distinct products have their latest first-time
    purchase excluded from training, so it can be used for evaluation.
    """
    purchases = materialize(_select_training_purchases(orders, hold_out), "purchases")
    customer_clusters, cluster_sales = _cluster_customers(purchases, num_iterations)

    # For a customer with n purchases, the first n + top_k ranks suffice even if all n are among them.
    numbered = ordered_groups(purchases, ["customer_id"], ["product_id"]).row_number(
        "nth"
    )
    ranks = sequence(
        when(col("nth") == 1, 1).otherwise(col("nth") + top_k), col("nth") + top_k
    )
    candidate_ranks = numbered.select("customer_id", explode(ranks).alias("place"))
    candidate_ranks = materialize(
        lookup_join(
            candidate_ranks, customer_clusters, "customer_id", keys_from=purchases
        ),
        "wanted_places",
    )
    overall_sales = materialize(
        purchases.groupBy("product_id").count(), "product_sales"
    )
    candidates = [
        _lookup_best_sellers(
            candidate_ranks, cluster_sales, ["taste"]
        ).withColumnRenamed("place", "in_taste"),
        _lookup_best_sellers(candidate_ranks, overall_sales, []).withColumnRenamed(
            "place", "in_shop"
        ),
        purchases.withColumn("owned", lit(True)),
    ]
    rank_window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_last("in_taste"), "in_shop"
    )
    return (
        union_by_name(candidates)
        .groupBy("customer_id", "product_id")
        .agg(*(F.min(name).alias(name) for name in ("in_taste", "in_shop", "owned")))
        .filter(isnull("owned"))
        .select(
            "customer_id", row_number().over(rank_window).alias("slot"), "product_id"
        )
        .filter(col("slot") <= top_k)
    )


def _select_training_purchases(orders: DataFrame, hold_out: bool) -> DataFrame:
    purchases = (
        orders.dropna(subset=["customer_id", "product_id"])
        .groupBy("customer_id", "product_id")
        .agg(F.min("order_id").alias("first_order"))
    )
    if hold_out:
        customer_stats = purchases.groupBy("customer_id").agg(
            count("*").alias("purchases"), F.max("first_order").alias("latest")
        )
        purchases = lookup_join(
            purchases, customer_stats, "customer_id", keys_from=orders
        )
        purchases = purchases.filter("purchases < 3 OR first_order < latest")
    return purchases.select("customer_id", "product_id")


def _cluster_customers(
    purchases: DataFrame, num_iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Run label propagation and return customer clusters and buyer counts per product and cluster."""
    sampler = make_cached_sampler(purchases)
    labelled_purchases = purchases.withColumn("taste", col("product_id"))
    for iteration in range(num_iterations):
        votes = labelled_purchases.groupBy("customer_id", "taste").count()
        customer_clusters = _select_top_clusters(
            votes, "customer_id", col("count"), iteration
        )
        buyers = lookup_join(
            purchases, customer_clusters, "customer_id", keys_from=sampler
        )
        cluster_sales = materialize(
            buyers.groupBy("product_id", "taste").count(), "taste_sales"
        )
        if iteration + 1 < num_iterations:
            sales_with_size = lookup_join(
                cluster_sales,
                cluster_sales.groupBy("taste").agg(F.sum("count").alias("size")),
                "taste",
            )
            product_clusters = _select_top_clusters(
                sales_with_size,
                "product_id",
                col("count") / col("size") ** SIZE_PENALTY,
                iteration,
            )
            labelled_purchases = lookup_join(
                purchases, product_clusters, "product_id", keys_from=sampler
            )
    return customer_clusters, cluster_sales


def _select_top_clusters(
    votes: DataFrame, key: str, weight: Column, seed: int
) -> DataFrame:
    """Return the highest-weighted cluster per `key`, breaking ties with a seeded hash."""
    sort_key = struct(weight, xxhash64(lit(seed), key, "taste"))
    return materialize(
        votes.groupBy(key).agg(max_by("taste", sort_key).alias("taste")), "tastes"
    )


def _lookup_best_sellers(
    candidate_ranks: DataFrame, sales: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Rank products by sales within `group_cols` and return the one at each candidate rank (`place`)."""
    ranked = ordered_groups(
        sales, group_cols, [-col("count"), "product_id"]
    ).row_number("place")
    join_key = struct(*group_cols, "place").alias("spot")
    matched = lookup_join(
        candidate_ranks.select("customer_id", join_key),
        ranked.select(join_key, "product_id"),
        "spot",
    )
    return matched.select("customer_id", "product_id", "spot.place")

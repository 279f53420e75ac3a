"""Market basket analysis. A basket is the set of products in a cart's latest version."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from tallyhouse.feeds.carts import get_latest_carts
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.selection import last_per_key
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.scratch import materialize

PAIR_COLUMNS = ["product_a", "product_b"]

# Baskets with more products than this are bulk baskets, which have too many pairs to enumerate.
BULK_BASKET_THRESHOLD = 16


def extract_baskets(pages: DataFrame) -> DataFrame:
    """Return `cart_id` and the sorted, distinct product ids (`products`) of each non-empty cart."""
    products = sort_array(array_distinct(array_compact("record.products.id")))
    return materialize(
        get_latest_carts(pages, products=products).filter("size(products) > 0"),
        "baskets",
    )


def find_product_pairs(
    baskets: DataFrame, bulk_threshold: int = BULK_BASKET_THRESHOLD
) -> DataFrame:
    """Return product pairs that co-occur in at least two materialized `baskets`, with their lift."""
    basket_count = baskets.count()
    items = baskets.select("cart_id", explode("products").alias("product"))
    support = materialize(
        items.groupBy("product").count().filter("count >= 2"), "support"
    )
    # Prune products that appear in only one basket, since they cannot be part of a frequent pair.
    items_by_cart = lookup_join(
        items, support.select("product"), "product", "left_semi"
    ).groupBy("cart_id")
    pruned = items_by_cart.agg(
        sort_array(collect_list("product")).alias("products")
    ).filter("size(products) > 1")
    pruned = materialize(pruned, "pruned_baskets")
    is_bulk = size("products") > bulk_threshold
    pair_counts = _count_pairs_by_probing(
        pruned.filter(~is_bulk), pruned.filter(is_bulk)
    )
    frequent_pairs = materialize(pair_counts.filter("pair_carts >= 2"), "pairs")

    pairs = frequent_pairs
    for side in "ab":
        side_support = support.toDF(f"product_{side}", f"carts_{side}")
        pairs = lookup_join(
            pairs, side_support, f"product_{side}", keys_from=frequent_pairs
        )
    lift = (
        col("pair_carts")
        * float(basket_count)
        / (col("carts_a") * 1.0 * col("carts_b"))
    )
    return pairs.select(
        *PAIR_COLUMNS, "pair_carts", "carts_a", "carts_b", lift.alias("lift")
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_carts: int = 5, support_denominator: int = 1000
) -> DataFrame:
    """Return itemsets in at least `min_carts` baskets with support of at least 1 / `support_denominator`.

    Parallel FP-growth compresses baskets into prefix trees before the shuffle and avoids
    candidate generation.
    """
    basket_count = max(baskets.count(), 1)
    min_count = max(min_carts, math.ceil(basket_count / support_denominator))
    # FP-growth rounds minSupport * count up. Subtract 0.5 so float error cannot raise the threshold.
    min_support = min((min_count - 0.5) / basket_count, 1.0)
    fp_growth = FPGrowth(
        itemsCol="products",
        minSupport=min_support,
        numPartitions=get_shuffle_partitions(baskets),
    )
    input_baskets = baskets if basket_count >= min_count else baskets.filter(lit(False))
    return fp_growth.fit(input_baskets).freqItemsets.select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("freq").alias("cart_count"),
        (col("freq") / basket_count).alias("support"),
    )


def _explode_pairs(baskets: DataFrame) -> DataFrame:
    remaining_products = F.slice("products", col("index") + 2, size("products"))
    exploded = baskets.select(
        "products", posexplode("products").alias("index", "product_a")
    )
    return exploded.select("product_a", explode(remaining_products).alias("product_b"))


def _count_pairs_by_probing(regular: DataFrame, bulk: DataFrame) -> DataFrame:
    """Return exact counts for all pairs in two or more baskets, without enumerating every bulk pair.

    Such a pair must also occur outside the largest basket containing its first product. That basket is
    therefore skipped when generating the product's candidate pairs, and is only probed for candidates
    from other baskets. Identical bulk baskets are deduplicated and weighted by their count.
    """
    bulk = bulk.groupBy("products").agg(
        F.min("cart_id").alias("cart_id"), count("*").alias("copies")
    )
    bulk = materialize(bulk.withColumn("size", size("products")), "bulk_baskets")
    bulk_items = bulk.select(
        "cart_id", "size", "copies", explode("products").alias("product_a")
    )
    largest_baskets = last_per_key(
        bulk_items, ["product_a"], ["size", "cart_id"]
    ).select("product_a", "cart_id")
    weighted_items = (
        bulk_items.join(
            largest_baskets.withColumn("probed", lit(1)),
            ["cart_id", "product_a"],
            "left",
        )
        .selectExpr("cart_id", "product_a", "copies - zeroifnull(probed) AS weight")
        .filter("weight > 0")
        .repartition(get_shuffle_partitions(bulk))
    )
    candidates = (
        lookup_join(
            weighted_items,
            bulk.select("cart_id", "products"),
            "cart_id",
            keys_from=bulk_items,
        )
        .select("product_a", explode("products").alias("product_b"), "weight")
        .filter("product_a < product_b")
        .unionByName(_explode_pairs(regular).withColumn("weight", lit(1)))
    )
    counts = materialize(
        candidates.groupBy(PAIR_COLUMNS).agg(F.sum("weight").alias("carts")),
        "proposed_pairs",
    )
    membership = bulk_items.select(
        "cart_id", col("product_a").alias("product_b"), lit(1).alias("held")
    )
    return (
        lookup_join(counts, largest_baskets, "product_a", "left")
        .join(membership, ["cart_id", "product_b"], "left")
        .selectExpr(*PAIR_COLUMNS, "carts + zeroifnull(held) AS pair_carts")
    )

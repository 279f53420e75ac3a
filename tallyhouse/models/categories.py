"""Predict missing product categories from product names and prices.

The model is multinomial naive Bayes, stored as a table of (term, category) counts and applied with a
join. It therefore covers every category and term without having to fit in a single task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    explode,
    expr,
    floor,
    lit,
    log,
    log1p,
    log2,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    when,
)

from tallyhouse.functions.numbers import to_money
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.joins import lookup_join, skewed_many_to_many_join
from tallyhouse.quality.validation import normalize_missing_values
from tallyhouse.schemas import PRODUCTS
from tallyhouse.scratch import materialize

SMOOTHING = 0.1


def suggest_categories(raw_products: DataFrame) -> DataFrame:
    """Predict every raw product's category.

    `row_use` is 'fill' where the category is missing, 'test' on every fifth line, which is held out
    to measure accuracy, and otherwise 'train'. A product with no known term gets the most common category.
    """
    category = when(~is_blank("category"), col("category"))
    row_use = when(category.isNull(), "fill").when(col("line_no") % 5 == 0, "test")
    products = normalize_missing_values(raw_products, PRODUCTS).select(
        "line_no",
        category.alias("category"),
        row_use.otherwise("train").alias("row_use"),
        _extract_terms().alias("terms"),
    )
    products = materialize(products, "product_terms")
    passthrough_columns = ["line_no", "category", "row_use"]
    train_df = products.filter("row_use = 'train'")
    category_sizes = train_df.groupBy("category").agg(
        count("*").alias("rows"), F.sum(size("terms")).alias("uses")
    )
    category_sizes = materialize(category_sizes, "category_sizes")
    top_category, top_share = category_sizes.selectExpr(
        "max_by(category, (rows, category))", "max(rows) / sum(rows)"
    ).first()

    weights = _train_naive_bayes(train_df, category_sizes)
    # Score each distinct term set once, so summation order cannot give identical inputs different results.
    predictions = materialize(
        _classify(products.select("terms").distinct(), weights), "suggestions"
    )
    return lookup_join(products, predictions, "terms", "left").select(
        *passthrough_columns,
        coalesce("best", lit(top_category)).alias("predicted_category"),
        coalesce("confidence", lit(top_share)).alias("confidence"),
    )


def _train_naive_bayes(train_df: DataFrame, category_sizes: DataFrame) -> DataFrame:
    """Return the model weights, one row per `term` and `category` pair seen in training.

    Weights are in log space: `prior` is the category's unnormalized prior, `unseen` the likelihood of an
    unseen term in that category, and `gain` this term's likelihood ratio over an unseen term.
    """
    term_counts = (
        train_df.select(explode("terms").alias("term"), "category")
        .groupBy("term", "category")
        .count()
    )
    term_counts = materialize(term_counts, "term_counts")
    vocab_size = term_counts.select("term").distinct().count()
    weights = lookup_join(term_counts, category_sizes, "category").select(
        "term",
        "category",
        log("rows").alias("prior"),
        log(SMOOTHING / (col("uses") + SMOOTHING * vocab_size)).alias("unseen"),
        log1p(col("count") / SMOOTHING).alias("gain"),
    )
    return materialize(weights, "term_weights")


def _classify(term_sets: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the `best` category and its probability per `terms` array, among categories sharing a term with it."""
    exploded_terms = term_sets.select("terms", explode("terms").alias("term"))
    candidates = skewed_many_to_many_join(exploded_terms, weights, "term").groupBy(
        "terms", "category", "prior", "unseen"
    )
    candidates = candidates.agg(F.sum("gain").alias("gain"))
    score = col("prior") + col("gain") + size("terms") * col("unseen")
    odds = exp(score - F.max(score).over(Window.partitionBy("terms")))
    return (
        candidates.withColumn("odds", odds)
        .groupBy("terms")
        .agg(
            expr("max_by(category, (odds, category)) AS best"),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )


def _extract_terms() -> Column:
    """Extract the distinct words of the product name, plus one term for its log2 price bucket."""
    name = lower(coalesce("name", lit("")))
    words = regexp_extract_all(name, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    price_bucket = concat_ws(":", lit("$"), floor(log2(to_money("price"))))
    return sort_array(array_distinct(array_append(words, price_bucket)))

"""Tests for feed page parsing and the tables derived from feeds."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr, lit

from tallyhouse.feeds import baskets, carts, products, queries, sales_mart, users
from tallyhouse.feeds.pages import crawl, summarize_responses, parse_valid_pages
from tallyhouse.scratch import materialize
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.ordered_csv import read_records
from tallyhouse.sources.tables import literal_table
from tests.support import assert_rows, collect_rows, sample_data_dir, table


def day(offset):
    return datetime(2026, 1, 1) + timedelta(days=offset)


def make_pages(spark, feed, *bodies):
    """Build one HTTP 200 feed page per body, one day apart. Non-string bodies are serialized as JSON."""
    payloads = [body if isinstance(body, str) else json.dumps(body) for body in bodies]
    return table(
        spark,
        "feed_pages",
        [(i, feed, "u", day(i), 200, payload) for i, payload in enumerate(payloads)],
    )


def test_parser_rejects_malformed_json_and_schema_mismatches(spark):
    # Synthetic responses that are intentionally invalid.
    invalid_bodies = [
        '[{"id": 1}, {"id":',
        '[{"id": 1}] and more',
        '[{"id": 1}]]',
        '[{"id": 1}], [{"id": 2}]',
        "[{'id': 1}]",
        '[{"price": NaN}]',
        '{"message": "try again later"}',
        '[{"id":1}]], "x": [1',
        '[{"id":1}]], "whole": true} junk',
        '[{"id":1}], "x": [1]',
        '[{"id":1}], "found": []',
        '[{"id":1}]} junk',
        '[{"id": "one"}]',
        '[{"title": {"en": "Mug"}}]',
        '[{"category" :\n 5}]',
        '[{"\\u0074itle": true}]',
        "[1]",
        "null",
        "",
    ]
    pages = make_pages(
        spark,
        "products",
        ' [\n{"title": null, "extra": [{"title": 1}]}\n]\n',
        "[]",
        *invalid_bodies,
    )
    assert_rows(parse_valid_pages(pages, "products").select("page_id"), [(0,), (1,)])
    pages = make_pages(
        spark, "carts", {"carts": []}, {"carts": None}, {"total": 1}, [{"carts": []}]
    )
    assert_rows(parse_valid_pages(pages, "carts").select("page_id"), [(0,)])


def test_crawl_stores_failures_and_keeps_page_ids_unique_across_runs(spark, store):
    def fake_fetch(request):
        if request["url"] == "lost":
            raise KeyError("any error of the fetcher")
        return (200 if request["url"] == "good" else 503), "[{}, {}]"

    urls = [("users", url) for url in ("good", "busy", "lost")]
    requests_df = literal_table(spark, urls, "feed string, url string")
    crawl(requests_df, fake_fetch, store)
    summary_df = summarize_responses(crawl(requests_df, fake_fetch, store)).drop("feed")
    assert_rows(
        summary_df,
        [("good", 200, 8, 2), ("busy", 503, 8, None), ("lost", None, None, None)],
    )
    assert store.read("feed_pages").select("page_id").distinct().count() == 6


def test_ingest_appends_without_merging(spark, store):
    page = [
        {"id": 1, "title": "\xa0 Tall  mug\t", "price": 1.005, "category": " a "},
        {"price": 1e9},
    ]
    for _ in range(2):
        products.ingest_product_feed(make_pages(spark, "products", page), store)
    expected = [(1, "Tall  mug", Decimal("1.01"), " a "), (None, None, None, None)]
    assert_rows(store.read(products.PRODUCT_TABLE), expected * 2)


def test_catalogue_upsert_takes_entire_latest_record_and_is_idempotent(spark, store):
    existing_rows = [
        (1, "old", Decimal(9), "a"),
        (2, "cheap", Decimal(1), "a"),
        (2, "dear", Decimal(3), None),
    ]
    pages = make_pages(
        spark,
        "products",
        [{"id": 1, "price": 5}],
        [{"id": 1}, {"id": 1, "title": "new"}],
    )
    products.update_catalogue(table(spark, "new_products", existing_rows), pages, store)
    products.update_catalogue(store.read(products.CATALOGUE_TABLE), pages, store)
    expected = [(1, "new", None, None, "both"), (2, "dear", 3, None, "table")]
    assert_rows(store.read(products.CATALOGUE_TABLE), expected)


def test_price_history_for_product_with_many_observations(spark, as_if_large):
    prices = [5] * 150 + [5.001] * 50 + [6] * 130 + [None] * 20 + [5] * 50
    history = products.build_price_history(
        make_pages(spark, "products", *([{"id": 1, "price": p}] for p in prices))
    )
    assert_rows(
        history,
        [
            (1, 1, 5, day(0), day(200), 200),
            (1, 2, 6, day(200), day(350), 130),
            (1, 3, 5, day(350), None, 50),
        ],
    )


def test_flattening_users_preserves_string_values(spark):
    body = '[{"__v": 2, "name": null, "address": {"zipcode": "007", "city": " K\\u00f6ln"}}]'
    flat_user = users.flat_users(make_pages(spark, "users", body)).first().asDict()
    non_null_fields = {
        column: value for column, value in flat_user.items() if value is not None
    }
    assert len(flat_user) == 14
    assert non_null_fields == {
        "address__city": " Köln",
        "address__zipcode": "007",
        "__v": 2,
    }


def test_emptied_cart_has_no_lines(spark):
    earlier = [
        {"id": 1, "products": [{"id": 7}]},
        {"id": None, "products": [{"id": 7}]},
    ]
    later = [
        {"id": 1, "products": []},
        {"id": 2, "userId": 4, "products": [{"id": 8}, {"id": 8}]},
    ]
    lines_df = carts.extract_cart_lines(
        make_pages(spark, "carts", {"carts": earlier}, {"carts": later})
    )
    assert_rows(lines_df.select(lines_df.columns[:4]), [(2, 1, 4, 8), (2, 2, 4, 8)])


def test_discounts_are_rounded_per_line(spark):
    line = {"price": 0.05, "quantity": 1, "discountPercentage": 50}
    reported_totals = {
        "total": 0.1,
        "discountedTotal": 0.06,
        "totalProducts": 3,
        "totalQuantity": 6,
    }
    page = [
        {"id": 1, "products": [line, line, {"quantity": 4}], **reported_totals},
        {"id": 2},
        {"id": 3, "products": [{"price": 1e17, "quantity": 2**62}]},
    ]
    assert_rows(
        carts.check_cart_totals(make_pages(spark, "carts", {"carts": page})).drop(
            "page_id", "cart_no"
        ),
        [
            (1, Decimal("0.10"), Decimal("0.06"), 3, 6, True),
            (2, 0, 0, 0, 0, False),
            (3, None, None, 1, 2**62, False),
        ],
    )


def test_forward_fill_respects_cart_boundaries(spark):
    page = [
        {"id": 1, "userId": 4, "products": [{"id": 7}, {"id": 8}]},
        {"id": 2, "products": None},
    ]
    pages = make_pages(
        spark, "carts", {"carts": page, "total": 9}, {"carts": [], "total": 3}
    )
    sparse_df = carts.sparse_cart_rows(pages)
    columns = ["carts__id", "carts__userid", "carts__products__id", "page_total"]
    expected = [
        (1, 4, 7, 9),
        (None, None, 8, None),
        (2, None, None, None),
        (None, None, None, 3),
    ]
    assert collect_rows(sparse_df.select(columns)) == expected

    export_df = sparse_df.withColumnsRenamed(
        {"page_id": "file_name", "row_no": "line_no"}
    )
    expected = [
        (1, 4, 7, 9, 1),
        (1, 4, 8, 9, 2),
        (2, None, None, 9, 1),
        (None, None, None, 3, None),
    ]
    assert_rows(
        carts.forward_fill_cart_export(export_df).select(*columns, "line_position"),
        expected,
    )


def test_cart_csv_keeps_page_rows_contiguous(spark, tmp_path):
    result_df = queries.carts_json_to_csv(
        spark, sample_data_dir("sf0.001"), str(tmp_path)
    )
    assert "from_json" not in result_df._jdf.queryExecution().toString()
    assert_rows(
        read_csv(spark, str(tmp_path / "carts_csv"), result_df.schema.toDDL()),
        collect_rows(result_df),
    )
    written_df = read_records(spark, str(tmp_path / "carts_csv"), result_df.columns)
    page_offsets_df = written_df.selectExpr("page_id", "line_no - row_no").distinct()
    assert page_offsets_df.count() == result_df.select("page_id").distinct().count()


def test_sales_mart_counts_each_cart_once(spark):
    def make_line(price):
        return {"id": 7, "price": price, "quantity": 2, "discountedTotal": 1}

    def make_export_page(file_name, *cart_list):
        return make_pages(spark, "carts", {"carts": cart_list}).withColumn(
            "page_id", lit(file_name)
        )

    first_df = make_export_page(
        0,
        {"id": 1, "products": [make_line(50)]},
        {"id": 2, "products": [make_line(60)]},
    )
    second_df = make_export_page(
        1,
        {
            "id": 1,
            "userId": 4,
            "products": [make_line(1.005), make_line(2), {"price": 70}],
        },
    )
    export_df = carts.sparse_cart_rows(first_df.union(second_df)).withColumns(
        {"file_name": col("page_id"), "line_no": expr("page_id * 10 + row_no")}
    )
    pages = make_pages(
        spark,
        "carts",
        {
            "carts": [
                {"id": 2, "products": []},
                {"id": 3, "userId": 5, "products": [make_line(3)]},
            ]
        },
    )
    catalogue = table(spark, "new_products", [(7, "Mug", None, "Home")])
    buyers = literal_table(
        spark, [(4, "Oslo"), (4, "Bern"), (4, None)], "id long, address__city string"
    )
    summary = sales_mart.sales_by_category_and_city(
        sales_mart.build_sales_lines(export_df, pages, catalogue, buyers)
    )
    assert_rows(
        summary,
        [("Home", "Bern", 1, 1, 4, Decimal("6.02"), 2), ("Home", None, 1, 1, 2, 6, 1)],
    )


@pytest.fixture(scope="module")
def some_baskets():
    rng = random.Random(7)
    sizes = [rng.randint(1, 5) for _ in range(120)]
    return [sorted(rng.sample(range(5, 14), size)) for size in sizes]


@pytest.mark.parametrize("bulk_basket", [3, 20, 1000])
def test_product_pairs_match_brute_force_counts(spark, some_baskets, bulk_basket):
    transactions = [
        *some_baskets,
        list(range(90)),
        list(range(60, 150)),
        *[list(range(0, 200, 3))] * 3,
    ]
    product_counts = Counter(product for basket in transactions for product in basket)
    pair_counts = Counter(
        pair for basket in transactions for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            n,
            product_counts[a],
            product_counts[b],
            n * len(transactions) / (product_counts[a] * product_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]
    baskets_df = literal_table(
        spark, list(enumerate(transactions)), "cart_id long, products array<long>"
    )
    assert_rows(baskets.find_product_pairs(baskets_df, bulk_basket), expected)


def test_large_basket_of_products_also_sold_alone_avoids_pair_explosion(spark):
    products_expr = "CASE id WHEN 0 THEN sequence(1L, 50000) WHEN 1 THEN array(1L, 2L) ELSE array(id) END"
    baskets_df = spark.range(50_001).selectExpr(
        "id AS cart_id", f"{products_expr} AS products"
    )
    assert_rows(
        baskets.find_product_pairs(materialize(baskets_df, "baskets")).drop("lift"),
        [(1, 2, 2, 2, 3)],
    )


def test_large_basket_is_probed_without_pair_explosion(spark):
    baskets_df = spark.range(2).selectExpr(
        "id AS cart_id", "sequence(1L, IF(id = 0, 2, 200000)) AS products"
    )
    assert_rows(
        baskets.find_product_pairs(materialize(baskets_df, "baskets")),
        [(1, 2, 2, 2, 2, 1.0)],
    )


@pytest.mark.parametrize("count", [4, 120])
def test_frequent_itemsets_match_brute_force_counts(spark, some_baskets, count):
    transactions = [[1, *basket] for basket in some_baskets[:count]]
    itemset_counts = Counter(
        s
        for basket in transactions
        for size in range(1, 7)
        for s in combinations(basket, size)
    )
    expected = [
        (",".join(map(str, s)), len(s), n, n / count)
        for s, n in itemset_counts.items()
        if n >= 5
    ]
    baskets_df = literal_table(
        spark, list(enumerate(transactions)), "cart_id long, products array<long>"
    )
    assert_rows(baskets.find_frequent_itemsets(baskets_df), expected)

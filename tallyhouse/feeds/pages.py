"""Fetch, store, validate and parse feed responses.

A page is valid if its HTTP status is 200 and its entire body is well-formed JSON that matches the
feed's schema, with no type mismatch in any declared field. Invalid pages yield no records, even
when a truncated body starts with complete objects.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnotnull,
    length,
    monotonically_increasing_id,
    posexplode,
    when,
)

from tallyhouse.schemas import FEED_PAGES
from tallyhouse.sources.http import Fetcher, fetch_all
from tallyhouse.sources.store import TableStore

PRODUCT_SCHEMA = "struct<id: bigint, title: string, price: double, category: string>"
USER_SCHEMA = """struct<
    address: struct<
        geolocation: struct<lat: string, long: string>,
        city: string, street: string, number: bigint, zipcode: string>,
    id: bigint, email: string, username: string, password: string,
    name: struct<firstname: string, lastname: string>,
    phone: string, __v: bigint>"""
CART_LINE_SCHEMA = """struct<
    id: bigint, title: string, price: double, quantity: bigint, total: double,
    discountPercentage: double, discountedTotal: double, thumbnail: string>"""
CART_SCHEMA = f"""struct<
    id: bigint, products: array<{CART_LINE_SCHEMA}>, total: double, discountedTotal: double,
    userId: bigint, totalProducts: bigint, totalQuantity: bigint>"""

# Maps each feed to its document schema and the path to its array of records.
FEED_SCHEMAS = {
    "products": (f"array<{PRODUCT_SCHEMA}>", ""),
    "users": (f"array<{USER_SCHEMA}>", ""),
    "carts": (
        f"struct<carts: array<{CART_SCHEMA}>, total: bigint, skip: bigint, limit: bigint>",
        ".carts",
    ),
}

# Sort keys that order records from oldest to newest.
RECENCY_COLUMNS = ["fetched_at", "page_id", "place"]


def parse_valid_pages(pages: DataFrame, feed: str) -> DataFrame:
    """Return `page_id`, `fetched_at` and the parsed `document` for each valid page of a feed."""
    responses = pages.filter((col("feed") == feed) & (col("http_status") == 200))
    # A filter on the parsed column would be pushed below the projection and parse each body twice.
    return responses.select(
        "page_id", "fetched_at", explode(_parse_json_body(feed)).alias("document")
    )


def extract_feed_records(pages: DataFrame, feed: str) -> DataFrame:
    """Explode a feed's valid pages into one row per `record`, with `RECENCY_COLUMNS`. `place` is 0-based."""
    record_columns = posexplode(f"document{FEED_SCHEMAS[feed][1]}").alias(
        "place", "record"
    )
    records = parse_valid_pages(pages, feed).select(
        "fetched_at", "page_id", record_columns
    )
    return records.filter(isnotnull("record"))


def crawl(requests: DataFrame, fetcher: Fetcher, store: TableStore) -> DataFrame:
    """Fetch every URL, append the raw responses to `feed_pages`, and return the new pages."""
    max_page_id = 0
    if FEED_PAGES.name in store:
        max_page_id = store.read(FEED_PAGES.name).agg(F.max("page_id")).first()[0] or 0
    page_id = monotonically_increasing_id() + max_page_id + 1
    responses = fetch_all(requests, fetcher).withColumn("page_id", page_id)
    store.publish(append={FEED_PAGES.name: responses.select(*FEED_PAGES.columns)})
    return store.read(FEED_PAGES.name).filter(col("page_id") > max_page_id)


def summarize_responses(pages: DataFrame) -> DataFrame:
    """Return each response's HTTP status, body length and record count (null for invalid pages)."""
    record_counts = [
        when(
            (col("feed") == feed) & (col("http_status") == 200),
            array_size(get(_parse_json_body(feed, records_path), 0)),
        )
        for feed, (_, records_path) in FEED_SCHEMAS.items()
    ]
    return pages.select(
        "url",
        "feed",
        "http_status",
        length("body").cast("bigint").alias("body_length"),
        coalesce(*record_counts).cast("bigint").alias("record_count"),
    )


def _parse_json_body(feed: str, path: str = "") -> Column:
    """Parse `body` into a one-element array of the document or its value at `path`. Empty if invalid.

    On its own, `from_json` ignores text after the first value, accepts a single object as an array and
    returns partial results on error. To be strict, the body is parsed as a field of a wrapper object and
    also checked as the only element of an array. Only a single complete JSON value passes both checks.
    """
    schema, records_path = FEED_SCHEMAS[feed]
    # String fields would coerce any value to its JSON text, so they are read as variants. If one may hold
    # a non-string value, the document must serialize to the same JSON before and after the cast.
    envelope = f"""from_json(
        concat('{{"found": ', body, '}}'),
        'found {schema.replace(": string", ": variant")}, fault string',
        map('columnNameOfCorruptRecord', 'fault',
            'allowSingleQuotes', 'false',
            'allowNonNumericNumbers', 'false'))"""
    typed_document = f"CAST(e.found AS {schema})"
    string_fields = "|".join(re.findall(r"(\w+): string", schema))
    needs_type_check = (
        rf"""body RLIKE r'"(?:{string_fields}|\w*+\\u00[\w\\]++)"\s*+:\s*+[^"n]'"""
    )
    as_json = "to_json({}, map('ignoreNullFields', 'false'))".format
    cast_is_lossless = f"{as_json('e.found')} = {as_json(typed_document)}"
    is_valid = f"""e.fault IS NULL AND e.found{records_path} IS NOT NULL
        AND json_array_length(concat('[', body, ']')) = 1 AND IF({needs_type_check}, {cast_is_lossless}, true)"""
    return expr(
        f"transform(filter(array({envelope}), e -> {is_valid}), e -> {typed_document}{path})"
    )

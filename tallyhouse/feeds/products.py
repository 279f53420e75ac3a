"""Product feed ingestion, catalogue upserts and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, max_by, struct, when

from tallyhouse.feeds.pages import RECENCY_COLUMNS, extract_feed_records
from tallyhouse.functions.text import strip
from tallyhouse.operators.merge import upsert
from tallyhouse.operators.selection import last_per_key
from tallyhouse.operators.windows import ordered_groups
from tallyhouse.schemas import IMPORTED, MONEY
from tallyhouse.scratch import materialize
from tallyhouse.sources.store import TableStore

PRODUCT_TABLE = "new_products"
PRODUCT_COLUMNS = list(IMPORTED[PRODUCT_TABLE].columns)
CATALOGUE_TABLE = "catalogue"


def extract_product_observations(pages: DataFrame) -> DataFrame:
    """Return every product record with a trimmed title, a price rounded to cents and `RECENCY_COLUMNS`."""
    return _normalize_products(extract_feed_records(pages, "products"))


def ingest_product_feed(
    pages: DataFrame, store: TableStore, table: str = PRODUCT_TABLE
) -> None:
    """Atomically append every product in the stored responses to a table."""
    store.publish(
        append={table: extract_product_observations(pages).select(PRODUCT_COLUMNS)}
    )


def get_latest_products(pages: DataFrame) -> DataFrame:
    """Return the latest record and observation count per product. `pages` may be a streaming DataFrame."""
    latest = max_by(
        struct("title", "price", "category", "fetched_at"), struct(*RECENCY_COLUMNS)
    )
    return (
        extract_product_observations(pages)
        .filter(isnotnull("product_id"))
        .groupBy("product_id")
        .agg(latest.alias("latest"), count("*").alias("sightings"))
        .select("product_id", "latest.*", "sightings")
    )


def update_catalogue(products: DataFrame, pages: DataFrame, store: TableStore) -> None:
    """Overwrite the `catalogue` table with the result of `merge_catalogue`."""
    store.publish(replace={CATALOGUE_TABLE: merge_catalogue(products, pages)})


def merge_catalogue(products: DataFrame, pages: DataFrame) -> DataFrame:
    """Upsert the latest feed records into the existing products, returning one row per product.

    `products` may be the append-only product table or the catalogue from an earlier run. Its rows
    have no timestamp, so they are deduplicated by keeping the highest-priced row per id.
    """
    existing = products.select(PRODUCT_COLUMNS).filter(isnotnull("product_id"))
    existing = last_per_key(existing, ["product_id"], ["price", "title", "category"])
    action = col("merge_action")
    origin = (
        when(action == "kept", "table")
        .when(action == "inserted", "feed")
        .otherwise("both")
    )
    merged = upsert(existing, get_latest_products(pages), "product_id")
    return merged.select(*PRODUCT_COLUMNS, origin.alias("origin"))


def build_price_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, with one row per product and consecutive run of equal prices."""
    priced_records = extract_feed_records(pages, "products").filter(
        "record.id IS NOT NULL AND record.price IS NOT NULL"
    )
    observations = materialize(
        _normalize_products(priced_records).drop("title", "category"), "sightings"
    )
    is_new_version = isnull("seen_before") | ~col("price").eqNullSafe(
        col("price_before")
    )
    versioned = (
        ordered_groups(observations, ["product_id"], RECENCY_COLUMNS)
        .neighbors(
            previous={"price_before": "price", "seen_before": "fetched_at"},
            following={"seen_next": "fetched_at"},
        )
        .running_sum("version", is_new_version.cast("int"))
        .select("product_id", "version", "price", "fetched_at", "seen_next")
    )
    is_superseded = count("seen_next") == count("*")
    version_no = col("version").cast("int").alias("version_no")
    return versioned.groupBy("product_id", version_no, "price").agg(
        F.min("fetched_at").alias("valid_from"),
        when(is_superseded, F.max("seen_next")).alias("valid_to"),
        count("*").alias("sightings"),
    )


def _normalize_products(records: DataFrame) -> DataFrame:
    return records.select(
        col("record.id").alias("product_id"),
        strip("record.title").alias("title"),
        col("record.price").try_cast(MONEY).alias("price"),
        "record.category",
        *RECENCY_COLUMNS,
    )

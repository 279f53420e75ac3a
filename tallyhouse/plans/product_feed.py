"""End-to-end product feed ingestion: fetch URLs and append rows to a table store or database table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.feeds.pages import crawl
from tallyhouse.feeds.products import (
    PRODUCT_COLUMNS,
    PRODUCT_TABLE,
    ingest_product_feed,
    extract_product_observations,
)
from tallyhouse.plans.database_load import append_atomically
from tallyhouse.scratch import scratch_path
from tallyhouse.sources.http import Fetcher
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.store import TableStore


def run_product_feed(
    urls_df: DataFrame,
    fetcher: Fetcher,
    target: TableStore | Database,
    table: str = PRODUCT_TABLE,
) -> DataFrame:
    """Fetch each distinct `url` once, append products from valid responses, and return the target table.

    Failed requests are skipped without affecting the others. The append is atomic. A `TableStore`
    target also saves the responses in `feed_pages`. For a `Database` target, the table must already exist.
    """
    spark = urls_df.sparkSession
    requests_df = (
        urls_df.dropna(subset=["url"])
        .dropDuplicates(["url"])
        .withColumn("feed", lit("products"))
    )
    if isinstance(target, TableStore):
        ingest_product_feed(crawl(requests_df, fetcher, target), target, table)
        return target.read(table)
    pages_df = crawl(
        requests_df, fetcher, TableStore(spark, scratch_path(spark, "responses"))
    )
    append_atomically(
        extract_product_observations(pages_df).select(PRODUCT_COLUMNS), table, target
    )
    return target.query(
        spark,
        f"SELECT {', '.join(PRODUCT_COLUMNS)} FROM {table}",
        split_on="product_id",
    )

"""Shared fixtures for the corpus operator tests."""

import pytest
from pyspark.sql.functions import least, lit

from tallyhouse.session import session_settings


@pytest.fixture
def several_shards(spark):
    """Disable AQE partition coalescing so that tests can inspect how rows are distributed."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def flood(spark):
    """Return one document plus 3,000 duplicates that share a second id, across 12 partitions."""
    doc_id = least("id", lit(1)).alias("doc_id")
    return spark.range(3001, numPartitions=12).select(
        doc_id, lit("one\ntwo\nthree").alias("text")
    )

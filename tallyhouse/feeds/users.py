"""Transformations for the user feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.feeds.pages import extract_feed_records
from tallyhouse.operators.nested import flatten_structs


def flat_users(pages: DataFrame) -> DataFrame:
    """Flatten to one row per user record and one column per schema leaf field, keeping duplicates."""
    return flatten_structs(extract_feed_records(pages, "users").select("record.*"))

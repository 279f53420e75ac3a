"""Tests for foreign key lookups and the key bitmaps that keep validation efficient at scale."""

import re

import pytest
from pyspark.sql.functions import isnull
from tallyhouse.quality.validation import build_key_bitmap, validate_delivery
from tallyhouse.session import session_settings
from tests.deliveries import make_raw_delivery
from tests.support import assert_rows


def test_key_bitmap_packs_64_consecutive_ids_per_row(spark):
    assert build_key_bitmap(spark.range(6400), "id").count() == 100


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_foreign_key_lookup_does_not_match_adjacent_ids(spark, threshold):
    parent_keys = [
        "0",
        "7.5",
        "63",
        "-1",
        "-64",
        "1e30",
        "text",
        str(2**63 - 1),
        str(-(2**63)),
        str(2**63 + 1),
    ]
    matched_keys = [
        "-0.0",
        "007",
        " +7. ",
        "0.7e1",
        "63",
        "-1",
        "-64",
        "10e29",
        *parent_keys[-3:],
    ]
    unmatched_keys = [
        "7.5",
        "7.0000000000000000000001",
        "0.5",
        "71",
        "64",
        "127",
        "-65",
        "1",
        "1e31",
        "text",
        None,
    ]
    unmatched_keys += [str(2**63), str(2**63 - 2)]
    delivery = make_raw_delivery(
        spark,
        customers=[{"customer_id": key} for key in parent_keys],
        orders=[{"customer_id": key} for key in matched_keys + unmatched_keys],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_rows(
            validate_delivery(delivery)["orders"].rows.select(
                "customer_id", isnull("rejection_reason")
            ),
            [(key, key in matched_keys) for key in matched_keys + unmatched_keys],
        )

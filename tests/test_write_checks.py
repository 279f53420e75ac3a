"""Tests for the checks that accompany every merge: typed-row audits and dead-letter lookups."""

from pyspark.sql.functions import lit

from tallyhouse.plans.replay import replay_orphans
from tallyhouse.quality.dead_letters import to_dead_letter_schema
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import literal_table
from tests.deliveries import make_raw_delivery
from tests.support import assert_rows, recorded_plans, table


def test_replay_separates_latest_and_older_orphans_in_single_join(spark, store):
    def make_dead_letters(*rows):
        schema = "line_no bigint, order_id string, rejection_reason string"
        constant_columns = {
            "source_table": lit("orders"),
            "customer_id": lit("1"),
            "product_id": lit("1"),
        }
        return to_dead_letter_schema(
            literal_table(spark, rows, schema).withColumns(constant_columns)
        )

    reason = "Orphan customer_id"
    stored_df = make_dead_letters(
        (1, "1", reason), (1, "1", reason), (1, "2", reason), (None, "3", reason)
    )
    store.publish(replace={"dead_letters": stored_df})
    latest_df = materialize(
        make_dead_letters((1, "1", reason), (1, "1", reason), (None, "3", "Other")),
        "newest_letters",
    )
    with recorded_plans(spark) as plans:
        replay = replay_orphans(store, make_raw_delivery(spark), latest=latest_df)
    assert_rows(
        replay.rows.select("order_id", "new_reason"),
        [("1", None), ("1", None), ("3", None)],
    )
    assert_rows(store.read("dead_letters").select("order_id"), [("2",)])
    assert sum("newest_letters" in plan for plan in plans) == 1

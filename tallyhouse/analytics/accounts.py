"""Entity resolution for user accounts based on shared contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    isnotnull,
    lit,
)

from tallyhouse.functions.text import normalize_label, strip
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join


def linked_accounts(users: DataFrame) -> DataFrame:
    """Group account ids linked directly or transitively by a shared email or phone number.

    Each group is identified by its smallest id. Accounts sharing a contact are linked only to that
    contact's smallest id, so the edge count is linear rather than quadratic in the number of accounts.
    """
    accounts = users.filter(isnotnull("id"))
    contact_map = create_map(
        lit("email"), normalize_label("email"), lit("phone"), strip("phone")
    )
    contacts = (
        accounts.select("id", explode(contact_map))
        .filter(col("value") != "")
        .select("id", concat_ws(":", "key", "value").alias("contact"))
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .filter("first_id < last_id")
    )
    edges = lookup_join(contacts, shared_contacts, "contact").select("id", "first_id")

    members = connected_components(edges).withColumnRenamed("node", "id")
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    account_groups = lookup_join(members, groups, "component")
    return (
        accounts.select("id")
        .distinct()
        .join(account_groups, "id", "left")
        .select(
            "id",
            coalesce("group_id", "id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )

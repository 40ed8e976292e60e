"""Identity resolution by exact matching on contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.contacts import email_key, phone_key
from tillhouse.toolkit.components import connected_components, link_by_shared_keys
from tillhouse.toolkit.scratch import materialize
from tillhouse.toolkit.skew import join_lookup


def recover_customer_ids(bronze: DataFrame) -> DataFrame:
    """Look up missing customer ids by email, returning the candidate count and the id if unique."""
    keyed_df = bronze.withColumn("mailbox", email_key(F.col("email")))
    email_lookup_df = (
        keyed_df.select("mailbox", "customer_id")
        .dropna()
        .distinct()
        .groupBy("mailbox")
        .agg(F.count("*").alias("owners"), F.min("customer_id").alias("owner"))
    )
    missing_id_df = keyed_df.filter("customer_id IS NULL")
    return join_lookup(missing_id_df, email_lookup_df, ["mailbox"], "left").selectExpr(
        "transaction_id",
        "email",
        "coalesce(owners, 0) AS candidates",
        "if(owners = 1, owner, NULL) AS recovered_customer_id",
    )


def link_accounts(bronze: DataFrame) -> DataFrame:
    """Group customer ids that are transitively linked by shared emails or phone numbers.

    ``person_id`` is the smallest id in each connected component, and ``accounts`` is its size.
    """
    # Email keys contain an @ and phone keys never do, so they can share a column without colliding.
    contact_key = F.explode(
        F.array(email_key(F.col("email")), phone_key(F.col("phone")))
    )
    identified_df = bronze.filter("customer_id IS NOT NULL")
    contacts_df = materialize(
        identified_df.select("customer_id", contact_key.alias("key")).distinct(),
        "contacts",
    )
    edges_df = link_by_shared_keys(
        contacts_df.filter("key IS NOT NULL"), "customer_id", ["key"]
    )
    components_df = connected_components(edges_df.select("customer_id", "anchor"))
    accounts_df = contacts_df.selectExpr("customer_id AS node").distinct()
    return accounts_df.join(components_df, "node", "left").selectExpr(
        "node AS customer_id",
        "coalesce(component, node) AS person_id",
        "coalesce(size, 1) AS accounts",
    )

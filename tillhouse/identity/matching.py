"""Identity resolution by fuzzy matching.

Two customer records match if

* they have similar names and share an email, phone number or address, or
* they share an email and either a phone number or an address, regardless of name.

A name alone is too common to match on, and household members share a phone number and address.

There are no pairwise comparisons. Records are grouped by match keys that are equal exactly when a
rule holds, so the cost stays linear even when thousands of records share a phone number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.contacts import phone_key
from tillhouse.identity import likeness
from tillhouse.operators.cleaning import UNKNOWN_CUSTOMER


def match_customers(customers: DataFrame) -> DataFrame:
    """Return customer records with at least one match, clustered by person.

    ``person_key`` is the smallest key in the cluster and ``members`` is its size. ``matched_on``
    lists the match rules that link the record to the cluster.
    """
    known_df = customers.filter(F.col("customer_id") != UNKNOWN_CUSTOMER)
    clusters_df = likeness.cluster_fuzzy_matches(
        _build_match_keys(known_df)
    ).selectExpr(
        "node AS customer_key",
        "component AS person_key",
        "size AS members",
        "matched_on",
    )
    return known_df.select("customer_key", "customer_id", "name").join(
        clusters_df, "customer_key"
    )


def _build_match_keys(customers: DataFrame) -> DataFrame:
    """Build one row per customer and match rule, with name variants where the rule needs them."""
    street = likeness.normalize_street(F.col("address"))
    city = likeness.normalize_words(F.col("city"))
    normalized_df = customers.select(
        F.col("customer_key").alias("node"),
        likeness.name_variants(F.col("name")).alias("names"),
        likeness.normalize_email(F.col("email")).alias("mailbox"),
        phone_key(F.col("phone")).alias("phone"),
        F.concat(street, F.lit("|"), city).alias("home"),
    )
    match_rules_expr = """stack(5,
        'name and e-mail',    mailbox,                 names,
        'name and phone',     phone,                   names,
        'name and address',   home,                    names,
        'e-mail and phone',   mailbox || '|' || phone, array(''),
        'e-mail and address', mailbox || '|' || home,  array('')
    ) AS (evidence, detail, names)"""
    return normalized_df.selectExpr("node", match_rules_expr).filter(
        "detail IS NOT NULL AND size(names) > 0"
    )

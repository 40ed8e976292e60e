"""Identity resolution for accounts entered manually at the till (point of sale).

Two records (till accounts or existing customers) match if they have similar names and share an
email, phone number, or street address and postal code. Both conditions are required: relatives
share contact details, and unrelated people share names. Matching is transitive, so a customer who
has moved can be linked through an account with one old and one new contact value.

Cashiers enter the store's own phone number or email when a customer provides none. Values used by
more names than a household would have are therefore ignored, even when the names match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.contacts import extract_digits, phone_key
from tillhouse.identity import likeness
from tillhouse.operators.cleaning import UNKNOWN_CUSTOMER
from tillhouse.tables import TILL_ACCOUNTS
from tillhouse.toolkit.scratch import materialize
from tillhouse.toolkit.skew import join_lookup


def match_accounts(
    accounts: DataFrame, customers: DataFrame, max_names_per_key: int = 12
) -> DataFrame:
    """Resolve every account to a person, listing the matching contact types in ``matched_on``.

    ``person_key`` is the smallest key among the person's ``accounts``. ``stored_customer_key`` is
    the smallest among their ``stored_customers``, or null for a new customer. An account with no
    name or no contact details is treated as a separate person.
    """
    columns = list(TILL_ACCOUNTS.columns)
    existing_df = customers.filter(F.col("customer_id") != UNKNOWN_CUSTOMER)
    records_df = accounts.select(*columns, F.lit(False).alias("stored")).unionByName(
        existing_df.select(*columns, F.lit(True).alias("stored"))
    )
    # Keys are assigned independently in the two tables and may collide, so generate new node ids.
    records_df = materialize(
        records_df.withColumn("node", F.monotonically_increasing_id()), "records"
    )
    clusters_df = likeness.cluster_fuzzy_matches(
        _drop_common_match_keys(_build_match_keys(records_df), max_names_per_key)
    )
    resolved_df = records_df.join(clusters_df, "node", "left").select(
        *("customer_key", "customer_id", "name", "stored"),
        F.coalesce("component", "node").alias("person"),
        F.coalesce("matched_on", F.array()).alias("matched_on"),
    )
    resolved_df = materialize(resolved_df, "grouped")

    key = F.col("customer_key")
    is_stored = F.col("stored")
    persons_df = resolved_df.groupBy("person").agg(
        F.min(F.when(~is_stored, key)).alias("person_key"),
        F.count_if(~is_stored).alias("accounts"),
        F.min(F.when(is_stored, key)).alias("stored_customer_key"),
        F.count_if(is_stored).alias("stored_customers"),
    )
    return join_lookup(
        resolved_df.filter(~is_stored), persons_df.filter("accounts > 0"), ["person"]
    ).select(
        *("customer_key", "customer_id", "name", "person_key", "accounts"),
        *("stored_customer_key", "stored_customers", "matched_on"),
    )


def _build_match_keys(records_df: DataFrame) -> DataFrame:
    zipcode = F.nullif(F.ltrim(extract_digits(F.col("zipcode")), F.lit("0")), F.lit(""))
    normalized_df = records_df.select(
        "node",
        likeness.name_variants(F.col("name")).alias("names"),
        likeness.normalize_email(F.col("email")).alias("e-mail"),
        phone_key(F.col("phone")).alias("phone"),
        F.concat(
            likeness.normalize_street(F.col("address")), F.lit("|"), zipcode
        ).alias("address"),
    )
    match_keys_df = normalized_df.unpivot(["node", "names"], None, "evidence", "detail")
    return materialize(
        match_keys_df.filter("detail IS NOT NULL AND size(names) > 0"), "all-details"
    )


def _drop_common_match_keys(
    match_keys_df: DataFrame, max_names_per_key: int
) -> DataFrame:
    join_keys = ["evidence", "detail"]
    name_counts_df = match_keys_df.groupBy(join_keys).agg(
        F.count_distinct(F.col("names")[0]).alias("n_names")
    )
    common_keys_df = materialize(
        name_counts_df.filter(F.col("n_names") > max_names_per_key), "public-details"
    )
    return (
        join_lookup(match_keys_df, common_keys_df, join_keys, "left")
        .filter("n_names IS NULL")
        .drop("n_names")
    )

"""Detect and apply updates to facts, dimensions and bronze that the insert-only load skips."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.dimensions import Dimension
from tillhouse.toolkit.ordering import first_per_key
from tillhouse.toolkit.skew import join_lookup

REFRESHED_ATTRIBUTES = ("address", "city", "state", "country", "customer_segment")
TRACKED_ATTRIBUTES = ("address", "city", "customer_segment")

# Locate a changed fact: the id identifies the row, and the date identifies its month partition.
FACT_KEY_COLUMNS = ("transaction_id", "transaction_date")

# Identify a single load of a single file in bronze.
LOAD_KEY_COLUMNS = ("source_file", "ingestion_time")

_HAS_CHANGED = "NOT (old <=> new)"


def _detect_changes(
    stored: DataFrame,
    latest: DataFrame,
    join_key: str,
    id_columns: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``id_columns`` and ``old`` and ``new`` structs for rows whose ``columns`` changed."""
    old = stored.withColumn("old", F.struct(*columns))
    new = latest.select(join_key, F.struct(*columns).alias("new"))
    return (
        old.join(new, join_key).filter(_HAS_CHANGED).select(*id_columns, "old", "new")
    )


def detect_status_changes(facts: DataFrame, bronze: DataFrame) -> DataFrame:
    """Find facts whose most recently ingested status differs from the stored status."""
    incoming = bronze.select(
        "transaction_id", "order_status", "ingestion_time"
    ).dropna()
    latest = first_per_key(
        incoming, ["transaction_id"], [F.desc("ingestion_time"), "order_status"]
    )
    return _detect_changes(
        facts, latest, "transaction_id", FACT_KEY_COLUMNS, ["order_status"]
    )


def detect_customer_changes(customers: DataFrame, bronze: DataFrame) -> DataFrame:
    """Find customers whose last ingested complete address and segment differ from those stored."""
    incoming = bronze.dropna(subset=["customer_id", *REFRESHED_ATTRIBUTES]).withColumn(
        "customer_id", F.col("customer_id").cast("string")
    )
    order = [
        F.desc("ingestion_time"),
        F.desc_nulls_last("transaction_id"),
        *REFRESHED_ATTRIBUTES,
    ]
    latest = first_per_key(incoming, ["customer_id"], order)
    return _detect_changes(
        customers, latest, "customer_id", ["customer_key"], REFRESHED_ATTRIBUTES
    )


def detect_date_key_changes(facts: DataFrame, date_keys: DataFrame) -> DataFrame:
    """Find facts whose ``date_id`` differs from the key for their ``date`` in ``date_keys``."""
    old = facts.selectExpr(
        *FACT_KEY_COLUMNS, "transaction_date AS date", "struct(date_id) AS old"
    )
    new = date_keys.selectExpr("date", "struct(date_id) AS new")
    return join_lookup(old, new, ["date"]).filter(_HAS_CHANGED).drop("date")


def find_spelling_variants(dimension: Dimension, members: DataFrame) -> DataFrame:
    """Find members that duplicate one with a smaller key, ignoring case and surrounding spaces.

    Returns each variant's key, named as in the fact table, and its canonical key as ``kept``.
    """
    names = dimension.natural_key
    normalized = [
        F.translate(F.trim(name), ascii_uppercase, ascii_lowercase) for name in names
    ]
    canonical_key = F.min(dimension.key).over(Window.partitionBy(*normalized))
    keys = members.select(
        F.col(dimension.key).alias(dimension.fact_key), canonical_key.alias("kept")
    )
    return keys.filter(F.col(dimension.fact_key) != F.col("kept"))


def detect_key_changes(
    facts: DataFrame, variants: Mapping[str, DataFrame]
) -> DataFrame:
    """Find facts that reference spelling ``variants``, which are keyed by foreign key column."""
    rows = facts.select(*FACT_KEY_COLUMNS, *variants, F.struct(*variants).alias("old"))
    for key, key_mapping in variants.items():
        rows = join_lookup(rows, key_mapping, [key], "left", counted_in=facts)
        rows = rows.withColumn(key, F.coalesce("kept", key)).drop("kept")
    return rows.select(
        *FACT_KEY_COLUMNS, "old", F.struct(*variants).alias("new")
    ).filter(_HAS_CHANGED)


def find_duplicate_loads(bronze: DataFrame) -> DataFrame:
    """Return each file's loads except the one with the most rows (the latest, if tied)."""
    order = [F.desc("count"), F.desc("ingestion_time")]
    window = Window.partitionBy("source_file").orderBy(*order)
    loads = (
        bronze.groupBy(*LOAD_KEY_COLUMNS)
        .count()
        .withColumn("rank", F.row_number().over(window))
    )
    return loads.filter("rank > 1").select(*LOAD_KEY_COLUMNS)


def apply_changes(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Update ``stored`` with the ``new`` values in ``changes``, keeping other rows and columns."""
    updated = {
        name: F.when(F.col("new").isNull(), F.col(name)).otherwise(F.col("new")[name])
        for name in changes.schema["new"].dataType.names
    }
    joined = stored.join(changes.select(key, "new"), key, "left")
    return joined.withColumns(updated).select(stored.columns)


def build_customer_history(bronze: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of each customer's address and segment.

    Rows are deduplicated to one per customer per load, so even for the most active customer the
    window partition size is bounded by the number of loads.
    """
    snapshots = first_per_key(
        bronze.dropna(subset=["customer_id", *TRACKED_ATTRIBUTES]),
        ["customer_id", "ingestion_time"],
        [F.desc_nulls_last("transaction_id"), *TRACKED_ATTRIBUTES],
    )
    window = Window.partitionBy("customer_id").orderBy("ingestion_time")
    attributes = F.struct(*TRACKED_ATTRIBUTES)
    is_new_version = ~attributes.eqNullSafe(F.lag(attributes).over(window))
    return (
        snapshots.withColumn("opens_version", is_new_version)
        .filter("opens_version")
        .select(
            "customer_id",
            F.row_number().over(window).alias("version"),
            *TRACKED_ATTRIBUTES,
            F.col("ingestion_time").alias("valid_from"),
            F.lead("ingestion_time").over(window).alias("valid_to"),
        )
    )

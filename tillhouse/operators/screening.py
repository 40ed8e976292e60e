"""Deduplicate and validate cleaned rows, accepting each transaction's latest version if valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import clean, standardize_columns
from tillhouse.operators.rules import RULES, first_failed_rule
from tillhouse.tables import BRONZE
from tillhouse.toolkit.columns import existing_columns
from tillhouse.toolkit.ordering import first_per_key
from tillhouse.toolkit.repeats import flag_first
from tillhouse.toolkit.scratch import materialize
from tillhouse.toolkit.sieve import add_bloom_filter_flag

MISSING_ID = "mandatory_null"
DUPLICATE_TRANSACTION = "duplicate_transaction"
REJECT_REASONS = (MISSING_ID, DUPLICATE_TRANSACTION, *RULES)

_HAS_ID = "transaction_id IS NOT NULL"
_RECENCY_COLUMNS = ("transaction_ts", "ingestion_time")
_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def version_order(cleaned: DataFrame) -> list[Column | str]:
    """Return the deduplication sort order: latest order time, latest load, then smallest values.

    All remaining columns act as tie-breakers, so the result never depends on input row order.
    """
    recency_order = [
        F.desc_nulls_last(name) for name in existing_columns(cleaned, _RECENCY_COLUMNS)
    ]
    tie_breakers = [
        name
        for name in BRONZE.columns
        if name not in ("transaction_id", *_RECENCY_COLUMNS)
    ]
    return [*recency_order, *existing_columns(cleaned, tie_breakers)]


def get_latest_versions(cleaned: DataFrame) -> DataFrame:
    """Return the latest full row per transaction id, valid or not. Drop rows with a null id."""
    return first_per_key(
        cleaned.filter(_HAS_ID), ["transaction_id"], version_order(cleaned)
    )


def validate_latest(cleaned: DataFrame) -> DataFrame:
    """Return the latest versions, each with its first failed rule as ``error_reason``.

    Cheaper than ``validate_rows`` because rows are partially deduplicated before the shuffle.
    """
    return get_latest_versions(cleaned).withColumn(
        "error_reason", first_failed_rule(cleaned.columns)
    )


def validate_rows(cleaned: DataFrame, counted_in: DataFrame | None = None) -> DataFrame:
    """Add a single ``error_reason`` to every row, null for accepted rows.

    If a transaction's latest version fails a rule, there is no fallback to an older version.
    ``counted_in`` is a superset of the rows that is cheaper to scan for skewed ids.
    """
    reason = (
        F.when(F.col("transaction_id").isNull(), MISSING_ID)
        .when(~F.col("_latest"), DUPLICATE_TRANSACTION)
        .otherwise(first_failed_rule(cleaned.columns))
    )
    flagged = flag_first(
        cleaned, "transaction_id", version_order(cleaned), "_latest", counted_in
    )
    return flagged.withColumn("error_reason", reason).drop("_latest")


def validate_bronze(bronze: DataFrame) -> DataFrame:
    """Compute ``validate_rows(clean(bronze))``, optimized for callers that need every column.

    Ids are counted first. A transaction with a single version needs no deduplication, so it is
    validated without a shuffle, and only the remaining rows are shuffled and sorted.
    """
    rows = standardize_columns(bronze)
    key = F.col("transaction_id")
    ids = materialize(rows.select(key).filter(_HAS_ID), "ids")
    duplicate_ids = materialize(
        ids.groupBy(key).count().filter("count > 1").select(key), "repeated-ids"
    )
    flagged = add_bloom_filter_flag(rows, duplicate_ids, key, "_repeated")
    is_unique = key.isNotNull() & ~F.col("_repeated")
    unique, remaining = (
        clean(flagged.filter(cond).drop("_repeated"))
        for cond in (is_unique, ~is_unique)
    )
    validated_unique = unique.withColumn(
        "error_reason", first_failed_rule(unique.columns)
    )
    return validated_unique.unionByName(validate_rows(remaining, counted_in=ids))


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter("error_reason IS NULL").drop("error_reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter("error_reason IS NOT NULL")


def filter_rule_violations(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("error_reason").isin(*RULES))


def build_error_records(validated: DataFrame, reason: str) -> DataFrame:
    """Format the rows rejected for ``reason`` as error records: id, JSON payload and reason."""
    payload = F.expr("struct(* EXCEPT (transaction_id, error_reason))")
    return validated.filter(F.col("error_reason") == reason).select(
        "transaction_id",
        F.to_json(payload, _JSON_OPTIONS).alias("row_json"),
        "error_reason",
    )

"""Data retention job: erase the PII of inactive customers while keeping all sales records."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.dimensions import UNKNOWN
from tillhouse.sources.store import Transform, TableStore
from tillhouse.tables import BRONZE, CUSTOMERS, FACTS, Table
from tillhouse.toolkit.columns import existing_columns
from tillhouse.toolkit.scratch import materialize
from tillhouse.toolkit.skew import join_lookup

PERSONAL_COLUMNS = ("name", "email", "phone", "address")

# Placeholder that replaces erased values in each table.
_REDACTION_VALUES = {BRONZE: None, CUSTOMERS: UNKNOWN}


def erase_inactive_customer_pii(
    tables: TableStore, period: timedelta
) -> Mapping[Table, DataFrame]:
    """Erase the names and contact details of customers with no activity in the last ``period``.

    The period ends at the latest ingestion or load, not at the current time. Bronze rows without a
    customer id expire by their own ingestion time. Returns both tables as written, with an
    ``erased`` flag.

    Error tables, quarantine, archived loads and superseded Parquet files still contain the PII.
    """
    add_erasure_flag = _build_erasure_flag_transform(tables, period)
    for table, redaction_value in _REDACTION_VALUES.items():
        rows, placeholder = add_erasure_flag(tables.read(table)), F.lit(
            redaction_value
        ).cast("string")
        pii_columns = existing_columns(rows, PERSONAL_COLUMNS)
        has_pii = F.exists(
            F.array(*pii_columns), lambda value: ~value.eqNullSafe(placeholder)
        )
        if not rows.filter(F.col("erased") & has_pii).isEmpty():
            redacted = {
                name: F.when(F.col("erased"), placeholder).otherwise(F.col(name))
                for name in pii_columns
            }
            tables.replace(table, rows.withColumns(redacted))
    return {table: add_erasure_flag(tables.read(table)) for table in _REDACTION_VALUES}


def _build_erasure_flag_transform(tables: TableStore, period: timedelta) -> Transform:
    """Return a transform that adds the ``erased`` flag to bronze or customer dimension rows."""
    bronze = tables.read(BRONZE)
    facts = tables.read(FACTS)
    load_times = bronze.select("ingestion_time").union(
        facts.select("processing_timestamp")
    )
    latest_load_time = load_times.agg(F.max("ingestion_time")).first()[0]
    cutoff = timestamp_literal(latest_load_time and latest_load_time - period)

    account = F.col("customer_id").cast("string").alias("account")
    recent_facts = facts.filter(F.col("processing_timestamp") > cutoff)
    recent_keys = recent_facts.select("customer_key").distinct()
    fact_accounts = (
        tables.read(CUSTOMERS).join(recent_keys, "customer_key").select(account)
    )
    bronze_accounts = bronze.filter(F.col("ingestion_time") > cutoff).select(account)
    active = materialize(
        fact_accounts.union(bronze_accounts).distinct().selectExpr("*", "true active"),
        "active",
    )

    def add_erasure_flag(rows: DataFrame) -> DataFrame:
        should_erase = F.col("active").isNull()
        if "ingestion_time" in rows.columns:
            should_erase &= F.col("account").isNotNull() | (
                F.col("ingestion_time") <= cutoff
            )
        joined = join_lookup(rows.select("*", account), active, ["account"], "left")
        return joined.select(*rows.columns, should_erase.alias("erased"))

    return add_erasure_flag

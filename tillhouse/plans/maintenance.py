"""Jobs that keep the star schema and its derived tables up to date between loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators import updates
from tillhouse.operators.dimensions import DATE, PAYMENT, PRODUCT, SHIPPING_METHOD
from tillhouse.plans.star_load import bronze_version, grow_dimension
from tillhouse.sources.store import TableStore, month_partition
from tillhouse.tables import (
    BRONZE,
    CUSTOMER_HISTORY,
    CUSTOMERS,
    DAILY_SALES,
    FACTS,
    ARCHIVED_LOADS,
    Table,
)
from tillhouse.toolkit.scratch import materialize
from tillhouse.toolkit.skew import join_lookup

DERIVED_TABLES = (CUSTOMER_HISTORY, DAILY_SALES)


def merge_statuses(tables: TableStore) -> DataFrame:
    """Update stored facts with their latest ingested status. Returns the changes made."""
    changes = updates.detect_status_changes(tables.read(FACTS), tables.read(BRONZE))
    return _apply_changes(tables, FACTS, changes, "transaction_id")


def refresh_customers(tables: TableStore) -> DataFrame:
    """Update stored customers with their latest address and segment. Returns the changes made."""
    changes = updates.detect_customer_changes(
        tables.read(CUSTOMERS), tables.read(BRONZE)
    )
    return _apply_changes(tables, CUSTOMERS, changes, "customer_key")


def repair_date_keys(tables: TableStore) -> DataFrame:
    """Assign the correct date dimension key to every dated fact. Returns the changes made.

    Sales reports drop facts whose date is missing from the dimension, so it is extended first. If
    a date is duplicated in the dimension, only the smaller key is used.
    """
    dated_facts = tables.read(FACTS).filter("transaction_date IS NOT NULL")
    if not dated_facts.isEmpty():
        grow_dimension(DATE, dated_facts, tables)
    changes = updates.detect_date_key_changes(
        dated_facts, DATE.keys(tables.read(DATE.table))
    )
    return _apply_changes(tables, FACTS, changes, "transaction_id")


def merge_spelling_variants(tables: TableStore) -> DataFrame:
    """Merge members that differ only in case or surrounding spaces. Returns the changes to facts.

    Facts are remapped before members are deleted, so an interrupted run leaves no orphaned keys.
    """
    variants = {
        dimension: updates.find_spelling_variants(
            dimension, tables.read_sized(dimension.table)
        )
        for dimension in (PRODUCT, PAYMENT, SHIPPING_METHOD)
    }
    variants_by_key = {
        dimension.fact_key: duplicates for dimension, duplicates in variants.items()
    }
    changes = updates.detect_key_changes(tables.read(FACTS), variants_by_key)
    changes = _apply_changes(tables, FACTS, changes, "transaction_id")
    for dimension, duplicates in variants.items():
        if not duplicates.isEmpty():
            members = tables.read(dimension.table).join(
                duplicates, dimension.key, "left_anti"
            )
            tables.replace(dimension.table, members)
    return changes


def repair_bronze_loads(tables: TableStore) -> None:
    """Keep the most complete load of each file in bronze and archive its other loads."""
    bronze = tables.read(BRONZE)
    duplicates = materialize(
        updates.find_duplicate_loads(bronze).withColumn("surplus", F.lit(True)), "loads"
    )
    if duplicates.isEmpty():
        return
    flagged = join_lookup(bronze, duplicates, updates.LOAD_KEY_COLUMNS, "left")
    tables.append(ARCHIVED_LOADS, flagged.filter("surplus"), bronze_version(bronze))
    tables.replace(BRONZE, flagged.filter("surplus IS NULL"))


def _apply_changes(
    tables: TableStore, table: Table, changes: DataFrame, key: str
) -> DataFrame:
    """Apply ``changes`` to ``table`` and return them.

    Changes are computed on narrow rows and materialized, so a small change set avoids shuffling
    the table. For tables partitioned by month, only the affected partitions are rewritten.
    """
    changes = materialize(changes, "changes")
    if changes.isEmpty():
        return changes
    apply_updates = partial(updates.apply_changes, changes=changes, key=key)
    if table.months_by:
        months = [
            month
            for (month,) in changes.select(month_partition(table)).distinct().collect()
        ]
        tables.revise_months(table, months, apply_updates)
    else:
        tables.replace(table, apply_updates(tables.read(table)))
    return changes


def rebuild_customer_history(tables: TableStore) -> None:
    """Rebuild the customer address and segment history from bronze."""
    tables.replace(
        CUSTOMER_HISTORY, updates.build_customer_history(tables.read(BRONZE))
    )


def refresh_daily_sales(facts: DataFrame, tables: TableStore) -> None:
    """Incrementally merge the facts loaded since the last refresh into the daily summary.

    The watermark is stored in the summary itself, so it is always consistent with the totals, and
    each fact is counted exactly once, even if it arrives late.
    """
    summary = tables.read(DAILY_SALES)
    watermark = summary.agg(F.max("loaded_through")).first()[0]
    if watermark is not None:
        facts = facts.filter(
            F.col("processing_timestamp") > timestamp_literal(watermark)
        )
    new_watermark = facts.agg(F.max("processing_timestamp")).first()[0]
    if new_watermark is None:
        return
    new_sales = facts.filter("transaction_date IS NOT NULL").selectExpr(
        "transaction_date",
        "1 AS order_count",
        "1 AS new_orders",
        "total_amount AS total_sales",
    )
    merged = (
        summary.selectExpr(
            "transaction_date", "order_count", "0 AS new_orders", "total_sales"
        )
        .unionByName(new_sales)
        .groupBy("transaction_date")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("order_count", "new_orders", "total_sales")
            ]
        )
    )
    tables.replace(
        DAILY_SALES,
        merged.withColumn("loaded_through", timestamp_literal(new_watermark)),
    )

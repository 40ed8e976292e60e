"""Load bronze into the star schema and write the error tables, quarantine and quality metrics.

Bronze is cleaned once and materialized to a scratch table with each row's validation result.
Downstream writes read only the columns they need from that table.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_now
from tillhouse.operators import screening
from tillhouse.operators.dimensions import DIMENSIONS, Dimension
from tillhouse.operators.facts import new_facts
from tillhouse.operators.mending import repair_rows
from tillhouse.operators.metrics import quality_metrics
from tillhouse.operators.silver import impute_amounts, to_silver
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Star, Warehouse
from tillhouse.tables import (
    BRONZE,
    DUPLICATE_ERRORS,
    FACTS,
    MISSING_ID_ERRORS,
    QUALITY_REPORT,
    QUARANTINED_ROWS,
)
from tillhouse.toolkit.columns import conform_to_schema
from tillhouse.toolkit.parallel import run_concurrently
from tillhouse.toolkit.scratch import materialize, scratch_scope
from tillhouse.toolkit.skew import subtract_rows_by_hash

log = logging.getLogger(__name__)

ERROR_TABLES = {
    screening.DUPLICATE_TRANSACTION: DUPLICATE_ERRORS,
    screening.MISSING_ID: MISSING_ID_ERRORS,
}


def load_star(warehouse: Warehouse) -> None:
    """Load the full bronze table into the star schema, creating any missing tables.

    The batch ID is derived from bronze's row count and latest ingestion time, so a retry completes
    the writes of a failed run and a run without new rows is a no-op.
    """
    bronze_df = warehouse.tables.read(BRONZE)
    load_batch(bronze_df, warehouse, bronze_version(bronze_df), cumulative=True)


def bronze_version(bronze_df: DataFrame) -> str:
    """Return a version string built from bronze's row count and latest ingestion time."""
    row_count, last_ingested = bronze_df.agg(
        F.count("*"), F.max("ingestion_time")
    ).first()
    return (
        f"{row_count}-rows-until-{last_ingested:%Y%m%dT%H%M%S%f}"
        if row_count
        else "no-rows"
    )


@scratch_scope()
def load_batch(
    bronze_df: DataFrame, warehouse: Warehouse, batch: str, cumulative: bool = False
) -> None:
    """Load bronze rows into the star schema. The load is idempotent per ``batch`` ID.

    Set ``cumulative`` if the input includes rows from earlier batches. Only missing rows are then
    appended to the error tables, and the quarantine is overwritten because a row's error reason
    may have changed.
    """
    tables = warehouse.tables
    if tables.has_batch(QUALITY_REPORT, batch):
        log.info("Batch %s is already loaded", batch)
        return
    run_time = utc_now()
    validated_df = validate_and_materialize(bronze_df)
    silver_df = to_silver(screening.filter_accepted(validated_df), run_time)
    rejected_df = screening.filter_rejected(validated_df)
    write_quarantine = (
        warehouse.quarantine.replace if cumulative else warehouse.quarantine.append
    )
    steps = [
        partial(impute_amounts, silver_df),
        partial(quality_metrics, validated_df),
        *[
            partial(grow_dimension, dim, silver_df, tables)
            for dim in DIMENSIONS
            if dim.can_load(silver_df)
        ],
        partial(write_error_tables, rejected_df, tables, batch, cumulative),
        partial(write_quarantine, QUARANTINED_ROWS, rejected_df, batch),
    ]
    imputed_df, metrics_df, *_ = run_concurrently(tables.spark, steps)
    tables.append(FACTS, new_facts(imputed_df, Star.in_store(tables)), batch)
    save_quality_report(metrics_df, warehouse, run_time, batch)


@scratch_scope()
def readmit_rejects(warehouse: Warehouse) -> None:
    """Reprocess quarantined transactions that were rejected only for casing or whitespace.

    They are treated as a separate batch, including for price imputation. The quarantine is left
    unchanged as an audit trail of the source data. If there is nothing new, no table is modified.
    """
    tables = warehouse.tables
    quarantined_df = warehouse.quarantine.read(QUARANTINED_ROWS)
    latest_df = screening.get_latest_versions(
        screening.filter_rule_violations(quarantined_df)
    )
    silver_df = materialize(to_silver(repair_rows(latest_df), utc_now()), "mended")
    if silver_df.join(tables.read(FACTS), "transaction_id", "left_anti").isEmpty():
        return
    run_concurrently(
        tables.spark,
        [partial(grow_dimension, dim, silver_df, tables) for dim in DIMENSIONS],
    )
    tables.append(FACTS, new_facts(impute_amounts(silver_df), Star.in_store(tables)))


def validate_and_materialize(bronze_df: DataFrame) -> DataFrame:
    """Materialize the cleaned rows with their ``error_reason``, unpartitioned to avoid a sort."""
    return materialize(screening.validate_bronze(bronze_df), "screened")


def grow_dimension(
    dimension: Dimension, silver_df: DataFrame, tables: TableStore
) -> None:
    """Append members that appear in ``silver_df`` but are missing from the dimension."""
    new_members_df = dimension.new_members(silver_df, tables.read(dimension.table))
    if not (new_members_df.isEmpty() and tables.exists(dimension.table)):
        tables.append(dimension.table, new_members_df)


def write_error_tables(
    rejected_df: DataFrame,
    tables: TableStore,
    batch: str | None = None,
    cumulative: bool = False,
) -> None:
    """Append superseded duplicates and rows with a missing ID to their error tables."""
    for reason, table in ERROR_TABLES.items():
        if batch is not None and tables.has_batch(table, batch):
            continue
        errors_df = conform_to_schema(
            screening.build_error_records(rejected_df, reason), table.columns
        )
        if cumulative and tables.exists(table):
            errors_df = subtract_rows_by_hash(
                errors_df, conform_to_schema(tables.read(table), table.columns)
            )
        tables.append(table, errors_df, batch)


def save_quality_report(
    metrics_df: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    batch: str | None = None,
) -> None:
    """Write the ten metrics to a CSV report, then to their table to mark the batch complete."""
    metrics_df.write.csv(
        f"{warehouse.report_dir}/dq_{run_time:%Y%m%d_%H%M%S_%f}.csv", header=True
    )
    warehouse.tables.append(QUALITY_REPORT, metrics_df, batch)

"""Streaming ingestion and star schema loading. Each micro-batch reuses the batch job's logic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import to_utc
from tillhouse.operators import intake
from tillhouse.plans.ingestion import ingest_files
from tillhouse.plans.star_load import load_batch
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import runner
from tillhouse.tables import (
    INGESTED_TABLES,
    INGESTION_LOG,
    LOADED_TABLES,
    QUARANTINED_FILES,
    QUARANTINED_ROWS,
)
from tillhouse.toolkit.folder import literal_path

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_ingestion(
    input_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Ingest CSV files as they land in ``input_dir``, skipping those already logged as processed.

    Files are tracked by name, so unlike the batch job this also picks up files that arrive with an
    old modification time. Only file metadata is streamed; contents are read in splits afterwards.
    """
    landing = LandingFolder(warehouse.spark, input_dir)
    files_df = (
        runner.file_stream(warehouse.spark, files_per_batch)
        .load(literal_path(input_dir), format="binaryFile", schema=_BINARY_FILE_SCHEMA)
        .select(
            F.substring_index("path", "/", -1).alias("file_name"),
            to_utc(F.col("modificationTime")).alias("modified_at"),
        )
        .filter(intake.is_csv())
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        expected_status = F.when(intake.is_well_named(), intake.LOADED).otherwise(
            intake.MISNAMED
        )
        log_df = warehouse.tables.read(INGESTION_LOG).withColumnRenamed(
            "source_file", "file_name"
        )
        processed_df = log_df.filter(F.col("message") == expected_status)
        # Deduplicate: Spark lists a batch's files again for each name containing a glob character.
        new_files_df = batch_df.dropDuplicates(["file_name"]).join(
            processed_df, "file_name", "left_anti"
        )
        ingest_files(landing, new_files_df, warehouse, batch_id)
        warehouse.quarantine.consolidate(QUARANTINED_FILES)
        for table in INGESTED_TABLES:
            warehouse.tables.consolidate(table)

    return runner.start(files_df, process_batch, checkpoint_dir, trigger_interval)


def start_star_load(
    bronze_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally load a bronze stream into the star schema, without rereading earlier batches.

    Deduplication and imputation run per batch. The first valid version of a transaction is kept.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        load_batch(batch_df, warehouse, batch_id)
        warehouse.quarantine.consolidate(QUARANTINED_ROWS)
        for table in LOADED_TABLES:
            warehouse.tables.consolidate(table)

    return runner.start(bronze_df, process_batch, checkpoint_dir, trigger_interval)

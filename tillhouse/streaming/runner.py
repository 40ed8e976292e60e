"""Read directories as streams and process their micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillhouse.sources.parquet_store import ParquetStore
from tillhouse.tables import Table
from tillhouse.toolkit.folder import Folder

# By default Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

# The name of an empty marker directory in the checkpoint records the starting table version.
_START_MARKER_PREFIX = "began-after-write-"


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of modification time."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def table_stream(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's snapshot as of the checkpoint's creation, then each committed append.

    Later rewrites are ignored because their rows have already been delivered.
    """
    store = ParquetStore(spark, data_dir)
    checkpoint = Folder(spark, checkpoint_dir)
    if not checkpoint.matching(f"{_START_MARKER_PREFIX}*"):
        Folder(
            spark, f"{checkpoint.path}/{_START_MARKER_PREFIX}{store.last_write(table)}"
        ).make()
    start_version = int(
        checkpoint.matching(f"{_START_MARKER_PREFIX}*")[0].rpartition(
            _START_MARKER_PREFIX
        )[2]
    )
    return store.follow(table, file_stream(spark, files_per_batch), start_version)


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch's new or updated rows and its batch ID.

    Batch IDs are stable across replays and unique across streams and checkpoints.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"{query_id}-{epoch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )

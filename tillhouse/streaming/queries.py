"""Run a streaming query to completion over Parquet tables, writing its output to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.live_tables import DailyQuality
from tillhouse.streaming.runner import table_stream
from tillhouse.tables import BRONZE
from tillhouse.toolkit.scratch import scratch_folder


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality monitor over all available bronze rows; return daily metrics and alerts."""
    store = Warehouse.trial(spark, data_dir).tables
    monitor = DailyQuality()
    checkpoint_dir = scratch_folder(spark, "progress").path
    bronze_df = table_stream(spark, data_dir, BRONZE, checkpoint_dir)
    monitor.start(bronze_df, store, checkpoint_dir).awaitTermination()
    return monitor.read(store)

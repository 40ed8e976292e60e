"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.toolkit.folder import Folder, literal_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    temp_folder = Folder(spark, f"file:{tempfile.mkdtemp(prefix='tillhouse-')}")
    temp_folder.filesystem.deleteOnExit(temp_folder.location)
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create an empty directory, deleted when its ``scratch_scope`` ends or, if none, on exit."""
    folder = Folder(
        spark, f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid4().hex}"
    )
    folder.make()
    scope = _scoped_folders.get()
    if scope is None:
        folder.filesystem.deleteOnExit(folder.location)
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch directories created in the block, so that streams don't accumulate them."""
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.filesystem.delete(folder.location, True)


def materialize(df: DataFrame, label: str, *partition_cols: str) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch Parquet table and reading it back.

    Downstream steps benefit from column and partition pruning, and Spark plans joins using the
    table's actual size instead of an estimate.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, label).path}/rows"
    df.write.parquet(path, partitionBy=list(partition_cols) or None)
    materialized_df = spark.read.schema(df.schema).parquet(literal_path(path))
    return materialized_df.select(df.columns) if partition_cols else materialized_df


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving partitions and row order."""
    spark = df.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()

"""Helpers for tasks that read and write files directly, in formats that Spark has no writer for.

Each task attempt writes to unique file names and returns them as rows, which Spark commits as the
directory's manifest. Readers only open files in the manifest, so orphan files from failed or
speculative attempts are ignored. Any file system accessible to both Spark and PyArrow is supported.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillhouse.toolkit.folder import Folder, literal_path


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create the directory ``path`` and return its location. Fail if it has committed output."""
    folder = Folder(spark, path)
    if folder.holds("manifest"):
        raise FileExistsError(f"{path} already holds an output.")
    folder.make()
    return folder.address


def attempt_file_name(file_index: int, suffix: str) -> str:
    """Return a unique name for a task's next file. Names sort by partition, then ``file_index``."""
    return f"{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid4().hex[:12]}{suffix}"


def write_manifest(files: DataFrame, folder: str) -> DataFrame:
    files.write.parquet(f"{folder}/manifest")
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{folder}/manifest"))


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest by ``file``, since each small row represents a whole file of work."""
    return manifest.repartitionByRange(max(manifest.count(), 1), "file")

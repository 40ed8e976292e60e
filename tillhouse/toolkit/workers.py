"""Utilities for Python code running on executors, where Hadoop's FileSystem API is unavailable."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextvars import Context
from io import BytesIO
from itertools import islice
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillhouse.toolkit.scratch import scratch_folder

_URI_PATTERN = re.compile(r"(?:(\w+):(?://([^/]*))?)?(.*)", re.DOTALL)

_LISTING_PAGE_SIZE = 1_000

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Distribute this package to the executors' Python workers, once per application."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    # A package imported from an archive was submitted with --py-files and is already on workers.
    if package_dir.is_dir():
        zip_buffer = BytesIO()
        archive_name = f"{package_dir.name}-{uuid4().hex}.zip"
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        # Store the archive outside any scratch scope so executors that start later can fetch it.
        folder = Context().run(scratch_folder, spark, "library")
        folder.create(archive_name, zip_buffer.getvalue())
        sc.addPyFile(f"{folder.address}/{archive_name}")
    _contexts_with_package.add(sc)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for an unescaped Hadoop-style URI."""
    scheme, host, path = _URI_PATTERN.fullmatch(uri).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    return filesystem, root.rstrip("/") + path


def list_directory_pages(uri: str) -> Iterator[list[fs.FileInfo]]:
    """Yield all entries in a directory, one page at a time.

    Local or mounted directories are listed lazily. For other stores, PyArrow loads the full listing.
    """
    filesystem, path = resolve_filesystem(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        # Pass the path as bytes so file names don't depend on the worker's locale.
        with os.scandir(path.encode()) as entries:
            while paths := [
                entry.path for entry in islice(entries, _LISTING_PAGE_SIZE)
            ]:
                yield filesystem.get_file_info(paths)
    else:
        entries = iter(filesystem.get_file_info(fs.FileSelector(path)))
        while page := list(islice(entries, _LISTING_PAGE_SIZE)):
            yield page


def open_output_stream(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)

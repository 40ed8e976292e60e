"""Write pages as WARC archives with deduplicated payloads, and read them back."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.functions.dates import to_utc
from tillhouse.llm import files, warc_format
from tillhouse.llm.batches import BATCH_BYTES, rebatch_by_text_size
from tillhouse.llm.columns import null_to_empty
from tillhouse.toolkit.folder import Folder
from tillhouse.toolkit.repeats import flag_first
from tillhouse.toolkit.scratch import materialize, scratch_scope
from tillhouse.toolkit.skew import join_lookup
from tillhouse.toolkit.workers import (
    open_output_stream,
    open_input_file,
    ship_package_to_executors,
)

# Cap the record count so one task can sort a file's index entries in memory, even for tiny pages.
MAX_CAPTURES_PER_FILE = 100_000

CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    [
        *CAPTURE_SCHEMA,
        ("record_id", pa.string()),
        ("refers_to_record", pa.string()),
        ("payload", pa.binary()),
    ]
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: str | None = None,
    min_revisit_bytes: int = 100,
    bytes_per_file: int = 128 << 20,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per row of (``page_id``, ``url``, ``html``), and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response record and the rest as revisit records. Null ids sort last, and ties still
    produce exactly one response. Null html becomes an empty payload. ``captured_at`` names a
    timestamp column; if it is omitted or the value is null, the date defaults to the Unix epoch.
    Spaces and control characters in URLs are percent-encoded. Other columns are ignored, and empty
    input writes no files.

    Pages are never split across files, so a file may exceed ``bytes_per_file``.
    Pages are shuffled only if the lookup table of duplicate payloads is too large to broadcast.
    """
    spark = pages.sparkSession
    ship_package_to_executors(spark)
    folder = files.create_output_dir(spark, path)
    payload = null_to_empty("html").cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        _warc_date(pages, captured_at).alias("date"),
        F.sha2(payload, 256).alias("digest"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    write_partition = partial(
        _write, folder=folder, bytes_per_file=bytes_per_file, level=compression_level
    )
    with scratch_scope():
        records = _add_revisit_references(captures, min_revisit_bytes)
        file_stats = records.mapInArrow(
            write_partition, "file string, n_captures long, n_bytes long"
        )
        return files.write_manifest(file_stats, folder)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all response and revisit records as stored. Revisits have a null ``payload``."""
    return map_archives(spark, path, _batch_captures, _RECORD_SCHEMA)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read ``page_id``, ``url``, ``date`` and ``html`` for every capture, resolving revisits."""
    records = materialize(read_records(spark, path), "records")
    is_response = F.col("record_type") == "response"
    responses = records.where(is_response)
    revisits = records.where(~is_response)
    referenced_ids = revisits.select("refers_to_record").distinct()
    originals = responses.selectExpr("record_id AS refers_to_record", "payload")
    originals = originals.join(referenced_ids, "refers_to_record", "left_semi")
    resolved = responses.unionByName(
        join_lookup(revisits.drop("payload"), originals, ["refers_to_record"])
    )
    return resolved.select(
        "page_id", "url", "date", F.col("payload").cast("string").alias("html")
    )


def map_archives(
    spark: SparkSession,
    path: str,
    transform: Callable[[Iterator[dict]], Iterable[list[dict]]],
    schema: pa.Schema,
) -> DataFrame:
    """Map each file's captures to batches of rows with ``transform``, using one task per file."""
    ship_package_to_executors(spark)
    folder = Folder(spark, path).address

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name in chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            with open_input_file(f"{folder}/{file_name}") as source:
                captures = warc_format.read_captures(
                    io.BufferedReader(source, BATCH_BYTES)
                )
                for rows in transform(
                    capture | {"file": file_name} for capture in captures
                ):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    manifest = files.repartition_by_file(files.read_manifest(spark, folder))
    return manifest.mapInArrow(read_partition, from_arrow_schema(schema))


def _warc_date(pages: DataFrame, column: str | None) -> Column:
    """Format the capture time as a fixed-width UTC string so that it sorts lexicographically."""
    timestamp = F.col(column) if column else F.lit(None)
    if column and dict(pages.dtypes)[column] == "timestamp":
        timestamp = to_utc(timestamp)
    capture_ts = F.coalesce(
        timestamp.cast("timestamp_ntz"), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.to_csv(
        F.struct(capture_ts), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}
    )


def _add_revisit_references(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add a ``record_id`` to each revisited row and an ``original`` reference to its duplicates."""
    sort_key = F.struct(
        F.col("page_id").isNull().alias("unnamed"), "page_id", "date", "url"
    )
    eligible = captures.where(F.col("size") >= min_revisit_bytes)
    candidates = eligible.groupBy("digest", sort_key.alias("claim")).count()
    digest_groups = candidates.groupBy("digest").agg(
        F.min(F.struct("claim", "count")).alias("best"), F.sum("count").alias("copies")
    )
    duplicates = digest_groups.where("copies > 1").selectExpr(
        "digest",
        "best.claim",
        "best.count > 1 AS tied",
        "'<urn:uuid:' || uuid() || '>' record_id",
    )
    duplicates = materialize(duplicates, "repeated-payloads")

    joined = join_lookup(captures, duplicates, ["digest"], "left")
    has_min_sort_key = sort_key.eqNullSafe(F.col("claim"))
    flagged = joined.withColumn("is_original", has_min_sort_key)
    if not duplicates.where("tied").isEmpty():
        is_tied = has_min_sort_key & F.col("tied")
        tied_rows = materialize(joined.where(is_tied), "ties")
        resolved_ties = flag_first(tied_rows, "digest", ["digest"], "is_original")
        flagged = flagged.where(~is_tied).unionByName(resolved_ties)
    is_revisit = F.col("claim").isNotNull() & ~F.col("is_original")
    return flagged.withColumns(
        {
            "original": F.when(
                is_revisit,
                F.struct("record_id", "claim.page_id", "claim.date", "claim.url"),
            ),
            "record_id": F.when(~is_revisit, F.col("record_id")),
            "payload": F.when(~is_revisit, F.col("payload")),
        }
    ).drop("claim", "tied", "is_original")


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, bytes_per_file: int, level: int
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in rebatch_by_text_size(batches, "payload")
    )
    for file_index, first_page in enumerate(pages):
        file_name = files.attempt_file_name(file_index, ".warc.gz")
        with open_output_stream(f"{folder}/{file_name}") as sink:
            warcinfo = _build_warcinfo_record(file_name, first_page["date"])
            size, count = sink.write(warc_format.compress(warcinfo, level)), 0
            for page in chain([first_page], pages):
                page["record_id"] = page["record_id"] or f"<{uuid4().urn}>"
                record = warc_format.build_capture_record(
                    page, page["payload"], page["original"]
                )
                size += sink.write(warc_format.compress(record, level))
                count += 1
                if size >= bytes_per_file or count == MAX_CAPTURES_PER_FILE:
                    break
        yield pa.RecordBatch.from_pylist(
            [{"file": file_name, "n_captures": count, "n_bytes": size}]
        )


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return warc_format.build_record(
        fields, b"software: tillhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def _batch_captures(captures: Iterator[dict]) -> Iterator[list[dict]]:
    batch, size = [], 0
    for capture in captures:
        batch.append(capture)
        size += capture["length"] + capture["payload_bytes"]
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    yield batch

"""Write a corpus as compressed binary files of token ids, and read them back."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import files
from tillhouse.llm.batches import rebatch_by_text_size, slice_by_size, unflatten_bytes
from tillhouse.llm.columns import to_valid_utf8
from tillhouse.llm.token_format import TokenReader, TokenWriter
from tillhouse.llm.tokenizing import TextEncoder
from tillhouse.llm.totals import with_prefix_sums
from tillhouse.toolkit.folder import Folder
from tillhouse.toolkit.scratch import materialize, scratch_scope
from tillhouse.toolkit.workers import (
    open_output_stream,
    open_input_file,
    ship_package_to_executors,
)

_TEXT_BATCH_BYTES = 6 << 20
_TOKEN_BATCH_SIZE = 1 << 19


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    percentile: float = 90,
    tokens_per_file: int = 1 << 26,
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, globally sorted by ``doc_id``.

    Each block's bit width covers ``percentile`` percent of its token ids. Null text is treated as
    empty and produces only ``end_id``. The sort is ascending with nulls first, and ties are broken
    by a hash of the text. Duplicate rows are kept. Documents are never split across files, so a
    file may exceed ``tokens_per_file``. Other columns are ignored, and empty input writes no files.

    Returns the manifest, with one row per ``file``: ``n_docs``, ``n_tokens``, ``n_bytes`` and
    ``start``, the total token count of all preceding files.
    """
    spark = docs.sparkSession
    ship_package_to_executors(spark)
    folder = files.create_output_dir(spark, path)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, but tokenizers defaults to one thread per core on the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        batches = rebatch_by_text_size(
            batches, "text", min(_TEXT_BATCH_BYTES, tokens_per_file)
        )
        for file_index, first_batch in enumerate(batches):
            file_name = files.attempt_file_name(file_index, ".pfor")
            with open_output_stream(f"{folder}/{file_name}") as sink:
                writer = TokenWriter(sink, percentile)
                for batch in chain([first_batch], batches):
                    ids, offsets = broadcast_encoder.value.encode(batch["text"])
                    terminated_ids = np.insert(ids, offsets[1:], end_id)
                    writer.append(batch["doc_id"], terminated_ids, np.diff(offsets) + 1)
                    if writer.n_tokens >= tokens_per_file:
                        break
                writer.finish()
                stats = dict(
                    n_docs=writer.n_docs, n_tokens=writer.n_tokens, n_bytes=sink.tell()
                )
            yield pa.RecordBatch.from_pylist([{"file": file_name, **stats}])

    texts = docs.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    # Salt the sort key so that a heavily duplicated row can span multiple range partitions.
    ordered = texts.withColumns(
        {"tie": F.xxhash64("text"), "salt": F.spark_partition_id()}
    )
    ordered = ordered.orderBy("doc_id", "tie", "salt").select("doc_id", "text")
    with scratch_scope():
        file_stats = ordered.mapInArrow(
            write_partition, "file string, n_docs long, n_tokens long, n_bytes long"
        )
        manifest = with_prefix_sums(
            materialize(file_stats, "files"), ["file"], start="n_tokens"
        )
        return files.write_manifest(manifest, folder)


def read_tokens(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """Read one row per document: ``doc_id``, global offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or concatenated little-endian uint32 values if ``as_bytes`` is set.
    """
    ship_package_to_executors(spark)
    folder = Folder(spark, path).address

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_input_file(f"{folder}/{entry['file']}") as source:
                yield from _documents(TokenReader(source), entry["start"], as_bytes)

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return files.repartition_by_file(files.read_manifest(spark, folder)).mapInArrow(
        read_partition, schema
    )


def _documents(
    reader: TokenReader, file_start: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for doc_slice in slice_by_size(np.diff(reader.offsets), _TOKEN_BATCH_SIZE):
        offsets = reader.offsets[doc_slice.start : doc_slice.stop + 1]
        ids = reader.ids(offsets[0], offsets[-1])
        batch_offsets = offsets - offsets[0]
        if as_bytes:
            tokens = unflatten_bytes(ids.view(np.uint8), 4 * batch_offsets).cast(
                pa.binary()
            )
        else:
            tokens = pa.ListArray.from_arrays(
                batch_offsets.astype(np.int32), ids.astype(np.int32)
            )
        columns = [
            reader.doc_ids[doc_slice],
            file_start + offsets[:-1],
            np.diff(offsets),
            tokens,
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

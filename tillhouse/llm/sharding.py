"""Shard rows along a Hilbert curve so that a filter on any dimension can skip most files.

The sort order and file boundaries are computed from metadata only. Full rows are then read once,
assigned to a file by binary search over the boundaries, and shuffled once, directly to the task
that writes that file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import sizes_to_offsets
from tillhouse.llm.columns import pack_row, unpack_row
from tillhouse.llm.files import create_output_dir, read_manifest, write_manifest
from tillhouse.llm.hilbert import curve_index, grid_cell
from tillhouse.llm.totals import with_prefix_sums
from tillhouse.toolkit.folder import literal_path
from tillhouse.toolkit.ordering import number_rows
from tillhouse.toolkit.scratch import materialize, scratch_scope
from tillhouse.toolkit.workers import ship_package_to_executors

# Each task writes one file. Files shrink to increase parallelism, down to this target size.
MIN_FILE_BYTES = 8 << 20

# Caps the broadcast list of file boundaries (about 40 bytes per file). Past this limit, files grow.
MAX_FILES = 1 << 18

_SORT_COLUMNS = ("curve_index", "tie")


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    dimensions: Sequence[str],
    size: Column | str,
    bits: int = 8,
    bytes_per_file: int = 128 << 20,
) -> DataFrame:
    """Write ``docs`` as Parquet in Hilbert order, adding ``curve_index``, ``slot`` and ``shard``.

    Shards are contiguous ranges of the curve whose row counts differ by at most one. ``slot`` is a
    row's zero-based position in its shard. Shards are split into files by ``size``, which only
    needs to approximate the row size in bytes.

    Rows within a grid cell are ordered by ``doc_id``. Nulls sort first, both in ``doc_id`` and in
    every dimension. Rows that tie on the full sort key are still split exactly, but their order is
    nondeterministic. The added columns overwrite existing columns of the same name; all others are
    written unchanged, including null or long texts. Empty input produces an empty dataset.

    Returns the manifest: one row per ``file`` with its ``shard``, its number of ``rows``, and the
    ``lowest`` and ``highest`` value of each dimension.
    """
    if (
        not 1 <= num_shards <= MAX_FILES
        or not 0 < bits * len(dimensions) < 64
        or bits > 12
    ):
        raise ValueError(
            "Ask for a shard or more, and 1 to 12 bits a dimension, under 64 in all."
        )
    spark = docs.sparkSession
    ship_package_to_executors(spark)
    output_dir = create_output_dir(spark, path)
    axes = {f"axis_{i}": F.col(name) for i, name in enumerate(dimensions)}
    tiebreaker = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    packed_df = pack_row(
        docs, tie=tiebreaker, size=F.greatest(size, F.lit(1)).cast("long"), **axes
    )
    with scratch_scope():
        keys_df = materialize(packed_df.drop("row"), "shard-keys")
        num_rows, total_bytes = keys_df.agg(F.count("*"), F.sum("size")).first()
        if num_rows:
            index = _curve_index(
                grid_cell(keys_df, list(axes), bits, num_rows), len(axes), bits
            )
            task_bytes = total_bytes // int(
                spark.conf.get("spark.sql.shuffle.partitions")
            )
            file_bytes = max(
                min(bytes_per_file, max(task_bytes, MIN_FILE_BYTES)),
                total_bytes // MAX_FILES,
            )
            boundaries = _compute_file_boundaries(
                keys_df.withColumn("curve_index", index),
                num_rows,
                num_shards,
                file_bytes,
            )
            assigned_df = _assign_shards(
                packed_df.withColumn("curve_index", index),
                boundaries,
                num_rows,
                num_shards,
            )
        else:
            zero = F.lit(0).cast("long")
            assigned_df = packed_df.withColumns(
                {"curve_index": zero, "slot": zero, "shard": F.lit(0)}
            )
        sharded_df = unpack_row(assigned_df, "curve_index", "slot", "shard")
        sharded_df.write.parquet(
            f"{output_dir}/rows", partitionBy="shard" if num_rows else None
        )
    return write_manifest(
        _compute_file_stats(read_shards(spark, output_dir), dimensions), output_dir
    )


def read_shards(
    spark: SparkSession,
    path: str,
    ranges: Mapping[str, tuple[object, object]] | None = None,
) -> DataFrame:
    """Read sharded rows, optionally filtered by inclusive ``ranges`` on some dimensions.

    The manifest is used to skip files that cannot contain matching rows.
    """
    root = f"{path.rstrip('/')}/rows"
    df = spark.read.parquet(literal_path(root))
    if not ranges:
        return df
    files_df, predicate = read_manifest(spark, path), F.lit(True)
    for name, (low, high) in ranges.items():
        files_df = files_df.filter(
            (F.col("lowest")[name] <= high) & (F.col("highest")[name] >= low)
        )
        predicate &= F.col(name).between(low, high)
    paths = [
        literal_path(f"{root}/{name}") for (name,) in files_df.select("file").collect()
    ]
    if not paths:
        return df.limit(0)
    return (
        spark.read.schema(df.schema)
        .option("basePath", root)
        .parquet(*paths)
        .filter(predicate)
    )


def _curve_index(cell: Column, num_dimensions: int, bits: int) -> Column:
    def compute_index(cells: pa.Array) -> pa.Array:
        return pa.array(
            curve_index(cells.flatten().to_numpy().reshape(-1, num_dimensions), bits)
        )

    return F.arrow_udf(compute_index, "long")(cell)


def _compute_file_boundaries(
    keys_df: DataFrame, num_rows: int, num_shards: int, file_bytes: int
) -> pa.Table:
    """Return each file's starting row position (``first``) and the sort key at that position.

    ``count`` is the number of rows with that key, and ``before`` the number with a smaller key.
    A new file starts at each shard boundary and at each row whose cumulative byte range contains a
    multiple of ``file_bytes``.
    """

    def multiples_in_range(step: int, start: str, length: str) -> Column:
        """Return every k for which ``k * step`` lies in ``[start, start + length)``."""
        min_k = F.expr(f"({start} + {step - 1}) div {step}")
        max_k = F.expr(f"({start} + {length} - 1) div {step}")
        return F.when(min_k <= max_k, F.sequence(min_k, max_k)).otherwise(F.array())

    totals_df = keys_df.groupBy(*_SORT_COLUMNS).agg(
        F.count("*").alias("count"), F.sum("size").alias("bytes")
    )
    offsets_df = with_prefix_sums(
        totals_df, _SORT_COLUMNS, before="count", bytes_before="bytes"
    )
    splits_df = offsets_df.withColumns(
        {
            "shards": multiples_in_range(
                num_rows, f"before * {num_shards}", f"count * {num_shards}"
            ),
            "marks": multiples_in_range(file_bytes, "bytes_before", "bytes"),
        }
    )
    starts_sql = f"""array_union(
        transform(shards, shard -> shard * {num_rows} div {num_shards}),
        transform(marks, k -> before + floor((k * {file_bytes} - bytes_before) / bytes * count)))"""
    boundaries_df = splits_df.selectExpr(
        *_SORT_COLUMNS, "before", "count", f"explode({starts_sql}) AS first"
    )
    return boundaries_df.toArrow().sort_by("first")


def _assign_shards(
    df: DataFrame, boundaries: pa.Table, num_rows: int, num_shards: int
) -> DataFrame:
    """Repartition rows by output file and add the ``shard`` and ``slot`` columns."""
    partitioner_bc = df.sparkSession.sparkContext.broadcast(
        _FilePartitioner(boundaries)
    )
    schema = "file int, first long, shift long"
    by_key_udf = F.arrow_udf(
        lambda index, tiebreaker: partitioner_bc.value.by_key(index, tiebreaker), schema
    )
    by_position_udf = F.arrow_udf(
        lambda pos: partitioner_bc.value.by_position(pos), schema
    )

    assigned_df = df.select(
        "row", *_SORT_COLUMNS, by_key_udf(*_SORT_COLUMNS).alias("found")
    )
    if partitioner_bc.value.divides_key.any():
        ties_df = number_rows(
            assigned_df.filter("found.shift IS NOT NULL"), _SORT_COLUMNS, "number"
        )
        resolved_df = ties_df.withColumn(
            "found", by_position_udf(F.expr("number - 1 + found.shift"))
        )
        assigned_df = assigned_df.filter("found.shift IS NULL").unionByName(
            resolved_df.drop("number")
        )

    partitioned_df = assigned_df.select(
        "row", *_SORT_COLUMNS, "found.*"
    ).repartitionById(len(boundaries), "file")
    shard = F.expr(f"int(((first + 1) * {num_shards} - 1) div {num_rows})")
    pos_in_file = (
        F.row_number().over(Window.partitionBy("shard", "file").orderBy(*_SORT_COLUMNS))
        - 1
    )
    slot = F.expr(f"first - shard * {num_rows}L div {num_shards}") + pos_in_file
    return partitioned_df.withColumn("shard", shard).withColumn("slot", slot)


class _FilePartitioner:
    """Maps rows to a ``file`` and its ``first`` row position by binary search over boundaries."""

    def __init__(self, boundaries: pa.Table):
        self._keys = self._as_keys(*boundaries.select(_SORT_COLUMNS).columns)
        self._firsts = boundaries["first"].to_numpy()
        rows_before = boundaries["before"].to_numpy()
        # Several boundaries can share a key; the binary search returns the last one.
        self.divides_key = (self._firsts > rows_before) & (
            np.diff(rows_before, append=-1) != 0
        )
        self._shifts = (
            rows_before
            - sizes_to_offsets(boundaries["count"].to_numpy() * self.divides_key)[:-1]
        )

    def by_key(self, index: pa.Array, tiebreaker: pa.Array) -> pa.Array:
        """Look up each row's file by sort key.

        Rows whose key spans multiple files get a non-null ``shift`` and must be resolved with
        ``by_position``. The shift is a row's global position minus its position among such rows.
        """
        keys = self._as_keys(index, tiebreaker)
        file_ids = np.searchsorted(self._keys, keys, side="right") - 1
        return self._found(
            file_ids, self.divides_key[file_ids] & (self._keys[file_ids] == keys)
        )

    def by_position(self, positions: pa.Array) -> pa.Array:
        file_ids = np.searchsorted(self._firsts, positions.to_numpy(), side="right") - 1
        return self._found(file_ids, np.zeros(len(file_ids), bool))

    def _found(self, file_ids: np.ndarray, is_unresolved: np.ndarray) -> pa.Array:
        shifts = pa.array(self._shifts[file_ids], mask=~is_unresolved)
        columns = [
            pa.array(file_ids, pa.int32()),
            pa.array(self._firsts[file_ids]),
            shifts,
        ]
        return pa.StructArray.from_arrays(columns, ["file", "first", "shift"])

    @staticmethod
    def _as_keys(index: pa.Array, tiebreaker: pa.Array) -> np.ndarray:
        return np.rec.fromarrays([index.to_numpy(), tiebreaker.to_numpy()])


def _compute_file_stats(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    relative_path = F.substring_index(F.input_file_name(), "/", -2).alias("file")
    return df.groupBy("shard", relative_path).agg(
        F.count("*").alias("rows"),
        F.struct(*[F.min(name).alias(name) for name in dimensions]).alias("lowest"),
        F.struct(*[F.max(name).alias(name) for name in dimensions]).alias("highest"),
    )

"""Compute Hilbert curve indices over a grid of quantized columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.totals import with_prefix_sums
from tillhouse.toolkit.parallel import run_concurrently


def grid_cell(
    df: DataFrame, dimensions: Sequence[str], bits: int, count: int
) -> Column:
    """Return an array column with a quantization level in ``[0, 2 ** bits)`` for each dimension.

    ``count`` is the number of rows in ``df``. A value's level is its scaled midrank, which
    preserves the sort order of any type (nulls first) and spreads both skewed and low-cardinality
    columns across the whole axis.
    """

    def quantize(dimension: str) -> Column:
        value_counts = df.groupBy(F.col(dimension).alias("value")).count()
        ranked = with_prefix_sums(value_counts, ["value"], before="count")
        level = F.expr(f"(2 * before + count) * {1 << bits} div {2 * count}").alias(
            "level"
        )
        # Wrap in a struct so that min treats null as the smallest value instead of ignoring it.
        lower_bound = F.min(F.struct("value"))["value"].cast("string").alias("lowest")
        buckets = sorted(ranked.groupBy(level).agg(lower_bound).collect())
        data_type = df.schema[dimension].dataType.simpleString()
        bounds = F.lit([bucket.lowest for bucket in buckets[1:]]).cast(
            f"array<{data_type}>"
        )
        bucket_idx = F.size(F.filter(bounds, lambda bound: bound <= F.col(dimension)))
        return F.expr(f"array({', '.join(str(bucket.level) for bucket in buckets)})")[
            bucket_idx
        ]

    return F.array(
        *run_concurrently(
            df.sparkSession, [partial(quantize, name) for name in dimensions]
        )
    )


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``. Consecutive indices are adjacent cells.

    Uses the algorithm from Skilling, "Programming the Hilbert Curve", 2004.
    """
    axes = list(cells.T.astype(np.int64))
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
    # The interleaved bits now form the Gray-coded index.
    index = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index

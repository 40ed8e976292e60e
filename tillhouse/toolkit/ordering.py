"""Window functions for datasets or window partitions too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.toolkit.scratch import checkpoint
from tillhouse.toolkit.skew import build_hot_key_condition

Order = Sequence[Column | str]

# monotonically_increasing_id() stores a row's index within its partition in the lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


def number_rows(df: DataFrame, order: Order, name: str) -> DataFrame:
    """Add consecutive row numbers from 1 in ``order``, without a single-partition sort.

    Rows are range-partitioned, and each is numbered by its index within its partition plus the
    sizes of the preceding partitions. Checkpointing fixes the randomly sampled range boundaries.
    """
    sorted_df = checkpoint(df.orderBy(*order))
    row_number = F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK) + 1
    num_partitions = sorted_df.rdd.getNumPartitions()
    if num_partitions > 1:
        partition_sizes = dict(
            sorted_df.groupBy(F.spark_partition_id()).count().collect()
        )
        offsets = accumulate(
            (partition_sizes.get(i, 0) for i in range(num_partitions)), initial=0
        )
        row_number += F.expr(
            f"array({', '.join(map(str, offsets))})[spark_partition_id()]"
        )
    return sorted_df.withColumn(name, row_number)


def is_first(keys: Sequence[str], order: Order) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row per key. Spark shuffles only each task's first row for each key."""
    return (
        df.withColumn("_first", is_first(keys, order)).filter("_first").drop("_first")
    )


def with_offset_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    value: Column,
    offset: int,
    name: str,
) -> DataFrame:
    """Add a column with the ``value`` from ``offset`` rows ahead, partitioned by ``keys``.

    Equivalent to ``lead``, or ``lag`` for a negative offset; keys must not be null. To avoid skew,
    hot keys use a self-join on row number instead of a window.
    """
    lead_value = F.lead(value, offset).over(Window.partitionBy(*keys).orderBy(*order))
    is_hot_key = build_hot_key_condition(df, keys)
    if is_hot_key is None:
        return df.withColumn(name, lead_value)

    numbered_df = number_rows(df.filter(is_hot_key), [*keys, *order], "_place")
    shifted_df = numbered_df.select(
        *keys, (F.col("_place") - offset).alias("_place"), value.alias(name)
    )
    hot_key_df = numbered_df.join(shifted_df, [*keys, "_place"], "left").drop("_place")
    return df.filter(~is_hot_key).withColumn(name, lead_value).unionByName(hot_key_df)

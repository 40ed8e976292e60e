"""Distributed prefix sums for DataFrames too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.toolkit.scratch import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **sum_columns: str
) -> DataFrame:
    """Add exclusive prefix sums. Each keyword maps an output column to the column to sum.

    ``order_by`` must order the rows without ties. The rows are range-partitioned and materialized,
    and only per-partition totals are collected to the driver.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    sums = (
        partitioned.groupBy("_range")
        .agg(*[F.sum(c).alias(c) for c in sum_columns.values()])
        .collect()
    )

    def build_prefix_sum(column: str) -> Column:
        partition_sums = {row["_range"]: row[column] for row in sums}
        preceding_sums = (
            partition_sums.get(i, 0) for i in range(max(partition_sums, default=0))
        )
        offsets_sql = ", ".join(
            f"{offset}L" for offset in accumulate(preceding_sums, initial=0)
        )
        running_sum = F.sum(column).over(
            Window.partitionBy("_range").orderBy(*order_by)
        )
        return F.expr(f"array({offsets_sql})[_range]") + running_sum - F.col(column)

    prefix_sums = {
        name: build_prefix_sum(column) for name, column in sum_columns.items()
    }
    return partitioned.withColumns(prefix_sums).drop("_range")

"""Skew-aware ranking for deduplicating data in which most keys are unique."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.toolkit.ordering import Order, is_first
from tillhouse.toolkit.scratch import materialize
from tillhouse.toolkit.skew import build_hot_key_condition


def flag_first(
    df: DataFrame,
    key: str,
    order: Order,
    flag_col: str,
    superset_df: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column marking the first row of each non-null ``key``, keeping all rows.

    Null keys are salted to avoid skew. Hot keys are salted and ranked in two stages, so only the
    first row of each salt bucket is shuffled to a single task.
    ``superset_df`` is an optional, cheaper-to-scan superset of ``df`` used to detect hot keys.
    """
    has_key = F.col(key).isNotNull()

    def add_flag(input_df: DataFrame, needs_salt: Column) -> DataFrame:
        salted_df = input_df.withColumn(
            "_piece", F.when(needs_salt, F.spark_partition_id())
        )
        return salted_df.withColumn(
            flag_col, is_first([key, "_piece"], order) & has_key
        ).drop("_piece")

    is_hot_key = build_hot_key_condition(
        (df if superset_df is None else superset_df).filter(has_key), [key]
    )
    if is_hot_key is None:
        return add_flag(df, needs_salt=~has_key)
    hot_key_df = materialize(
        add_flag(df.filter(is_hot_key), needs_salt=F.lit(True)), "hot-keys"
    )
    candidates_df = df.filter(~is_hot_key).unionByName(
        hot_key_df.filter(flag_col).drop(flag_col)
    )
    return add_flag(candidates_df, needs_salt=~has_key).unionByName(
        hot_key_df.filter(~F.col(flag_col))
    )

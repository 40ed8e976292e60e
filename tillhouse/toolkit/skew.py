"""Skew-resistant joins and set operations.

Input partition IDs are used as salts. They distribute even identical rows and, unlike random
salts, are deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.toolkit.scratch import materialize

# Row count above which a key is considered hot and split across tasks.
HOT_KEY_ROWS = 10_000

# Only the most frequent keys are salted. Any other key holds under 0.1% of the rows and is joined
# without salting, which gives the same result.
MAX_HOT_KEYS = 1_000

# Number of counters in each task's top-k sketch, and number of task sketches merged per group.
_SKETCH_COUNTERS = 6_000
_SKETCHES_PER_MERGE = 256


def build_hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a non-null predicate matching the hot ``keys`` of ``df``, or None if there are none.

    Scans the key columns once and shuffles only sketches. Keys are compared by hash and counts are
    approximate, so use the predicate only for optimization; results must not depend on it.
    """
    hot_key_counts = _estimate_hot_key_counts(df, keys)
    return _hash_keys(keys).isin(list(hot_key_counts)) if hot_key_counts else None


def _estimate_hot_key_counts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    sketches = (
        df.select(_hash_keys(keys).alias("key"))
        .groupBy(F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .agg(
            F.expr(f"approx_top_k(key, {MAX_HOT_KEYS}, {_SKETCH_COUNTERS})").alias(
                "largest"
            )
        )
    )
    counts = (
        sketches.select(F.inline("largest"))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )
    hot_keys = counts.filter(F.col("count") > HOT_KEY_ROWS).orderBy(F.desc("count"))
    return dict(hot_keys.take(MAX_HOT_KEYS))


def _hash_keys(keys: Sequence[str]) -> Column:
    return F.xxhash64(*[F.col(key).cast("string") for key in keys])


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for file-backed data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark sizes ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_in_bytes(df) <= threshold


def join_lookup(
    df: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to the lookup table ``members``, which must be unique on ``keys``.

    The lookup table is broadcast if it fits the session's threshold. Otherwise both sides are
    shuffled, with each hot key salted in proportion to its row count and its lookup row replicated
    for every salt value. Filter ``df`` first, as Spark cannot push predicates down past the salt.
    ``counted_in`` is an optional superset of ``df`` that is cheaper to scan for hot keys.
    """
    keys = list(keys)
    if can_broadcast(members):
        return df.join(F.broadcast(members), keys, how)
    counts = _estimate_hot_key_counts(df if counted_in is None else counted_in, keys)
    if not counts:
        return df.join(members, keys, how)

    max_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = [
        f"{key}L, {min(max_salts, ceil(n / HOT_KEY_ROWS))}" for key, n in counts.items()
    ]
    num_salts_by_key = F.expr(f"map({', '.join(entries)})")
    key_hash = _hash_keys(keys)
    num_salts = F.when(
        key_hash.isin(list(counts)), num_salts_by_key[key_hash]
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = members.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def subtract_rows_by_hash(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return ``df`` with one occurrence removed for each matching row in ``other_df``.

    Unlike ``exceptAll``, this compares row hashes instead of shuffling full rows from both sides,
    and distributes the output of heavily duplicated rows across tasks.
    """
    columns = df.columns
    row_hash = F.sha2(
        F.to_json(F.array(*[F.col(name).cast("string") for name in columns])), 256
    )

    def to_signed_counts(input_df: DataFrame, sign: int) -> DataFrame:
        return input_df.select(row_hash.alias("_digest"), F.lit(sign).alias("_copies"))

    by_hash = (
        to_signed_counts(df, 1).union(to_signed_counts(other_df, -1)).groupBy("_digest")
    )
    diff = materialize(
        by_hash.agg(F.sum("_copies").alias("_copies")).filter("_copies > 0"), "owed"
    )
    row_number = F.row_number().over(Window.partitionBy("_digest").orderBy("_copies"))
    remaining_df = join_lookup(df.withColumn("_digest", row_hash), diff, ["_digest"])
    chunks_df = (
        remaining_df.withColumn("_specimen", row_number)
        .filter("_specimen = 1")
        .withColumn("_from", F.expr(f"explode(sequence(1, _copies, {HOT_KEY_ROWS}))"))
        .repartition("_digest", "_from")
    )
    copy_index = F.expr(
        f"explode(sequence(_from, least(_copies, _from + {HOT_KEY_ROWS - 1})))"
    )
    return chunks_df.withColumn("_copy", copy_index).select(columns)

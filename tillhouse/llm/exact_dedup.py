"""Exact deduplication that avoids shuffling large groups of duplicates.

A Misra-Gries sketch finds candidate heavy-hitter digests. An exact aggregation over those
candidates verifies them and selects the row to keep for each. The result, at most ``counters``
rows, is broadcast so that duplicates of frequent texts are resolved map-side. Any other digest
accounts for at most a few times ``1 / counters`` of the rows and goes through a regular shuffle.
The sketch only affects which path a row takes, never the result.

Texts are duplicates if they match in full after lowercasing A-Z; null is treated as an empty
string. The row with the largest ``doc_id`` is kept, with null ids ranked last. Ties keep exactly
one row. Additional columns may have any name, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import ascii_lower, pack_row, null_to_empty, unpack_row
from tillhouse.toolkit.ordering import first_per_key
from tillhouse.toolkit.scratch import materialize

SKETCH_COUNTERS = 8192

# Number of input partitions whose sketches are merged in one task.
_MERGE_FAN_IN = 256


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the normalized UTF-8 text."""
    return F.unhex(F.sha2(ascii_lower(null_to_empty(text)), 256))


def mark_exact_duplicates(
    docs: DataFrame, counters: int = SKETCH_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are read once and never shuffled. Other columns are ignored.
    """
    digests = _compute_digests(docs)
    joined = digests.join(
        F.broadcast(_resolve_heavy_hitters(digests, counters)), "digest", "left"
    )
    window = Window.partitionBy("digest")
    infrequent = joined.filter("winner IS NULL").withColumns(
        {"winner": F.max("claim").over(window), "group_size": F.count("*").over(window)}
    )
    return (
        joined.filter("winner IS NOT NULL")
        .unionByName(infrequent)
        .select(
            "claim.doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            (F.col("claim.serial") == F.col("winner.serial")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = SKETCH_COUNTERS
) -> DataFrame:
    """Deduplicate ``docs`` by normalized text, preserving all columns."""
    heavy_hitters = _resolve_heavy_hitters(_compute_digests(docs), counters)
    packed = pack_row(docs, doc_id=F.col("doc_id"), digest=text_digest("text"))
    candidates = packed.join(F.broadcast(heavy_hitters), "digest", "left").filter(
        "winner IS NULL OR doc_id <=> winner.doc_id"
    )
    return unpack_row(
        first_per_key(candidates, ["digest"], [F.desc_nulls_last("doc_id")])
    )


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return a Misra-Gries summary of ``digest``: at most ``counters`` rows with a ``weight``.

    Each task counts with ``approx_top_k``, Spark's Misra-Gries sketch. When its table is full, it
    decrements all counters and evicts those that reach zero, so only counters are shuffled.
    Sketches are merged as in Agarwal et al., "Mergeable Summaries" (2012): sum the counters, then
    subtract from each the largest count that does not fit in the summary.
    """
    sketches = digests.groupBy(F.floor(F.spark_partition_id() / _MERGE_FAN_IN)).agg(
        F.expr(f"approx_top_k(hex(digest), {counters}, {counters})").alias("counters")
    )
    top_digests = (
        sketches.select(F.inline("counters"))
        .groupBy(F.unhex("item").alias("digest"))
        .agg(F.sum("count").alias("weight"))
        .orderBy(F.desc("weight"))
        .limit(counters + 1)
    )
    merged = top_digests.agg(
        F.collect_list(F.struct("digest", "weight")).alias("counters"),
        F.when(F.count("*") > counters, F.min("weight"))
        .otherwise(0)
        .alias("decrement"),
    )
    return (
        merged.select(F.inline("counters"), "decrement")
        .selectExpr("digest", "weight - decrement AS weight")
        .filter("weight > 0")
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Compute each row's digest and ranking key, materialized to keep tie-breaker ids stable."""
    ranking_key = F.struct("doc_id", F.monotonically_increasing_id().alias("serial"))
    digests = docs.select(
        text_digest("text").alias("digest"), ranking_key.alias("claim")
    )
    return materialize(digests, "digests")


def _resolve_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Compute the exact ``winner`` and ``group_size`` for each frequent digest.

    The sketch depends on merge order, so the result is materialized to ensure that every plan
    branch and retry sees the same heavy hitters.
    """
    candidates = digests.join(
        F.broadcast(frequent_digests(digests, counters)), "digest", "left_semi"
    )
    groups = candidates.groupBy("digest").agg(
        F.max("claim").alias("winner"), F.count("*").alias("group_size")
    )
    return materialize(groups.filter("group_size > 1"), "frequent-digests")

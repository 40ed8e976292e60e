"""Bucket fingerprints into small, overlapping cells so that every near-duplicate pair shares one.

With ``radius + 1`` disjoint bit bands, two fingerprints within Hamming distance ``radius`` match
exactly on at least one band. An oversized cell can therefore be split into one cell per value of
each band without losing any matching pair. Cells that are still oversized are split again on the
bits that vary most among their members. This handles both a corpus too large for a single split
and a large cluster of near-duplicates, whose fingerprints share most bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.toolkit.scratch import materialize
from tillhouse.toolkit.skew import join_lookup
from tillhouse.toolkit.workers import ship_package_to_executors

# Replication limit per fingerprint. Cells still oversized at this limit are compared as they are.
MAX_CELLS_PER_FINGERPRINT = 1024

# Split a cell only if at most this fraction of its pairwise comparisons is expected to remain.
_MAX_WORK_RATIO = 0.6


def assign_cells(fingerprints: DataFrame, radius: int, cell_size: int) -> DataFrame:
    """Assign distinct fingerprints to cells, returning one row per (``fingerprint``, ``cell``).

    Cell ids are hashes. A collision merges two cells, which only adds comparisons.
    """
    ship_package_to_executors(fingerprints.sparkSession)
    bands = radius + 1
    # Start every row in cell 0. A literal join key would make Spark plan nested loop joins.
    assignments = fingerprints.selectExpr("fingerprint", "fingerprint & 0 AS cell")
    finalized: list[DataFrame] = []
    while bands ** (len(finalized) + 1) <= MAX_CELLS_PER_FINGERPRINT:
        if (splits := _plan_cell_splits(assignments, bands, cell_size)) is None:
            break
        joined = join_lookup(assignments, splits, ["cell"], "left")
        finalized.append(joined.filter("masks IS NULL").select("fingerprint", "cell"))
        banded = joined.withColumn("mask", F.explode("masks"))
        subcells = banded.selectExpr(
            "fingerprint", "xxhash64(cell, mask, fingerprint & mask) cell"
        )
        assignments = materialize(subcells, "cells")
    return reduce(DataFrame.unionByName, finalized, assignments)


def choose_band_masks(
    bit_frequencies: np.ndarray, bands: int, parts: float
) -> list[int] | None:
    """Choose disjoint bit masks that each split a cell into about ``parts`` subcells.

    ``bit_frequencies`` is the fraction of the cell's members with each bit set. Bits are assigned
    greedily, most balanced first, to the band with the highest collision probability. Returns None
    if the split would save too few comparisons.
    """
    bit_match_probs = bit_frequencies**2 + (1 - bit_frequencies) ** 2
    masks = np.zeros(bands, np.uint64)
    collision_probs = np.ones(bands)
    for bit in np.argsort(bit_match_probs, kind="stable").tolist():
        band = collision_probs.argmax()
        if collision_probs[band] <= min(1 / parts, _MAX_WORK_RATIO / bands):
            break
        masks[band] |= np.uint64(1 << bit)
        collision_probs[band] *= bit_match_probs[bit]
    return (
        masks.view(np.int64).tolist()
        if collision_probs.sum() <= _MAX_WORK_RATIO
        else None
    )


def _plan_cell_splits(
    assignments: DataFrame, bands: int, cell_size: int
) -> DataFrame | None:
    """Return the band ``masks`` for each ``cell`` worth splitting, or None if there are none."""

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_freqs = batch["set_shares"].flatten().to_numpy().reshape(-1, 64)
            parts = batch["members"].to_numpy() / cell_size
            masks = [
                choose_band_masks(freqs, bands, n)
                for freqs, n in zip(cell_freqs, parts)
            ]
            mask_array = pa.array(masks, pa.list_(pa.int64()))
            yield pa.record_batch({"cell": batch["cell"], "masks": mask_array})

    sizes = assignments.groupBy("cell").agg(F.count("*").alias("members"))
    oversized = materialize(
        sizes.filter(F.col("members") > bands * cell_size), "crowded-cells"
    )
    if oversized.isEmpty():
        return None
    bit_frequencies = F.array(
        *[F.avg(F.getbit("fingerprint", F.lit(bit))) for bit in range(64)]
    )
    grouped = join_lookup(assignments, oversized, ["cell"]).groupBy("cell", "members")
    cell_masks = grouped.agg(bit_frequencies.alias("set_shares")).mapInArrow(
        compute_masks, "cell long, masks array<long>"
    )
    splits = materialize(cell_masks.filter("masks IS NOT NULL"), "divisions")
    return None if splits.isEmpty() else splits

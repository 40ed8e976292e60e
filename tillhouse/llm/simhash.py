"""Near-duplicate detection using SimHash and an exact, tiled Hamming distance comparison.

Fingerprints are deduplicated and then grouped into tiles by population count (popcount). The
Hamming distance between two fingerprints is at least the difference of their popcounts, so only
tiles whose popcounts are within the radius are compared, using XOR and bit count in NumPy. Each
tile pair emits a spanning forest instead of its full edge list, and Spark merges the forests into
connected components.

On its own this would be quadratic in the corpus size, so tiles are only compared within ``cells``.
Cells are subdivided when a large corpus or a cluster of near-duplicates makes them too big. No
matching pair is missed.

Null texts and texts without words have fingerprint zero and are matched like any other. Matching is
based on text, not id: duplicate or null ids never create edges, and each row gets its own result.
Every shingle contributes regardless of text length, and a tied vote sets the bit to zero. Extra
columns may have any name, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.llm.batches import slice_by_size
from tillhouse.llm.cells import assign_cells
from tillhouse.llm.columns import (
    ascii_lower,
    pack_row,
    let,
    null_to_empty,
    unpack_row,
    split_words,
)
from tillhouse.toolkit.components import connected_components
from tillhouse.toolkit.ordering import first_per_key
from tillhouse.toolkit.scratch import materialize
from tillhouse.toolkit.skew import join_lookup
from tillhouse.toolkit.workers import ship_package_to_executors

_HASH_BATCH_SIZE = 1 << 18
# Number of tile rows compared at once, chosen so that the XOR results fit in the CPU cache.
_COMPARE_BLOCK_SIZE = 64


@dataclass(frozen=True)
class SimHashSettings:
    shingle_words: int = 3
    max_distance: int = 3
    # Target number of fingerprints per tile and per cell. These affect performance, not results.
    tile_size: int = 1024
    cell_size: int = 16_384

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < 64:
            raise ValueError(
                "A shingle needs a word, and the distance must be from 0 to 63."
            )


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component. It is null only if every
    id in the component is null.
    """
    fingerprints_df = _compute_fingerprints(docs, settings.shingle_words)
    representatives_df = materialize(
        _find_representatives(fingerprints_df, settings).drop("identity"), "leaders"
    )
    return join_lookup(fingerprints_df, representatives_df, ["fingerprint"]).select(
        "identity.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns."""
    representatives_df = _find_representatives(
        _compute_fingerprints(docs, settings.shingle_words), settings
    )
    keep_keys_df = representatives_df.filter("identity = leader").select("identity")
    # Cast to the stored key's exact type so that the join reuses the deduplication shuffle.
    row_key = _row_key().cast(keep_keys_df.schema["identity"].dataType)
    deduped_df = first_per_key(
        pack_row(docs, identity=row_key), ["identity"], ["identity"]
    )
    return unpack_row(deduped_df.join(keep_keys_df, "identity", "left_semi"))


def build_spanning_edges(
    fingerprints_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of near-duplicate pairs.
    """
    ship_package_to_executors(fingerprints_df.sparkSession)
    tiles_df = materialize(_build_tiles(fingerprints_df, settings), "tiles")
    pairs_df = (
        build_tile_pairs(tiles_df, settings.max_distance)
        .join(tiles_df.selectExpr("tile AS lower", "members AS lower_members"), "lower")
        .join(tiles_df.selectExpr("tile AS upper", "members AS upper_members"), "upper")
        .select("lower_members", "upper_members")
    )
    return pairs_df.mapInArrow(
        partial(_compare_tiles, radius=settings.max_distance), "a long, b long"
    )


def build_tile_pairs(tiles_df: DataFrame, radius: int) -> DataFrame:
    """Pair each ``lower`` tile with itself and with later candidate tiles in the same cell.

    Pairs whose popcounts differ by more than ``radius`` are never generated.
    """
    popcount = F.explode(F.sequence("tile.ones", F.col("tile.ones") + radius))
    lower_df = tiles_df.select(
        F.col("tile").alias("lower"), "tile.cell", popcount.alias("ones")
    )
    buckets_df = tiles_df.select("tile.cell", "tile.ones", "parts").distinct()
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    candidates_df = lower_df.join(buckets_df, ["cell", "ones"]).withColumn("part", part)
    upper_tile = F.struct("cell", "ones", "part").alias("upper")
    return candidates_df.select("lower", upper_tile).filter("lower <= upper")


def _row_key() -> Column:
    """Build a key that sorts by id, nulls last, using a text hash to distinguish duplicate ids."""
    id_is_null = F.col("doc_id").isNull().alias("unnamed")
    return F.struct(id_is_null, "doc_id", F.xxhash64("text").alias("text_hash"))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_shingles(words: Column) -> Column:
        def hash_shingle(word: Column, i: Column) -> Column:
            next_words = [
                F.get(words, i + offset) for offset in range(1, shingle_words)
            ]
            # For a single string, Spark's hash is the XXH64 of its UTF-8 bytes with seed 42.
            return F.xxhash64(F.concat_ws(" ", word, *next_words))

        num_shingles = F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        return F.transform(F.slice(words, 1, num_shingles), hash_shingle)

    ship_package_to_executors(docs.sparkSession)
    words = split_words(ascii_lower(null_to_empty("text")))
    hashed_df = docs.select(
        _row_key().alias("identity"), let(words, hash_shingles).alias("hashes")
    )
    schema = StructType(
        [hashed_df.schema["identity"], StructField("fingerprint", LongType())]
    )
    return materialize(hashed_df.mapInArrow(_simhash_batches, schema), "fingerprints")


def _simhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each row's SimHash by bitwise majority vote over its hashes, one byte at a time."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.int64)
    for batch in batches:
        batch_hash_counts = batch["hashes"].value_lengths().to_numpy()
        for chunk in slice_by_size(batch_hash_counts + 256, _HASH_BATCH_SIZE):
            rows = batch[chunk]
            hash_counts = batch_hash_counts[chunk]
            hash_bytes = (
                rows["hashes"].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
            )
            bin_offsets = np.repeat(np.arange(len(rows)) * 256, hash_counts)
            fingerprint_bytes = np.empty((len(rows), 8), np.uint8)
            for i in range(8):
                histogram = np.bincount(
                    bin_offsets + hash_bytes[:, i], minlength=len(rows) * 256
                )
                bit_counts = histogram.reshape(-1, 256) @ byte_to_bits
                fingerprint_bytes[:, i] = np.packbits(
                    2 * bit_counts > hash_counts[:, None]
                )
            fingerprints = fingerprint_bytes.view(np.int64).ravel()
            yield pa.record_batch(
                {"identity": rows["identity"], "fingerprint": fingerprints}
            )


def _find_representatives(
    fingerprints_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Map each ``fingerprint`` to the representative row of its connected component.

    ``identity`` is the fingerprint's smallest row key; ``leader`` is the smallest in its component.
    """
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("identity").alias("identity")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")
    components_df = connected_components(build_spanning_edges(distinct_df, settings))
    components_df = components_df.selectExpr("node AS fingerprint", "component")
    labelled_df = materialize(
        distinct_df.join(components_df, "fingerprint", "left"), "labelled"
    )
    matched_df = labelled_df.filter("component IS NOT NULL")
    min_keys_df = matched_df.groupBy("component").agg(F.min("identity").alias("leader"))
    singletons_df = labelled_df.filter("component IS NULL").withColumn(
        "leader", F.col("identity")
    )
    return (
        join_lookup(matched_df, min_keys_df, ["component"])
        .unionByName(singletons_df)
        .drop("component")
    )


def _build_tiles(fingerprints_df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Group fingerprints by cell and popcount, collecting the ``members`` of each ``tile``.

    Oversized buckets are hash-partitioned into multiple ``parts``.
    """
    assigned_df = assign_cells(
        fingerprints_df, settings.max_distance, settings.cell_size
    )
    assigned_df = assigned_df.withColumn("ones", F.bit_count("fingerprint"))
    num_parts = F.ceil(F.count("*") / settings.tile_size).alias("parts")
    buckets_df = materialize(
        assigned_df.groupBy("cell", "ones").agg(num_parts), "strata"
    )
    tile = F.struct(
        "cell", "ones", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part")
    )
    return (
        join_lookup(assigned_df, buckets_df, ["cell", "ones"])
        .groupBy(tile.alias("tile"), "parts")
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [
            _spanning_forest(
                _find_edges(lower.values.to_numpy(), upper.values.to_numpy(), radius)
            )
            for lower, upper in zip(*batch.columns)
        ]
        yield pa.record_batch(
            list(_spanning_forest(np.hstack(forests))), names=["a", "b"]
        )


def _find_edges(lower: np.ndarray, upper: np.ndarray, radius: int) -> np.ndarray:
    """Return pairs of unequal fingerprints within Hamming distance ``radius`` as a 2 x N array."""
    matches = []
    for start in range(0, len(lower), _COMPARE_BLOCK_SIZE):
        diff_bits = (lower[start : start + _COMPARE_BLOCK_SIZE, None] ^ upper).view(
            np.uint64
        )
        matches.append(
            start * len(upper) + np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        )
    lower_idx, upper_idx = np.divmod(np.concatenate(matches), len(upper))
    edges = np.stack([lower[lower_idx], upper[upper_idx]])
    return edges[:, edges[0] != edges[1]]


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    forest = np.stack([nodes, nodes[parent]])
    return forest[:, forest[0] != forest[1]]

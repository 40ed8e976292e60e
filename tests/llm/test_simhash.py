from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents, prose, table, with_conflicting_columns
from tillhouse.llm import queries, simhash
from tillhouse.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)


def reference_simhash(text: str | None, width: int = 3) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in starts], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return components


def brute_force_groups(fingerprints, radius: int = 3) -> dict[int, frozenset[int]]:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints, [(a, b) for a, b in pairs if (a ^ b).bit_count() <= radius]
    )


def brute_force_rows(docs, width: int = 3, radius: int = 3) -> list[tuple]:
    hashed_docs = [
        (row.doc_id, reference_simhash(row.text, width)) for row in docs.collect()
    ]
    groups = brute_force_groups([fp for _, fp in hashed_docs], radius)
    docs_with_id = [(i, fp) for i, fp in hashed_docs if i is not None]
    return [
        (
            i,
            fp,
            min(
                (j for j, other_fp in docs_with_id if other_fp in groups[fp]),
                default=None,
            ),
        )
        for i, fp in hashed_docs
    ]


def collect_unsigned_rows(groups_df) -> list[tuple]:
    return [
        (doc_id, fp % 2**64, component) for doc_id, fp, component in groups_df.collect()
    ]


def test_groups_match_brute_force(docs):
    groups_df = near_duplicate_groups(with_conflicting_columns(docs))
    assert_same_rows(collect_unsigned_rows(groups_df), brute_force_rows(docs))


def test_groups_near_duplicates_with_custom_settings(spark):
    originals = [prose(i, 1_500) for i in range(4)]
    docs = make_documents(
        spark, originals + [f"{text} Edit {n}." for text in originals for n in range(9)]
    )
    actual = collect_unsigned_rows(
        near_duplicate_groups(docs, SimHashSettings(shingle_words=5, max_distance=6))
    )
    assert_same_rows(actual, brute_force_rows(docs, width=5, radius=6))
    assert {component for _, _, component in actual} == {0, 1, 2, 3}


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(),
        SimHashSettings(tile_size=5),
        SimHashSettings(tile_size=3, cell_size=8),
        SimHashSettings(max_distance=1, cell_size=1),
        SimHashSettings(max_distance=0),
    ],
)
def test_tile_and_cell_partitioning_preserves_connected_components(spark, settings):
    rng = Random(1)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    rows = [(fp - (fp >> 63 << 64),) for fp in set(fingerprints)]
    edges = simhash.build_spanning_edges(
        table(spark, rows, "fingerprint long"), settings
    ).collect()
    actual = find_connected_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    )
    assert actual == brute_force_groups(fingerprints, settings.max_distance)


def test_dense_group_yields_spanning_forest_instead_of_all_pairs(spark):
    rows = [(1 << a | 1 << b,) for a, b in combinations(range(40), 2)]
    assert (
        simhash.build_spanning_edges(table(spark, rows, "fingerprint long")).count()
        == len(rows) - 1
    )


def test_tiles_are_paired_only_within_radius(spark):
    schema = "tile struct<cell: long, ones: int, part: long>, parts long"
    tiles_df = table(
        spark,
        [((0, popcount, 0), 1) for popcount in (10, 13, 14)] + [((1, 11, 0), 1)],
        schema,
    )
    pairs_df = simhash.build_tile_pairs(tiles_df, radius=3).select(
        "lower.ones", "upper.ones"
    )
    assert sorted(pairs_df.collect()) == [
        (10, 10),
        (10, 13),
        (11, 11),
        (13, 13),
        (13, 14),
        (14, 14),
    ]


def test_drop_near_duplicates_keeps_first_row_per_group(docs):
    input_df = with_conflicting_columns(docs)
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    expected = brute_force_rows(docs)
    groups = brute_force_groups([fp for _, fp, _ in expected])
    actual = [
        (row.doc_id, min(groups[reference_simhash(row.text)]))
        for row in deduped_df.collect()
    ]
    assert_same_rows(
        actual, {(component, min(groups[fp])) for _, fp, component in expected}
    )


def test_near_duplicates_query_formats_fingerprints_as_hex(
    spark, sample_dir, sample_docs
):
    expected = [
        (doc_id, f"{fp:016x}", component)
        for doc_id, fp, component in brute_force_rows(sample_docs)
    ]
    assert_same_rows(
        queries.find_near_duplicates(spark, sample_dir).collect(), expected
    )

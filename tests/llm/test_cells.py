from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import get_physical_plan, table
from tillhouse.llm import cells
from tillhouse.llm.cells import choose_band_masks, assign_cells


def make_near_duplicate_fingerprints(
    num_similar: int = 3_000, num_random: int = 1_000
) -> np.ndarray:
    """Mix random fingerprints with ones differing only in 24 scattered bits, including the sign."""
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 2**64, num_similar + num_random, np.uint64)
    varying_bits = np.uint64(0x8585858585858585)
    fingerprints[:num_similar] = (
        fingerprints[:num_similar] & varying_bits | fingerprints[0] & ~varying_bits
    )
    return np.unique(fingerprints)


def collect_cell_assignments(
    spark, fingerprints: np.ndarray, radius: int, cell_size: int
) -> list[tuple[int, int]]:
    df = table(
        spark, [(x,) for x in fingerprints.view(np.int64).tolist()], "fingerprint long"
    )
    cells_df = assign_cells(df, radius, cell_size).select("fingerprint", "cell")
    assert "NestedLoop" not in get_physical_plan(
        cells_df
    ) and "Cartesian" not in get_physical_plan(cells_df)
    return [(fingerprint % 2**64, cell) for fingerprint, cell in cells_df.collect()]


def assert_close_values_share_a_cell(
    fingerprints: np.ndarray, assignments, radius: int
) -> None:
    cells_by_fingerprint = defaultdict(set)
    for fingerprint, cell in assignments:
        cells_by_fingerprint[fingerprint].add(cell)
    close_pairs = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    )
    assert len(close_pairs) > len(fingerprints)
    assert all(
        cells_by_fingerprint[a] & cells_by_fingerprint[b]
        for a, b in fingerprints[close_pairs].tolist()
    )


@pytest.mark.parametrize("radius", [1, 3])
def test_splits_large_near_duplicate_group_without_losing_pairs(
    spark, as_if_large, radius
):
    fingerprints = make_near_duplicate_fingerprints()
    assignments = collect_cell_assignments(spark, fingerprints, radius, cell_size=40)
    assert_close_values_share_a_cell(fingerprints, assignments, radius)
    assert max(Counter(cell for _, cell in assignments).values()) <= (radius + 1) * 40


def test_stops_splitting_at_max_cells_per_fingerprint(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_CELLS_PER_FINGERPRINT", 4)
    fingerprints = make_near_duplicate_fingerprints()
    assignments = collect_cell_assignments(spark, fingerprints, radius=3, cell_size=40)
    assert_close_values_share_a_cell(fingerprints, assignments, radius=3)
    assert len(assignments) == 4 * len(fingerprints)


def test_band_masks_are_disjoint_and_skip_constant_bits():
    bit_frequencies = np.array([0.0] * 20 + [1.0] * 20 + [0.5] * 24)
    masks = [
        mask % 2**64 for mask in choose_band_masks(bit_frequencies, bands=4, parts=32)
    ]
    assert [mask.bit_count() for mask in masks] == [5] * 4
    assert sum(masks).bit_count() == 20 and sum(masks) % 2**40 == 0


def test_does_not_split_cell_with_too_few_varying_bits():
    assert (
        choose_band_masks(np.array([0.5] * 8 + [0.0] * 56), bands=4, parts=100) is None
    )

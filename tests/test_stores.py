"""Tests for the storage contract shared by Parquet directories and databases."""

from dataclasses import replace

import pytest

from tests.building import values, write_tables
from tillhouse.sources import parquet_store
from tillhouse.sources.parquet_store import ParquetStore, DryRunStore, read_table
from tillhouse.tables import SHIPPING, Table
from tillhouse.toolkit.skew import can_broadcast

NUMBERS = Table("numbers", {"id": "bigint", "note": "string"})


def test_parquet_write_without_success_marker_is_ignored(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    store.append(NUMBERS, spark.range(2), "batch")
    next(tmp_path.rglob("_SUCCESS")).unlink()
    store.append(NUMBERS, spark.range(2), "batch")

    assert values(store.read(NUMBERS), "id") == [0, 1]


def test_compaction_preserves_rows_and_batch_ids(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    for batch_id in range(11):
        store.append(
            NUMBERS,
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            f"stream-{batch_id}",
        )
    store.compact(NUMBERS)

    assert values(store.read(NUMBERS), "id") == list(range(11))
    assert len(store.read(NUMBERS).inputFiles()) == 1
    assert store.has_batch(NUMBERS, "stream-1") and not store.has_batch(NUMBERS, "1")


def test_consolidation_merges_small_writes_and_preserves_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet_store, "MERGED_AT_ONCE", 3)
    store = ParquetStore(spark, write_tables(tmp_path, {NUMBERS: [{"id": -1}]}))
    for batch_id in range(14):
        store.append(
            NUMBERS,
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            f"stream-{batch_id}",
        )
        store.consolidate(NUMBERS)

    assert values(store.read(NUMBERS), "id") == list(range(-1, 14))
    # One file for the initial data, plus writes of 9, 3, 1 and 1 rows.
    assert len(store.read(NUMBERS).inputFiles()) == 5
    assert (
        store.has_batch(NUMBERS, "stream-0")
        and len(store.superseded(NUMBERS)) == 12 + 3
    )


def test_large_writes_are_not_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet_store, "MERGED_AT_ONCE", 2)
    monkeypatch.setattr(parquet_store, "MAX_MERGED_BYTES", 100)
    store = ParquetStore(spark, str(tmp_path))
    for _ in range(2):
        store.append(NUMBERS, spark.range(1))
    store.consolidate(NUMBERS)

    assert store.superseded(NUMBERS) == []


def test_plain_parquet_is_read_as_initial_table_data(spark, tmp_path):
    tables_dir = write_tables(tmp_path, {NUMBERS: [{"id": 5}]})
    ParquetStore(spark, tables_dir).append(NUMBERS, spark.range(1))

    assert values(read_table(spark, tables_dir, NUMBERS), "id") == [0, 5]
    with pytest.raises(FileNotFoundError, match="numbers"):
        read_table(spark, f"{tables_dir}/elsewhere", NUMBERS)


def test_dry_run_does_not_modify_source(spark, tmp_path):
    source_store = ParquetStore(spark, write_tables(tmp_path, {NUMBERS: [{"id": 5}]}))
    paths_before = sorted(tmp_path.rglob("*"))
    dry_run_store = DryRunStore(source_store, [NUMBERS])
    dry_run_store.append(NUMBERS, spark.range(1))

    assert values(dry_run_store.read(NUMBERS), "id") == [0, 5]
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert not DryRunStore(source_store, []).exists(NUMBERS)

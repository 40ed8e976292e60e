from __future__ import annotations

from collections import Counter
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import values
from tests.comparing import assert_same_rows
from tests.llm.corpus import table, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.hilbert import curve_index, grid_cell
from tillhouse.llm.sharding import read_shards, write_shards


def assert_balanced_hilbert_shards(shards_df, num_shards: int):
    rows = (
        shards_df.select("shard", "slot", "curve_index")
        .orderBy("shard", "slot")
        .collect()
    )
    sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert [row[:2] for row in rows] == expected_slots
    assert np.ptp([sizes[shard] for shard in range(num_shards)]) <= 1
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (5, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = curve_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_grid_coordinates_are_scaled_midranks_with_nulls_first(spark):
    rows = [(None, 1.5), ("a", 2.0), ("a", 1e9), ("b", 1e9)]
    df = table(spark, rows, "name string, size double")
    cells_df = df.orderBy("name", "size").select(
        grid_cell(df, ["name", "size"], bits=3, count=4)
    )
    assert [cell for (cell,) in cells_df.collect()] == [[1, 1], [4, 3], [4, 6], [7, 6]]


def test_shards_are_balanced_and_contain_each_row_once(spark, docs, tmp_path):
    input_df = with_conflicting_columns(docs)
    path = f"{tmp_path}/a [b]"
    manifest_df = write_shards(
        input_df, path, 7, queries.SHARD_DIMENSIONS, F.lit(10), bytes_per_file=70
    )
    shards_df = read_shards(spark, path)
    expected = [(*row, "extra") for row in docs.collect()]
    assert_same_rows(shards_df.select(*docs.columns, "`a.b`").collect(), expected)
    assert_balanced_hilbert_shards(shards_df, 7)
    assert all(file.rows <= 7 for file in manifest_df.collect())


@pytest.mark.parametrize(("rows", "distinct"), [(3, 3), (100, 1), (100, 3)])
def test_shards_are_balanced_with_duplicate_or_few_rows(
    spark, tmp_path, rows, distinct
):
    docs = spark.range(rows).selectExpr(f"id % {distinct} AS doc_id", "'x' AS lang")
    write_shards(docs, str(tmp_path), 8, ["lang"], F.lit(3), bytes_per_file=20)
    shards_df = read_shards(spark, str(tmp_path))
    assert shards_df.count() == rows
    assert_balanced_hilbert_shards(shards_df, 8)


def test_shard_with_large_rows_is_split_into_more_files(spark, tmp_path):
    docs = spark.range(40).selectExpr(
        "id AS doc_id", "if(id < 20, NULL, 100) AS n_chars"
    )
    manifest_df = write_shards(
        docs, str(tmp_path), 2, ["n_chars"], "n_chars", bytes_per_file=500
    )
    assert values(manifest_df, "shard", "rows") == [
        (0, 20),
        (1, 1),
        (1, 4),
        (1, 5),
        (1, 5),
        (1, 5),
    ]


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    docs = spark.range(4_096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "pow(id div 64, 3) AS y"
    )
    write_shards(docs, str(tmp_path), 16, ["x", "y"], F.lit(1))
    for bounds, file_count, row_count in [
        ({"x": (0, 9)}, 4, 640),
        ({"y": (0, 1_000)}, 4, 704),
        ({"x": (0, 9), "y": (0, 1_000)}, 1, 110),
        ({"x": (70, 80)}, 0, 0),
    ]:
        filtered_df = read_shards(spark, str(tmp_path), bounds)
        assert (len(filtered_df.inputFiles()), filtered_df.count()) == (
            file_count,
            row_count,
        )
    with pytest.raises(FileExistsError):
        write_shards(docs, str(tmp_path), 2, ["x"], F.lit(1))


def test_sharding_query_reports_file_contents(spark, sample_dir, sample_docs):
    shards_df = queries.build_hilbert_shards(spark, sample_dir)
    texts = [(row.doc_id, row.text.encode()) for row in sample_docs.collect()]
    expected = [
        (doc_id, len(text) + 8, crc32(text), "rows", None) for doc_id, text in texts
    ]
    assert_same_rows(shards_df.drop("shard", "slot", "curve_index").collect(), expected)
    assert_balanced_hilbert_shards(shards_df, queries.NUM_SHARDS)

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches, assert_same_rows
from tests.llm.corpus import (
    make_documents,
    run_duckdb_query,
    get_physical_plan,
    with_conflicting_columns,
)
from tillhouse.llm import exact_dedup, queries, sql
from tillhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    frequent_digests,
    mark_exact_duplicates,
)


@pytest.mark.parametrize("counters", [2, 8192])
def test_duplicate_groups_match_sql_regardless_of_sketch_size(docs, counters):
    groups_df = mark_exact_duplicates(with_conflicting_columns(docs), counters)
    assert_matches(
        groups_df, run_duckdb_query(sql.EXACT_DUPLICATE_GROUPS, documents=docs)
    )


def test_ignores_only_ascii_case_and_treats_null_as_empty(spark):
    docs = make_documents(spark, ["Abc É", "aBC É", "abc é", None, "", "abc É "])
    groups = mark_exact_duplicates(docs).drop("text_sha256").orderBy("doc_id").collect()
    assert groups == [
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
    ]


def test_deduplication_returns_rows_marked_as_kept(docs):
    wide_df = with_conflicting_columns(docs)
    deduped_df = drop_exact_duplicates(wide_df, counters=4)
    assert deduped_df.dtypes == wide_df.dtypes
    expected = run_duckdb_query(sql.EXACT_DUPLICATE_GROUPS, documents=docs).filter(
        "kept"
    )
    keys_df = deduped_df.select(
        "doc_id", F.lower(F.hex(exact_dedup.text_digest("text")))
    )
    assert_same_rows(
        keys_df.collect(), expected.select("doc_id, text_sha256").fetchall()
    )


def test_sketch_is_bounded_and_finds_heavy_hitters_without_overcounting(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_MERGE_FAN_IN", 2)
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 5 = 0 THEN -2 ELSE id div 400 END"
    )
    digests_df = spark.range(30_000, numPartitions=12).selectExpr(
        f"binary(string({key_expr})) AS digest"
    )
    true_counts = Counter(row.digest for row in digests_df.collect())
    sketch = dict(frequent_digests(digests_df, counters=16).collect())
    assert {b"-1", b"-2"} <= sketch.keys() and len(sketch) <= 16
    assert all(
        0 < estimate <= true_counts[digest] for digest, estimate in sketch.items()
    )


def test_query_matches_sql_without_python_udfs_or_shuffling_text(
    spark, sample_dir, sample_docs
):
    groups_df = queries.find_exact_duplicates(spark, sample_dir)
    plan = get_physical_plan(groups_df)
    assert_matches(
        groups_df, run_duckdb_query(sql.EXACT_DUPLICATE_GROUPS, documents=sample_docs)
    )
    assert "BroadcastHashJoin" in plan
    assert not any(marker in plan for marker in ("Python", "Arrow", "text#"))

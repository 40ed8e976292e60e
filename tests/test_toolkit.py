"""Tests that toolkit helpers match native operations and distribute hot keys across partitions."""

import time
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import session_settings, values
from tests.comparing import assert_same_rows
from tillhouse.toolkit import columns, scratch, sieve, skew
from tillhouse.toolkit.components import connected_components
from tillhouse.toolkit.ordering import first_per_key, number_rows, with_offset_value
from tillhouse.toolkit.parallel import run_concurrently
from tillhouse.toolkit.repeats import flag_first


@pytest.fixture
def skewed(spark):
    """Return 1200 rows: half have key 0, a sixth have a null key, and the rest are two per key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 6 != 1 THEN 1 + id div 6 END AS key"
    )
    return spark.range(1200, numPartitions=8).selectExpr("id", key_expr)


def max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_matches_native_join_and_distributes_hot_key(
    spark, as_if_large, skewed, how
):
    lookup_df = spark.range(150).selectExpr("id AS key", "id * 10 AS value")
    joined_df = skew.join_lookup(skewed, lookup_df, ["key"], how)

    assert_same_rows(joined_df.collect(), skewed.join(lookup_df, "key", how).collect())
    assert max_partition_share(scratch.checkpoint(joined_df).filter("key = 0")) <= 0.5


def test_join_lookup_preserves_rows_when_hot_keys_exceed_limit(
    as_if_large, skewed, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    lookup_df = skewed.select("key").distinct()

    assert values(skew.join_lookup(skewed, lookup_df, ["key"]), "id") == values(
        skewed.dropna(), "id"
    )


def test_can_broadcast_respects_threshold(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "800"}):
        assert skew.can_broadcast(spark.range(100))
        assert not skew.can_broadcast(spark.range(101))


def test_flag_first_marks_first_rows_without_partition_skew(as_if_large, skewed):
    flagged_df = scratch.checkpoint(flag_first(skewed, "key", [F.desc("id")], "first"))

    assert values(flagged_df, "id") == list(range(1200))
    max_ids_df = skewed.dropna().groupBy("key").agg(F.max("id").alias("id"))
    assert values(flagged_df.filter("first"), "id") == values(max_ids_df, "id")
    assert max_partition_share(flagged_df) < 1 / 3


def test_first_per_key_includes_null_key(skewed):
    assert values(first_per_key(skewed, ["key"], ["id"]), "id") == [
        0,
        1,
        *range(3, 1200, 6),
    ]


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 = 1 THEN -2 ELSE id END AS key"
    )
    df = spark.range(300_000, numPartitions=8).selectExpr(key_expr)

    assert values(
        df.filter(skew.build_hot_key_condition(df, ["key"])).distinct(), "key"
    ) == [-2, -1]


def test_rows_are_numbered_across_partitions(as_if_large, skewed):
    numbered_df = number_rows(skewed, [F.desc("id")], "number")

    assert values(numbered_df, "number", "id") == [
        (n, 1200 - n) for n in range(1, 1201)
    ]
    assert values(numbered_df.filter("id = 7"), "number") == [1193]
    assert max_partition_share(numbered_df) < 0.5


@pytest.mark.parametrize("offset", [1, -2])
def test_with_offset_value_matches_window_lead_on_skewed_data(
    as_if_large, skewed, offset
):
    df = skewed.dropna()
    actual_df = with_offset_value(df, ["key"], ["id"], F.col("id"), offset, "other")

    lead_col = F.lead("id", offset).over(Window.partitionBy("key").orderBy("id"))
    assert values(actual_df, "id", "other") == values(
        df.withColumn("other", lead_col), "id", "other"
    )


def test_subtract_rows_by_hash_matches_except_all(as_if_large, skewed):
    df = skewed.select("key")
    existing_df = skewed.filter("id % 5 = 0").selectExpr("key * 2 AS key")

    assert values(skew.subtract_rows_by_hash(df, existing_df), "key") == values(
        df.exceptAll(existing_df), "key"
    )


@pytest.mark.parametrize(("words", "most"), [(sieve.MAX_WORDS, 1_200), (2, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    df = spark.range(-5_000, 5_000).selectExpr("id", "nullif(id, 0) AS key")
    matched_ids = values(
        sieve.apply_bloom_filter(df, df.filter("id % 10 = 0"), F.col("key")), "id"
    )

    assert [row_id for row_id in matched_ids if row_id % 10 == 0] == list(
        range(-5_000, 5_000, 10)
    )
    assert len(matched_ids) <= most
    assert sieve.apply_bloom_filter(df, df.limit(0), F.col("key")).isEmpty()


def reference_connected_components(edges) -> list[tuple[int, int, int]]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    )


def test_connected_components_on_long_chain_hub_and_random_edges(spark, as_if_large):
    rng = Random(3)
    chain = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *[(1000, leaf) for leaf in range(800, 1200)],
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]

    actual_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert values(
        actual_df, "node", "component", "size"
    ) == reference_connected_components(edges)


def test_casts_void_columns_fills_nulls_and_aligns_schema(spark):
    df = spark.createDataFrame(
        [(None, None, 1), (" ", 200, 2)], "name string, age int, n int"
    )
    typed_df = columns.cast_void_columns(df.withColumn("note", F.lit(None)))
    filled_df = columns.fill_nulls(typed_df, ["name", "age", "absent"], "Unknown")
    aligned_df = columns.align_columns(filled_df, ["age", "name", "note", "absent"])

    assert [dtype for _, dtype in aligned_df.dtypes] == [
        "int",
        "string",
        "string",
        "string",
    ]
    assert values(aligned_df, *aligned_df.columns) == [
        (0, "Unknown", None, None),
        (200, " ", None, None),
    ]


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    def create_scratch_dir() -> Path:
        return Path(urlparse(scratch.scratch_folder(spark, "test").path).path)

    unscoped_dir = create_scratch_dir()
    with pytest.raises(ZeroDivisionError), scratch.scratch_scope():
        [scoped_dir] = run_concurrently(spark, [create_scratch_dir])
        assert scoped_dir.is_dir() and scoped_dir.parent == Path(
            urlparse(scratch.get_checkpoint_dir(spark)).path
        )
        raise ZeroDivisionError

    assert unscoped_dir.is_dir() and not scoped_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)

    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert scratch.get_checkpoint_dir(session) == "hdfs:///shared"


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed = []

    def run_slow_step() -> None:
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, run_slow_step])
    assert completed

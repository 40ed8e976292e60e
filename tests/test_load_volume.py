"""Test that the star schema load shuffles full rows only when they must be co-located."""

from collections.abc import Callable
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_dataframe, make_sale
from tests.comparing import assert_same_rows
from tests.failing import stopping_at
from tillhouse import tables as t
from tillhouse.operators import screening
from tillhouse.operators.cleaning import clean
from tillhouse.plans import star_load
from tillhouse.sources.parquet_store import read_table
from tillhouse.toolkit.scratch import materialize

ROWS = 4_000
ADDRESS_BYTES = ROWS * 1_024


@pytest.fixture
def bronze(spark) -> DataFrame:
    """Return synthetic sales with incompressible addresses; 2% of rows share a transaction ID."""
    overrides = {
        "transaction_id": F.expr("IF(id % 100 = 1, id - 1, id)"),
        "customer_id": F.col("id"),
        "address": F.concat(
            *[F.expr(f"sha2(id || '-{part}', 512)") for part in range(8)]
        ),
    }
    sales_df = spark.range(ROWS).crossJoin(
        make_dataframe(spark, t.BRONZE, [make_sale()])
    )
    return materialize(sales_df.withColumns(overrides).drop("id"), "sales")


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from its status store early.
    retained_stage_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    ]
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in retained_stage_ids
    )


def test_validate_and_materialize_matches_validate_rows(spark, data_dir):
    bronze_df = read_table(spark, data_dir, t.BRONZE)

    assert_same_rows(
        star_load.validate_and_materialize(bronze_df).collect(),
        screening.validate_rows(clean(bronze_df)).collect(),
    )


def test_rows_without_duplicates_are_not_shuffled(spark, bronze):
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: star_load.validate_and_materialize(bronze)
        )
        < ADDRESS_BYTES / 4
    )


def test_retry_does_not_shuffle_existing_customers(spark, warehouse, bronze):
    warehouse.tables.append(t.BRONZE, bronze)
    with stopping_at(t.FACTS):
        star_load.load_star(warehouse)

    assert (
        0
        < measure_shuffle_bytes(spark, lambda: star_load.load_star(warehouse))
        < ADDRESS_BYTES / 4
    )
    for table in (t.FACTS, t.CUSTOMERS):
        assert warehouse.tables.read(table).count() == ROWS - ROWS // 100

"""Tests that micro-batches are cheap to read, run in parallel and don't move historical data."""

import pyarrow.parquet as pq

from tests.building import make_sale, values, write_tables
from tillhouse import tables as t
from tillhouse.sources.parquet_store import ParquetStore
from tillhouse.streaming import runner


def test_table_stream_avoids_per_row_regex(spark, tmp_path, capsys):
    tables_dir = write_tables(tmp_path, {t.BRONZE: [make_sale(1)]})
    checkpoint_dir = f"{tmp_path}/checkpoint"
    stream = runner.table_stream(spark, tables_dir, t.BRONZE, checkpoint_dir)
    collected_rows = []
    query = runner.start(
        stream,
        lambda batch_df, _: collected_rows.extend(batch_df.collect()),
        checkpoint_dir,
    )
    query.awaitTermination()
    query.explain()

    plan = capsys.readouterr().out
    assert [row.transaction_id for row in collected_rows] == [1]
    assert "file_path" in plan and "regexp" not in plan and "try_cast" not in plan


def test_large_single_partition_write_has_multiple_row_groups(spark, tmp_path):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "sha2(string(id), 512) AS feedback"
    )
    ParquetStore(spark, str(tmp_path)).append(t.BRONZE, df)

    [parquet_file] = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(parquet_file).num_row_groups > 1

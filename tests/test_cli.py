"""End-to-end CLI tests, from the landing directory to saved output."""

from datetime import datetime

import pytest

from tests.building import make_csv_text, write_landing_file, make_sale, values
from tillhouse import cli
from tillhouse import tables as t
from tillhouse.sources.parquet_store import ParquetStore


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temp directory containing one landing file."""
    rows = [
        make_sale(1),
        make_sale(2, date="2024-02-01"),
        make_sale(3, payment_method="CASH"),
    ]
    write_landing_file(
        tmp_path / "inbox",
        "retail_20240202_000000.csv",
        make_csv_text(rows),
        datetime(2024, 2, 2),
    )

    def run_command(command: str) -> None:
        cli.main(
            [
                arg.replace("@", str(tmp_path))
                for arg in f"{command} --warehouse @".split()
            ]
        )

    return run_command


def test_batch_pipeline_end_to_end(spark, run, tmp_path, capsys):
    run("nightly --input @/inbox --quarantine @/kept")
    run("readmit --quarantine @/kept")
    run("maintain daily-sales")
    run("report --output @/reports")
    run("export --output @/flat")
    run("query monthly_sales --output @/monthly")
    run("query star_integrity")

    assert "dangling_facts" in capsys.readouterr().out
    monthly_df = spark.read.parquet(f"{tmp_path}/monthly")
    assert values(monthly_df, "month", "total_sales") == [(1, 40.0), (2, 20.0)]
    assert len(list((tmp_path / "reports").iterdir())) == 18
    assert spark.read.parquet(f"{tmp_path}/flat").count() == 3
    assert ParquetStore(spark, f"{tmp_path}/tables").read(t.DAILY_SALES).count() == 2


def test_streaming_pipeline_end_to_end(spark, run, tmp_path):
    run("stream-ingest --input @/inbox --checkpoint @/progress/ingest")
    run("stream-load --checkpoint @/progress/load")
    run("compact silver_retail")
    run("stream-table customer_loyalty --checkpoint @/progress/loyalty")
    run("compact customer_loyalty")

    loyalty_df = ParquetStore(spark, f"{tmp_path}/tables").read(t.CUSTOMER_LOYALTY)
    assert values(loyalty_df, "customer_key", "total_orders") == [(1, 2)]


def test_erasure_leaves_superseded_files_for_manual_cleanup(
    spark, run, tmp_path, capsys
):
    run("ingest --input @/inbox --write-mode overwrite")
    run("erase --after-days 0")
    run("superseded")

    [superseded_dir] = capsys.readouterr().out.splitlines()
    assert values(spark.read.parquet(superseded_dir), "name") == ["Ada Example"] * 3
    assert (
        values(ParquetStore(spark, f"{tmp_path}/tables").read(t.BRONZE), "name")
        == [None] * 3
    )


def test_reconcile_reports_backdated_file_as_missed(spark, run, tmp_path):
    run("ingest --input @/inbox")
    write_landing_file(
        tmp_path / "inbox",
        "retail_20240101_000000.csv",
        make_csv_text([make_sale()]),
        datetime(2024, 1, 1),
    )
    run("reconcile --input @/inbox --output @/findings")

    findings_df = spark.read.parquet(f"{tmp_path}/findings")
    assert values(findings_df, "source_file", "status") == [
        ("retail_20240101_000000.csv", "missed")
    ]


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in cli.QUERIES.values())

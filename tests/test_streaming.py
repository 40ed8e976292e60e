"""Tests that streams match batch results regardless of micro-batch boundaries or failures."""

from datetime import date, datetime

import pytest

from tests import awkward
from tests.building import (
    make_csv_text,
    make_fact,
    make_dataframe,
    write_landing_file,
    make_sale,
    values,
    write_tables,
)
from tests.comparing import assert_matches, assert_same_rows
from tests.failing import stopping_at
from tillhouse import tables as t
from tillhouse.sources import parquet_store
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import live_tables, loading, queries, sql
from tillhouse.streaming.runner import table_stream
from tillhouse.toolkit.folder import Folder


class StreamHarness:
    """Appends rows to warehouse tables and runs streaming queries over the available data."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.warehouse = Warehouse.at(spark, str(root))
        self.tables = self.warehouse.tables

    def send(self, table: t.Table, rows) -> None:
        self.tables.append(table, make_dataframe(self.spark, table, rows).coalesce(2))

    def stream(self, table: t.Table):
        return table_stream(
            self.spark, f"{self.root}/tables", table, f"{self.root}/progress"
        )

    def follow(self, live_table: live_tables.LiveTable):
        stream = self.stream(live_table.source)
        live_table.start(
            stream, self.tables, f"{self.root}/progress"
        ).awaitTermination()
        return live_table.read(self.tables)

    def load(self) -> None:
        stream = self.stream(t.BRONZE)
        loading.start_star_load(
            stream, self.warehouse, f"{self.root}/progress"
        ).awaitTermination()


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path / "feed")


def test_quality_monitor_matches_reference_sql(spark, data_dir, duck):
    assert_matches(
        queries.stream_quality_windows(spark, data_dir), duck.sql(sql.DAILY_QUALITY)
    )


@pytest.mark.parametrize(
    "live", live_tables.LIVE_TABLES, ids=lambda live: live.table.name
)
def test_result_is_unaffected_by_batching_replay_and_compaction(
    spark, feed, tmp_path, live
):
    tables = awkward.tables()
    baseline = StreamHarness(spark, tmp_path / "at once")
    rows = tables[live.source]
    for harness in (feed, baseline):
        harness.send(t.PRODUCTS, tables[t.PRODUCTS])
    baseline.send(live.source, rows)

    feed.send(live.source, rows[::2])
    feed.follow(live)
    feed.send(live.source, rows[1::2])
    with stopping_at(live.table, after_writing=True):
        feed.follow(live)
    live.compact(feed.tables)

    expected = baseline.follow(live).collect()
    assert expected
    assert_same_rows(feed.follow(live).collect(), expected)


@pytest.mark.parametrize("death", ["before it was named", "without its marker"])
def test_stream_skips_uncommitted_write(feed, monkeypatch, death):
    if death == "before it was named":
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "rename", lambda *_: None)
            feed.send(t.FACTS, [make_fact(1)])
    else:
        feed.send(t.FACTS, [make_fact(1)])
        next(feed.root.rglob("_SUCCESS")).unlink()
    assert feed.follow(live_tables.CustomerLoyalty()).isEmpty()
    feed.send(t.FACTS, [make_fact(1)])

    assert values(feed.follow(live_tables.CustomerLoyalty()), "total_orders") == [1]


def test_new_stream_starts_from_current_snapshot_and_skips_later_rewrites(spark, feed):
    def get_orders_and_spend():
        return values(
            feed.follow(live_tables.CustomerLoyalty()), "total_orders", "total_spend"
        )

    write_tables(feed.root / "tables", {t.FACTS: [make_fact(9, amount=9_000.0)]})
    feed.send(t.FACTS, [make_fact(8, amount=8_000.0)])
    february_fact = make_fact(2, transaction_date=date(2024, 2, 1))
    feed.tables.replace(
        t.FACTS, make_dataframe(spark, t.FACTS, [make_fact(1), february_fact])
    )
    feed.send(t.FACTS, [make_fact(3)])
    feed.tables.revise_months(
        t.FACTS, ["2024-01"], lambda df: df.replace(10.0, 1.0, "amount")
    )
    assert get_orders_and_spend() == [(3, 12.0)]

    feed.send(t.FACTS, [make_fact(4)])
    feed.tables.compact(t.FACTS)
    assert get_orders_and_spend() == [(4, 22.0)]


def test_running_stream_consolidates_its_output(feed, monkeypatch):
    monkeypatch.setattr(parquet_store, "MERGED_AT_ONCE", 3)
    for day in (6, 9, 7):
        feed.send(t.BRONZE, [make_sale(1, date=f"2024-01-0{day}", amount=str(day))])
        feed.follow(live_tables.LatestVersions())

    assert values(feed.tables.read(t.LATEST_TRANSACTIONS), "amount", "rows_seen") == [
        (9.0, 3)
    ]


def test_late_arriving_older_version_does_not_overwrite_latest(feed):
    feed.send(t.BRONZE, [make_sale(1, date="2024-01-07", amount="2"), make_sale(None)])
    feed.follow(live_tables.LatestVersions())
    feed.send(
        t.BRONZE, [make_sale(1, amount="1", ingestion_time=datetime(2024, 6, 1))] * 2
    )

    latest_df = feed.follow(live_tables.LatestVersions())
    assert values(latest_df, "transaction_id", "amount", "rows_seen") == [(1, 2.0, 3)]


def test_batch_writes_only_changed_customers(feed):
    feed.send(
        t.FACTS, [make_fact(1), make_fact(2), make_fact(3, customer_key=2, amount=None)]
    )
    feed.follow(live_tables.CustomerLoyalty())
    feed.send(t.FACTS, [make_fact(4, transaction_date=date(2020, 1, 1))])

    assert values(
        feed.follow(live_tables.CustomerLoyalty()), *t.CUSTOMER_LOYALTY.columns
    ) == [
        (1, 3, 30.0, date(2024, 1, 5), "Regular"),
        (2, 1, None, date(2024, 1, 5), "At Risk"),
    ]
    assert values(feed.tables.read(t.CUSTOMER_LOYALTY), "customer_key") == [1, 1, 2]


def test_category_sales_picks_up_newly_added_products(feed):
    for key, category in enumerate(("Books", "Toys"), 1):
        feed.send(t.PRODUCTS, [make_sale(product_key=key, product_category=category)])
        feed.send(t.FACTS, [make_fact(product_key=key), make_fact(product_key=1)])
        totals_df = feed.follow(live_tables.CategorySales())

    assert values(totals_df, "product_category", "total_sales") == [
        ("Books", 60.0),
        ("Toys", 20.0),
    ]


def test_star_load_keeps_first_valid_version_and_quarantines_rejects_once(feed):
    feed.send(t.BRONZE, [make_sale(1, amount="5"), make_sale(2, ratings=None)])
    feed.load()
    feed.send(
        t.BRONZE, [make_sale(1, amount="7"), make_sale(2, amount=None, customer_id=1)]
    )
    with stopping_at(t.FACTS, after_writing=True):
        feed.load()
    feed.load()

    facts = values(
        feed.tables.read(t.FACTS), "transaction_id", "customer_key", "amount"
    )
    assert facts == [(1, 1, 5.0), (2, 2, 7.0)]
    assert values(
        feed.warehouse.quarantine.read(t.QUARANTINED_ROWS), "transaction_id"
    ) == [2]
    assert feed.tables.read(t.QUALITY_REPORT).count() == 20


def test_files_are_ingested_exactly_once_regardless_of_age(feed, tmp_path):
    def write_sales_file(transaction_id: int, year: int) -> str:
        name = f"retail_20260101_00000{transaction_id}.csv"
        write_landing_file(
            tmp_path / "inbox",
            name,
            make_csv_text([make_sale(transaction_id)]),
            datetime(year, 1, 1),
        )
        return name

    def ingest() -> None:
        landing_dir = f"{tmp_path}/inbox"
        checkpoint_dir = f"{tmp_path}/progress"
        loading.start_ingestion(
            landing_dir, feed.warehouse, checkpoint_dir
        ).awaitTermination()

    log_entries = [
        (write_sales_file(1, 2026), "OK"),
        (write_sales_file(2, 2026), "Invalid filename"),
    ]
    feed.send(
        t.INGESTION_LOG,
        [{"source_file": name, "message": message} for name, message in log_entries],
    )
    write_landing_file(
        tmp_path / "inbox",
        "my sales+[1%].csv",
        make_csv_text([make_sale(9)]),
        datetime(2026, 1, 1),
    )
    with stopping_at(t.INGESTION_LOG):
        ingest()
    ingest()
    write_sales_file(3, 2001)
    ingest()

    assert values(feed.tables.read(t.BRONZE), "transaction_id") == [2, 3]
    quarantined_df = feed.warehouse.quarantine.read(t.QUARANTINED_FILES)
    assert values(quarantined_df, "source_file") == ["my sales+[1%].csv"]

"""Tests for jobs that maintain the star schema and its derived tables."""

from datetime import date, datetime, timedelta

from tests.building import make_customer, make_fact, make_dataframe, make_sale, values
from tests.comparing import assert_matches, connect, parametrize_queries
from tests.failing import stopping_at
from tillhouse.plans import maintenance, publishing, queries, retention, sql
from tillhouse.sources.warehouse import Star, Warehouse
from tillhouse.tables import (
    BRONZE,
    CUSTOMERS,
    DAILY_SALES,
    FACTS,
    ARCHIVED_LOADS,
    SHIPPING,
    STAR_TABLES,
)


@parametrize_queries(
    {
        queries.merge_status_updates: sql.MERGED_STATUSES,
        queries.refresh_customer_attributes: sql.REFRESHED_CUSTOMERS,
        queries.repair_date_keys: sql.REPAIRED_DATE_KEYS,
        queries.repair_bronze_loads: sql.DEDUPLICATED_LOADS,
        queries.merge_spelling_variants: sql.KEYS_WITH_VARIANTS_MERGED,
        queries.erase_inactive_customers: sql.DETAILS_AFTER_ERASURE,
        queries.customer_history: sql.CUSTOMER_VERSIONS,
        queries.refresh_daily_sales: sql.DAILY_SUMMARY,
        queries.export_flat_sales: sql.FLAT_SALES,
    }
)
def test_job_matches_reference_sql(spark, data_dir, duck, query, statement):
    assert_matches(query(spark, data_dir), duck.sql(statement))


def test_updates_are_idempotent_and_preserve_other_columns(spark, awkward_dir):
    tables = Warehouse.trial(spark, awkward_dir, BRONZE, *STAR_TABLES).tables
    jobs = (
        maintenance.merge_statuses,
        maintenance.refresh_customers,
        maintenance.repair_date_keys,
    )
    for job in jobs:
        assert not job(tables).isEmpty()
        assert job(tables).isEmpty()

    duck = connect(awkward_dir)
    for table, updated_columns in {
        FACTS: ["order_status", "date_id"],
        CUSTOMERS: ["address", "city", "state", "country", "customer_segment"],
    }.items():
        expected = duck.sql(
            f"SELECT * EXCLUDE ({', '.join(updated_columns)}) FROM {table.name}"
        )
        assert_matches(tables.read(table).drop(*updated_columns), expected)


def test_status_update_rewrites_only_affected_month_partition(
    spark, warehouse, tmp_path
):
    def merge_and_get_written_partitions(transaction_id: int) -> set[str]:
        tables.append(
            BRONZE,
            make_dataframe(
                spark, BRONZE, [make_sale(transaction_id, order_status="Returned")]
            ),
        )
        files_before = set(tmp_path.rglob("*.parquet"))
        maintenance.merge_statuses(tables)
        assert files_before <= (files_after := set(tmp_path.rglob("*.parquet")))
        return {
            file.parent.name.partition("=")[2] for file in files_after - files_before
        }

    tables = warehouse.tables
    days = [date(2024, 1, 5), date(2024, 1, 6), date(2024, 2, 1), None]
    facts = [
        make_fact(transaction_id, transaction_date=day)
        for transaction_id, day in enumerate(days)
    ]
    tables.append(FACTS, make_dataframe(spark, FACTS, facts))
    assert merge_and_get_written_partitions(0) == {"2024-01"}
    tables.append(FACTS, make_dataframe(spark, FACTS, [make_fact(4)]))
    assert merge_and_get_written_partitions(3) == {"undated"}
    assert merge_and_get_written_partitions(4) == {"2024-01"}

    statuses = ["Returned", "Delivered", "Delivered", "Returned", "Returned"]
    assert values(tables.read(FACTS), "transaction_id", "order_status") == [
        *enumerate(statuses)
    ]
    assert len(tables.superseded(FACTS)) == 4


def test_bronze_repair_keeps_largest_load_per_file_after_failure(spark, warehouse):
    loads = [("a", 1), ("a", 1), ("a", 2), ("b", 1), ("b", 2), ("c", 3)]
    rows = [
        make_sale(source_file=name, ingestion_time=datetime(2024, 1, day))
        for name, day in loads
    ]
    tables = warehouse.tables
    tables.append(BRONZE, make_dataframe(spark, BRONZE, rows))
    with stopping_at(ARCHIVED_LOADS, after_writing=True):
        maintenance.repair_bronze_loads(tables)
    maintenance.repair_bronze_loads(tables)
    maintenance.repair_bronze_loads(tables)

    retained, archived = (
        [
            (name, ingested_at.day)
            for name, ingested_at in values(
                tables.read(table), "source_file", "ingestion_time"
            )
        ]
        for table in (BRONZE, ARCHIVED_LOADS)
    )
    assert (retained, archived) == (
        [("a", 1), ("a", 1), ("b", 2), ("c", 3)],
        [("a", 2), ("b", 1)],
    )


def test_spelling_variants_merge_into_smallest_key_idempotently(
    spark, warehouse, tmp_path
):
    tables = warehouse.tables
    methods = enumerate(["express ", "Express", "Éxpress", "éxpress"], 1)
    tables.append(SHIPPING, spark.createDataFrame(list(methods), SHIPPING.ddl))
    facts = [
        make_fact(transaction_id, shipping_id=key)
        for transaction_id, key in enumerate([1, 2, 4, 9, None])
    ]
    tables.append(FACTS, make_dataframe(spark, FACTS, facts))
    maintenance.merge_spelling_variants(tables)
    paths_before = sorted(tmp_path.rglob("*"))
    maintenance.merge_spelling_variants(tables)

    assert values(tables.read(FACTS), "shipping_id") == [None, 1, 1, 4, 9]
    assert values(tables.read(SHIPPING), "shipping_method") == [
        "express ",
        "Éxpress",
        "éxpress",
    ]
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_pii_is_erased_unless_customer_is_active_in_bronze_or_facts(
    spark, warehouse, tmp_path
):
    tables = warehouse.tables
    recent_time = datetime(2024, 1, 16)
    rows = [
        make_sale(transaction_id, customer_id=customer_id)
        for transaction_id, customer_id in enumerate([1, 2, 3, None])
    ]
    rows += [
        make_sale(4, customer_id=customer_id, ingestion_time=recent_time)
        for customer_id in (1, None)
    ]
    tables.append(BRONZE, make_dataframe(spark, BRONZE, rows))
    tables.append(
        CUSTOMERS,
        make_dataframe(spark, CUSTOMERS, [make_customer(key) for key in (1, 2, 3, 4)]),
    )
    tables.append(
        FACTS,
        make_dataframe(
            spark, FACTS, [make_fact(customer_key=2, processing_timestamp=recent_time)]
        ),
    )
    retention.erase_inactive_customer_pii(tables, timedelta(days=10))
    paths_before = sorted(tmp_path.rglob("*"))
    retention.erase_inactive_customer_pii(tables, timedelta(days=10))

    erased_df = tables.read(BRONZE).filter(
        "coalesce(name, email, phone, address) IS NULL"
    )
    assert values(erased_df, "transaction_id", "city") == [
        (2, "Northby"),
        (3, "Northby"),
    ]
    assert values(
        tables.read(CUSTOMERS).filter("email = 'unknown'"), "customer_key"
    ) == [3, 4]
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_daily_summary_counts_late_arriving_fact_once(spark, warehouse):
    def refresh_summary(*facts: dict) -> list:
        maintenance.refresh_daily_sales(
            make_dataframe(spark, FACTS, facts), warehouse.tables
        )
        summary_df = warehouse.tables.read(DAILY_SALES)
        return values(summary_df, "order_count", "new_orders", "total_sales")

    first_fact = make_fact(1, total_amount=None)
    late_fact = make_fact(2, processing_timestamp=datetime(2024, 4, 1))
    undated_fact = make_fact(
        3, transaction_date=None, processing_timestamp=datetime(2024, 5, 1)
    )

    assert refresh_summary(first_fact) == [(1, 1, None)]
    assert (
        refresh_summary(first_fact, late_fact)
        == refresh_summary(first_fact, late_fact)
        == [(2, 1, 20.0)]
    )
    assert refresh_summary(first_fact, late_fact, undated_fact) == [(2, 0, 20.0)]
    assert values(warehouse.tables.read(DAILY_SALES), "transaction_date") == [
        date(2024, 1, 5)
    ]


def test_export_is_partitioned_by_year_and_month(spark, awkward_dir, tmp_path):
    exported_df = publishing.export_flat_sales(
        Star.in_folder(spark, awkward_dir), f"{tmp_path}/flat"
    )

    assert (tmp_path / "flat/year=2022/month=1").is_dir()
    assert not exported_df.filter("year IS NULL").isEmpty()

"""Tests for the bronze-to-star-schema load, end to end and step by step."""

import csv
import json
import re
from datetime import datetime
from pathlib import Path

from tests.building import make_dataframe, make_sale, values, write_tables
from tests.comparing import (
    assert_matches,
    assert_same_rows,
    connect,
    parametrize_queries,
)
from tests.failing import stopping_at
from tillhouse import tables as t
from tillhouse.plans import queries, sql
from tillhouse.plans.star_load import load_star, readmit_rejects
from tillhouse.sources.warehouse import Warehouse

LATER = datetime(2024, 2, 1)


@parametrize_queries(
    {
        queries.quarantine_rows: sql.REJECTED_ROWS,
        queries.upsert_customer_dim: sql.CUSTOMERS_AFTER_LOAD,
        queries.upsert_product_dim: sql.PRODUCTS_AFTER_LOAD,
        queries.upsert_payment_dim: sql.PAYMENTS_AFTER_LOAD,
        queries.upsert_shipping_dim: sql.SHIPPING_AFTER_LOAD,
        queries.extend_date_dim: sql.DATES_AFTER_LOAD,
        queries.bronze_to_silver: sql.FACTS_AFTER_LOAD,
        queries.warehouse_first_load: sql.FACTS_AFTER_FIRST_LOAD,
    }
)
def test_output_table_matches_reference_sql(spark, data_dir, duck, query, statement):
    assert_matches(
        query(spark, data_dir).drop("processing_timestamp"), duck.sql(statement)
    )


def test_error_rows_store_full_row_as_json(spark, data_dir, duck):
    def parse_error_row(transaction_id, row_json, reason) -> list:
        row = json.loads(row_json)
        assert None not in row.values() and "transaction_id" not in row
        for name in row.keys() & {"ingestion_time", "transaction_ts"}:
            row[name] = datetime.fromisoformat(row[name])
        return [
            transaction_id,
            *[row.get(name) for name in list(t.CLEAN_COLUMNS)[1:]],
            reason,
        ]

    errors = [
        parse_error_row(*row) for row in queries.error_rows(spark, data_dir).collect()
    ]
    assert_same_rows(errors, duck.sql(sql.ERROR_ROW_CONTENTS).fetchall())


def test_load_is_idempotent_after_repeated_failures(spark, awkward_dir):
    warehouse = Warehouse.trial(spark, awkward_dir, t.BRONZE, *t.STAR_TABLES)
    for table in (t.PAYMENTS, t.FACTS, t.QUALITY_REPORT):
        with stopping_at(table):
            load_star(warehouse)
    load_star(warehouse)
    load_star(warehouse)

    duck = connect(awkward_dir)
    read = warehouse.tables.read
    for table, statement in {
        t.FACTS: sql.FACTS_AFTER_LOAD,
        t.CUSTOMERS: sql.CUSTOMERS_AFTER_LOAD,
        t.PRODUCTS: sql.PRODUCTS_AFTER_LOAD,
        t.PAYMENTS: sql.PAYMENTS_AFTER_LOAD,
        t.SHIPPING: sql.SHIPPING_AFTER_LOAD,
        t.DATES: sql.DATES_AFTER_LOAD,
        t.QUALITY_REPORT: sql.QUALITY_METRICS,
    }.items():
        assert_matches(read(table).drop("processing_timestamp"), duck.sql(statement))
    assert_matches(
        warehouse.quarantine.read(t.QUARANTINED_ROWS), duck.sql(sql.REJECTED_ROWS)
    )
    errors_df = read(t.DUPLICATE_ERRORS).union(read(t.MISSING_ID_ERRORS))
    assert errors_df.count() == len(duck.sql(sql.ERROR_ROW_CONTENTS).fetchall())


def load(warehouse: Warehouse, *rows: dict) -> None:
    warehouse.tables.append(t.BRONZE, make_dataframe(warehouse.spark, t.BRONZE, rows))
    load_star(warehouse)


def test_incremental_load_adds_only_new_rows(warehouse):
    load(
        warehouse,
        make_sale(1),
        make_sale(1),
        make_sale(None),
        make_sale(2, ratings=None),
    )
    resent_sale = make_sale(1, order_status="Returned", ingestion_time=LATER)
    load(
        warehouse,
        resent_sale,
        make_sale(None),
        make_sale(3, customer_id=1, ingestion_time=LATER),
    )

    read = warehouse.tables.read
    quarantined_df = warehouse.quarantine.read(t.QUARANTINED_ROWS)
    assert values(read(t.FACTS), "transaction_id", "customer_key", "order_status") == [
        (1, 1, "Delivered"),
        (3, 2, "Delivered"),
    ]
    assert values(quarantined_df, "transaction_id", "error_reason") == [
        *[(None, "mandatory_null")] * 2,
        *[(1, "duplicate_transaction")] * 2,
        (2, "invalid_ratings"),
    ]
    assert read(t.DUPLICATE_ERRORS).count() == read(t.MISSING_ID_ERRORS).count() == 2
    assert read(t.QUALITY_REPORT).count() == 20


def test_superseded_reject_keeps_only_latest_error_reason(warehouse):
    load(warehouse, make_sale(1, ratings=None), make_sale(2))
    load(warehouse, make_sale(1, date="2024-01-09", ingestion_time=LATER))

    quarantined_df = warehouse.quarantine.read(t.QUARANTINED_ROWS)
    assert values(quarantined_df, "transaction_id", "error_reason") == [
        (1, "duplicate_transaction")
    ]
    assert values(warehouse.tables.read(t.FACTS), "transaction_id") == [1, 2]


def test_readmit_rejects_is_noop_without_repairable_rows(warehouse, tmp_path):
    load(warehouse, make_sale(1), make_sale(2, ratings=None))
    paths_before = sorted(tmp_path.rglob("*"))
    readmit_rejects(warehouse)

    assert sorted(tmp_path.rglob("*")) == paths_before


def test_load_writes_one_csv_report_and_partitions_quarantine_by_reason(
    warehouse, tmp_path
):
    load(
        warehouse, make_sale(1), make_sale(1), make_sale(None), make_sale(2, gender="X")
    )

    [report_path] = Path(warehouse.report_dir).iterdir()
    assert re.fullmatch(r"dq_\d{8}_\d{6}_\d+\.csv", report_path.name)
    [part_file] = report_path.glob("*.csv")
    lines = list(csv.reader(part_file.read_text().splitlines()))
    assert lines[:3] == [
        ["metric_name", "metric_value"],
        ["rows_total", "2"],
        ["rows_final", "1"],
    ]
    assert len(lines) == 11
    reasons = {path.name.partition("=")[2] for path in tmp_path.rglob("error_reason=*")}
    assert reasons == {"duplicate_transaction", "mandatory_null", "invalid_gender"}


def test_foreign_key_is_null_when_bronze_lacks_dimension_columns(spark, tmp_path):
    schema = {
        name: dtype
        for name, dtype in t.BRONZE.columns.items()
        if name != "shipping_method"
    }
    write_tables(tmp_path / "tables", {t.Table(t.BRONZE.name, schema): [make_sale(1)]})
    warehouse = Warehouse.at(spark, str(tmp_path))
    load_star(warehouse)

    assert values(warehouse.tables.read(t.FACTS), "payment_id", "shipping_id") == [
        (1, None)
    ]
    assert not warehouse.tables.exists(t.SHIPPING)


def test_repaired_rejects_are_loaded_exactly_once(warehouse):
    misspelled_sale = make_sale(
        2, customer_id=8, payment_method="paypal ", gender="MALE"
    )
    load(
        warehouse,
        make_sale(1),
        misspelled_sale,
        make_sale(3, gender="male", ratings=None),
    )
    readmit_rejects(warehouse)
    readmit_rejects(warehouse)

    read = warehouse.tables.read
    assert values(read(t.FACTS), "transaction_id", "payment_id") == [(1, 1), (2, 2)]
    assert values(read(t.PAYMENTS), "payment_id", "payment_method") == [
        (1, "Cash"),
        (2, "PayPal"),
    ]
    assert values(read(t.CUSTOMERS), "customer_id", "gender") == [
        ("7", "Female"),
        ("8", "Male"),
    ]

"""Builders for small test tables and files. All people and contact details are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.tables import SOURCE_COLUMNS, Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_sale(transaction_id: int | None = 1, **changes) -> dict:
    """Build a bronze row from valid defaults, overridden by ``changes``."""
    return {
        "transaction_id": transaction_id,
        "customer_id": 7,
        "name": "Ada Example",
        "email": "ada@shop.example",
        "phone": "5550100000",
        "address": "1 Mill Road",
        "city": "Northby",
        "state": "North",
        "zipcode": "123456",
        "country": "Utopia",
        "age": 30,
        "gender": "Female",
        "income": "High",
        "customer_segment": "Regular",
        "date": "2024-01-05",
        "year": 2024,
        "month": 1,
        "time": "10:11:12",
        "total_purchases": 2,
        "amount": "10",
        "total_amount": "20",
        "product_category": "Books",
        "product_brand": "Quill",
        "product_type": "Novel",
        "feedback": "Good",
        "shipping_method": "Standard",
        "payment_method": "Cash",
        "order_status": "Delivered",
        "ratings": 4,
        "products": "Atlas",
        "source_file": "retail_20240106_000000.csv",
        "ingestion_time": datetime(2024, 1, 6),
        **changes,
    }


def make_fact(transaction_id: int = 1, **changes) -> dict:
    """Build a fact row with all keys defaulting to 1, overridden by ``changes``."""
    return {
        "transaction_id": transaction_id,
        "transaction_date": date(2024, 1, 5),
        **dict.fromkeys(
            ("date_id", "customer_key", "product_key", "payment_id", "shipping_id"), 1
        ),
        "amount": 10.0,
        "total_amount": 20.0,
        "total_purchases": 2,
        "order_status": "Delivered",
        "ratings": 4,
        "feedback": "Good",
        "processing_timestamp": datetime(2024, 1, 6),
        **changes,
    }


def make_customer(key: int = 1, **changes) -> dict:
    """Build a customer dimension row with contact details unique to ``key``."""
    contact = {
        "email": f"c{key}@shop.example",
        "phone": f"555{key:07d}",
        "address": f"{key} Mill Road",
    }
    return make_sale(
        **{"customer_key": key, "customer_id": str(key), **contact, **changes}
    )


def make_arrow_table(table: Table, rows: Sequence[Mapping]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, table: Table, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_tables(
    folder: Path, tables: Mapping[Table, Sequence[Mapping]], files: int = 1
) -> str:
    """Write each table as plain Parquet, splitting its rows round-robin into ``files`` files."""
    for table, rows in tables.items():
        table_dir = folder / f"{table.name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(files):
            pq.write_table(
                make_arrow_table(table, rows[part::files]),
                table_dir / f"{part}.parquet",
            )
    return str(folder)


def make_csv_text(
    rows: Sequence[Mapping], columns: Sequence[str] = tuple(SOURCE_COLUMNS)
) -> str:
    """Serialize ``rows`` in the source CSV format, with ``columns`` as the header."""

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '\\"') + '"' if "," in text or '"' in text else text
        )

    records = [[row.get(name.strip().lower()) for name in columns] for row in rows]
    return "".join(
        ",".join(map(format_field, line)) + "\n" for line in (columns, *records)
    )


def write_landing_file(
    folder: Path, name: str, content: str | bytes, modified_at: datetime
) -> None:
    """Write a file to a landing folder and set its mtime to ``modified_at`` (UTC)."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(
        content.encode() if isinstance(content, str) else content
    )
    mtime_ns = (modified_at - datetime(1970, 1, 1)) // timedelta(microseconds=1) * 1_000
    os.utime(folder / name, ns=(mtime_ns, mtime_ns))


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted ascending with nulls first."""
    sorted_rows = df.select(*columns).orderBy(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in sorted_rows]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)

"""Names and schemas of the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema, given as an ordered mapping of column name to Spark type.

    ``folders_by`` lists the partition columns for file-based storage.
    ``months_by`` names the date column used to partition and rewrite those files by month.
    If ``columns_vary`` is set, a table written by another system is read with its actual schema.
    """

    name: str
    columns: Mapping[str, str]
    folders_by: tuple[str, ...] = ()
    months_by: str | None = None
    columns_vary: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())


def string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


# Expected schema of the shops' source files, in the usual column order.
SOURCE_COLUMNS = {
    "transaction_id": "bigint",
    "customer_id": "bigint",
    "name": "string",
    "email": "string",
    "phone": "string",
    "address": "string",
    "city": "string",
    "state": "string",
    "zipcode": "string",
    "country": "string",
    "age": "int",
    "gender": "string",
    "income": "string",
    "customer_segment": "string",
    "date": "string",
    "year": "int",
    "month": "int",
    "time": "string",
    "total_purchases": "int",
    "amount": "string",
    "total_amount": "string",
    "product_category": "string",
    "product_brand": "string",
    "product_type": "string",
    "feedback": "string",
    "shipping_method": "string",
    "payment_method": "string",
    "order_status": "string",
    "ratings": "int",
    "products": "string",
}

PRODUCT_COLUMNS = ("products", "product_category", "product_brand", "product_type")

# Ingestion

FILE_ARCHIVE = Table(
    "landing_files",
    {"file_name": "string", "modified_at": "timestamp_ntz", "content": "string"},
)

BRONZE = Table(
    "bronze_retail",
    {**SOURCE_COLUMNS, "source_file": "string", "ingestion_time": "timestamp_ntz"},
    columns_vary=True,
)

ARCHIVED_LOADS = Table("bronze_set_aside", BRONZE.columns)

INGESTION_STATE = Table(
    "ingestion_state", {"last_ingestion_time": "timestamp_ntz", "file_name": "string"}
)

INGESTION_LOG = Table(
    "ingestion_log",
    {
        "source_file": "string",
        "rows_read": "int",
        "rows_written": "int",
        "errors": "int",
        "message": "string",
    },
)

INGESTION_MANIFEST = Table(
    "ingestion_manifest",
    {
        "batch": "string",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "ingestion_time": "timestamp_ntz",
    },
)

QUARANTINED_FILES = Table(
    "files",
    {
        "source_file": "string",
        "reason": "string",
        "column_names": "array<string>",
        "field_values": "array<string>",
    },
    folders_by=("reason",),
)

# Rejected rows and data quality

CLEAN_COLUMNS = {
    **BRONZE.columns,
    "customer_id": "string",
    "amount": "double",
    "date_raw": "string",
    "transaction_ts": "timestamp_ntz",
    "date_id": "int",
}

QUARANTINED_ROWS = Table(
    "rows", {**CLEAN_COLUMNS, "error_reason": "string"}, folders_by=("error_reason",)
)

_ERROR_COLUMNS = {
    "transaction_id": "bigint",
    "row_json": "string",
    "error_reason": "string",
}
DUPLICATE_ERRORS = Table("error_duplicates", _ERROR_COLUMNS)
MISSING_ID_ERRORS = Table("silver_errors", _ERROR_COLUMNS)

QUALITY_REPORT = Table("dq_report", string_columns("metric_name", "metric_value"))

# Star schema

FACTS = Table(
    "silver_retail",
    {
        "transaction_id": "bigint",
        "transaction_date": "date",
        "date_id": "bigint",
        "customer_key": "bigint",
        "product_key": "bigint",
        "payment_id": "bigint",
        "shipping_id": "bigint",
        "amount": "double",
        "total_amount": "double",
        "total_purchases": "int",
        "order_status": "string",
        "ratings": "int",
        "feedback": "string",
        "processing_timestamp": "timestamp_ntz",
    },
    months_by="transaction_date",
)

CUSTOMERS = Table(
    "silver_customer",
    {
        "customer_key": "bigint",
        **string_columns("customer_id", "name", "email", "address", "phone"),
        **string_columns("city", "state", "zipcode", "country"),
        "age": "int",
        **string_columns("gender", "income", "customer_segment"),
    },
)

TILL_ACCOUNTS = Table(
    "till_customers",
    {
        "customer_key": "bigint",
        **string_columns("customer_id", "name", "email", "address", "phone", "zipcode"),
    },
)

PRODUCTS = Table(
    "silver_product", {"product_key": "bigint", **string_columns(*PRODUCT_COLUMNS)}
)

PAYMENTS = Table(
    "silver_payment",
    {"payment_id": "bigint", **string_columns("payment_method", "order_status")},
)

SHIPPING = Table(
    "silver_shipping", {"shipping_id": "bigint", "shipping_method": "string"}
)

DATES = Table(
    "silver_date",
    {
        "date_key": "bigint",
        "date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "day_of_week": "int",
    },
)

STAR_TABLES = (FACTS, CUSTOMERS, PRODUCTS, PAYMENTS, SHIPPING, DATES)

# Tables appended to by each ingestion run and each star schema load, respectively.
INGESTED_TABLES = (BRONZE, INGESTION_STATE, INGESTION_LOG, INGESTION_MANIFEST)
LOADED_TABLES = (DUPLICATE_ERRORS, MISSING_ID_ERRORS, QUALITY_REPORT, *STAR_TABLES)

# Tables derived by maintenance jobs

CUSTOMER_HISTORY = Table(
    "customer_history",
    {
        "customer_id": "bigint",
        "version": "int",
        **string_columns("address", "city", "customer_segment"),
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
)

DAILY_SALES = Table(
    "daily_sales",
    {
        "transaction_date": "date",
        "order_count": "bigint",
        "new_orders": "bigint",
        "total_sales": "double",
        "loaded_through": "timestamp_ntz",
    },
)

# Tables maintained by streaming jobs

LATEST_TRANSACTIONS = Table(
    "latest_transactions", {**CLEAN_COLUMNS, "rows_seen": "bigint"}
)

DAILY_QUALITY = Table(
    "daily_quality",
    {
        "ingestion_day": "date",
        "row_count": "bigint",
        "null_ids": "bigint",
        "null_customers": "bigint",
        "bad_ratings": "bigint",
        "bad_ages": "bigint",
        "flawed_rows": "bigint",
        "alert": "boolean",
    },
)

CATEGORY_SALES = Table(
    "category_sales",
    {
        "transaction_date": "date",
        "product_category": "string",
        "order_count": "bigint",
        "total_sales": "double",
    },
)

CUSTOMER_LOYALTY = Table(
    "customer_loyalty",
    {
        "customer_key": "bigint",
        "total_orders": "bigint",
        "total_spend": "double",
        "last_purchase": "date",
        "loyalty_segment": "string",
    },
)

"""Dry runs of the warehouse jobs on a directory of Parquet tables.

Each run performs all of its job's writes in scratch storage and reads its result back from there.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_now
from tillhouse.operators import dimensions, screening
from tillhouse.operators.cleaning import clean
from tillhouse.operators.silver import to_silver
from tillhouse.operators.updates import REFRESHED_ATTRIBUTES
from tillhouse.plans import maintenance, publishing, retention, star_load
from tillhouse.sources.parquet_store import read_table
from tillhouse.sources.warehouse import Star, Warehouse
from tillhouse.tables import (
    BRONZE,
    CUSTOMER_HISTORY,
    CUSTOMERS,
    DAILY_SALES,
    DATES,
    FACTS,
    QUALITY_REPORT,
    QUARANTINED_ROWS,
    STAR_TABLES,
    string_columns,
)
from tillhouse.toolkit.columns import conform_to_schema, union_all
from tillhouse.toolkit.scratch import materialize, scratch_folder


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze into the existing star schema and return the fact table."""
    warehouse = Warehouse.trial(spark, data_dir, BRONZE, *STAR_TABLES)
    star_load.load_star(warehouse)
    return warehouse.tables.read(FACTS)


def warehouse_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load from bronze into a new star schema and return the fact table."""
    warehouse = Warehouse.trial(spark, data_dir, BRONZE)
    star_load.load_star(warehouse)
    return warehouse.tables.read(FACTS)


def error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both error tables: superseded versions and null transaction ids."""
    tables = Warehouse.trial(spark, data_dir).tables
    validated = screening.validate_rows(clean(read_table(spark, data_dir, BRONZE)))
    errors = validated.filter(F.col("error_reason").isin(*star_load.ERROR_TABLES))
    star_load.write_error_tables(materialize(errors, "errors"), tables)
    return union_all(tables.read(table) for table in star_load.ERROR_TABLES.values())


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all rejected rows and return them in full with their error reasons."""
    quarantine = Warehouse.trial(spark, data_dir).quarantine
    validated = screening.validate_rows(clean(read_table(spark, data_dir, BRONZE)))
    quarantine.append(QUARANTINED_ROWS, screening.filter_rejected(validated))
    return quarantine.read(QUARANTINED_ROWS)


def _extend_dimension(
    spark: SparkSession, data_dir: str, dimension: dimensions.Dimension
) -> DataFrame:
    """Return the dimension with new members added. Skips imputation: no dimension uses amounts."""
    tables = Warehouse.trial(spark, data_dir, BRONZE, dimension.table).tables
    accepted = screening.filter_accepted(
        screening.validate_latest(clean(tables.read(BRONZE)))
    )
    star_load.grow_dimension(dimension, to_silver(accepted, utc_now()), tables)
    return tables.read(dimension.table)


def upsert_customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after inserting new customers from bronze."""
    return _extend_dimension(spark, data_dir, dimensions.CUSTOMER)


def upsert_product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after inserting new products from bronze."""
    return _extend_dimension(spark, data_dir, dimensions.PRODUCT)


def upsert_payment_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment dimension after inserting new (method, status) pairs from bronze."""
    return _extend_dimension(spark, data_dir, dimensions.PAYMENT)


def upsert_shipping_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipping dimension after inserting new methods from bronze."""
    return _extend_dimension(spark, data_dir, dimensions.SHIPPING_METHOD)


def extend_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after extending it to cover bronze's transaction date range."""
    return _extend_dimension(spark, data_dir, dimensions.DATE)


def merge_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's status before and after merging re-ingested transactions."""
    tables = Warehouse.trial(spark, data_dir, BRONZE, FACTS).tables
    changes = maintenance.merge_statuses(tables)
    merged = tables.read(FACTS).join(changes, "transaction_id", "left")
    return merged.selectExpr(
        "transaction_id",
        "if(new IS NULL, order_status, old.order_status) AS previous_status",
        "order_status",
        "new IS NOT NULL AS changed",
    )


def refresh_customer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's refreshed address and segment with a ``changed`` flag."""
    tables = Warehouse.trial(spark, data_dir, BRONZE, CUSTOMERS).tables
    changes = maintenance.refresh_customers(tables)
    refreshed = tables.read(CUSTOMERS).join(changes, "customer_key", "left")
    return refreshed.selectExpr(
        "customer_key",
        "customer_id",
        *REFRESHED_ATTRIBUTES,
        "new IS NOT NULL AS changed",
    )


def repair_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous and corrected date key for each repaired fact."""
    changes = maintenance.repair_date_keys(
        Warehouse.trial(spark, data_dir, FACTS, DATES).tables
    )
    return changes.selectExpr(
        "transaction_id", "old.date_id AS previous_date_id", "new.date_id"
    )


def merge_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's foreign keys after loading bronze and merging spelling variants."""
    warehouse = Warehouse.trial(spark, data_dir, BRONZE, *STAR_TABLES)
    star_load.load_star(warehouse)
    changes = maintenance.merge_spelling_variants(warehouse.tables)
    merged = warehouse.tables.read(FACTS).join(changes, "transaction_id", "left")
    return merged.selectExpr(
        "transaction_id",
        "product_key",
        "payment_id",
        "shipping_id",
        "new IS NOT NULL AS changed",
    )


def repair_bronze_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after archiving duplicate and partial file loads."""
    tables = Warehouse.trial(spark, data_dir, BRONZE).tables
    maintenance.repair_bronze_loads(tables)
    return tables.read(BRONZE)


def erase_inactive_customers(
    spark: SparkSession, data_dir: str, days: int = 365
) -> DataFrame:
    """Return the PII columns of bronze and the customer dimension after the retention job."""
    tables = Warehouse.trial(spark, data_dir, BRONZE, FACTS, CUSTOMERS).tables
    columns = {
        **string_columns("table_name", "customer_id"),
        "transaction_id": "bigint",
        **string_columns(*retention.PERSONAL_COLUMNS),
        "erased": "boolean",
    }
    return union_all(
        conform_to_schema(rows.withColumn("table_name", F.lit(table.name)), columns)
        for table, rows in retention.erase_inactive_customer_pii(
            tables, timedelta(days)
        ).items()
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the customer address and segment history table."""
    tables = Warehouse.trial(spark, data_dir, BRONZE).tables
    maintenance.rebuild_customer_history(tables)
    return tables.read(CUSTOMER_HISTORY)


def refresh_daily_sales(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Build the daily summary as of ``days`` before the last load, then refresh it incrementally.

    ``new_orders`` shows which dates were affected by loads after that cutoff.
    """
    tables = Warehouse.trial(spark, data_dir).tables
    facts = read_table(spark, data_dir, FACTS)
    cutoff = facts.selectExpr(
        f"max(processing_timestamp) - INTERVAL {days} DAYS"
    ).scalar()
    maintenance.refresh_daily_sales(
        facts.filter(F.col("processing_timestamp") <= cutoff), tables
    )
    maintenance.refresh_daily_sales(facts, tables)
    return tables.read(DAILY_SALES).drop("loaded_through")


def export_flat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as one denormalized table, partitioned by year and month."""
    target = f"{scratch_folder(spark, 'export').path}/flat_sales"
    return publishing.export_flat_sales(Star.in_folder(spark, data_dir), target)


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the eighteen standard reports and return the row count of each."""
    target = Warehouse.trial(spark, data_dir).tables
    saved = publishing.save_reports(Star.in_folder(spark, data_dir), target)
    rows = union_all(
        target.read(table).selectExpr(f"'{table.name}' report") for table in saved
    )
    names = spark.range(1).select(F.explode(F.lit([table.name for table in saved])))
    # Add one placeholder row per report so that empty reports are listed too.
    return (
        rows.union(names).groupBy("report").agg((F.count("*") - 1).alias("row_count"))
    )

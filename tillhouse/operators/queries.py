"""Preview individual ingestion and load steps on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_now
from tillhouse.operators import screening
from tillhouse.operators.cleaning import clean, parse_order_dates
from tillhouse.operators.mending import REPAIRABLE_COLUMNS, repair_rows
from tillhouse.operators.rules import RULED_COLUMNS
from tillhouse.operators.silver import numeric_total, silver_from_bronze
from tillhouse.sources.parquet_store import ParquetStore, read_table
from tillhouse.tables import BRONZE, FACTS, FILE_ARCHIVE, INGESTION_STATE
from tillhouse.toolkit.scratch import materialize


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed order date for each bronze row."""
    dates = read_table(spark, data_dir, BRONZE).select("transaction_id", "date")
    return parse_order_dates(dates).drop("date")


def clean_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bronze rows with standardized values."""
    return clean(read_table(spark, data_dir, BRONZE))


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each transaction."""
    return screening.get_latest_versions(clean_bronze(spark, data_dir))


def apply_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failed rule, if any, for each transaction's latest version."""
    validated = screening.validate_latest(clean_bronze(spark, data_dir))
    return validated.select("transaction_id", "error_reason")


def mend_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions rejected only for case or spaces, with their repaired values."""
    validated = screening.validate_latest(clean_bronze(spark, data_dir))
    columns = ["transaction_id", "error_reason", "total_amount", *RULED_COLUMNS]
    violations = materialize(
        screening.filter_rule_violations(validated).select(columns), "rule-breakers"
    )
    total = numeric_total(violations).alias("total_amount")
    return repair_rows(violations).select(
        "transaction_id", "error_reason", *REPAIRABLE_COLUMNS, total
    )


def silver_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid transactions with numeric totals and imputed prices."""
    return silver_from_bronze(read_table(spark, data_dir, BRONZE), utc_now())

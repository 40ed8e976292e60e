"""Entry points for running audits against a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import arrivals, duplicates, files, prices, star, values
from tillhouse.sources.parquet_store import ParquetStore, read_table
from tillhouse.sources.warehouse import Star
from tillhouse.tables import BRONZE, FACTS, FILE_ARCHIVE, INGESTION_LOG, INGESTION_STATE


def copied_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed files that duplicate an older file's records."""
    return files.find_duplicate_files(read_table(spark, data_dir, FILE_ARCHIVE))


def order_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts, flagging anomalies against the same-weekday baseline."""
    return arrivals.check_daily_volumes(read_table(spark, data_dir, FACTS))


def late_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving orders and sales in the fact table by month."""
    return arrivals.summarize_late_arrivals(read_table(spark, data_dir, FACTS))


def dq_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per ingested file."""
    return files.summarize_quality_by_file(read_table(spark, data_dir, BRONZE))


def raw_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each business rule."""
    return values.count_rule_violations(read_table(spark, data_dir, BRONZE))


def date_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile order dates by format, including possible day/month swaps."""
    return values.profile_date_formats(read_table(spark, data_dir, BRONZE))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and approximate distinct counts and max length per source column."""
    return values.profile_columns(read_table(spark, data_dir, BRONZE))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns with conflicting values for each duplicate transaction."""
    return duplicates.find_duplicate_conflicts(read_table(spark, data_dir, BRONZE))


def clipped_category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's mean price, with and without outliers."""
    return prices.compute_sigma_clipped_means(read_table(spark, data_dir, BRONZE))


def unit_price_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts whose unit price is many times their product's baseline price."""
    return prices.find_price_outliers(read_table(spark, data_dir, FACTS))


def total_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts whose total does not match quantity times unit price."""
    return prices.find_total_mismatches(read_table(spark, data_dir, FACTS))


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned facts and unused or duplicate members per dimension."""
    return star.check_referential_integrity(Star.in_folder(spark, data_dir))

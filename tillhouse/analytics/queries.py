"""Analytics queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import affinity, estimates, loyalty, sales
from tillhouse.sources.warehouse import Star


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, distinct customers and sales by day, month, year and overall."""
    return sales.calendar_rollup(Star.in_folder(spark, data_dir))


def sales_trends_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per country with prior-month, prior-year and year-to-date figures."""
    return sales.country_trends(Star.in_folder(spark, data_dir))


def segment_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, orders and sales for every combination of customer attributes."""
    return sales.segment_cube(Star.in_folder(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per country and year."""
    return sales.top_products_by_country(Star.in_folder(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    return loyalty.cohort_retention(Star.in_folder(spark, data_dir))


def loyalty_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year customer transitions between loyalty segments."""
    return loyalty.segment_migration(Star.in_folder(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM)."""
    return loyalty.rfm_scores(Star.in_folder(spark, data_dir))


def brand_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a customer's next purchase in a category is the same brand."""
    return loyalty.brand_loyalty(Star.in_folder(spark, data_dir))


def product_affinity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine product association rules, with confidence and lift, from customer purchase histories."""
    return affinity.mine_association_rules(Star.in_folder(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers over a trailing 30-day window, per day and country."""
    return estimates.estimate_active_customers(Star.in_folder(spark, data_dir))


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per category."""
    return estimates.estimate_order_quantiles(Star.in_folder(spark, data_dir))

"""Run the standard reports against a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import customers, fulfilment, products, sales
from tillhouse.sources.warehouse import Star


def age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with at least one order per age group."""
    return customers.buyers_by_age_group(Star.in_folder(spark, data_dir))


def gender_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per gender."""
    return customers.by_gender(Star.in_folder(spark, data_dir))


def income_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per income band."""
    return customers.by_income(Star.in_folder(spark, data_dir))


def segment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per segment."""
    return customers.by_segment(Star.in_folder(spark, data_dir))


def loyalty_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's loyalty segment based on order count and spend."""
    return customers.loyalty_by_orders(Star.in_folder(spark, data_dir))


def loyalty_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's loyalty segment based on spend alone."""
    return customers.loyalty_by_spend(Star.in_folder(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per day."""
    return sales.daily(Star.in_folder(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per month."""
    return sales.monthly(Star.in_folder(spark, data_dir))


def yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per year."""
    return sales.yearly(Star.in_folder(spark, data_dir))


def regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per month and country."""
    return sales.regional(Star.in_folder(spark, data_dir))


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, sales and average rating per category and brand."""
    return products.brand_performance(Star.in_folder(spark, data_dir))


def top_five_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products."""
    return products.best_sellers(Star.in_folder(spark, data_dir))


def bottom_five_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five brands with the lowest sales."""
    return products.weakest_brands(Star.in_folder(spark, data_dir))


def top_five_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five product dimension members with the highest revenue."""
    return products.highest_revenue(Star.in_folder(spark, data_dir))


def bottom_five_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five product dimension members with the lowest revenue."""
    return products.lowest_revenue(Star.in_folder(spark, data_dir))


def shipping_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per shipping method and status."""
    return fulfilment.shipping_status(Star.in_folder(spark, data_dir))


def delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery success and failure rates."""
    return fulfilment.delivery_rate(Star.in_folder(spark, data_dir))


def payment_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery rate per payment method."""
    return fulfilment.payment_reliability(Star.in_folder(spark, data_dir))

"""Entry points for running the models on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import (
    churn,
    clusters,
    delivery,
    forecast,
    prices,
    recommendations,
)
from tillhouse.sources.parquet_store import read_table
from tillhouse.sources.warehouse import Star
from tillhouse.tables import BRONZE, FACTS


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into three segments by recency, order count and spend."""
    return clusters.cluster_customers(read_table(spark, data_dir, FACTS))


def learn_amount_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a unit price for every combination of product attributes."""
    return prices.fit_price_model(read_table(spark, data_dir, BRONZE))


def predict_delivery_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery probability and actual outcome for orders from the last 90 days."""
    return delivery.predict_delivery(Star.in_folder(spark, data_dir))


def predict_customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability as of 180 days ago, with the actual outcome."""
    return churn.predict_churn(read_table(spark, data_dir, FACTS))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per customer, based on purchases up to 180 days ago."""
    return recommendations.recommend(read_table(spark, data_dir, FACTS))


def forecast_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily sales by category for the last eight weeks."""
    return forecast.forecast_sales(Star.in_folder(spark, data_dir))

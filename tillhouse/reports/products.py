"""Product and brand performance reports.

Only ``best_sellers`` sums order totals; the other reports sum unit prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.warehouse import Star

GRAIN = ("product_key",)

_BRAND_COLUMNS = ("product_category", "product_brand")


def _product_totals(star: Star) -> DataFrame:
    return star.totals_by(*GRAIN).join(star.products, "product_key")


def brand_performance(star: Star) -> DataFrame:
    """Return order count, sales and average rating per brand, sorted by sales descending.

    The order count excludes orders with a null status.
    """
    grouped_by_brand = _product_totals(star).groupBy(*_BRAND_COLUMNS)
    return grouped_by_brand.agg(
        F.sum("orders_with_status").alias("total_orders"),
        F.sum("spend").alias("total_sales"),
        F.try_divide(F.sum("rating_points"), F.sum("rated_orders")).alias("avg_rating"),
    ).orderBy(F.desc_nulls_last("total_sales"), *_BRAND_COLUMNS)


def best_sellers(star: Star, count: int = 5) -> DataFrame:
    """Return the top products by sales, combining members that differ only in product type."""
    sales_df = (
        _product_totals(star)
        .groupBy("products", *_BRAND_COLUMNS)
        .agg(F.sum("sales").alias("total_sales"))
    )
    return sales_df.orderBy(
        F.desc_nulls_last("total_sales"), "products", *_BRAND_COLUMNS
    ).limit(count)


def weakest_brands(star: Star, count: int = 5) -> DataFrame:
    """Return the brands with the lowest sales, excluding those with no orders."""
    sales_df = (
        _product_totals(star)
        .groupBy(*_BRAND_COLUMNS)
        .agg(F.sum("spend").alias("total_sales"))
    )
    return sales_df.orderBy(F.asc_nulls_first("total_sales"), *_BRAND_COLUMNS).limit(
        count
    )


def _revenue(star: Star) -> DataFrame:
    return _product_totals(star).selectExpr(
        "product_key", "products", "product_category", "spend AS revenue"
    )


def highest_revenue(star: Star, count: int = 5) -> DataFrame:
    """Return the product dimension members with the highest revenue."""
    return (
        _revenue(star).orderBy(F.desc_nulls_last("revenue"), "product_key").limit(count)
    )


def lowest_revenue(star: Star, count: int = 5) -> DataFrame:
    """Return the lowest-revenue product dimension members, excluding those with no orders."""
    return (
        _revenue(star).orderBy(F.asc_nulls_first("revenue"), "product_key").limit(count)
    )

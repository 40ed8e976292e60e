"""Customer demographics and loyalty reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import segments
from tillhouse.sources.warehouse import Star

GRAIN = ("customer_key",)


def buyers_by_age_group(star: Star) -> DataFrame:
    """Count customers with at least one order per age group."""
    return (
        star.customers.join(star.totals_by(*GRAIN), "customer_key")
        .groupBy(segments.age_group(F.col("age")).alias("age_group"))
        .agg(F.count_distinct("customer_id").alias("customer_count"))
    )


def _count_customers_by(star: Star, attribute: str) -> DataFrame:
    return star.customers.groupBy(attribute).agg(F.count("*").alias("customers"))


def by_gender(star: Star) -> DataFrame:
    """Count customers per gender, including those with no orders."""
    return _count_customers_by(star, "gender")


def by_income(star: Star) -> DataFrame:
    """Count customers per income band, including those with no orders."""
    return _count_customers_by(star, "income")


def by_segment(star: Star) -> DataFrame:
    """Count customers per segment, including those with no orders."""
    return _count_customers_by(star, "customer_segment")


def _aggregate_by_customer(star: Star) -> DataFrame:
    """Aggregate totals per ``customer_id``, combining all surrogate keys that share an ID."""
    return (
        star.totals_by(*GRAIN)
        .join(star.customers, "customer_key")
        .groupBy("customer_id")
        .agg(
            F.min("name").alias("name"),
            *[
                F.sum(column).alias(column)
                for column in ("orders", "orders_with_status", "spend")
            ],
            F.max("last_purchase").alias("last_purchase"),
        )
    )


def loyalty_by_orders(star: Star) -> DataFrame:
    """Assign each buyer a loyalty segment by order count and spend (the sum of unit prices)."""
    return _aggregate_by_customer(star).select(
        "customer_id",
        F.col("orders").alias("total_orders"),
        F.col("spend").alias("total_spend"),
        "last_purchase",
        segments.loyalty_by_orders(F.col("orders"), F.col("spend")).alias(
            "loyalty_segment"
        ),
    )


def loyalty_by_spend(star: Star) -> DataFrame:
    """Assign each buyer a loyalty segment by spend alone, sorted by spend descending."""
    loyalty_df = _aggregate_by_customer(star).select(
        "customer_id",
        "name",
        F.col("orders_with_status").alias("total_purchases"),
        F.col("spend").alias("total_spent"),
        F.col("last_purchase").alias("last_purchase_date"),
        segments.loyalty_by_spend(F.col("spend")).alias("loyalty_segment"),
    )
    return loyalty_df.orderBy(F.desc_nulls_last("total_spent"), "customer_id")

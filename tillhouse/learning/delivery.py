"""Delivery success prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.segments import is_delivered
from tillhouse.learning.common import days_before_latest, with_probability
from tillhouse.sources.warehouse import Star
from tillhouse.toolkit.skew import join_lookup

_FEATURES = (
    "customer_segment",
    "product_category",
    "payment_method",
    "shipping_method",
    "month",
)


def predict_delivery(star: Star, holdout_days: int = 90) -> DataFrame:
    """Predict delivery probability for the most recently loaded facts, training on earlier ones.

    All features are categorical, so the facts are pre-aggregated into counts per combination in
    one pass, and the regression iterates over only those weighted rows.
    """
    cutoff = days_before_latest(star.facts, "processing_timestamp", holdout_days)
    is_holdout = F.col("processing_timestamp") > cutoff
    train_df = (
        _join_features(
            star.facts.filter(~is_holdout & F.col("order_status").isNotNull()), star
        )
        .groupBy(*_FEATURES, "label")
        .agg(F.count("*").alias("weight"))
    )
    scored_df = with_probability(
        train_df, _join_features(star.facts.filter(is_holdout), star), _FEATURES
    )
    return scored_df.selectExpr("transaction_id", "label AS delivered", "probability")


def _join_features(facts: DataFrame, star: Star) -> DataFrame:
    """Join dimension features to the facts, excluding payment status to avoid target leakage."""
    joined_df = facts
    for dim_df, key, feature in (
        (star.customers, "customer_key", "customer_segment"),
        (star.products, "product_key", "product_category"),
        (star.payments, "payment_id", "payment_method"),
        (star.shipping, "shipping_id", "shipping_method"),
    ):
        joined_df = join_lookup(
            joined_df, dim_df.select(key, feature), [key], "left", counted_in=facts
        )
    return joined_df.withColumn(
        "month", F.month("transaction_date").cast("string")
    ).select(
        "transaction_id", *_FEATURES, is_delivered(F.col("order_status")).alias("label")
    )

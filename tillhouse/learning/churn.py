"""Customer churn prediction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.learning.common import days_before_latest, with_probability

# Per-customer aggregate features, based on the age of each purchase in days.
_FEATURES = {
    "silence": "log1p(min(days_ago))",
    "years_silent": "min(days_ago) / 365",
    "tenure": "log1p(max(days_ago))",
    "orders": "log1p(count(days_ago))",
    "orders_last_quarter": "log1p(count_if(days_ago < 90))",
    "orders_last_half_year": "log1p(count_if(days_ago < 180))",
    "orders_last_year": "log1p(count_if(days_ago < 365))",
    "orders_missed": (
        "log1p(min(days_ago) * count(days_ago) / (max(days_ago) - min(days_ago) + 90))"
    ),
}


def predict_churn(facts: DataFrame, horizon_days: int = 180) -> DataFrame:
    """Return each customer's churn probability and actual outcome for the last ``horizon_days``.

    Churn means no purchases in that holdout period. Training labels come from the period before it.
    """
    dated_df = facts.filter("transaction_date IS NOT NULL")
    cutoff = days_before_latest(dated_df, "transaction_date", horizon_days)
    history_df = dated_df.filter(F.col("transaction_date") <= cutoff)
    train_df = _build_features_as_of(
        history_df, F.date_sub(cutoff, horizon_days)
    ).withColumn("weight", F.lit(1))
    scored_df = with_probability(
        train_df, _build_features_as_of(dated_df, cutoff), list(_FEATURES)
    )
    return scored_df.selectExpr("customer_key", "label AS churned", "probability")


def _build_features_as_of(facts: DataFrame, as_of: Column) -> DataFrame:
    """Build point-in-time customer features. ``label`` is true if no purchase follows ``as_of``."""
    purchase_date = F.col("transaction_date")
    return (
        facts.withColumn(
            "days_ago", F.when(purchase_date <= as_of, F.datediff(as_of, purchase_date))
        )
        .groupBy("customer_key")
        .agg(
            (F.max(purchase_date) <= as_of).alias("label"),
            *[F.expr(feature).alias(name) for name, feature in _FEATURES.items()],
        )
        .filter("orders > 0")
    )

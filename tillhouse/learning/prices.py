"""Per-product unit price estimates, for imputing missing amounts better than a category mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import usable_price
from tillhouse.learning.common import days_before_latest
from tillhouse.tables import PRODUCT_COLUMNS
from tillhouse.toolkit.scratch import materialize
from tillhouse.toolkit.skew import join_lookup

# Peer groups from most to least specific, each with its minimum sample size.
_PEER_GROUPS = (
    (("products", "product_brand", "product_type"), 3),
    (("products", "product_brand"), 1),
    (("products",), 1),
    (("product_brand", "product_type"), 3),
    (("product_type",), 3),
    (("product_category",), 3),
    ((), 1),
)

# Prices go into 0.1% log-scale buckets, which bounds the distinct values held to compute a median.
_STEPS_PER_LOG_UNIT = 1_000


def fit_price_model(bronze: DataFrame, holdout_days: int = 90) -> DataFrame:
    """Price each product attribute combination at the median of its most specific peer group.

    The median is robust to outliers such as 100x data entry errors. A combination with no observed
    prices falls back to the same product, type or category.
    """
    cutoff = days_before_latest(bronze, "ingestion_time", holdout_days)
    price = F.when(F.col("ingestion_time") <= cutoff, usable_price(F.col("amount")))
    bucket = F.floor(F.log1p(price) * _STEPS_PER_LOG_UNIT).alias("step")
    grouped = bronze.select(*PRODUCT_COLUMNS, bucket).groupBy(*PRODUCT_COLUMNS, "step")
    histogram_df = materialize(
        grouped.agg(F.count("step").alias("prices")), "price-histogram"
    )

    median_bucket = F.percentile("step", 0.5, F.col("prices"))
    medians_df = (
        histogram_df.filter("prices > 0")
        .select("step", "prices", _explode_peer_groups())
        .filter("peers IS NOT NULL")
        .groupBy("width", "peers", "needed")
        .agg(F.sum("prices").alias("known"), median_bucket.alias("median_step"))
        .filter("known >= needed")
        .select("width", "peers", "median_step")
    )
    combinations_df = histogram_df.groupBy(*PRODUCT_COLUMNS).agg(
        F.sum("prices").alias("training_rows")
    )
    candidates_df = join_lookup(
        combinations_df.select("*", _explode_peer_groups()),
        medians_df,
        ["width", "peers"],
        "left",
    )
    most_specific_median = F.min_by(
        "median_step", F.when(F.col("median_step").isNotNull(), F.col("width"))
    )
    return candidates_df.groupBy(combinations_df.columns).agg(
        F.expm1(most_specific_median / _STEPS_PER_LOG_UNIT).alias("predicted_amount")
    )


def _explode_peer_groups() -> Column:
    """Generate one row per peer group. The key, ``peers``, is null if any part is null or blank."""
    groups = []
    for level, (columns, min_samples) in enumerate(_PEER_GROUPS):
        values = F.array(*columns).cast("array<string>")
        is_complete = F.forall(values, lambda value: F.trim(value) != "")
        group_key = F.when(is_complete, F.to_json(values)).alias("peers")
        groups.append(
            F.struct(
                F.lit(level).alias("width"),
                group_key,
                F.lit(min_samples).alias("needed"),
            )
        )
    return F.inline(F.array(*groups))

"""Approximate metrics from mergeable sketches, at a fraction of the cost of exact aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.warehouse import Star
from tillhouse.toolkit.scratch import checkpoint

# 2**12 HyperLogLog registers give a standard error of 1.6%.
_SKETCH_PRECISION = 12

# The rank error of an approximate quantile is at most the number of values divided by this.
_QUANTILE_ACCURACY = 5_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_customers(star: Star, window_days: int = 30) -> DataFrame:
    """Return exact order counts and approximate distinct customers per country and day.

    Both metrics cover a trailing window of ``window_days``. Facts are aggregated once into a
    HyperLogLog sketch per country and day, so only the sketches are replicated across windows.
    """
    daily_df = checkpoint(
        star.facts_with_customer("country", where="transaction_date IS NOT NULL")
        .groupBy("country", "transaction_date")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_key", _SKETCH_PRECISION).alias("buyers"),
        )
    )
    max_date = daily_df.agg(F.max("transaction_date")).scalar()
    return (
        daily_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .withColumn("day", F.date_add("transaction_date", "age"))
        .filter(F.col("day") <= max_date)
        .groupBy("country", "day")
        .agg(
            F.sum("orders").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("active_customers"),
        )
    )


def estimate_order_quantiles(star: Star) -> DataFrame:
    """Estimate the median and upper percentiles of order totals per product category."""
    percentiles = F.percentile_approx(
        "total_amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        star.facts_with_product("product_category", where="total_amount IS NOT NULL")
        .groupBy("product_category")
        .agg(
            F.count("*").alias("order_count"),
            *[percentiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )

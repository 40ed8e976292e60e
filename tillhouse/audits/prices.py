"""Audits of prices and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import clean_column
from tillhouse.toolkit.columns import union_all
from tillhouse.toolkit.scratch import materialize
from tillhouse.toolkit.skew import join_lookup

_HALF_CENT = 0.005

# Prevents rounding error from dropping an amount that lies exactly on a clipping bound.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-12


def find_total_mismatches(facts: DataFrame) -> DataFrame:
    """Return facts whose total differs from quantity times unit price by more than half a cent."""
    return facts.selectExpr(
        "transaction_id",
        "total_amount",
        "total_purchases * amount AS expected_total",
        "total_amount - total_purchases * amount AS difference",
    ).filter(F.abs("difference") > _HALF_CENT)


def find_price_outliers(facts: DataFrame, factor: float = 20.0) -> DataFrame:
    """Return facts whose unit price exceeds ``factor`` times their product's ``usual_amount``.

    This baseline is the product's leave-one-out geometric mean price, robust to a few outliers.
    """
    priced_facts = facts.filter("amount > 0 AND product_key IS NOT NULL")
    product_stats = priced_facts.groupBy("product_key").agg(
        F.sum(F.ln("amount")).alias("log_total"), (F.count("*") - 1).alias("others")
    )
    baseline = F.exp(F.try_divide(F.col("log_total") - F.ln("amount"), "others"))
    return (
        join_lookup(
            priced_facts, materialize(product_stats, "product-prices"), ["product_key"]
        )
        .select(
            "transaction_id", "product_key", "amount", baseline.alias("usual_amount")
        )
        .filter(F.col("amount") > F.col("usual_amount") * factor)
    )


def compute_sigma_clipped_means(
    bronze: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute each category's mean price before and after iterative sigma clipping.

    The retained prices always form an interval, so each iteration is a single aggregation and only
    the bounds carry over to the next. Converged categories are excluded from later iterations.
    """
    prices = materialize(
        bronze.select(
            [clean_column(name).alias(name) for name in ("product_category", "amount")]
        ),
        "prices",
    )
    inliers = prices.filter("amount IS NOT NULL")
    iteration_stats = []
    for iteration in range(max_iterations + 1):
        stats = materialize(
            _compute_clipping_stats(inliers, num_stddevs), "price-limits"
        )
        iteration_stats.append(stats.withColumn("rounds", F.lit(iteration)))
        bounds = stats.filter("has_outliers").select("product_category", "low", "high")
        if bounds.isEmpty():
            break
        inliers = join_lookup(prices, bounds, ["product_category"]).filter(
            "amount BETWEEN low AND high"
        )
    stats_by_category = union_all(iteration_stats).groupBy("product_category")
    return stats_by_category.agg(
        F.min_by("kept", "rounds").alias("row_count"),
        F.min_by("mean", "rounds").alias("plain_mean"),
        F.max_by("kept", "rounds").alias("kept_count"),
        F.max_by("mean", "rounds").alias("clipped_mean"),
        F.max("rounds").alias("rounds"),
    )


def _compute_clipping_stats(prices: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute each category's count, mean and clipping bounds, clamped to its current range."""
    mean = F.avg("amount")
    min_amount = F.min("amount")
    max_amount = F.max("amount")
    margin = F.stddev_pop("amount") * (num_stddevs * _BOUND_TOLERANCE_FACTOR)
    low = F.greatest(min_amount, mean - margin)
    high = F.least(max_amount, mean + margin)
    return prices.groupBy("product_category").agg(
        F.count("*").alias("kept"),
        mean.alias("mean"),
        low.alias("low"),
        high.alias("high"),
        ((min_amount < max_amount) & ((min_amount < low) | (max_amount > high))).alias(
            "has_outliers"
        ),
    )

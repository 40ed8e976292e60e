"""Audits of late-arriving data and daily volume anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_STDDEV_THRESHOLD = 3


def summarize_late_arrivals(facts: DataFrame, grace_days: int = 1) -> DataFrame:
    """Aggregate, by sales month, the orders loaded more than ``grace_days`` after the sale date.

    Shows how much late-arriving data changed each month's orders and sales, and the longest delay.
    """
    days_late = F.datediff(F.to_date("processing_timestamp"), "transaction_date")
    is_late = days_late > grace_days
    return (
        facts.filter("transaction_date IS NOT NULL")
        .groupBy(F.trunc("transaction_date", "month").alias("sales_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_late).alias("late_orders"),
            F.zeroifnull(F.sum(F.when(is_late, F.col("total_amount")))).alias(
                "late_sales"
            ),
            F.max(days_late).alias("longest_delay_days"),
        )
    )


def check_daily_volumes(
    facts: DataFrame, lookback_weeks: int = 8, factor: int = 2
) -> DataFrame:
    """Compare daily order counts with the same weekday's mean over the prior ``lookback_weeks``.

    A day is flagged ``unusual`` if it is above or below that baseline by more than ``factor`` and
    the difference is statistically significant, e.g. when a shop's files never arrived. Days with
    no orders are included. The window runs over daily aggregates, never over individual fact rows.
    """
    daily_counts = facts.groupBy(F.col("transaction_date").alias("day")).count()
    date_range = daily_counts.selectExpr(
        "min(day) AS first_day", "datediff(max(day), min(day)) AS days"
    )
    date_spine = date_range.selectExpr(
        "explode(transform(sequence(0, days), n -> first_day + n)) AS day"
    )
    weekday_window = (
        Window.partitionBy(F.dayofweek("day"))
        .orderBy("day")
        .rowsBetween(-lookback_weeks, -1)
    )
    orders = F.col("order_count")
    baseline = F.col("usual_orders")
    exceeds_factor = (orders * factor < baseline) | (orders > baseline * factor)
    # Counts are approximately Poisson, so the variance is about the count itself.
    is_significant = F.abs(orders - baseline) > _STDDEV_THRESHOLD * F.sqrt(
        F.greatest(orders, baseline)
    )
    return (
        date_spine.join(daily_counts, "day", "left")
        .select("day", F.zeroifnull("count").alias("order_count"))
        .withColumn("usual_orders", F.avg(orders).over(weekday_window))
        .withColumn("unusual", baseline.isNotNull() & exceeds_factor & is_significant)
    )

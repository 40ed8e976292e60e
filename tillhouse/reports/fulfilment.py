"""Order fulfilment reports by shipping and payment method."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import percentage
from tillhouse.functions.segments import is_delivered
from tillhouse.sources.warehouse import Star

GRAIN = ("shipping_id", "payment_id", "order_status")


def _count_orders_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("orders")).otherwise(0))


def shipping_status(star: Star) -> DataFrame:
    """Count orders per shipping method and status. Null statuses form their own group."""
    return (
        star.totals_by(*GRAIN)
        .join(star.shipping, "shipping_id")
        .groupBy("shipping_method", "order_status")
        .agg(F.sum("orders").alias("order_count"))
        .orderBy("shipping_method", F.desc("order_count"), "order_status")
    )


def delivery_rate(star: Star) -> DataFrame:
    """Compute delivery success and failure rates. A null status counts as a failure."""
    delivered_count = _count_orders_where(is_delivered(F.col("order_status")))
    counts_df = star.totals_by(*GRAIN).agg(
        F.sum("orders").alias("all_orders"),
        delivered_count.alias("Success"),
        (F.sum("orders") - delivered_count).alias("Failure"),
    )
    return (
        counts_df.unpivot(
            "all_orders", ["Success", "Failure"], "delivery_result", "order_count"
        )
        .filter("order_count > 0")
        .withColumn("percentage", percentage(F.col("order_count"), F.col("all_orders")))
        .drop("all_orders")
    )


def payment_reliability(star: Star) -> DataFrame:
    """Count delivered and undelivered orders per payment method, highest delivery rate first.

    Orders with a null status are excluded from both counts but included in the denominator.
    """
    delivered = is_delivered(F.col("order_status"))
    return (
        star.totals_by(*GRAIN)
        .join(star.payments.drop("order_status"), "payment_id")
        .groupBy("payment_method")
        .agg(
            _count_orders_where(delivered).alias("successful_orders"),
            _count_orders_where(~delivered).alias("failed_orders"),
            percentage(_count_orders_where(delivered), F.sum("orders")).alias(
                "reliability_percent"
            ),
        )
        .orderBy(F.desc("reliability_percent"), "payment_method")
    )

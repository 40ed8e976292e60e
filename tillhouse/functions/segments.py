"""Rule-based segmentation of customers and orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_group(age: Column) -> Column:
    """Bucket ages into groups. Any age outside 10-50 is 'Senior', including 0 (unknown)."""
    return (
        F.when(age.between(10, 20), "Teen")
        .when(age.between(21, 35), "Young Adult")
        .when(age.between(36, 50), "Adult")
        .otherwise("Senior")
    )


def loyalty_by_orders(order_count: Column, spend: Column) -> Column:
    return (
        F.when((order_count >= 10) & (spend > 10000), "VIP")
        .when(order_count >= 3, "Regular")
        .otherwise("At Risk")
    )


def loyalty_by_spend(spend: Column) -> Column:
    """Assign a loyalty tier by spend. Values in the gap between 4999 and 5000 are 'At Risk'."""
    return (
        F.when(spend >= 5000, "VIP")
        .when(spend.between(1000, 4999), "Regular")
        .otherwise("At Risk")
    )


def is_delivered(status: Column) -> Column:
    """Check whether an order was delivered; null if its status is null."""
    return status == "Delivered"

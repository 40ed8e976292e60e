"""Sales reports by period and region. Sales are the sum of order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.warehouse import Star
from tillhouse.toolkit.skew import join_lookup

GRAIN = ("date_id",)


def _sales_by_period(star: Star, *period_columns: str) -> DataFrame:
    return (
        star.totals_by(*GRAIN)
        .join(star.calendar, "date_id")
        .groupBy(*period_columns)
        .agg(F.sum("sales").alias("total_sales"))
        .orderBy(*period_columns)
    )


def daily(star: Star) -> DataFrame:
    """Return total sales per day. A date with multiple surrogate keys yields one row."""
    return _sales_by_period(star, "date")


def monthly(star: Star) -> DataFrame:
    """Return total sales per month."""
    return _sales_by_period(star, "year", "month")


def yearly(star: Star) -> DataFrame:
    """Return total sales per year."""
    return _sales_by_period(star, "year")


def regional(star: Star) -> DataFrame:
    """Return total sales per month and customer country, highest first within each month."""
    facts_with_country_df = star.facts_with_customer("country")
    return (
        join_lookup(
            facts_with_country_df, star.calendar, ["date_id"], counted_in=star.facts
        )
        .groupBy("year", "month", "country")
        .agg(F.sum("total_amount").alias("total_sales"))
        .orderBy("year", "month", F.desc_nulls_last("total_sales"), "country")
    )

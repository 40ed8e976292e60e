"""Sales rollups, trends and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index
from tillhouse.functions.segments import age_group
from tillhouse.sources.warehouse import Star
from tillhouse.toolkit.skew import join_lookup

_HAS_DATE_AND_AMOUNT = "transaction_date IS NOT NULL AND total_amount IS NOT NULL"

# Calendar columns to group by at each grain.
_GRAINS = {
    "day": ("year", "month", "day"),
    "month": ("year", "month"),
    "year": ("year",),
    "all": (),
}


def calendar_rollup(star: Star) -> DataFrame:
    """Roll up orders, exact distinct customers and sales by day, month, year and overall.

    A customer is counted only on their first purchase day in each period. This makes the distinct
    counts additive, so only daily aggregates are rolled up. Each customer's window partition has at
    most one row per day.
    """
    date_cols = _GRAINS["day"]
    customer_daily_df = (
        join_lookup(star.facts, star.calendar, ["date_id"])
        .groupBy("customer_key", *date_cols)
        .agg(
            F.count("*").alias("order_count"),
            F.sum("total_amount").alias("total_sales"),
        )
    )
    customer_window = Window.partitionBy("customer_key").orderBy(*date_cols)
    period_keys = {
        grain: F.struct("customer_key", *columns) for grain, columns in _GRAINS.items()
    }
    first_purchase_flags = {
        f"first_in_{grain}": ~period_key.eqNullSafe(
            F.lag(period_key).over(customer_window)
        )
        for grain, period_key in period_keys.items()
    }
    daily_df = (
        customer_daily_df.withColumns(first_purchase_flags)
        .groupBy(*date_cols)
        .agg(
            *[F.sum(name).alias(name) for name in ("order_count", "total_sales")],
            *[F.count_if(name).alias(name) for name in first_purchase_flags],
        )
    )
    subtotals = [
        F.struct(
            F.lit(grain).alias("grain"),
            *[
                F.when(F.lit(name in columns), F.col(name)).alias(name)
                for name in date_cols
            ],
            F.col(f"first_in_{grain}").alias("customers"),
        )
        for grain, columns in _GRAINS.items()
    ]
    return (
        daily_df.select(F.inline(F.array(*subtotals)), "order_count", "total_sales")
        .groupBy("grain", *date_cols)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("order_count", "customers", "total_sales")
            ]
        )
    )


def country_trends(star: Star) -> DataFrame:
    """Return monthly sales per country with prior-month, prior-year and year-to-date figures.

    Missing months between a country's first and last sale are filled with zero. Window functions
    run over monthly totals, never over fact rows.
    """
    country_window = Window.partitionBy("country").orderBy("period")
    monthly_df = (
        star.facts_with_customer("country", where=_HAS_DATE_AND_AMOUNT)
        .groupBy("country", month_index(F.col("transaction_date")).alias("period"))
        .agg(F.sum("total_amount").alias("sales"))
        .withColumn(
            "quiet_until",
            F.coalesce(F.lead("period").over(country_window) - 1, "period"),
        )
    )
    gap_filled_df = monthly_df.selectExpr(
        "country",
        "sales",
        "posexplode(sequence(period, quiet_until)) AS (months_quiet, period)",
    ).selectExpr(
        "country",
        "period",
        "int(period div 12) AS year",
        "period % 12 + 1 AS month",
        "if(months_quiet = 0, sales, 0) AS total_sales",
    )
    ytd_window = Window.partitionBy("country", "year").orderBy("period")
    comparisons = {
        "previous_month_sales": F.lag("total_sales", 1).over(country_window),
        "previous_year_sales": F.lag("total_sales", 12).over(country_window),
        "year_to_date": F.sum("total_sales").over(ytd_window),
    }
    return gap_filled_df.withColumns(comparisons).drop("period")


def segment_cube(star: Star) -> DataFrame:
    """Cube customers, orders and sales over four customer attributes; null means all values.

    Each customer belongs to exactly one finest-grain group, so all 16 grouping sets can be summed
    from those pre-aggregated groups.
    """
    attributes = ("age_group", "gender", "income", "customer_segment")
    agg_exprs = [
        F.sum(name).alias(name) for name in ("customers", "order_count", "total_sales")
    ]
    per_customer_df = star.totals_by("customer_key").selectExpr(
        "customer_key",
        "1 AS customers",
        "orders AS order_count",
        "sales AS total_sales",
    )
    customers_df = star.customers.withColumn("age_group", age_group(F.col("age")))
    pre_aggregated_df = (
        per_customer_df.join(customers_df, "customer_key")
        .groupBy(*attributes)
        .agg(*agg_exprs)
    )
    return pre_aggregated_df.cube(*attributes).agg(*agg_exprs)


def top_products_by_country(star: Star, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products per country and year, ranked by sales rounded to the cent."""
    product_cols = ("products", "product_category", "product_brand")
    facts_df = star.facts_with_customer("country", where=_HAS_DATE_AND_AMOUNT)
    sales_df = (
        join_lookup(facts_df, star.products, ["product_key"], counted_in=star.facts)
        .groupBy("country", F.year("transaction_date").alias("year"), *product_cols)
        .agg(F.round(F.sum("total_amount"), 2).alias("total_sales"))
    )
    rank_window = Window.partitionBy("country", "year").orderBy(
        F.desc("total_sales"), *product_cols
    )
    position = F.row_number().over(rank_window).alias("position")
    ranked_df = sales_df.select(
        "country", "year", position, *product_cols, "total_sales"
    )
    return ranked_df.filter(F.col("position") <= top_n)

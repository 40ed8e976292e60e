"""Daily sales forecasting by product category.

Daily sales per category are too noisy to estimate trend and seasonality, but total order volume is
not. A Poisson regression forecasts that volume from trend, weekday and month. Each category is then
allocated its historical share of orders for that month, at its average order value.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.warehouse import Star
from tillhouse.toolkit.scratch import checkpoint

# Half-life of the exponential decay applied to observation weights.
_HALF_LIFE_DAYS = 270

# Smoothing prior: a category's own seasonality only matters when its monthly orders far exceed it.
_SEASON_PRIOR_ORDERS = 500.0

_RESULT_SCHEMA = (
    "product_category string, day date, actual_sales double, forecast_sales double"
)


def forecast_sales(star: Star, horizon_days: int = 56) -> DataFrame:
    """Return forecast and actual sales for the last ``horizon_days``, training on earlier days."""
    valid_sale_filter = "transaction_date IS NOT NULL AND total_amount IS NOT NULL"
    daily_df = checkpoint(
        star.facts_with_product("product_category", where=valid_sale_filter)
        .groupBy("product_category", F.col("transaction_date").alias("day"))
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("sales"))
    )
    first_day, last_day = daily_df.agg(F.min("day"), F.max("day")).first()
    if last_day is None or (last_day - first_day).days < horizon_days:
        return daily_df.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    start = last_day - timedelta(days=horizon_days - 1)
    history_df = daily_df.filter(F.col("day") < start)
    predicted_orders = _forecast_orders(history_df, first_day, start, last_day)
    return (
        _sales_per_order(history_df, start)
        .select(
            "*", F.posexplode(F.lit(predicted_orders)).alias("days_ahead", "all_orders")
        )
        .withColumn("day", F.date_add(F.lit(start), "days_ahead"))
        .join(
            daily_df.filter(F.col("day") >= start), ["product_category", "day"], "left"
        )
        .selectExpr(
            "product_category",
            "day",
            "coalesce(sales, 0) AS actual_sales",
            "greatest(all_orders * by_month[month(day) - 1], 0) AS forecast_sales",
        )
    )


def _decay_weight(start: date) -> Column:
    return F.pow(
        0.5, F.least(F.datediff(F.lit(start), "day") / _HALF_LIFE_DAYS, F.lit(50))
    )


def _forecast_orders(
    history_df: DataFrame, first_day: date, start: date, end: date
) -> list[float]:
    """Forecast the total order count for each day from ``start`` to ``end``, inclusive."""
    num_days = (end - first_day).days + 1
    calendar_df = history_df.sparkSession.range(num_days, numPartitions=1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"),
        F.lit(0).alias("orders"),
    )
    elapsed_days = F.datediff("day", F.lit(first_day))
    # The trend combines a linear term with a log term that flattens as the business matures.
    features = [
        elapsed_days / 365,
        F.log1p(elapsed_days / 30),
        *[F.expr(f"double(dayofweek(day) = {weekday})") for weekday in range(1, 8)],
        *[F.expr(f"double(month(day) = {month})") for month in range(1, 13)],
    ]
    features_df = checkpoint(
        calendar_df.unionByName(history_df.select("day", "orders"))
        .groupBy("day")
        .agg(F.sum("orders").alias("label"))
        .withColumns(
            {
                "features": array_to_vector(F.array(*features)),
                "weight": _decay_weight(start),
            }
        )
    )
    regression = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=1e-4, tol=1e-3
    )
    model = regression.fit(features_df.filter(F.col("day") < start))
    forecast_df = model.transform(features_df.filter(F.col("day") >= start)).select(
        "day", "prediction"
    )
    return [orders for _, orders in sorted(forecast_df.collect())]


def _sales_per_order(history_df: DataFrame, start: date) -> DataFrame:
    """Estimate the ratio of each category's sales to total orders, per calendar month."""
    weighted_df = history_df.select(
        "product_category",
        F.month("day").alias("month"),
        *[
            (F.col(name) * _decay_weight(start)).alias(name)
            for name in ("orders", "sales")
        ],
    )
    orders_by_month = dict(weighted_df.groupBy("month").sum("orders").collect())
    total_orders = sum(orders_by_month.values())
    monthly_rates = []
    for month in range(1, 13):
        observed_orders = F.expr(f"sum(if(month = {month}, orders, 0))")
        expected_orders = F.sum("orders") * (
            orders_by_month.get(month, 0) / total_orders
        )
        lift = (observed_orders + _SEASON_PRIOR_ORDERS) / (
            expected_orders + _SEASON_PRIOR_ORDERS
        )
        monthly_rates.append(F.sum("sales") / total_orders * lift)
    return weighted_df.groupBy("product_category").agg(
        F.array(*monthly_rates).alias("by_month")
    )

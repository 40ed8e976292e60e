"""Build the wide silver rows: accepted transactions with numeric totals and imputed prices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.numbers import order_total
from tillhouse.operators.cleaning import clean
from tillhouse.operators.rules import first_failed_rule
from tillhouse.operators.screening import get_latest_versions
from tillhouse.tables import CUSTOMERS, PRODUCT_COLUMNS
from tillhouse.toolkit.columns import existing_columns
from tillhouse.toolkit.scratch import materialize
from tillhouse.toolkit.skew import join_lookup

SILVER_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "date_id",
    *[name for name in CUSTOMERS.columns if name != "customer_key"],
    *PRODUCT_COLUMNS,
    "total_purchases",
    "amount",
    "total_amount",
    "order_status",
    "payment_method",
    "shipping_method",
    "ratings",
    "feedback",
    "processing_timestamp",
)


def numeric_total(cleaned: DataFrame) -> Column:
    """Parse the source total, falling back to quantity times price only if the column is absent."""
    if "total_amount" in cleaned.columns:
        return order_total(F.col("total_amount"))
    if {"total_purchases", "amount"} <= set(cleaned.columns):
        return F.col("total_purchases") * F.col("amount")
    return F.lit(None).cast("double")


def impute_amounts(rows: DataFrame) -> DataFrame:
    """Fill a missing ``amount`` with its category mean, falling back to the overall mean.

    The input is scanned twice, so pass a materialized table rather than an expensive query plan.
    """
    if "amount" not in rows.columns:
        return rows
    category = (
        F.col("product_category") if "product_category" in rows.columns else F.lit("")
    )
    rows = rows.withColumn("_category", category)
    totals = materialize(
        rows.filter("amount IS NOT NULL")
        .groupBy("_category")
        .agg(F.sum("amount").alias("total"), F.count("*").alias("priced")),
        "category-totals",
    )
    overall_mean = totals.selectExpr("sum(total) / sum(priced)").scalar()
    category_means = totals.selectExpr("_category", "total / priced AS _mean")
    return (
        join_lookup(rows, category_means, ["_category"], "left")
        .withColumn("amount", F.coalesce("amount", "_mean", overall_mean))
        .drop("_category", "_mean")
    )


def to_silver(accepted: DataFrame, processed_at: datetime) -> DataFrame:
    """Project accepted rows to the silver schema, ready for ``impute_amounts``.

    Totals are computed before prices are imputed, so estimates never count as revenue.
    """
    rows = accepted.withColumns(
        {
            "transaction_date": F.col("transaction_ts"),
            "total_amount": numeric_total(accepted),
            "processing_timestamp": timestamp_literal(processed_at),
        }
    )
    return rows.select(existing_columns(rows, SILVER_COLUMNS))


def silver_from_bronze(bronze: DataFrame, processed_at: datetime) -> DataFrame:
    """Clean, deduplicate and validate bronze rows without recording the rejected ones."""
    latest = get_latest_versions(clean(bronze))
    valid = latest.filter(first_failed_rule(latest.columns).isNull())
    return impute_amounts(materialize(to_silver(valid, processed_at), "accepted"))

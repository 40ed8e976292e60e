"""Customer retention, segmentation and brand loyalty analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index
from tillhouse.functions.segments import loyalty_by_orders
from tillhouse.operators.cleaning import UNKNOWN_CUSTOMER
from tillhouse.sources.warehouse import Star
from tillhouse.toolkit.ordering import number_rows, with_offset_value
from tillhouse.toolkit.scratch import checkpoint

_HAS_DATE = "transaction_date IS NOT NULL"
_INACTIVE = "Inactive"


def get_known_customers(star: Star) -> DataFrame:
    """Return customer keys and IDs, excluding the unknown member, which represents many customers."""
    known_df = star.customers.filter(F.col("customer_id") != UNKNOWN_CUSTOMER)
    return known_df.select("customer_key", "customer_id")


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    # The set size is bounded by the number of calendar months, however many facts a customer has.
    active_months = F.collect_set(month_index(F.col("transaction_date"))).alias(
        "months"
    )
    customer_months_df = (
        star.facts.filter(_HAS_DATE).groupBy("customer_key").agg(active_months)
    )
    cohort_activity_df = (
        customer_months_df.join(get_known_customers(star), "customer_key")
        .selectExpr("array_min(months) AS cohort", "explode(months) AS month")
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"))
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_activity_df.withColumn("cohort_size", cohort_size).selectExpr(
        "make_date(int(cohort div 12), cohort % 12 + 1, 1) AS cohort_month",
        "month - cohort AS months_since",
        "active_customers",
        "cohort_size",
        "active_customers / cohort_size AS retention",
    )


def segment_migration(star: Star) -> DataFrame:
    """Count year-over-year customer transitions for each pair of loyalty segments."""
    facts_df = star.facts.filter(_HAS_DATE).withColumn(
        "year", F.year("transaction_date")
    )
    segment = loyalty_by_orders(F.count("*"), F.round(F.sum("amount"), 2))
    yearly_df = facts_df.groupBy("customer_key", "year").agg(segment.alias("segment"))

    def get_segment_at_offset(year_offset: int) -> Column:
        customer_window = Window.partitionBy("customer_key").orderBy("year")
        is_adjacent = (
            F.lead("year", year_offset).over(customer_window)
            == F.col("year") + year_offset
        )
        return F.when(
            is_adjacent, F.lead("segment", year_offset).over(customer_window)
        ).otherwise(_INACTIVE)

    # Each active year emits an inbound transition, plus a churn one if the next year is inactive.
    inbound = F.expr("struct(year, before AS from_segment, segment AS to_segment)")
    churn = F.expr(
        "struct(year + 1 AS year, segment AS from_segment, after AS to_segment)"
    )
    transitions = F.when(
        F.col("after") == _INACTIVE, F.array(inbound, churn)
    ).otherwise(F.array(inbound))
    first_year = facts_df.agg(F.min("year")).scalar()
    last_year = facts_df.agg(F.max("year")).scalar()
    return (
        yearly_df.withColumns(
            {"before": get_segment_at_offset(-1), "after": get_segment_at_offset(1)}
        )
        .select(F.inline(transitions))
        .filter(F.col("year").between(first_year + 1, last_year))
        .groupBy("year", "from_segment", "to_segment")
        .agg(F.count("*").alias("customers"))
    )


def rfm_scores(star: Star, num_buckets: int = 5) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) by quantile bucket.

    A score is one plus the number of bucket boundaries that the value exceeds. The boundaries are
    exact quantiles computed with a distributed sort, so tied values get the same score.
    """
    amount_cents = F.round(F.col("amount") * 100).cast("bigint")
    customers_df = checkpoint(
        star.facts.filter(_HAS_DATE)
        .groupBy("customer_key")
        .agg(
            F.max("transaction_date").alias("last_purchase"),
            F.count("*").alias("total_orders"),
            F.coalesce(F.sum(amount_cents), F.lit(0)).alias("spend_cents"),
        )
        .join(get_known_customers(star), "customer_key")
        .groupBy("customer_id")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            *[F.sum(name).alias(name) for name in ("total_orders", "spend_cents")],
        )
    )
    measures = {
        "recency_score": F.unix_date("last_purchase").cast("bigint"),
        "frequency_score": F.col("total_orders"),
        "spend_score": F.col("spend_cents"),
    }
    boundaries = _compute_quantile_boundaries(
        customers_df, list(measures.values()), num_buckets
    )
    scores = {
        name: sum(
            ((value > boundary).cast("int") for boundary in measure_boundaries),
            F.lit(1),
        )
        for (name, value), measure_boundaries in zip(measures.items(), boundaries)
    }
    return customers_df.withColumns(scores)


def _compute_quantile_boundaries(
    customers_df: DataFrame, measures: list[Column], num_buckets: int
) -> list[list[int]]:
    """Return each measure's upper bounds for all equal-frequency buckets except the last."""
    row_count = customers_df.count()
    ranks = [
        (bucket * row_count + num_buckets - 1) // num_buckets
        for bucket in range(1, num_buckets)
        if row_count
    ]
    positions_by_measure = [
        [i * row_count + rank for rank in ranks] for i in range(len(measures))
    ]
    unpivoted_df = customers_df.select(
        F.posexplode(F.array(*measures)).alias("measure", "value"),
        # Salt the sort key so a value shared by many customers can span several range partitions.
        F.hash("customer_id").alias("spread"),
    )
    numbered_df = number_rows(unpivoted_df, ["measure", "value", "spread"], "place")
    is_boundary = F.col("place").isin(
        [pos for positions in positions_by_measure for pos in positions]
    )
    value_by_position = dict(
        numbered_df.filter(is_boundary).select("place", "value").collect()
    )
    return [
        [value_by_position[pos] for pos in positions]
        for positions in positions_by_measure
    ]


def brand_loyalty(star: Star) -> DataFrame:
    """Count each brand's buyers and how often their next purchase in the category is the same brand."""
    brand_cols = ("product_category", "product_brand")
    sort_cols = ["transaction_date", "transaction_id"]
    purchases_df = star.facts_with_product(*brand_cols, where=_HAS_DATE)
    next_brand_df = with_offset_value(
        purchases_df.select("customer_key", *brand_cols, *sort_cols),
        keys=["customer_key", "product_category"],
        order=sort_cols,
        value=F.col("product_brand"),
        offset=1,
        name="next_brand",
    )
    per_buyer_df = next_brand_df.groupBy("customer_key", *brand_cols).agg(
        F.count("*").alias("purchases"),
        F.count("next_brand").alias("followed"),
        F.expr("count_if(next_brand = product_brand)").alias("stayed"),
    )
    per_brand_df = per_buyer_df.groupBy(*brand_cols).agg(
        F.count("*").alias("buyers"),
        F.expr("count_if(purchases > 1)").alias("repeat_buyers"),
        *[F.sum(name).alias(name) for name in ("followed", "stayed")],
    )
    return per_brand_df.withColumn("loyalty_rate", F.try_divide("stayed", "followed"))

"""Customer segmentation by clustering rather than fixed thresholds."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.learning.common import with_cluster
from tillhouse.toolkit.scratch import checkpoint

# K-means converges when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def cluster_customers(facts: DataFrame, num_clusters: int = 3) -> DataFrame:
    """Assign each customer a k-means ``cluster``, numbered from 1 by ascending mean spend.

    Recency, order count and spend are log-transformed and standardized, so they have equal weight
    and a single outlier does not form its own cluster.
    """
    dated_df = facts.filter("transaction_date IS NOT NULL")
    latest_date = dated_df.agg(F.max("transaction_date")).scalar()
    activity_df = dated_df.groupBy("customer_key").agg(
        F.max("transaction_date").alias("last_purchase"),
        F.count("*").alias("total_orders"),
        F.zeroifnull(F.sum("amount")).alias("total_spend"),
    )
    recency = F.datediff(latest_date, "last_purchase").alias("recency_days")
    rfm_df = checkpoint(
        activity_df.select("customer_key", recency, "total_orders", "total_spend")
    )

    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in rfm_df.columns[1:]]
    feature_stats = [
        F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features
    ]
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(
            log_features, rfm_df.agg(*feature_stats).first()
        )
    ]
    features_df = rfm_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    clustered_df = with_cluster(
        features_df,
        "customer_key",
        "found",
        k=num_clusters,
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=100,
    )
    mean_spend = dict(clustered_df.groupBy("found").avg("total_spend").collect())
    ids_by_spend = F.lit(
        sorted(mean_spend, key=lambda cluster_id: (mean_spend[cluster_id], cluster_id))
    )
    cluster = F.array_position(ids_by_spend, F.col("found")).cast("int")
    return clustered_df.select(*rfm_df.columns, cluster.alias("cluster"))

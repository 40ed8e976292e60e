"""Cluster-based product recommendations.

Customers are clustered with k-means on the cosine distance between their baskets, and each cluster
ranks the full catalog by its customers' preferences. For a customer who has bought n products, the
top five unpurchased products are within the first n + 5 of that ranking. This gives the model's
exact top five without scoring each customer against the full catalog.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.learning.common import days_before_latest, with_cluster
from tillhouse.toolkit.ordering import number_rows
from tillhouse.toolkit.scratch import checkpoint, materialize
from tillhouse.toolkit.skew import join_lookup

_BASKET_DIMENSIONS = 1 << 14
_NEUTRAL_RATING = 3

# Weight of the global preference prior, which stabilizes rankings for small clusters.
_PREFERENCE_PRIOR_WEIGHT = 50.0


def recommend(
    facts: DataFrame, top_k: int = 5, holdout_days: int = 180, num_clusters: int = 16
) -> DataFrame:
    """Return each customer's ``top_k`` unpurchased products, ranked by ``position``.

    ``score`` is the product's share of the total preference weight in the customer's cluster.
    """
    valid_df = facts.dropna(subset=["transaction_date", "product_key"])
    cutoff = days_before_latest(valid_df, "transaction_date", holdout_days)
    # Repeat purchases and high ratings increase the preference weight, with diminishing returns.
    preference = F.ceil(
        F.log2(1 + F.greatest(F.sum("ratings"), F.lit(1)) / _NEUTRAL_RATING)
    )
    # Each product appears once per basket, so basket size is bounded by the catalog size.
    baskets_df = checkpoint(
        valid_df.filter(F.col("transaction_date") <= cutoff)
        .groupBy("customer_key", "product_key")
        .agg(preference.cast("int").alias("liking"))
        .groupBy("customer_key")
        .agg(F.collect_list(F.struct("product_key", "liking")).alias("basket"))
    )
    clustered_df = _with_preference_cluster(baskets_df, num_clusters)
    purchases_df = clustered_df.select("customer_key", "taste", F.inline("basket"))
    ranking_df = _rank_products(purchases_df, num_clusters)

    candidate_rank = F.explode(F.sequence(F.lit(1), F.size("basket") + top_k)).alias(
        "rank"
    )
    candidates_df = join_lookup(
        clustered_df.select("customer_key", "taste", candidate_rank),
        ranking_df,
        ["taste", "rank"],
    )
    position = F.row_number().over(Window.partitionBy("customer_key").orderBy("rank"))
    return (
        candidates_df.join(purchases_df, ["customer_key", "product_key"], "left_anti")
        .select("customer_key", position.alias("position"), "product_key", "score")
        .filter(F.col("position") <= top_k)
    )


def _with_preference_cluster(baskets_df: DataFrame, num_clusters: int) -> DataFrame:
    terms = F.expr(
        "flatten(transform(basket, it -> array_repeat(it.product_key, it.liking)))"
    )
    hasher = HashingTF(
        inputCol="mentions", outputCol="features", numFeatures=_BASKET_DIMENSIONS
    )
    features_df = hasher.transform(baskets_df.withColumn("mentions", terms)).drop(
        "mentions"
    )
    return with_cluster(
        features_df, "customer_key", "taste", k=num_clusters, distanceMeasure="cosine"
    )


def _rank_products(purchases_df: DataFrame, num_clusters: int) -> DataFrame:
    """Compute every product's ``score`` and ``rank`` within each preference cluster."""
    preferences_df = checkpoint(
        purchases_df.groupBy("taste", "product_key").agg(
            F.sum("liking").alias("liking")
        )
    )
    cluster_totals = dict(preferences_df.groupBy("taste").sum("liking").collect())
    global_share = F.sum("liking") / max(sum(cluster_totals.values()), 1)
    scores = [
        (
            F.expr(f"sum(if(taste = {cluster_id}, liking, 0))")
            + global_share * _PREFERENCE_PRIOR_WEIGHT
        )
        / (cluster_totals.get(cluster_id, 0) + _PREFERENCE_PRIOR_WEIGHT)
        for cluster_id in range(num_clusters)
    ]
    catalog_df = preferences_df.groupBy("product_key").agg(
        F.array(*scores).alias("scores")
    )
    scored_df = catalog_df.select(
        "product_key", F.posexplode("scores").alias("taste", "score")
    )
    ranked_df = number_rows(
        scored_df, ["taste", F.desc("score"), "product_key"], "rank"
    )
    catalog_size = catalog_df.agg(F.count("*")).scalar()
    rank_in_cluster = F.col("rank") - F.col("taste") * catalog_size
    return materialize(ranked_df.withColumn("rank", rank_in_cluster), "ranking")

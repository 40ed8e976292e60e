"""Shared helpers for model training and scoring."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.toolkit.scratch import checkpoint

_SEED = 17
_ROWS_PER_PARTITION = 250_000
_NUM_HASHED_FEATURES = 1 << 14

# L2 regularization strength as a pseudo-count, so its effect shrinks as the training set grows.
_PRIOR_EXAMPLES = 5.0


def days_before_latest(df: DataFrame, column: str, days: int) -> Column:
    """Return a date or timestamp column's maximum minus ``days`` as a literal; null if none."""
    latest = df.agg(F.max(column)).first()[0]
    cutoff = latest and (latest - timedelta(days=days)).isoformat()
    return F.lit(cutoff).cast(df.schema[column].dataType)


def with_cluster(
    df: DataFrame, key: str, name: str, **kmeans_params: object
) -> DataFrame:
    """Fit k-means on ``features`` and add each row's cluster id as column ``name``.

    Centroid initialization depends on row order, so rows are first repartitioned and sorted by
    their unique ``key`` to make the result deterministic.
    """
    feature_hash = F.xxhash64("features")
    row_count, features_vary = df.agg(
        F.count("*"), F.min(feature_hash) != F.max(feature_hash)
    ).first()
    if not features_vary:
        return df.withColumn(name, F.lit(0))
    num_partitions = 1 + row_count // _ROWS_PER_PARTITION
    df = checkpoint(df.repartition(num_partitions, key).sortWithinPartitions(key))
    return KMeans(seed=_SEED, predictionCol=name, **kmeans_params).fit(df).transform(df)


def with_probability(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Fit a logistic regression and add the positive-class ``probability`` to ``test_df``.

    ``train_df`` must contain the features, a boolean ``label`` and a ``weight``. String features
    are hashed, so null and unseen values are supported. If either class is missing from the
    training data, every row gets the smoothed base rate.
    """
    train_df = checkpoint(train_df.withColumn("label", F.col("label").cast("double")))
    total_weight, positive_weight = train_df.selectExpr(
        "coalesce(sum(weight), 0)", "coalesce(sum(weight * label), 0)"
    ).first()
    if positive_weight in (0, total_weight):
        return test_df.withColumn(
            "probability", F.lit((positive_weight + 1) / (total_weight + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=_PRIOR_EXAMPLES / total_weight, tol=1e-4
    )
    model = regression.fit(hasher.transform(train_df))
    # Clear the training summary: it would ship the SparkSession to the executors, and a session
    # that has ever observed a metric is not serializable.
    model._java_obj.setSummary(test_df.sparkSession._jvm.scala.Option.empty())
    scored_df = model.transform(hasher.transform(test_df))
    return scored_df.select(
        *test_df.columns, vector_to_array("probability")[1].alias("probability")
    )

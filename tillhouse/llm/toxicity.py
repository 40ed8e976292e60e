"""Score documents for toxicity with a bag-of-character-n-grams classifier."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillhouse.llm.batches import rebatch_by_text_size
from tillhouse.llm.columns import to_valid_utf8
from tillhouse.llm.samples import bounded_sample
from tillhouse.llm.subwords import SubwordClassifier, TrainingConfig
from tillhouse.toolkit.workers import ship_package_to_executors


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 48 << 20,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Train a classifier to predict ``labels.toxic`` from ``docs.text``, joined on ``doc_id``.

    Training uses a hash-based sample of whole texts, capped at ``max_rows`` rows and ``max_bytes``
    in total. Rows with a null label or id are skipped, texts are deduplicated, and conflicting
    labels resolve to toxic. Unless both classes are present, all texts get the same score, which
    is below 0.5 if there are no toxic examples.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64(F.lit(config.seed), "doc_id"))
        .limit(max_rows)
    )
    examples = (
        docs.select("doc_id", to_valid_utf8("text").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = bounded_sample(examples, F.octet_length("text"), max_rows, max_bytes)
    texts = sample["text"].combine_chunks()
    is_toxic = sample["toxic"].to_numpy()
    return SubwordClassifier.fit(texts, is_toxic, config)


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` in [0, 1] based only on its text.

    Null and empty texts score the same as a text with no informative subwords. Duplicate rows and
    null ids are scored normally, other columns are ignored, and empty input gives an empty result.
    No shuffle is required, and the broadcast model has at most one vector per hash bucket.
    """
    ship_package_to_executors(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, "text"):
            scores = broadcast_model.value.probabilities(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    texts = docs.select("doc_id", to_valid_utf8("text").alias("text"))
    schema = StructType([texts.schema["doc_id"], StructField("score", DoubleType())])
    return texts.mapInArrow(score_partition, schema)

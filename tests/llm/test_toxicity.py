from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents, prose, table, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.samples import bounded_sample
from tillhouse.llm.subwords import SubwordBags, SubwordClassifier
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity

# Placeholder insults for the synthetic training data.
INSULTS = ["blockheaded", "nincompoop", "rapscallion"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark) -> SubwordClassifier:
    benign_words = ["block", "headed", ""]
    texts = [
        f"{prose(i, 40)} {(benign_words if i % 4 else INSULTS)[i % 3]}"
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(make_documents(spark, texts)),
        table(spark, labels, LABELS_SCHEMA),
    )


def test_detects_unseen_misspellings_via_shared_ngrams(model):
    last_words = [
        "NINCOMPOOP!!",
        "blokheaded",
        "nincomp00p",
        "rapscalion",
        "",
        "harmless",
        "block",
    ]
    scores = model.probabilities(
        pa.array([f"{prose('new', 20)} {word}" for word in last_words])
    )
    assert list(scores > 0.5) == [True] * 4 + [False] * 3


def test_score_is_softmax_of_mean_embedding_logits(model):
    words = "a rapscallion and a nincompoop für dich".split()
    embeddings = dict(zip(model.vocabulary, model.vectors))
    hashes = [
        subword
        for word in words
        for subword in SubwordBags.of(pa.array([word])).subword
    ]
    mean_embedding = sum(embeddings.get(subword, 0) for subword in hashes) / len(hashes)
    logits = mean_embedding @ model.weights + model.bias
    bags = SubwordBags.of(pa.array([", ".join(words).upper()])).renumbered(model._rows)
    logit = bags.means(model.vectors @ model.weights[:, 1]) + model.bias[1]
    assert logit == pytest.approx(logits[1])
    softmax = np.exp(logits[1] - np.logaddexp(*logits))
    assert model.probabilities(pa.array([" ".join(words)])) == pytest.approx(softmax)


def test_subwords_include_character_ngrams_and_whole_long_words():
    sizes = [
        len(SubwordBags.of(pa.array([word])).subword)
        for word in ("a", "für", "four", "fiver")
    ]
    assert sizes == [1, 3 + 2 + 1, 4 + 3 + 2 + 1, 5 + 4 + 3 + 2 + 1]


def test_cross_entropy_gradients_match_finite_differences():
    bags, labels = SubwordBags.of(pa.array(["ab cd cd", "ab ef", ""])), np.array(
        [True, False, False]
    )
    vocabulary = np.unique(bags.subword)
    rng = np.random.default_rng(0)
    parameters = [rng.normal(size=shape) for shape in ((len(vocabulary), 3), (3, 2), 2)]
    model = SubwordClassifier(vocabulary, *parameters)
    bags = bags.renumbered(model._rows)

    def compute_loss() -> float:
        return -np.log(np.abs(~labels - model._probabilities(bags))).sum()

    for parameter, gradient in zip(parameters, model._gradients([(bags, labels)])):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_batch_scores_match_per_document_scores(docs, model):
    expected = [
        (i, model.probabilities(pa.array([text or ""]))[0])
        for i, text, *_ in docs.collect()
    ]
    actual = score_toxicity(with_conflicting_columns(docs), model).collect()
    assert_same_rows(actual, expected)
    assert all(0 <= row.score <= 1 for row in actual)


def test_predicts_non_toxic_when_trained_without_positive_labels(spark, docs):
    model = fit_toxicity(docs, table(spark, [(1, 0), (2, None)], LABELS_SCHEMA))
    assert score_toxicity(docs, model).filter("NOT score < 0.5").isEmpty()


def test_training_sample_respects_row_and_byte_limits(spark):
    df = spark.range(500).selectExpr("lpad(id, 10, '0') AS text")
    row_limited = bounded_sample(df, F.length("text"), max_rows=30, max_bytes=10_000)
    byte_limited = bounded_sample(
        df.repartition(5), F.length("text"), max_rows=30, max_bytes=125
    )
    assert (len(row_limited), byte_limited) == (30, row_limited[:12])


def test_held_out_labels_do_not_leak_into_training(
    spark, sample_dir, sample_docs, tmp_path
):
    sample_docs.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df = queries.read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    baseline_df, flipped_df = (
        queries.compute_toxicity_scores(spark, str(path))
        for path in (sample_dir, tmp_path)
    )
    assert_same_rows(baseline_df.collect(), flipped_df.collect())


def test_held_out_precision_and_recall(spark, larger_sample_dir):
    labels_df = queries.read_table(spark, larger_sample_dir, "labels")
    held_out_df = queries.compute_toxicity_scores(spark, larger_sample_dir).filter(
        "held_out"
    )
    precision, recall = (
        held_out_df.join(labels_df, "doc_id")
        .selectExpr(
            "sum(toxic * predicted) / sum(predicted)",
            "sum(toxic * predicted) / sum(toxic)",
        )
        .first()
    )
    assert precision > 0.9 and recall > 0.9

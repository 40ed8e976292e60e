from __future__ import annotations

import re
from math import log2, sqrt
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches, assert_same_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    run_duckdb_query,
    get_physical_plan,
    prose,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import quality, queries, repetition, sql
from tillhouse.llm.quality import (
    METRIC_COLUMNS,
    assess_quality,
    drop_low_quality,
    fit_language_profiles,
)


def assert_metrics_match_sql(docs):
    metrics_df = assess_quality(with_conflicting_columns(docs)).select(
        "doc_id", *METRIC_COLUMNS, "base_failed"
    )
    assert_matches(
        metrics_df, run_duckdb_query(sql.BASE_QUALITY_MEASURES, documents=docs)
    )


def test_metrics_match_sql(docs):
    assert_metrics_match_sql(docs)


def test_quality_query_matches_sql(spark, sample_dir, sample_docs):
    metrics_df = queries.evaluate_quality(spark, sample_dir).select(
        "doc_id", *METRIC_COLUMNS, "base_failed"
    )
    assert_matches(
        metrics_df, run_duckdb_query(sql.BASE_QUALITY_MEASURES, documents=sample_docs)
    )


def test_metrics_match_hand_computed_values(spark):
    ngram = "a b c d e f g h"
    lines = "é# <b>\n\n \né# <b>\né# <b> \n \né# <b>"
    texts = [f"{ngram} x {ngram} y", lines, "a " * 9, "a " * 8, None]
    metrics_df = (
        assess_quality(make_documents(spark, texts))
        .orderBy("doc_id")
        .select(*METRIC_COLUMNS)
    )
    assert metrics_df.collect() == [
        (18, 18, 0, 0, 16),
        (8, 20, 12, 2, 0),
        (9, 9, 0, 0, 9),
        (8, 8, 0, 0, 0),
        (0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("colliding", [False, True])
def test_repetition_metrics_are_exact_despite_hash_collisions(
    spark, monkeypatch, colliding
):
    if colliding:
        constant_hash = F.lit(1 << 40)
        monkeypatch.setattr(
            repetition,
            "_window_hashes",
            lambda words, _: F.transform(words, lambda _: constant_hash),
        )
    texts = [" ".join(Random(size).choices("ab", k=size)) for size in range(5, 70)]
    assert_metrics_match_sql(make_documents(spark, texts))


def test_jensen_shannon_distance_matches_definition(spark):
    def build_distance_expr(left, right):
        histograms = (F.lit(counts).cast("array<double>") for counts in (left, right))
        return quality.jensen_shannon_distance(*histograms)

    pairs = [
        ([1, 3], [2, 6]),
        ([5, 0], [0, 1]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        ([1], None),
    ]
    half_overlap_distance = sqrt((log2(4 / 3) + log2(2 / 3) / 2 + 1 / 2) / 2)
    distances = (
        spark.range(1).select(*[build_distance_expr(*pair) for pair in pairs]).first()
    )
    assert list(distances) == [0, 1, pytest.approx(half_overlap_distance), None, None]


def remove_common_words(text: str) -> str:
    return " ".join(word for word in text.split() if len(word) > 4)


def test_rejects_divergent_texts_unless_too_short_to_assess(spark):
    # Synthetic test data with deliberately corrupted texts.
    cases = {
        "capitals": (prose(1).upper(), "en", False),
        "symbols": (prose(2).replace(" ", "$$$ "), "en", False),
        "digits": (" ".join(str(n * 7919) for n in range(150)), "en", False),
        "no common words": (remove_common_words(prose(3, 400)), "en", False),
        "one common word": (re.sub(r"\b\w{1,4}\b", "was", prose(3, 400)), "en", False),
        "wrong label": (prose(3, 400, "de"), "en", True),
        "own language": (prose(3, 400, "de"), "de", True),
        "no common words, short": (remove_common_words(prose(4, 90)), "en", True),
        "capitals, short": (prose(5, 22).upper(), "en", True),
        "too few words": (prose(6, 19), "en", False),
        "no language": (prose(7, 400, "de"), None, True),
        "no language, capitals": (prose(8).upper(), None, False),
        "rare language": (prose(9), "xx", True),
        "rare language, capitals": (prose(10).upper(), "yy", False),
    }
    rows = [
        (i, text, lang, name, 0)
        for i, (name, (text, lang, _)) in enumerate(cases.items())
    ]
    clean_rows = [
        (100, prose(i, 400, lang), lang, "", 0)
        for i in range(30)
        for lang in ("en", "de")
    ]
    spam_rows = [(200, " ".join(f"WIN{n}!" for n in range(200)), "en", "", 0)] * 12
    quality_df = assess_quality(
        table(spark, rows + clean_rows + spam_rows, DOCUMENTS_SCHEMA)
    )
    expected = {
        (100, True),
        (200, False),
        *enumerate(is_kept for _, _, is_kept in cases.values()),
    }
    assert set(quality_df.select("doc_id", "kept").collect()) == expected


def test_duplicate_spam_does_not_dominate_language_profile(spark):
    spam = " ".join(f"buy{n}" for n in range(200))
    docs = make_documents(spark, [prose(i, 400) for i in range(30)] + [spam] * 60)
    assert sorted(row.doc_id for row in drop_low_quality(docs).collect()) == list(
        range(30)
    )


@pytest.mark.parametrize("edited", [False, True])
def test_majority_duplicates_do_not_skew_profile_words_or_frequencies(spark, edited):
    # Synthetic spam that is detectable only by its word distribution.
    spam, unique_spam = (
        remove_common_words(prose(seed, 400)) for seed in ("copied", "alone")
    )
    duplicates = [f"{spam} {'z' * n * edited}" for n in range(90)]
    docs = make_documents(
        spark, [*(prose(i, 400) for i in range(60)), unique_spam, *duplicates]
    )
    profiles = fit_language_profiles(docs)
    assert not set(profiles["en"].common_words) & set(spam.split())
    filtered_df = drop_low_quality(docs, references=profiles)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(60))


def test_drop_low_quality_returns_rows_flagged_as_kept(docs):
    input_df = with_conflicting_columns(docs)
    filtered_df = drop_low_quality(input_df)
    assert filtered_df.dtypes == input_df.dtypes
    expected_df = assess_quality(docs).filter("kept").select("doc_id")
    assert_same_rows(filtered_df.select("doc_id").collect(), expected_df.collect())


def test_filter_with_precomputed_profiles_uses_single_native_scan(sample_docs):
    plan = get_physical_plan(
        drop_low_quality(sample_docs, references=fit_language_profiles(sample_docs))
    )
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "hashpartitioning")
    )
    assert plan.count("documents.parquet") == 1


def test_filter_agrees_with_quality_labels(spark, larger_sample_dir):
    labels_df = queries.read_table(spark, larger_sample_dir, "labels")
    quality_df = queries.evaluate_quality(spark, larger_sample_dir).filter(
        "NOT base_failed"
    )
    pass_rate = F.avg(F.col("kept").cast("int"))
    pass_rates = dict(
        quality_df.join(labels_df, "doc_id").groupBy("quality").agg(pass_rate).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1

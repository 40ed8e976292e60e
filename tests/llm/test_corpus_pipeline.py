from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.building import values
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents, prose, with_conflicting_columns
from tillhouse.llm.files import get_tokenizer_path
from tillhouse.llm.pieces import decode_pieces
from tillhouse.llm.queries import SENTENCEPIECE_MODEL
from tillhouse.toolkit.scratch import materialize


def run_stages(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"), name)
        yield docs


def test_each_stage_produces_expected_output(spark):
    clean_texts = [prose(i, 2_000) for i in range(30)]
    # Synthetic cases: ids 30-32 fail quality checks, 33 duplicates 0, 34 is a near-duplicate of 1.
    low_quality_texts = [None, "too short", prose("shouted").upper()]
    texts = [
        *clean_texts,
        *low_quality_texts,
        clean_texts[0].lower(),
        f"{clean_texts[1]} End.",
    ]
    stage_dfs = list(run_stages(spark, make_documents(spark, texts)))
    filtered, exact_deduped, near_deduped, mixed, _ = (
        Counter(values(df, "doc_id")) for df in stage_dfs
    )
    assert filtered == Counter([*range(30), 33, 34])
    assert exact_deduped == filtered - Counter([0])
    assert near_deduped == exact_deduped - Counter([34])
    assert mixed.keys() < near_deduped.keys() and max(mixed.values()) > 1
    decoded_df = decode_pieces(stage_dfs[-1], get_tokenizer_path(SENTENCEPIECE_MODEL))
    assert sorted(decoded_df.collect()) == [
        (i, texts[i]) for i in sorted(mixed.elements())
    ]


def test_stages_before_tokenization_preserve_schema(spark, docs):
    wide_df = with_conflicting_columns(docs)
    *intermediate_dfs, encoded_df = run_stages(spark, wide_df)
    assert all(df.dtypes == wide_df.dtypes for df in intermediate_dfs)
    assert encoded_df.filter("lossless").count() == intermediate_dfs[-1].count()


def test_pipeline_is_reproducible(spark, sample_dir, sample_docs):
    *_, repartitioned_df = run_stages(spark, sample_docs.repartition(5))
    assert_same_rows(
        corpus_pipeline.run(spark, sample_dir).collect(), repartitioned_df.collect()
    )

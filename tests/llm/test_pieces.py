from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_same_rows
from tests.llm.corpus import prose, table, with_conflicting_columns
from tillhouse.llm import lattice, queries
from tillhouse.llm.files import get_tokenizer_path
from tillhouse.llm.pieces import decode_pieces, sample_pieces


@pytest.fixture(scope="module")
def model_file() -> str:
    return get_tokenizer_path(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def processor(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def vocabulary(model_file) -> lattice.PieceVocabulary:
    return lattice.PieceVocabulary(model_file)


def enumerate_segmentations(processor, text: str) -> Iterator[tuple[int, ...]]:
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:end])) != processor.unk_id():
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[end:])
            )


@pytest.mark.parametrize(
    ("text", "alpha"), [("there", 0.0), ("über", 0.1), ("to to", 0.2)]
)
def test_sampling_matches_segmentation_distribution(vocabulary, processor, text, alpha):
    segmentations = list(
        enumerate_segmentations(processor, f" {text}".replace(" ", "▁"))
    )
    weights = np.exp(
        [alpha * vocabulary.log_probabilities[list(seg)].sum() for seg in segmentations]
    )
    num_samples = 40_000
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, num_samples)
    ids = lattice.sample(vocabulary, pa.array([text] * num_samples), seeds, alpha)
    counts = Counter(map(tuple, ids.to_pylist()))
    assert len(segmentations) > 4 and counts.keys() <= set(segmentations)
    assert [counts[seg] / num_samples for seg in segmentations] == pytest.approx(
        weights / weights.sum(), abs=0.008
    )


def test_large_alpha_selects_most_likely_segmentation(vocabulary, processor):
    segmentations = enumerate_segmentations(processor, "▁unlikable")
    best = max(
        segmentations, key=lambda seg: vocabulary.log_probabilities[list(seg)].sum()
    )
    ids = lattice.sample(
        vocabulary, pa.array(["unlikable"] * 20), np.arange(20) << 40, 1_000.0
    )
    assert set(map(tuple, ids.to_pylist())) == {best}


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁\nab"), min_size=1, max_size=5))
def test_text_round_trips_with_lattice_and_sentencepiece_decoders(
    vocabulary, processor, texts
):
    ids = lattice.sample(
        vocabulary, pa.array(texts, pa.string()), np.arange(len(texts)), 0.1
    )
    assert lattice.decode(vocabulary, ids).cast(pa.string()).to_pylist() == texts
    assert [
        None if seg is None else processor.decode(seg) for seg in ids.to_pylist()
    ] == texts


@settings(deadline=None, database=None)
@given(st.lists(st.binary(), min_size=1, max_size=3))
def test_arbitrary_bytes_round_trip(vocabulary, payloads):
    ids = lattice.sample(vocabulary, pa.array(payloads), np.arange(len(payloads)), 0.1)
    assert lattice.decode(vocabulary, ids).to_pylist() == payloads


def test_sampling_is_independent_of_batching(vocabulary):
    texts = pa.array([prose(i) for i in range(6)])
    seeds = np.arange(6) << 50
    batch_ids = lattice.sample(vocabulary, texts, seeds, 0.2)
    assert batch_ids[4:5] == lattice.sample(vocabulary, texts[4:5], seeds[4:5], 0.2)


@pytest.mark.parametrize("window", [1, 7, 500])
def test_sampling_is_independent_of_window_size(vocabulary, monkeypatch, window):
    texts = pa.array(
        [
            None,
            prose(0),
            "",
            "数据处理 🙂  " * 9,
            "x" * 600,
            None,
            prose(1, 20, "de"),
            "",
        ]
    )
    seeds = np.arange(len(texts)) << 50
    expected = lattice.sample(vocabulary, texts, seeds, 0.2)
    monkeypatch.setattr(lattice, "_WINDOW_BYTES", window)
    assert lattice.sample(vocabulary, texts, seeds, 0.2) == expected


def test_corpus_round_trip_is_lossless(docs, model_file):
    encoded_df = sample_pieces(with_conflicting_columns(docs), model_file)
    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids or [])
        for row in encoded_df.collect()
    )
    decoded_df = decode_pieces(encoded_df, model_file)
    assert_same_rows(decoded_df.collect(), docs.select("doc_id", "text").collect())


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, model_file):
    docs = table(spark, [(i, prose(0)) for i in range(8)], "doc_id long, text string")
    baseline = sorted(sample_pieces(docs, model_file).collect())
    assert len({tuple(row.piece_ids) for row in baseline}) == 8
    assert baseline == sorted(sample_pieces(docs.repartition(5), model_file).collect())
    assert baseline != sorted(sample_pieces(docs, model_file, seed=1).collect())


def test_decode_handles_control_and_invalid_ids(spark, model_file, processor):
    ids_with_bos_eos = processor.encode("Hello there", add_bos=True, add_eos=True)
    lead_byte_id = processor.piece_to_id("<0xC3>")
    rows = [
        (0, ids_with_bos_eos),
        (1, [None, -5, 10**9]),
        (2, [lead_byte_id]),
        (3, []),
        (4, None),
    ]
    decoded_df = decode_pieces(
        table(spark, rows, "doc_id long, piece_ids array<int>"), model_file
    )
    texts = [row.text for row in sorted(decoded_df.collect())]
    assert texts == ["Hello there", "�" * 3, "�", "", None]

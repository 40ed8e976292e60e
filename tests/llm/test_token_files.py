from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tillhouse.llm import pfor, queries, tokenizing
from tillhouse.llm.batches import sizes_to_offsets
from tillhouse.llm.files import get_tokenizer_path
from tillhouse.llm.token_files import read_tokens, write_tokens
from tillhouse.llm.token_format import TokenReader, TokenWriter
from tillhouse.llm.tokenizing import TextEncoder


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(get_tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))


def reference_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def expected_documents(tokenizer, docs) -> list[tuple]:
    rows = docs.orderBy("doc_id", F.xxhash64(F.coalesce("text", F.lit("")))).collect()
    sequences = [reference_token_ids(tokenizer, row.text) + [2] for row in rows]
    offsets = sizes_to_offsets(np.array([len(ids) for ids in sequences], int))
    return [
        (row.doc_id, start, len(ids), ids)
        for row, start, ids in zip(rows, offsets, sequences)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.integers(0, 1_000), st.integers(0, 32), st.floats(0, 1), st.floats(0.1, 100))
def test_pfor_blocks_round_trip(count, bits, outlier_rate, percentile):
    rng = np.random.default_rng(count)
    values = rng.integers(0, np.where(rng.random(count) < outlier_rate, 2**32, 2**bits))
    packed, sizes = pfor.pack(values.astype(np.uint32), percentile)
    assert (pfor.unpack(packed, sizes_to_offsets(sizes)[:-1])[:count] == values).all()


def test_pfor_block_matches_documented_byte_layout():
    values = np.array([1_000, 1_001] * 128, np.uint32)
    values[4] = 1_000 + (0x1234 << 1)
    header = b"\xe8\x03\x00\x00\x01\x01\x02"
    low_bits = b"\xaa" * 32
    exception = b"\x04\x34\x12"
    assert pfor.pack(values)[0].tobytes() == header + low_bits + exception
    assert len(pfor.pack(values, percentile=100)[0]) == 7 + 14 * 32
    assert len(pfor.pack(np.full(256, 7, np.uint32))[0]) == 7


def test_block_index_supports_arbitrary_range_reads():
    ids = np.arange(2_000, dtype=np.uint32) ** 2
    sink = pa.BufferOutputStream()
    writer = TokenWriter(sink, percentile=90)
    writer.append(pa.array([None, 7]), ids[:300], np.array([100, 200]))
    writer.append(pa.array([9]), ids[300:], np.array([1_700]))
    writer.finish()
    buffer = sink.getvalue()
    reader = TokenReader(pa.BufferReader(buffer))
    assert reader.doc_ids.to_pylist() == [None, 7, 9]
    assert list(reader.offsets) == [0, 100, 300, 2_000]
    for start, end in [
        (0, 2_000),
        (0, 0),
        (255, 257),
        (256, 512),
        (700, 700),
        (1_999, 2_000),
    ]:
        assert list(reader.ids(start, end)) == list(ids[start:end])
    with pytest.raises(ValueError):
        TokenReader(pa.BufferReader(buffer[:-1]))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text(" \n\t\x1c\x85\xa0 　'sla1.é×語"), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert encode_texts(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
@pytest.mark.parametrize("special_as_text", [False, True])
def test_edge_case_encoding_matches_reference_tokenizer(name, special_as_text):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = special_as_text
    actual = encode_texts(
        TextEncoder(get_tokenizer_path(name), special_as_text), EDGE_CASE_TEXTS
    )
    assert actual == [reference_token_ids(tokenizer, text) for text in EDGE_CASE_TEXTS]


def test_word_cache_eviction_preserves_token_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 40)
    monkeypatch.setattr(tokenizing, "_WORDS_AT_ONCE", 7)
    for text in map(prose, range(3)):
        assert encode_texts(encoder, [text]) == [reference_token_ids(tokenizer, text)]
    assert len(encoder._known) <= 20 + 150


def test_token_files_contain_all_documents_in_order(
    spark, docs, encoder, tokenizer, tmp_path
):
    path = f"{tmp_path}/a b%20[c]"
    write_tokens(with_conflicting_columns(docs), path, encoder, end_id=2)
    actual = read_tokens(spark, path).orderBy("start").collect()
    assert actual == expected_documents(tokenizer, docs)


def test_full_files_roll_over_and_orphan_files_are_ignored(
    spark, encoder, tokenizer, tmp_path
):
    text = prose(0, 1_000)
    manifest_df = write_tokens(
        make_documents(spark, [text] * 3), str(tmp_path), encoder, 2, tokens_per_file=1
    )
    (tmp_path / "0000000-00000-lostattempt.pfor").write_bytes(b"cut off")
    size = len(reference_token_ids(tokenizer, text)) + 1
    actual = read_tokens(spark, str(tmp_path)).drop("ids").collect()
    assert manifest_df.count() == 3 and sorted(actual) == [
        (i, i * size, size) for i in range(3)
    ]


def test_pack_tokens_query_reports_token_id_checksums(
    spark, sample_dir, sample_docs, tokenizer
):
    rows = expected_documents(tokenizer, sample_docs)
    expected = [(*metadata, crc32(np.array(ids, "<u4"))) for *metadata, ids in rows]
    assert sorted(queries.pack_tokens(spark, sample_dir).collect()) == expected

"""Encode batches of text with the tokenizers library, caching token ids per word."""

from __future__ import annotations

import json
from functools import cached_property
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.batches import (
    deduplicate_segments,
    flatten_bytes,
    sizes_to_offsets,
    unflatten_bytes,
)

# Per-worker cache limits: entry count and word size. On overflow, the cache is trimmed to half.
_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_AT_ONCE = 2048


class TextEncoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges a word with trailing whitespace or punctuation, so texts can
    be split at those boundaries and each distinct word encoded once. Other tokenizers receive whole
    texts. With ``special_as_text``, special token strings are encoded as ordinary text.
    """

    def __init__(self, tokenizer_path: str, special_as_text: bool = False):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._special_as_text = special_as_text
        self._separable = _separable_pairs(json.loads(self._definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. Null texts produce no tokens."""
        data, offsets = flatten_bytes(texts)
        words, indices, boundaries = deduplicate_segments(
            data, offsets, self._may_cut_before(data)
        )
        ids, id_offsets = flatten_bytes(
            self._ids_of(words.to_numpy(zero_copy_only=False)).take(indices)
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, by id. Byte-level tokens use one character per byte."""
        sizes = np.zeros(max(self._tokenizer.get_vocab().values()) + 1, np.int64)
        for token, token_id in self._tokenizer.get_vocab().items():
            sizes[token_id] = len(token)
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return sizes

    def _may_cut_before(self, data: np.ndarray) -> np.ndarray:
        positions = _word_ends(data)
        can_split = np.zeros(len(data), bool)
        can_split[positions] = self._separable[data[positions - 1], data[positions]]
        return can_split

    def _ids_of(self, words: np.ndarray) -> pa.Array:
        if len(self._known) > _REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), _REMEMBERED_WORDS // 2))
        encoded = np.fromiter(map(self._known.get, words), object, len(words))
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        for start in range(0, len(cache_misses), _WORDS_AT_ONCE):
            indices = cache_misses[start : start + _WORDS_AT_ONCE]
            data, offsets = flatten_bytes(pa.array(words[indices]))
            encoded[indices] = self._ask(data, offsets).to_numpy(zero_copy_only=False)
            cacheable = indices[np.diff(offsets) <= _MAX_CACHED_WORD_BYTES]
            self._known.update(zip(words[cacheable], encoded[cacheable]))
        return pa.array(encoded, pa.large_binary())

    def _ask(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Tokenize the words and return each word's token ids as bytes.

        Adjacent words are passed as a single text wherever the tokenizer would split them anyway.
        """
        text_offsets = offsets[np.append(~self._may_cut_before(data), True)[offsets]]
        texts = [
            text.decode() for text in unflatten_bytes(data, text_offsets).to_pylist()
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        if len(text_offsets) == len(offsets):
            id_offsets = sizes_to_offsets(np.fromiter(map(len, encodings), np.int64))
        else:
            id_offsets = np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), offsets
            )
        return unflatten_bytes(ids.view(np.uint8), 4 * id_offsets)


def _separable_pairs(config: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs that are safe to split at a ``_word_ends`` offset."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    splits_by_pattern = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and set(ByteLevel.alphabet()) <= set(dict(config["model"]["vocab"]))
    )
    separable = np.full((256, 256), splits_by_pattern)
    for token in added_tokens:
        for pair in pairwise(token["content"].encode()):
            separable[pair] = False
    return separable


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which words end.

    A word ends where a space or line feed follows a visible character, or where an ASCII non-letter
    follows a letter. Some boundaries are missed, which affects performance but not correctness.
    """

    def lag(mask: np.ndarray, offset: int) -> np.ndarray:
        return np.concatenate([np.zeros(offset, bool), mask])[: len(mask)]

    # In UTF-8, non-ASCII whitespace is two bytes with lead byte C2, or three with E1, E2 or E3.
    after_multibyte_space = lag(data == 0xC2, 2) | lag(
        (data >= 0xE1) & (data <= 0xE3), 3
    )
    after_visible = lag(data > 0x20, 1) & ~after_multibyte_space
    # All characters with lead byte C3 are letters, except the multiplication and division signs.
    after_accented = lag(data == 0xC3, 2) & lag((data != 0x97) & (data != 0xB7), 1)
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    return np.flatnonzero(
        after_visible & ((data == ord(" ")) | (data == ord("\n")))
        | (lag(is_letter, 1) | after_accented) & ~is_letter & (data < 0x80)
    )

"""A fastText-style text classifier over bags of character n-grams, implemented in NumPy.

A text's embedding is the mean of its word and character n-gram embeddings, and a linear softmax
layer maps it to class probabilities (Joulin et al., "Bag of Tricks for Efficient Text
Classification", 2017; Bojanowski et al., "Enriching Word Vectors with Subword Information", 2017).
A misspelling not seen in training still shares most of its embeddings with the correct spelling.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import (
    BATCH_BYTES,
    flatten_bytes,
    sizes_to_offsets,
    slice_by_size,
    unflatten_bytes,
)
from tillhouse.llm.descent import minimize_adam

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 22

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# A two-class softmax depends only on the second logit minus the first.
_SIGNS = np.array([-1.0, 1.0])


@dataclass(frozen=True)
class SubwordBags:
    """Texts stored as two sparse matrices, so each distinct word is split into subwords only once.

    The first holds the weight (``share``) of each ``word`` in the mean over a ``text``. The second
    maps each word id (``owner``) to its ``subword`` ids.
    """

    texts: int
    words: int
    text: np.ndarray
    word: np.ndarray
    share: np.ndarray
    owner: np.ndarray
    subword: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SubwordBags:
        """Build bags using hash buckets as subword ids. A null text produces an empty bag."""
        text_ids, word_ids, unique_words = _tokenize_words(texts)
        owner_ids, subword_ids = _hash_subwords(unique_words)
        num_words = max(len(unique_words), 1)
        pairs, counts = np.unique(text_ids * num_words + word_ids, return_counts=True)
        text_ids, word_ids = (
            ids.astype(np.int32) for ids in np.divmod(pairs, num_words)
        )
        bag_sizes = np.bincount(text_ids, counts * np.bincount(owner_ids)[word_ids])
        weights = (counts / bag_sizes[text_ids]).astype(np.float32)
        return cls(
            len(texts), num_words, text_ids, word_ids, weights, owner_ids, subword_ids
        )

    def renumbered(self, id_map: np.ndarray) -> SubwordBags:
        """Remap subword ids through ``id_map``, preserving weights. -1 denotes a zero vector."""
        subword_ids = id_map[self.subword]
        owner_ids = self.owner[subword_ids >= 0]
        subword_ids = subword_ids[subword_ids >= 0]
        has_subwords = np.bincount(owner_ids, minlength=self.words)[self.word] > 0
        entries = (
            self.text[has_subwords],
            self.word[has_subwords],
            self.share[has_subwords],
        )
        return SubwordBags(self.texts, self.words, *entries, owner_ids, subword_ids)

    def means(self, subword_values: np.ndarray) -> np.ndarray:
        word_values = np.bincount(self.owner, subword_values[self.subword], self.words)
        return np.bincount(self.text, self.share * word_values[self.word], self.texts)

    def spread(self, text_values: np.ndarray, num_subwords: int) -> np.ndarray:
        """Apply the transpose of ``means``, distributing each text's value over its subwords."""
        word_values = np.bincount(
            self.word, self.share * text_values[self.text], self.words
        )
        return np.bincount(self.subword, word_values[self.owner], num_subwords)

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text id, subword id) pairs as two parallel arrays."""
        order = np.argsort(self.owner, kind="stable")
        sizes = np.bincount(self.owner, minlength=self.words)
        word_subwords = pa.LargeListArray.from_arrays(
            sizes_to_offsets(sizes), self.subword[order]
        )
        subword_ids = word_subwords.take(self.word).flatten().to_numpy()
        pairs = np.sort(
            np.repeat(self.text.astype(np.int64) << 32, sizes[self.word]) | subword_ids
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return pairs >> 32, pairs & 0xFFFFFFFF


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into lowercase words.

    Returns each token's text id and word id, and the distinct words indexed by word id.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.insert(data, offsets[1:], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    in_word = _IS_WORD_BYTE[data]
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    encoded = unflatten_bytes(
        data[in_word], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    text_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return text_ids, encoded.indices.to_numpy(), encoded.dictionary


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word id and hash bucket for every character n-gram of each ``<word>``.

    The whole ``<word>`` is also hashed if it exceeds the maximum n-gram length.
    """
    data, offsets = flatten_bytes(words)
    delimiters = np.tile(np.frombuffer(b"<>", np.uint8), len(words))
    delimited = (
        np.insert(data, np.repeat(offsets, 2)[1:-1], delimiters).tobytes().decode()
    )
    codepoints = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(np.uint64)
    word_ids = np.cumsum(codepoints == ord("<"), dtype=np.int32) - 1
    lengths = np.bincount(word_ids)
    word_starts = sizes_to_offsets(lengths)[:-1]
    positions = (np.arange(len(word_ids)) - word_starts[word_ids]).astype(np.uint64)
    word_hashes = np.add.reduceat(
        _mix_hash(_mix_hash(codepoints) ^ positions), word_starts
    )

    is_long = lengths > NGRAM_LENGTHS[-1]
    owner_ids = [word_ids[word_starts[is_long]]]
    hashes = [_mix_hash(word_hashes[is_long])]
    ngram_hashes = _mix_hash(codepoints)
    for length in range(2, NGRAM_LENGTHS.stop):
        ngram_hashes = _mix_hash(ngram_hashes[:-1] ^ codepoints[length - 1 :])
        if length in NGRAM_LENGTHS:
            valid_starts = np.flatnonzero(
                word_ids[: len(ngram_hashes)] == word_ids[length - 1 :]
            )
            owner_ids.append(word_ids[valid_starts])
            hashes.append(ngram_hashes[valid_starts])
    buckets = np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)
    return np.concatenate(owner_ids), buckets.astype(np.int32)


def _mix_hash(state: np.ndarray) -> np.ndarray:
    return (state ^ state >> np.uint64(29)) * _HASH_FACTOR


@dataclass(frozen=True)
class TrainingConfig:
    dimensions: int = 16
    steps: int = 60
    learning_rate: float = 0.2
    # A subword gets an embedding if its G-test statistic against the label reaches this threshold
    # or ranks in the top min_subwords. Otherwise the model would overfit to the thousands of
    # n-grams unique to each example.
    min_evidence: float = 20.0
    min_subwords: int = 100
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """Binary softmax classifier with embeddings (``vectors``) for the hashes in ``vocabulary``."""

    vocabulary: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> SubwordClassifier:
        """Jointly train embeddings and softmax on boolean ``labels`` with cross-entropy loss."""
        chunks = list(slice_by_size(np.diff(flatten_bytes(texts)[1]), BATCH_BYTES))

        def iter_batches() -> Iterator[tuple[SubwordBags, np.ndarray]]:
            """Rebuild the unpruned bags on each pass, as they use over 10x the texts' memory."""
            return ((SubwordBags.of(texts[chunk]), labels[chunk]) for chunk in chunks)

        vocabulary, log_ratios = _select_subword_features(iter_batches(), config)
        model = cls(
            vocabulary,
            vectors=np.zeros((len(vocabulary), config.dimensions)),
            weights=np.random.default_rng(config.seed).normal(
                size=(config.dimensions, 2)
            ),
            bias=np.log(np.bincount(labels, minlength=2) + [2, 1]),
        )
        batches = [
            (bags.renumbered(model._rows), targets) for bags, targets in iter_batches()
        ]
        # Adam updates all embeddings equally fast, so give class-specific subwords a higher rate.
        rates = [
            config.learning_rate * scale for scale in (log_ratios[:, None] ** 2, 1, 1)
        ]
        parameters = [model.vectors, model.weights, model.bias]
        minimize_adam(
            parameters, lambda: model._gradients(batches), rates, config.steps
        )
        return model

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's positive-class probability. Empty bags are scored on bias alone."""
        return self._probabilities(SubwordBags.of(texts).renumbered(self._rows))

    @cached_property
    def _rows(self) -> np.ndarray:
        bucket_to_row = np.full(1 << BUCKET_BITS, -1, np.int32)
        bucket_to_row[self.vocabulary] = np.arange(len(self.vocabulary))
        return bucket_to_row

    def _probabilities(self, bags: SubwordBags) -> np.ndarray:
        # Mean pooling and the output layer are linear, so apply the layer first, once per subword.
        logits = bags.means(self.vectors @ (self.weights @ _SIGNS)) + self.bias @ _SIGNS
        return (1 + np.tanh(logits / 2)) / 2

    def _gradients(
        self, batches: Sequence[tuple[SubwordBags, np.ndarray]]
    ) -> list[np.ndarray]:
        subword_grad = np.zeros(len(self.vectors))
        bias_grad = 0.0
        for bags, labels in batches:
            errors = self._probabilities(bags) - labels
            subword_grad += bags.spread(errors, len(self.vectors))
            bias_grad += errors.sum()
        return [
            np.outer(subword_grad, self.weights @ _SIGNS),
            np.outer(subword_grad @ self.vectors, _SIGNS),
            bias_grad * _SIGNS,
        ]


def _select_subword_features(
    batches: Iterable[tuple[SubwordBags, np.ndarray]], config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select the subwords whose presence is associated with the label, using a G-test.

    Returns their hashes and the log ratios of their document frequencies between the two classes.
    """
    doc_counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    class_sizes = np.zeros((2, 1))
    for bags, labels in batches:
        text_ids, buckets = bags.occurrences()
        np.add.at(
            doc_counts.ravel(),
            labels[text_ids] * doc_counts.shape[1] + buckets,
            np.int32(1),
        )
        class_sizes[:, 0] += np.bincount(labels, minlength=2)
    if not class_sizes.all():
        return np.empty(0, np.int64), np.empty(0)
    candidates = np.flatnonzero(doc_counts.sum(axis=0) > 1)
    doc_counts = doc_counts[:, candidates]
    prior = class_sizes / class_sizes.sum()

    def log_likelihood_ratio(observed: np.ndarray) -> np.ndarray:
        expected = observed.sum(axis=0) * prior
        ratios = np.maximum(observed, 1) / np.maximum(expected, prior)
        return (observed * np.log(ratios)).sum(axis=0)

    g_stats = 2 * (
        log_likelihood_ratio(doc_counts)
        + log_likelihood_ratio(class_sizes - doc_counts)
    )
    selected = g_stats >= np.sort(g_stats)[-config.min_subwords :].min(
        initial=config.min_evidence
    )
    return candidates[selected], _SIGNS @ np.log(
        (doc_counts[:, selected] + prior) / class_sizes
    )

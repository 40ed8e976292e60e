"""Forward filtering and backward sampling over the lattice of a SentencePiece vocabulary.

Nodes are the byte positions of a text, and edges are the pieces that match between them. A
segmentation is sampled with probability proportional to the product of its pieces' probabilities,
each raised to the power ``alpha`` (Kudo, "Subword Regularization", 2018). The lattice splits into
independent segments wherever no piece can span two adjacent bytes, so the forward pass runs once
per distinct segment in a batch, and the backward pass is vectorised over all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import (
    deduplicate_segments,
    flatten_bytes,
    sizes_to_offsets,
    unflatten_bytes,
)

# The character SentencePiece uses to represent a space inside a piece.
_SPACE_MARKER = "▁"
_REPLACEMENT = "�".encode()

# Longer input is processed in windows. They end on segment boundaries, so sampling is unaffected.
_WINDOW_BYTES = 3 << 20


class PieceVocabulary:
    """The vocabulary of a SentencePiece model with byte fallback, as a trie over UTF-8 bytes."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.unknown_id = model.unk_id()
        if self.unknown_id in self.byte_ids:
            raise ValueError("Lossless encoding needs a model with byte fallback.")
        surfaces = [_piece_to_bytes(model, i) for i in ids]
        self.surfaces = pa.array(surfaces, pa.large_binary())

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            surfaces[i]: i for i in ids if not any(check(i) for check in special_checks)
        }
        log_probs = _log_probabilities(
            np.array([model.get_score(i) for i in pieces.values()])
        )
        self.log_probabilities = np.full(len(ids), log_probs.min())
        self.log_probabilities[list(pieces.values())] = log_probs

        # A trie node's id is the index of its prefix in this list; the root is -1.
        prefixes = sorted(
            {piece[: end + 1] for piece in pieces for end in range(len(piece))}
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)} | {b"": -1}
        self.steps = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self.piece_at_node = np.array(
            [pieces.get(prefix, -1) for prefix in prefixes], np.int32
        )

        # An edge may span two bytes if a piece contains them or the second is a continuation byte.
        may_join = np.zeros((256, 256), bool)
        may_join[:, 0x80:0xC0] = True
        for first, second in {prefix[-2:] for prefix in prefixes if len(prefix) > 1}:
            may_join[first, second] = True
        self.may_join = may_join.ravel()


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if model.is_unknown(piece_id):
        return _REPLACEMENT
    return (
        b""
        if model.is_control(piece_id)
        else piece.replace(_SPACE_MARKER, " ").encode()
    )


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or apply Zipf's law to BPE scores, which are only ranks."""
    if (scores != np.round(scores)).any():
        return scores
    frequencies = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(frequencies / frequencies.sum())


def sample(
    vocabulary: PieceVocabulary, texts: pa.Array, seeds: np.ndarray, alpha: float
) -> pa.Array:
    """Sample a list of piece ids per text. The result is deterministic for each text and seed."""
    data, offsets = flatten_bytes(texts)
    # As in SentencePiece, prepend a space to non-empty texts so the first word is like any other.
    has_text = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][has_text], ord(" "))
    offsets = offsets + sizes_to_offsets(has_text)

    is_start = np.ones(len(data), bool)
    is_start[1:] = ~vocabulary.may_join[data[:-1].astype(np.uint16) << 8 | data[1:]]
    pieces = [np.empty(0, np.int32)]
    list_offsets = np.zeros(len(offsets), np.int64)
    for window in _iter_windows(is_start):
        local_offsets = np.clip(offsets, window.start, window.stop) - window.start
        segments, segment_ids, bounds = deduplicate_segments(
            data[window], local_offsets, is_start[window]
        )
        lattice = _filter_forward(vocabulary, *flatten_bytes(segments), alpha)
        segments_per_text = np.diff(np.searchsorted(bounds, local_offsets))
        segment_seeds = np.repeat(
            seeds - offsets[:-1] + window.start, segments_per_text
        )
        piece_by_end = _sample_backward(lattice, segment_ids, bounds, segment_seeds)
        ends = np.flatnonzero(piece_by_end >= 0)
        pieces.append(piece_by_end[ends])
        list_offsets += np.searchsorted(ends, local_offsets)
    list_offsets = pa.array(list_offsets, pa.int32())
    return pa.ListArray.from_arrays(
        list_offsets, np.concatenate(pieces), mask=texts.is_null()
    )


def _iter_windows(is_start: np.ndarray) -> Iterator[slice]:
    """Yield slices of whole segments, closing each slice once it reaches ``_WINDOW_BYTES``."""
    end = 0
    while (start := end) < len(is_start):
        tail = is_start[start + _WINDOW_BYTES :]
        end = (
            start + _WINDOW_BYTES + int(tail.argmax()) if tail.any() else len(is_start)
        )
        yield slice(start, end)


def _sample_backward(
    lattice: _Lattice, segment_ids: np.ndarray, bounds: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sample a path through each segment and return the piece id ending at each byte, or -1.

    The RNG counter for each draw is the segment's seed plus the byte position.
    """
    piece_by_end = np.full(bounds[-1], -1, np.int32)
    position = bounds[1:] - 1
    node = lattice.final_node[segment_ids]
    while len(node):
        edge = lattice.choose(node, _splitmix64_uniform(seeds + position))
        piece_by_end[position] = lattice.piece[edge]
        node = lattice.origin[edge]
        active = np.flatnonzero(node >= 0)
        node, seeds = node[active], seeds[active]
        position = position[active] - lattice.length[edge[active]]
    return piece_by_end


def decode(vocabulary: PieceVocabulary, id_lists: pa.Array) -> pa.Array:
    """Decode each list of ids to bytes. Null and out-of-range ids map to the unknown piece."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.unknown_id
    )
    data, offsets = flatten_bytes(vocabulary.surfaces.take(ids))
    texts = unflatten_bytes(
        data,
        offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
    )
    texts = pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )
    return pc.if_else(id_lists.is_valid(), texts, None)


@dataclass(frozen=True)
class _Lattice:
    """Edges grouped by target node. ``chance`` is an edge's probability given its target node."""

    final_node: np.ndarray
    first_edge: np.ndarray
    origin: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    chance: np.ndarray

    def choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Return each node's first incoming edge whose cumulative probability exceeds its draw."""
        edges = self.first_edge[nodes]
        residual = draws - self.chance[edges]
        pending = np.flatnonzero(residual >= 0)
        residual = residual[pending]
        while len(pending):
            edges[pending] += 1
            residual -= self.chance[edges[pending]]
            active = np.flatnonzero(residual >= 0)
            pending = pending[active]
            residual = residual[active]
        return edges


def _filter_forward(
    vocabulary: PieceVocabulary, data: np.ndarray, offsets: np.ndarray, alpha: float
) -> _Lattice:
    """Build the lattice, summing path weights from the segment start (node -1) to each node.

    The node after each byte is numbered in order of depth within its segment, so one vectorised
    step handles the same depth across all segments.
    """
    sizes = np.diff(offsets)
    depth = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
    downcast_depth = depth.astype(np.min_scalar_type(sizes.max(initial=0)))
    depth_order = np.argsort(downcast_depth, kind="stable")
    node_after = np.empty(len(data), np.int32)
    node_after[depth_order] = np.arange(len(data))
    node_before = np.where(depth > 0, np.roll(node_after, 1), -1)

    matches = _find_edges(vocabulary, data, room=np.repeat(sizes, sizes) - depth)
    in_degree = np.zeros(len(data), np.int32)
    for size, starts, _ in matches:
        in_degree[starts + (size - 1)] += 1
    first_edge = sizes_to_offsets(in_degree[depth_order])
    origin, piece, length = np.empty((3, first_edge[-1]), np.int32)
    next_free_edge = first_edge[node_after]
    # Store the longest pieces first: they are the most likely, so most draws stop at the first edge.
    for size, starts, pieces in reversed(matches):
        edges = next_free_edge[starts + (size - 1)]
        next_free_edge[starts + (size - 1)] = edges + 1
        origin[edges], piece[edges], length[edges] = node_before[starts], pieces, size

    log_weight = (alpha * vocabulary.log_probabilities)[piece]
    log_forward = np.zeros(len(data) + 1)
    for start, end in pairwise(sizes_to_offsets(np.bincount(depth)).tolist()):
        edges = slice(first_edge[start], first_edge[end])
        log_weight[edges] += log_forward[origin[edges]]
        local_offsets = first_edge[start:end] - edges.start
        log_forward[start:end] = np.logaddexp.reduceat(log_weight[edges], local_offsets)
    edge_probs = np.exp(log_weight - np.repeat(log_forward[:-1], np.diff(first_edge)))
    # Each node's last edge absorbs any rounding error, so a draw always selects one of its edges.
    edge_probs[first_edge[1:] - 1] = np.inf
    return _Lattice(
        node_after[offsets[1:] - 1], first_edge, origin, piece, length, edge_probs
    )


def _find_edges(
    vocabulary: PieceVocabulary, data: np.ndarray, room: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return all edges as (size, starts, piece ids), using byte fallback for unknown characters."""
    is_char_start = data & 0xC0 != 0x80
    is_char_end = np.roll(is_char_start, -1)
    char_index = np.cumsum(is_char_start) - 1
    has_piece = np.zeros(is_char_start.sum(), bool)
    matches = []
    starts = np.arange(len(data))
    nodes = np.full(len(data), -1)
    while len(starts):
        size = len(matches) + 1
        nodes = vocabulary.steps.get_indexer(nodes * 256 + data[starts + (size - 1)])
        pieces = np.where(nodes >= 0, vocabulary.piece_at_node[nodes], -1)
        matched = np.flatnonzero(pieces >= 0)
        matches.append((size, starts[matched], pieces[matched]))
        first_char = char_index[starts[matched]]
        last_byte = starts[matched] + (size - 1)
        has_piece[
            first_char[(first_char == char_index[last_byte]) & is_char_end[last_byte]]
        ] = True
        active = np.flatnonzero((nodes >= 0) & (room[starts] > size))
        starts, nodes = starts[active], nodes[active]
    # Every node needs an incoming edge, so non-final bytes of known characters get dead-end edges.
    fallback = np.flatnonzero(~has_piece[char_index] | ~is_char_end)
    return [(1, fallback, vocabulary.byte_ids[data[fallback]]), *matches]


def _splitmix64_uniform(counters: np.ndarray) -> np.ndarray:
    """Map each counter to a uniform value in [0, 1) using SplitMix64 and its standard constants."""
    state = counters.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    state ^= state >> np.uint64(31)
    return (state >> np.uint64(11)).view(np.int64) * 2.0**-53

"""Sample segmentations from a SentencePiece lattice (Kudo, 2018).

Uses forward-filtering backward-sampling. The forward pass sums the weights of all paths up to each byte. The
backward pass samples each piece in proportion to the weight of the paths ending in it, so sampling is exact.

Text is split into short independent spans between adjacent bytes that never appear consecutively in a piece.
Each step is vectorised with NumPy across all spans in a batch, and duplicate spans share a forward pass. Rare
long spans, such as a repeated letter, are processed individually with the same algorithm and random numbers.
"""

import math
from array import array
from bisect import bisect_right
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np

from tillscope.llm.tasks import binary, flat, iter_chunk_bounds

# Bytes of text sampled per chunk.
SLICE_BYTES = 2**19
# Maximum span length for batched sampling. Longer spans would stall the batch and store a table per byte.
STRETCH_BYTES = 4096

_DEAD, _ROOT = 0, 1
# Log weight low enough that a byte fallback piece is sampled only when no other path exists.
_FALLBACK_WEIGHT = -1e4


class PieceLattice:
    """Segmentation sampler backed by a trie over the UTF-8 bytes of the vocabulary pieces."""

    def __init__(
        self,
        pieces: dict[bytes, int],
        log_probabilities: np.ndarray,
        byte_ids: Sequence[int],
    ) -> None:
        piece_to_id = {
            bytes([byte]): byte_id for byte, byte_id in enumerate(byte_ids)
        } | pieces
        prefixes = sorted(
            {
                piece[:length]
                for piece in piece_to_id
                for length in range(len(piece) + 1)
            }
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes, _ROOT)}
        self._longest = max(map(len, piece_to_id))
        self._piece_nodes = {piece: nodes[piece] for piece in piece_to_id}
        self._child = np.zeros((len(nodes) + 1, 256), np.int32)
        self._joins = np.zeros((256, 256), bool)
        for prefix in prefixes[1:]:
            self._child[nodes[prefix[:-1]], prefix[-1]] = nodes[prefix]
            if len(prefix) > 1:
                self._joins[prefix[-2], prefix[-1]] = True
        self._piece = np.array(
            [-1, *(piece_to_id.get(prefix, -1) for prefix in prefixes)], np.int32
        )
        self._is_fallback = np.isin(self._piece, byte_ids)
        self._log_probability = log_probabilities[self._piece]

    def sample(
        self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray, alpha: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sampled piece ids and their per-text offsets for the texts in ``data`` delimited by ``offsets``.

        Each path is sampled in proportion to its probability raised to ``alpha``. The random numbers depend only
        on the text's entry in ``seeds`` and on byte positions within that text.
        """
        weights = np.select(
            [self._piece < 0, self._is_fallback], [-np.inf, _FALLBACK_WEIGHT], 0
        )
        weights += alpha * self._log_probability
        bounds = self._stretches(data, offsets)
        ids_by_end = np.full(len(data), -1, np.int32)
        long_spans = set(np.flatnonzero(np.diff(bounds) > STRETCH_BYTES).tolist())
        chunk_bounds = {
            0,
            *(stop for _, stop in iter_chunk_bounds(bounds, SLICE_BYTES)),
            *long_spans,
            *(start + 1 for start in long_spans),
        }
        for start, stop in pairwise(sorted(chunk_bounds)):
            text_idx = np.searchsorted(offsets, bounds[start:stop], "right") - 1
            counters = seeds.view(np.uint64)[text_idx] + (
                bounds[start:stop] - offsets[text_idx]
            ).astype(np.uint64)
            sample_fn = (
                self._sample_long_stretch
                if start in long_spans
                else self._sample_stretches
            )
            sample_fn(data, bounds[start : stop + 1], counters, weights, ids_by_end)
        end_positions = np.flatnonzero(ids_by_end >= 0)
        return ids_by_end[end_positions], np.searchsorted(end_positions, offsets)

    def _stretches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joins.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _sample_stretches(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        counters: np.ndarray,
        weights: np.ndarray,
        ids_by_end: np.ndarray,
    ) -> None:
        """Sample a batch of spans, writing each piece id to ``ids_by_end`` at the position of its last byte."""
        spans = binary(data, bounds).dictionary_encode()
        unique_data, offsets = flat(spans.dictionary)
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        steps = self._forward(
            unique_data,
            offsets[longest_first],
            np.diff(offsets)[longest_first],
            weights,
        )

        order = np.argsort(-np.diff(bounds).astype(np.int16), kind="stable")
        column_idx = np.argsort(longest_first)[spans.indices.to_numpy()[order]]
        starts = bounds[order]
        counters = counters[order]
        last_byte = np.diff(bounds)[order] - 1
        span_counts = np.searchsorted(-last_byte, -np.arange(len(steps)), "right")
        for position, (cumulative, nodes) in reversed(list(enumerate(steps))):
            active = np.flatnonzero(last_byte[: span_counts[position]] == position)
            draws = _splitmix64_uniform(counters[active] + np.uint64(position))
            choice = (cumulative.take(column_idx[active], axis=1) <= draws).sum(axis=0)
            ids_by_end[starts[active] + position] = self._piece[
                nodes[choice, column_idx[active]]
            ]
            last_byte[active] -= choice + 1

    def _forward(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        weights: np.ndarray,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the cumulative probabilities and trie nodes of the pieces ending at each byte position.

        Spans must be sorted longest first. Both arrays have one row per piece length and one column per span.
        """
        steps = []
        nodes = np.full((1, len(starts)), _ROOT, np.int32)
        log_forward = np.zeros((1, len(starts)))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            nodes = self._child.take(
                nodes[: self._longest, :n_active] * 256
                + data[starts[:n_active] + position]
            )
            log_forward = log_forward[: self._longest, :n_active]
            scores = log_forward + weights.take(nodes)
            max_score = scores.max(axis=0)
            cumulative = np.exp(scores - max_score).cumsum(axis=0)
            steps.append(((cumulative / cumulative[-1]).astype(np.float32), nodes))
            nodes = np.vstack([np.full(n_active, _ROOT, np.int32), nodes])
            log_forward = np.vstack([max_score + np.log(cumulative[-1]), log_forward])
        return steps

    def _sample_long_stretch(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        counters: np.ndarray,
        weights: np.ndarray,
        ids_by_end: np.ndarray,
    ) -> None:
        """Sample one span like :meth:`_sample_stretches`. Stores only forward sums, so pieces are looked up twice."""
        text = data[bounds[0] : bounds[1]].tobytes()
        node_weights = weights.tolist()
        log_forward = array("d", [0.0])

        def score_pieces_ending_at(
            stop: int,
        ) -> tuple[list[tuple[int, int]], list[float], float]:
            pieces = self._pieces_ending_at(text, stop)
            scores = [log_forward[start] + node_weights[node] for start, node in pieces]
            max_score = max(scores)
            return (
                pieces,
                list(accumulate(math.exp(score - max_score) for score in scores)),
                max_score,
            )

        for stop in range(1, len(text) + 1):
            _, cumulative, max_score = score_pieces_ending_at(stop)
            log_forward.append(max_score + math.log(cumulative[-1]))
        draws, stop = _splitmix64_uniform(
            counters + np.arange(len(text), dtype=np.uint64)
        ), len(text)
        while stop:
            pieces, cumulative, _ = score_pieces_ending_at(stop)
            start, node = pieces[
                bisect_right(cumulative[:-1], draws[stop - 1] * cumulative[-1])
            ]
            ids_by_end[bounds[0] + stop - 1] = self._piece[node]
            stop = start

    def _pieces_ending_at(self, text: bytes, stop: int) -> list[tuple[int, int]]:
        """Return the start offset and trie node of each piece that is a suffix of ``text[:stop]``, shortest first."""
        pieces, start = [], stop - 1
        while (
            start >= 0
            and (node := self._suffix_nodes.get(text[start:stop])) is not None
        ):
            if node != _DEAD:
                pieces.append((start, node))
            start -= 1
        return pieces

    @cached_property
    def _suffix_nodes(self) -> dict[bytes, int]:
        """Map each piece suffix to its trie node, or to ``_DEAD`` if the suffix is not itself a piece."""
        return {
            piece[start:]: _DEAD
            for piece in self._piece_nodes
            for start in range(len(piece))
        } | self._piece_nodes


def _splitmix64_uniform(counters: np.ndarray) -> np.ndarray:
    """Generate a uniform value in [0, 1) for each counter using SplitMix64 (Steele, Lea and Flood, 2014)."""
    bits = counters * 0x9E3779B97F4A7C15
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return ((bits ^ bits >> 31) >> 11) * 2.0**-53

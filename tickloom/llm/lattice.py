"""Segmentation lattice for a batch of words over a vocabulary of subword pieces."""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from tickloom.llm.batches import concat_ranges, from_binary_array, run_bounds

WORD_START = b" "


class PieceTrie:
    """A byte-level trie of pieces, with traversal vectorised across all positions in a batch."""

    def __init__(self, piece_ids: Mapping[bytes, int]):
        children: dict[int, int] = {}
        terminals = {}
        for piece, piece_id in piece_ids.items():
            node = 0
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            terminals[node] = piece_id
        self._edges = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[list(terminals)] = list(terminals.values())

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return (start, end, piece id) arrays for all matches before the last byte of ``data``."""
        start = np.arange(len(data) - 1)
        node = np.zeros_like(start)
        length = 0
        results = []
        while not results or len(start):
            node = self._edges.get_indexer(node * 256 + data[start + length]) + 1
            length += 1
            start, node = start[node > 0], node[node > 0]
            piece_id = self._piece_at[node]
            match_start = start[piece_id >= 0]
            results.append((match_start, match_start + length, piece_id[piece_id >= 0]))
        return tuple(map(np.concatenate, zip(*results)))


class Lattice:
    """A DAG with a node for each byte boundary in a word and an edge for each matching piece.

    Each word is prefixed with `WORD_START`, which can only be the first byte of a piece. Edges
    therefore never cross word boundaries, and a text's probability is the product of its word
    probabilities.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie, log_probabilities: np.ndarray):
        offsets, data = from_binary_array(words)
        sizes = np.diff(offsets) + 1
        start, end, self._piece = trie.matches(
            np.insert(data, offsets, ord(WORD_START))
        )
        self._word = np.repeat(np.arange(len(words)), sizes)[start]
        self._source, self._target = start + self._word, end + self._word
        self._weight = log_probabilities[self._piece]
        self._pieces = len(log_probabilities)
        self._bytes_before = concat_ranges(0, sizes + 1)
        self._bytes_after = np.repeat(sizes, sizes + 1) - self._bytes_before

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all segmentations."""
        return self._sweep(self._source, self._target, self._bytes_before)[
            self._bytes_after == 0
        ]

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts using forward-backward, weighted by ``word_counts``."""
        forward = self._sweep(self._source, self._target, self._bytes_before)
        backward = self._sweep(self._target, self._source, self._bytes_after)
        log_joint = forward[self._source] + self._weight + backward[self._target]
        edge_posteriors = np.exp(
            log_joint - forward[self._bytes_after == 0][self._word]
        )
        return np.bincount(
            self._piece, edge_posteriors * word_counts[self._word], self._pieces
        )

    def _sweep(
        self, source: np.ndarray, target: np.ndarray, depth: np.ndarray
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths into each node, one depth level at a time."""
        order = np.argsort(depth[target] * len(depth) + target)
        source = source[order]
        target = target[order]
        weight = self._weight[order]
        edge_bounds = run_bounds(target)
        nodes = target[edge_bounds[:-1]]
        depth_bounds = run_bounds(depth[nodes]).tolist()
        log_sums = np.zeros(len(depth))
        for start, end in zip(depth_bounds, depth_bounds[1:]):
            edges = slice(edge_bounds[start], edge_bounds[end])
            log_sums[nodes[start:end]] = np.logaddexp.reduceat(
                log_sums[source[edges]] + weight[edges],
                edge_bounds[start:end] - edges.start,
            )
        return log_sums

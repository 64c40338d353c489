"""Set similarity join within a tile, using an R-tree over count vectors (Zhang et al., 2020).

Tokens are hashed into buckets, and each set is represented by its vector of per-bucket counts. The
sum of the element-wise minima of two vectors is an upper bound on the overlap of their sets. Using
a bounding box's upper corner as one of the vectors bounds the overlap with every set in that box.
"""

from fractions import Fraction

import numpy as np
import pandas as pd

from tickloom.llm.batches import sizes_to_offsets, parent_indices, concat_ranges

FAN_OUT = 16
MIN_GROUPS, MAX_GROUPS = 16, 4096


def meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Check if Jaccard similarity is at least ``threshold``. Accepts ints, arrays or Columns."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


class CountTree:
    """A bulk-loaded R-tree. Each node stores its bounding box's upper corner and min set size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._order = _packing_order(points, np.arange(len(points)))
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[-1][1]) > FAN_OUT:
            corners, min_sizes = self._levels[-1]
            starts = np.arange(0, len(min_sizes), FAN_OUT)
            parents = np.maximum.reduceat(corners, starts), np.minimum.reduceat(
                min_sizes, starts
            )
            self._levels.append(parents)

    def search(
        self, point: np.ndarray, size: int, threshold: Fraction, mask: np.ndarray
    ) -> np.ndarray:
        """Return the indices of sets in ``mask`` whose similarity bound meets the threshold."""

        def filter_nodes(level: int, nodes: np.ndarray) -> np.ndarray:
            corners, min_sizes = self._levels[level]
            max_overlap = np.minimum(corners[nodes], point).sum(axis=1, dtype=np.int64)
            return nodes[
                meets_jaccard_threshold(max_overlap, size, min_sizes[nodes], threshold)
            ]

        nodes = np.arange(len(self._levels[-1][1]))
        for level in range(len(self._levels) - 1, 0, -1):
            children = (
                filter_nodes(level, nodes)[:, None] * FAN_OUT + np.arange(FAN_OUT)
            ).ravel()
            nodes = children[children < len(self._levels[level - 1][1])]
        return self._order[filter_nodes(0, nodes[mask[self._order[nodes]]])]


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for spatial locality by recursively splitting on the widest dimension."""
    if len(indices) <= FAN_OUT:
        return indices
    indices = indices[
        np.argsort(points[indices, np.ptp(points[indices], axis=0).argmax()])
    ]
    split_at = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [_packing_order(points, part) for part in np.split(indices, [split_at])]
    )


class TokenSets:
    """Token sets stored in a flat array: set ``i`` is ``tokens[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, offsets: np.ndarray, tokens: np.ndarray):
        self.sizes = np.diff(offsets)
        codes, self._tokens = pd.factorize(tokens)
        # Tokens unique to one set never add to an overlap. Dropping them gives much tighter bounds.
        is_shared = np.bincount(codes)[codes] > 1
        self._offsets = sizes_to_offsets(is_shared)[offsets]
        self._codes = codes[is_shared]
        self._in_probe = np.zeros(len(self._tokens), bool)

    def count_vectors(self) -> np.ndarray:
        """Return one count vector per set, sized for about two tokens per bucket."""
        n_sets = len(self.sizes)
        n_buckets = int(
            np.clip(len(self._codes) // (2 * n_sets), MIN_GROUPS, MAX_GROUPS)
        )
        cells = (
            parent_indices(self._offsets) * n_buckets
            + (self._tokens % n_buckets)[self._codes]
        )
        counts = np.bincount(cells, minlength=n_sets * n_buckets)
        return counts.astype(np.min_scalar_type(counts.max())).reshape(
            n_sets, n_buckets
        )

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``probe`` with each candidate set."""
        starts = self._offsets[candidates]
        lengths = self._offsets[candidates + 1] - starts
        probe_codes = self._codes[self._offsets[probe] : self._offsets[probe + 1]]
        self._in_probe[probe_codes] = True
        hits = self._in_probe[self._codes[concat_ranges(starts, lengths)]]
        self._in_probe[probe_codes] = False
        return np.diff(sizes_to_offsets(hits)[sizes_to_offsets(lengths)])


class SimilarityIndex:
    """Finds similar sets by retrieving candidates from the R-tree and verifying them exactly."""

    def __init__(self, sets: TokenSets, threshold: Fraction):
        self._sets, self._threshold = sets, threshold
        self._points = sets.count_vectors()
        self._tree = CountTree(self._points, sets.sizes)

    def partners(self, probe: int, mask: np.ndarray) -> np.ndarray:
        """Return the indices of sets in ``mask`` similar to ``probe``, which it must exclude."""
        sizes = self._sets.sizes
        candidates = self._tree.search(
            self._points[probe], sizes[probe], self._threshold, mask
        )
        if not len(candidates):
            return candidates
        overlaps = self._sets.overlaps(probe, candidates)
        return candidates[
            meets_jaccard_threshold(
                overlaps, sizes[probe], sizes[candidates], self._threshold
            )
        ]


def merge_similar(
    index: SimilarityIndex, labels: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Merge the component ``labels`` of every similar pair that includes one of ``probes``.

    A merged component takes its minimum label. Pairs already in the same component are skipped, so
    a cluster of near-duplicates costs about one verification per set.
    """
    labels, unvisited = labels.copy(), np.ones(len(labels), bool)
    for probe in probes:
        unvisited[probe] = False
        matches = index.partners(probe, unvisited & (labels != labels[probe]))
        if len(matches):
            labels_to_merge = labels[np.append(matches, probe)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels

"""An R-tree over the count vectors of the sets in one tile.

Tokens are hashed into groups, and each set is represented by its vector of counts per group. The
overlap of two sets is at most the sum of their element-wise minima. Computed against the upper
corner of a node's bounding box, that sum bounds the overlap with every set in the subtree. See
Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search".
"""

from collections.abc import Sequence

import numpy as np

from hazecast.llm.hashing import lengths_to_offsets

_FAN_OUT = 16


def is_similar(
    overlap: np.ndarray, size: int, other_size: np.ndarray, min_percent: int
) -> np.ndarray:
    """Return whether the Jaccard similarity is at least ``min_percent``, using integer arithmetic."""
    return 100 * overlap >= min_percent * (size + other_size - overlap)


class CountTree:
    """A packed R-tree of non-empty sets, each a sorted array of distinct 64-bit token hashes."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sets = sets
        self.sizes = np.array([len(tokens) for tokens in sets])
        # With about one token per group, the overlap bound for unrelated sets is about half their size.
        n_groups = 1 << int(self.sizes.mean()).bit_length()
        groups = (np.concatenate(sets) & np.uint64(n_groups - 1)).astype(np.int64)
        bins = np.repeat(np.arange(len(sets)) * n_groups, self.sizes) + groups
        self.points = (
            np.bincount(bins, minlength=len(sets) * n_groups)
            .astype(np.int32)
            .reshape(len(sets), n_groups)
        )

        # Pack sets of similar size and the same most frequent group into a leaf to keep bounding boxes tight.
        self.order = np.lexsort(
            (
                self.sizes,
                self.points.argmax(axis=1),
                (4 * np.log2(self.sizes)).astype(int),
            )
        )
        corners = self.points[self.order]
        min_sizes = self.sizes[self.order]
        max_sizes = self.sizes[self.order]
        self.levels = []
        while len(corners) > 1 or not self.levels:
            child_starts = np.arange(0, len(corners), _FAN_OUT)
            n_children = len(corners)
            corners = np.maximum.reduceat(corners, child_starts)
            min_sizes = np.minimum.reduceat(min_sizes, child_starts)
            max_sizes = np.maximum.reduceat(max_sizes, child_starts)
            self.levels.insert(0, (corners, min_sizes, max_sizes, n_children))

    def candidates(self, probe: int, mask: np.ndarray, min_percent: int) -> np.ndarray:
        """Return the indices of the sets in ``mask`` that survive top-down pruning against the set ``probe``."""
        point = self.points[probe]
        size = self.sizes[probe]
        nodes = np.zeros(1, int)
        for corners, min_sizes, max_sizes, n_children in self.levels:
            max_overlap = np.minimum(
                np.minimum(corners[nodes], point).sum(axis=1), max_sizes[nodes]
            )
            nodes = nodes[
                is_similar(
                    max_overlap,
                    size,
                    np.maximum(min_sizes[nodes], max_overlap),
                    min_percent,
                )
            ]
            nodes = (nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            nodes = nodes[nodes < n_children]
        indices = self.order[nodes]
        indices = indices[mask[indices]]
        max_overlap = np.minimum(self.points[indices], point).sum(axis=1)
        return indices[is_similar(max_overlap, size, self.sizes[indices], min_percent)]

    def similar(self, probe: int, mask: np.ndarray, min_percent: int) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to ``probe`` meets the threshold."""
        indices = self.candidates(probe, mask, min_percent)
        tokens = self.sets[probe]
        if not len(indices):
            return indices
        candidate_tokens = np.concatenate([self.sets[i] for i in indices])
        is_shared = (
            tokens.take(np.searchsorted(tokens, candidate_tokens), mode="clip")
            == candidate_tokens
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[indices])[:-1], dtype=np.int64
        )
        return indices[
            is_similar(overlap, len(tokens), self.sizes[indices], min_percent)
        ]

    def connect(
        self, labels: np.ndarray, probes: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return each set's label after merging every probe with its similar sets under their minimum label.

        Sets that are already connected are not compared, so a cluster of near-duplicates takes linear time.
        """
        labels, is_pending = labels.copy(), np.ones(len(labels), bool)
        for probe in probes:
            is_pending[probe] = False
            mask = is_pending & (labels != labels[probe])
            if mask.any() and len(matches := self.similar(probe, mask, min_percent)):
                labels_to_merge = np.append(labels[matches], labels[probe])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

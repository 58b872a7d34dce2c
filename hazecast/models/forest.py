"""Fitted decision trees: leaf assignment, prediction and Arrow serialisation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hazecast.domain import NUMERIC_PREDICTORS

N_NUMERIC = len(NUMERIC_PREDICTORS)

# A tree is an array of leaves. All rows start in leaf 0, and each later leaf receives the rows of its ``parent``
# whose feature at ``slot`` exceeds the ``threshold``. ``gain`` is that split's impurity decrease.
LEAF_DTYPE = np.dtype(
    [
        ("parent", "i4"),
        ("slot", "i4"),
        ("threshold", "f8"),
        ("gain", "f8"),
        ("prob", "f8"),
    ]
)


class FeatureBlock:
    """Features for a batch of rows: a dense numeric matrix and an inverted index from indicator slot to rows."""

    def __init__(self, numeric: np.ndarray, slots: np.ndarray) -> None:
        self.numeric = numeric
        self.n_rows = numeric.shape[1]
        flat_slots = slots.ravel()
        order = np.argsort(flat_slots, kind="stable")[
            np.count_nonzero(flat_slots < 0) :
        ]
        self.indicators, self._starts, self._sizes = np.unique(
            flat_slots[order], return_index=True, return_counts=True
        )
        self._rows = order % self.n_rows
        self._rows_of = dict(
            zip(
                self.indicators.tolist(),
                np.split(self._rows, self._starts[1:]),
                strict=False,
            )
        )

    def rows_with(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each index into ``slots`` with every row where that indicator is 1."""
        positions = np.searchsorted(self.indicators, slots)
        matched = np.flatnonzero(np.append(self.indicators, -1)[positions] == slots)
        starts = self._starts[positions[matched]]
        sizes = self._sizes[positions[matched]]
        offsets = np.repeat(starts + sizes - np.cumsum(sizes), sizes) + np.arange(
            sizes.sum()
        )
        return np.repeat(matched, sizes), self._rows[offsets]

    def leaves(self, splits: Sequence[tuple[int, int, float]]) -> np.ndarray:
        """Return each row's leaf index, given the parent, slot and threshold of every leaf after the first."""
        leaves = np.zeros(self.n_rows, np.min_scalar_type(len(splits)))
        for leaf, (parent, slot, threshold) in enumerate(splits, 1):
            if slot < N_NUMERIC:
                goes_right = (leaves == parent) & ~(self.numeric[slot] <= threshold)
                np.maximum(
                    leaves,
                    goes_right.view(np.uint8) * leaves.dtype.type(leaf),
                    out=leaves,
                )
            elif (rows := self._rows_of.get(slot)) is not None:
                leaves[rows[leaves[rows] == parent]] = leaf
        return leaves


@dataclass(frozen=True)
class Forest:
    """One or more trees over ``numFeatures`` features. ``numFeatures`` and ``getNumTrees`` follow MLlib's naming."""

    trees: Sequence[np.ndarray]
    numFeatures: int

    @property
    def getNumTrees(self) -> int:
        """The number of trees."""
        return len(self.trees)

    def predict(self, block: FeatureBlock) -> np.ndarray:
        """Return each row's probability of label 1, averaged over the trees."""
        total = np.zeros(block.n_rows)
        for tree in self.trees:
            total += tree["prob"].take(
                block.leaves(tree[["parent", "slot", "threshold"]][1:].tolist())
            )
        return total / self.getNumTrees

    def importances(self) -> np.ndarray:
        """Return each slot's normalised impurity decrease, averaged over the trees with at least one split."""
        importances = np.zeros(self.numFeatures)
        for tree in self.trees:
            np.add.at(
                importances, tree["slot"][1:], tree["gain"][1:] / tree["gain"].sum()
            )
        return importances / (importances.sum() or 1)

    def to_arrow(self) -> pa.Table:
        """Serialise the forest to an Arrow table with one row per ``tree`` and ``leaf``."""
        sizes = [len(tree) for tree in self.trees]
        leaves = np.concatenate(self.trees)
        keys = {
            "tree": np.repeat(np.arange(len(sizes)), sizes),
            "leaf": np.concatenate(list(map(np.arange, sizes))),
        }
        return pa.table(keys | {name: leaves[name].copy() for name in LEAF_DTYPE.names})

    @classmethod
    def from_arrow(cls, table: pa.Table, n_features: int) -> "Forest":
        """Deserialise a forest from the output of ``to_arrow``. The rows may be in any order."""
        sorted_table = table.sort_by([("tree", "ascending"), ("leaf", "ascending")])
        leaves = np.zeros(len(sorted_table), LEAF_DTYPE)
        for name in LEAF_DTYPE.names:
            leaves[name] = sorted_table[name].to_numpy()
        return cls(
            np.split(leaves, np.flatnonzero(sorted_table["leaf"].to_numpy() == 0)[1:]),
            n_features,
        )

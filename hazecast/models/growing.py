"""Grow Gini decision trees level by level, with one aggregation per level shared by all models.

Tasks compute partial class counts for every candidate split, Spark sums them and selects each leaf's
best split, and only those are collected. An indicator is counted only where it is 1, so the cost
scales with rows rather than rows times stations. The counts are integers and bootstrap sampling is
derived from each row's key, so the same rows give the same trees regardless of partitioning.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lit, try_divide, when

from hazecast.models.binning import N_BINS, BinnedRows, unpack_block
from hazecast.models.forest import LEAF_DTYPE, N_NUMERIC, FeatureBlock, Forest
from hazecast.operators.dedup import keep_first
from hazecast.storage.scratch import checkpoint_eagerly, staging_scope

# Columns for a candidate split, its leaf's class counts, and the class counts above its bin (the right child).
_CANDIDATE = ("tree", "leaf", "slot", "bin", "n0", "n1")
_MOVED = ("moved0", "moved1")
_LANE = ("tree", "leaf", "lane")

# Lookup table of bootstrap sample counts: the quantiles of a Poisson distribution with mean 1.
_DRAW_BITS = 16
_DRAWS = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(count) for count in range(12)])
    * 2**_DRAW_BITS,
    np.arange(2**_DRAW_BITS) + 0.5,
).astype(np.uint8)


@dataclass(frozen=True)
class TreeSpec:
    """Hyperparameters of a tree or forest. ``weights`` holds the class weights, indexed by label.

    A ``randomised`` tree uses its own bootstrap sample and considers ``sqrt(n_features)`` features per split.
    """

    n_trees: int
    depth: int
    n_features: int
    randomised: bool
    seed: int
    weights: Sequence[float]


@dataclass
class _TreeBuilder:
    """The state of a tree in training: class counts per leaf, splits by bin, and the leaves that may still split.

    ``key`` is unique across all trees trained together, and ``number`` is the index within its own forest.
    """

    key: int
    number: int
    growth: TreeSpec
    sizes: list[tuple[int, int]] = field(default_factory=list)
    splits: list[tuple[int, int, int]] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)
    open_leaves: list[int] = field(default_factory=list)

    def __post_init__(self) -> None:
        self._multiplier = self._random(0).integers(
            2**64, dtype=np.uint64
        ) | np.uint64(1)

    def draws(self, places: np.ndarray) -> np.ndarray | None:
        """Return the bootstrap count for each row key in ``places``, or ``None`` if every row is used once."""
        if not self.growth.randomised:
            return None
        return _DRAWS.take(
            ((places * self._multiplier) >> np.uint64(64 - _DRAW_BITS)).view(np.int64)
        )

    def count(
        self, block: FeatureBlock, labels: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        """Compute the ``_CANDIDATE`` and ``_MOVED`` columns for splits with a non-empty right child in this block."""
        leaves = block.leaves(self.splits)
        open_leaves = np.array(self.open_leaves)
        candidate_slots = self._tried(block)

        idx, rows = block.rows_with(candidate_slots.ravel())
        in_leaf = leaves[rows] == open_leaves[idx // candidate_slots.shape[1]]
        idx, rows = idx[in_leaf], rows[in_leaf]
        right_counts = np.bincount(
            idx * 2 + labels[rows], self.draws(places[rows]), candidate_slots.size * 2
        ).reshape(-1, 2)
        parts = [
            (
                np.repeat(open_leaves, candidate_slots.shape[1]),
                candidate_slots.ravel(),
                np.zeros(candidate_slots.size),
                right_counts,
            )
        ]

        for idx in np.flatnonzero((candidate_slots < N_NUMERIC).any(axis=1)):
            leaf = self.open_leaves[idx]
            rows = np.flatnonzero(leaves == leaf)
            leaf_labels = labels.take(rows)
            sample_counts = self.draws(places.take(rows))
            for slot in candidate_slots[idx][candidate_slots[idx] < N_NUMERIC]:
                histogram = np.bincount(
                    block.numeric[slot].take(rows) * 2 + leaf_labels,
                    sample_counts,
                    N_BINS * 2,
                )
                left_counts = histogram.reshape(-1, 2).cumsum(axis=0)
                parts.append(
                    (
                        np.full(N_BINS, leaf),
                        np.full(N_BINS, slot),
                        np.arange(N_BINS),
                        left_counts[-1] - left_counts,
                    )
                )

        leaf, slot, bin_idx, right_counts = (
            np.concatenate(column).astype(np.int64)
            for column in zip(*parts, strict=True)
        )
        candidates = [
            np.full(len(leaf), self.key),
            leaf,
            slot,
            bin_idx,
            *np.array(self.sizes)[leaf].T,
        ]
        return np.stack([*candidates, *right_counts.T])[:, right_counts.any(axis=1)]

    def split(self, best: Row) -> None:
        """Apply a leaf's best split, appending the right child as a new leaf."""
        self.sizes[best.leaf] = best.n0 - best.moved0, best.n1 - best.moved1
        self.sizes.append((best.moved0, best.moved1))
        self.splits.append((best.leaf, best.slot, best.bin))
        self.gains.append(best.gain)
        self.open_leaves += [
            leaf for leaf in (best.leaf, len(self.splits)) if all(self.sizes[leaf])
        ]

    def finished(self, thresholds: Sequence[np.ndarray]) -> np.ndarray:
        """Return the tree as a ``LEAF_DTYPE`` array. A tree with an empty sample predicts 0.5."""
        tree = np.zeros(len(self.sizes), LEAF_DTYPE)
        weighted_counts = np.array(self.sizes) * self.growth.weights
        for leaf, ((parent, slot, bin_idx), gain) in enumerate(
            zip(self.splits, self.gains, strict=True), 1
        ):
            tree[leaf] = (
                parent,
                slot,
                thresholds[slot][bin_idx] if slot < N_NUMERIC else 0.5,
                gain,
                0,
            )
        tree["prob"] = (
            weighted_counts[:, 1] / weighted_counts.sum(axis=1)
            if weighted_counts.any()
            else 0.5
        )
        return tree

    def _tried(self, block: FeatureBlock) -> np.ndarray:
        """Return the candidate slots, one row per open leaf. Sampling is seeded, so every task draws the same ones."""
        if not self.growth.randomised:
            return np.tile(
                np.append(np.arange(N_NUMERIC), block.indicators),
                (len(self.open_leaves), 1),
            )
        rng = self._random(len(self.sizes))
        n_features = self.growth.n_features
        subset_size = math.ceil(math.sqrt(n_features))
        return np.stack(
            [
                rng.choice(n_features, subset_size, replace=False, shuffle=False)
                for _ in self.open_leaves
            ]
        )

    def _random(self, stage: int) -> np.random.Generator:
        return np.random.default_rng([self.growth.seed % 2**64, self.number, stage])


def grow_forests(binned_rows: BinnedRows, specs: Sequence[TreeSpec]) -> list[Forest]:
    """Fit one forest per spec on the binned training rows. Each is independent of the others."""
    thresholds = binned_rows.thresholds
    blocks = binned_rows.blocks
    numbered_specs = (
        (number, spec) for spec in specs for number in range(spec.n_trees)
    )
    builders = [_TreeBuilder(key, *args) for key, args in enumerate(numbered_specs)]
    spans = list(pairwise(accumulate((spec.n_trees for spec in specs), initial=0)))
    weights = [_class_weight(label, specs, spans) for label in (0, 1)]
    # With fewer partitions than cores, replicate the rows so that each task handles a subset (share) of the trees.
    n_partitions = max(blocks.rdd.getNumPartitions(), 1)
    n_shares = min(
        max(blocks.sparkSession.sparkContext.defaultParallelism // n_partitions, 1),
        len(builders),
    )
    shares = [builders[offset::n_shares] for offset in range(n_shares)]
    blocks = blocks.withColumn("share", explode(lit(list(range(n_shares)))))

    with staging_scope():
        blocks = (
            checkpoint_eagerly(blocks.repartition(n_shares * n_partitions))
            if n_shares > 1
            else blocks
        )
        for tree, *class_counts in _sample_sizes(blocks, shares).collect():
            builders[tree].sizes, builders[tree].open_leaves = [tuple(class_counts)], [
                0
            ]
        for level in range(max(spec.depth for spec in specs)):
            active_builders = [
                tree
                for tree in builders
                if tree.open_leaves and level < tree.growth.depth
            ]
            if not active_builders:
                break
            best_splits = _find_best_splits(
                _candidates(
                    blocks,
                    [active_builders[offset::n_shares] for offset in range(n_shares)],
                ),
                weights,
            )
            for builder in active_builders:
                builder.open_leaves = []
            for split in best_splits:
                builders[split.tree].split(split)
    trees = [builder.finished(thresholds) for builder in builders]
    return [
        Forest(trees[slice(*span)], spec.n_features)
        for spec, span in zip(specs, spans, strict=True)
    ]


def _class_weight(
    label: int, specs: Sequence[TreeSpec], spans: Sequence[tuple[int, int]]
) -> Column:
    """Return the class weight of ``label`` for each ``tree``, given each spec's range of tree keys."""
    pairs = zip(specs, spans, strict=True)
    return coalesce(
        *(when(col("tree") < end, spec.weights[label]) for spec, (_, end) in pairs)
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for idx, share in enumerate(batch["share"].to_pylist()):
            yield share, *unpack_block(batch, idx)


def _sample_sizes(
    blocks: DataFrame, shares: Sequence[Sequence[_TreeBuilder]]
) -> DataFrame:
    """Count the rows of each class in every tree's sample."""

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for share, _, _, labels, places in _iter_blocks(batches):
            class_counts = [
                (tree.key, *np.bincount(labels, tree.draws(places), 2))
                for tree in shares[share]
            ]
            yield pa.record_batch(
                list(np.array(class_counts, np.int64).T), ["tree", "n0", "n1"]
            )

    return (
        blocks.mapInArrow(count_classes, "tree bigint, n0 bigint, n1 bigint")
        .groupBy("tree")
        .sum("n0", "n1")
    )


def _candidates(
    blocks: DataFrame, shares: Sequence[Sequence[_TreeBuilder]]
) -> DataFrame:
    """Aggregate the right-child class counts for every candidate split of each open leaf.

    The result is partitioned by leaf and ``lane``, a salt derived from the slot. Only leaves that consider
    every feature have more than one lane.
    """
    columns = [*_CANDIDATE, *_MOVED]

    def count_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for share, bins, slots, labels, places in _iter_blocks(batches):
            block = FeatureBlock(bins, slots)
            counts = [tree.count(block, labels, places) for tree in shares[share]]
            if counts:
                yield pa.record_batch(list(np.hstack(counts)), columns)

    partial_counts_df = blocks.mapInArrow(
        count_splits, ", ".join(f"{name} bigint" for name in columns)
    )
    n_partitions = max(blocks.sparkSession.sparkContext.defaultParallelism, 2)
    uses_all_features = col("tree").isin(
        [tree.key for share in shares for tree in share if not tree.growth.randomised]
    )
    salted_df = partial_counts_df.withColumn(
        "lane", col("slot") % when(uses_all_features, n_partitions).otherwise(1)
    )
    grouped = salted_df.repartition(n_partitions, *_LANE).groupBy("lane", *_CANDIDATE)
    return grouped.agg(*(F.sum(name).alias(name) for name in _MOVED))


def _find_best_splits(candidates: DataFrame, weights: Sequence[Column]) -> list[Row]:
    """Return each leaf's split with the highest ``gain`` (weighted Gini impurity decrease), if any is positive."""
    n0, n1, right0, right1 = map(col, ("n0", "n1", *_MOVED))
    right_weight = right0 * weights[0] + right1 * weights[1]
    left_weight = (n0 - right0) * weights[0] + (n1 - right1) * weights[1]
    prob_diff = try_divide(right1 * weights[1], right_weight) - try_divide(
        (n1 - right1) * weights[1], left_weight
    )
    gain = (
        2
        * right_weight
        * left_weight
        / (right_weight + left_weight)
        * prob_diff
        * prob_diff
    )
    positive_gain_df = candidates.filter(right0 * n1 != right1 * n0).withColumn(
        "gain", gain
    )
    best_per_lane = keep_first(
        positive_gain_df, _LANE, [desc("gain"), "slot", "bin"]
    ).collect()
    best_per_leaf = {}
    for split in sorted(
        best_per_lane,
        key=lambda split: (split.tree, split.leaf, -split.gain, split.slot),
    ):
        best_per_leaf.setdefault((split.tree, split.leaf), split)
    return list(best_per_leaf.values())

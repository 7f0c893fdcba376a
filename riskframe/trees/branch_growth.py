"""Task-local growth of branches below nodes whose rows are co-located in one partition."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from riskframe.trees.bins import Bins
from riskframe.trees.branches import LEAF, BranchStructure
from riskframe.trees.rule import FeatureTrial, BestSplits, TreeParams


class _NodeRows(NamedTuple):
    """Packed rows in columnar form, contiguous by node. ``sizes`` holds each node's row count."""

    words: np.ndarray
    target: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray, sizes: np.ndarray) -> Self:
        return _NodeRows(
            *(column.take(indices, axis=-1) for column in self[:-1]), sizes
        )

    def of_nodes(self, node_mask: np.ndarray) -> Self:
        if node_mask.all():
            return self
        return self.take(
            np.flatnonzero(node_mask.repeat(self.sizes)), self.sizes[node_mask]
        )

    def bins_for(self, bins: Bins, features: np.ndarray) -> np.ndarray:
        """Unpack each row's bin index for the feature selected at its node."""
        words, n_rows = self.words[0], len(self.target)
        if bins.n_words > 1:
            word_offsets = (bins.word[features] * n_rows).repeat(self.sizes)
            words = self.words.take(word_offsets + np.arange(n_rows))
        bin_indices = words >> bins.shift[features].repeat(self.sizes)
        bin_indices &= bins.mask[features].repeat(self.sizes)
        return bin_indices


def grow_branches(
    rule: TreeParams,
    bins: Bins,
    binned_rows: np.ndarray,
    sizes: np.ndarray,
    seeds: np.ndarray,
    depths: np.ndarray,
) -> Iterator[BranchStructure]:
    """Grow a branch below each input node. ``binned_rows`` must be contiguous by node.

    Splitting is vectorized over all nodes of a level, across all branches. Rows are reordered to
    stay contiguous by node, so that the array operations read them sequentially.
    """
    packed = bins.packed(binned_rows)
    rows = _NodeRows(*(packed[name].T.copy() for name in packed.dtype.names), sizes)
    # ``nodes`` lists the current level's nodes in the order their rows are stored.
    branch_ids = nodes = np.arange(len(sizes))
    n_leaves, levels, leaf_samples = 0, [], []
    while len(nodes):
        best = _find_best_splits(
            rule, bins, rows, seeds[nodes], depths[branch_ids[nodes]] + len(levels)
        )
        level_splits = BestSplits(*map(np.empty_like, best))
        (
            level_splits.below[nodes],
            level_splits.above[nodes],
            level_splits.gain[nodes],
        ) = best
        levels.append((branch_ids, *level_splits))

        is_split = level_splits.below >= 0
        is_leaf = best.below < 0
        cumulative_splits = np.cumsum(is_split)[nodes]
        leaf_rows = rows.of_nodes(is_leaf)
        leaves = n_leaves + (nodes - cumulative_splits)[is_leaf]
        leaf_samples.append(
            (leaves.repeat(leaf_rows.sizes), leaf_rows.target, leaf_rows.copies)
        )
        n_leaves += len(leaves)

        rows = _partition_child_rows(bins, rows, best.below)
        left_children = 2 * cumulative_splits[~is_leaf] - 2
        nodes = np.concatenate([left_children, left_children + 1])
        seeds = rule.child_seeds(seeds[is_split])
        branch_ids = branch_ids[is_split].repeat(2)

    branch_ids, lower_cell, upper_cell, gain = map(np.concatenate, zip(*levels))
    leaf_indices = np.cumsum(lower_cell < 0) - 1
    leaf_values = rule.criterion.leaf_values(*map(np.concatenate, zip(*leaf_samples)))
    feature = np.where(lower_cell < 0, LEAF, bins.feature[lower_cell])
    threshold = bins.threshold(lower_cell, upper_cell)
    for nodes in np.split(
        np.argsort(branch_ids, kind="stable"), np.cumsum(np.bincount(branch_ids))[:-1]
    ):
        splits = nodes[lower_cell[nodes] >= 0]
        leaves = nodes[lower_cell[nodes] < 0]
        feature_gains = np.bincount(feature[splits], gain[splits], len(bins.edges))
        yield BranchStructure(
            feature[nodes],
            threshold[splits],
            leaf_values[leaf_indices[leaves]].ravel(),
            feature_gains,
        )


def _find_best_splits(
    rule: TreeParams, bins: Bins, rows: _NodeRows, seeds: np.ndarray, depths: np.ndarray
) -> BestSplits:
    starts = np.cumsum(rows.sizes) - rows.sizes
    varying_bits = np.array([_varying_bits(words, starts) for words in rows.words])
    is_impure = _varying_bits(rows.target.view(np.int64), starts) != 0
    n_samples = np.add.reduceat(rows.copies, starts)
    is_splittable = rule.may_split(is_impure, n_samples, depths) & varying_bits.any(0)
    level_splits = BestSplits(*np.full((2, len(starts)), -1), np.zeros(len(starts)))
    if len(nodes := np.flatnonzero(is_splittable)):
        rows = rows.of_nodes(is_splittable)
        feature_varies = (
            varying_bits.T[nodes].take(bins.word, axis=1) & bins.mask << bins.shift != 0
        )
        trials = (
            FeatureTrial(
                None,
                rows.bins_for(bins, features),
                rows.sizes,
                bins.first_cell[features],
            )
            for features in rule.features_to_try(feature_varies, seeds[nodes])
        )
        channel, amounts = rule.criterion.amounts(rows.target, rows.copies)
        scorer = rule.criterion.scorer(channel, amounts, rows.copies)
        best = rule.best_splits(scorer, trials, len(nodes))
        (
            level_splits.below[nodes],
            level_splits.above[nodes],
            level_splits.gain[nodes],
        ) = best
    return level_splits


def _varying_bits(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a mask of the bits that vary within each node, whose rows begin at ``starts``."""
    bit_diffs = np.empty_like(values)
    np.bitwise_xor(values[1:], values[:-1], out=bit_diffs[1:])
    bit_diffs[starts] = 0
    return np.bitwise_or.reduceat(bit_diffs, starts)


def _partition_child_rows(
    bins: Bins, rows: _NodeRows, lower_cell: np.ndarray
) -> _NodeRows:
    """Return the rows of all left children, then all right children. This order avoids a sort."""
    features = bins.feature[lower_cell]
    is_split = lower_cell >= 0
    last_left_bin = lower_cell - bins.first_cell[features]
    in_split_node = is_split.repeat(rows.sizes)
    goes_right = (
        rows.bins_for(bins, features) > last_left_bin.repeat(rows.sizes)
    ) & in_split_node
    left = np.flatnonzero(in_split_node ^ goes_right)
    right = np.flatnonzero(goes_right)
    n_left = np.diff(left.searchsorted(np.cumsum(rows.sizes)[is_split]), prepend=0)
    sizes = np.concatenate([n_left, rows.sizes[is_split] - n_left])
    return rows.take(np.concatenate([left, right]), sizes)

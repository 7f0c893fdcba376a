"""Split selection for unpruned trees: random sampling, threshold search and tie-breaking.

The same logic applies to a node's individual rows and to their aggregates, and all randomness comes
from hashing a row or a node's path. A tree is therefore independent of which task splits which
node. A *cell* is a bin ID that is unique across all features.
"""

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from riskframe.functions.draws import SEED, poisson, splitmix64
from riskframe.functions.vectors import scatter_add
from riskframe.trees.criteria import Criterion, CandidateSplits, SplitScorer

# Use a dense histogram instead of sorting when the nodes span at most this many bins per row.
_CELLS_PER_ROW = 16


class BestSplits(NamedTuple):
    """Best split per node. ``below`` and ``above`` are the bins on either side, or -1 if unsplit."""

    below: np.ndarray
    above: np.ndarray
    gain: np.ndarray


class FeatureTrial(NamedTuple):
    """One candidate feature per node: entry indices grouped by node, and their bins for the feature.

    If ``entries`` is None, all entries are used in their original order. ``cells`` is relative to
    each node's ``first_cell``.
    """

    entries: np.ndarray | None
    cells: np.ndarray
    sizes: np.ndarray
    first_cell: np.ndarray | int = 0


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. The defaults give a single unpruned tree that tries every feature."""

    criterion: Criterion
    n_trees: int = 1
    max_depth: float = math.inf
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    features_per_split: int | None = None
    bootstrap: bool = False
    seed: int = SEED
    slot: int = 0

    def root_seeds(self, tree_ids: np.ndarray) -> np.ndarray:
        return splitmix64(
            splitmix64(tree_ids.astype(np.uint64) + 1) ^ np.uint64(self.seed)
        )

    @staticmethod
    def child_seeds(seeds: np.ndarray) -> np.ndarray:
        return splitmix64(seeds[:, None] - np.array([1, 2], np.uint64)).ravel()

    def draw(
        self, rows: Mapping[str, np.ndarray], root_seeds: np.ndarray
    ) -> np.ndarray:
        """Return the sample count for each tree and row, using a Poisson bootstrap if enabled."""
        if self.bootstrap:
            return poisson(
                rows["copies"], splitmix64(rows["row_key"] ^ root_seeds[:, None])
            )
        return np.tile(rows["copies"], (len(root_seeds), 1))

    def may_split(
        self, is_impure: np.ndarray, n_samples: np.ndarray, depth: np.ndarray
    ) -> np.ndarray:
        min_samples = max(self.min_split_rows, 2 * self.min_leaf_rows)
        return is_impure & (n_samples >= min_samples) & (depth < self.max_depth)

    def feature_order(self, seeds: np.ndarray, n_features: int) -> np.ndarray:
        """Return all feature indices in evaluation order for each node."""
        return np.argsort(self._feature_ranks(seeds, n_features))

    def _feature_ranks(self, seeds: np.ndarray, n_features: int) -> np.ndarray:
        features = np.arange(n_features, dtype=np.uint64)
        if self.features_per_split is None:
            return np.tile(features, (len(seeds), 1))
        return splitmix64(seeds[:, None] + features)

    def features_to_try(self, is_varying: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Return each node's first non-constant features, with shape (n_trials, n_nodes)."""
        ranks = np.where(
            is_varying, self._feature_ranks(seeds, is_varying.shape[1]), ~np.uint64(0)
        )
        n_trials = min(
            self.features_per_split or is_varying.shape[1],
            max(1, is_varying.sum(1).max()),
        )
        return np.argsort(ranks)[:, :n_trials].T

    def best_splits(
        self, scorer: SplitScorer, trials: Iterable[FeatureTrial], n_nodes: int
    ) -> BestSplits:
        """Find each node's best split. Ties go to the earlier trial, then the lower threshold."""
        best_scores = np.full(n_nodes, -np.inf)
        parent_scores = None
        below, above = np.full((2, n_nodes), -1)
        for entries, cells, sizes, first_cell in trials:
            # Each node gets a histogram slot for every bin between its minimum and maximum.
            starts = sizes.cumsum() - sizes
            min_cells = np.minimum.reduceat(cells, starts)
            max_cells = np.maximum.reduceat(cells, starts)
            slot_ends = (max_cells - min_cells + 1).cumsum()
            offset = slot_ends - max_cells - 1
            slots = offset.repeat(sizes)
            nodes = np.arange(n_nodes)
            slots += cells
            is_dense = entries is None and slot_ends[-1] <= _CELLS_PER_ROW * len(cells)
            if is_dense and self.criterion.is_additive:
                slots, candidates = _summed_by_slot(slots, slot_ends)
            else:
                entries = np.arange(len(slots)) if entries is None else entries
                if (
                    parent_scores is not None
                    and 0 < (is_varying := min_cells < max_cells).sum() < n_nodes
                ):
                    varying_idx = np.flatnonzero(is_varying.repeat(sizes))
                    nodes = nodes[is_varying]
                    slots = slots.take(varying_idx)
                    entries = entries.take(varying_idx)
                slots, candidates = _sort_by_slot(slots, entries, sizes[nodes])
            if parent_scores is None:
                candidates = candidates._replace(
                    arrange=_memoize_by_array(candidates.arrange)
                )
                last_idx = np.append(candidates.starts[1:], len(slots)) - 1
                parent_scores = scorer(
                    candidates._replace(owner=nodes, last_left=last_idx)
                )
            scores = scorer(candidates._replace(min_copies=self.min_leaf_rows))
            node_idx = nodes.take(candidates.owner)
            prev_best = best_scores.copy()
            np.maximum.at(best_scores, node_idx, scores)
            # Reverse the order so that the lowest of any tied thresholds is written last.
            best_idx = np.flatnonzero(
                scores
                == np.where(best_scores > prev_best, best_scores, np.nan)[node_idx]
            )[::-1]
            improved = node_idx[best_idx]
            split_idx = candidates.last_left[best_idx]
            cell_offset = (first_cell - offset)[improved]
            below[improved], above[improved] = (
                slots[split_idx] + cell_offset,
                slots[split_idx + 1] + cell_offset,
            )
        return BestSplits(below, above, np.maximum(best_scores - parent_scores, 0))


def _memoize_by_array(
    arrange: Callable[[np.ndarray], np.ndarray],
) -> Callable[[np.ndarray], np.ndarray]:
    """Memoize ``arrange`` by the identity of its input array."""
    cache = {}

    def cached_arrange(values: np.ndarray) -> np.ndarray:
        if id(values) not in cache:
            # Keep a reference to the array so that its id cannot be reused.
            cache[id(values)] = values, arrange(values)
        return cache[id(values)][1]

    return cached_arrange


def _summed_by_slot(
    slots: np.ndarray, slot_ends: np.ndarray
) -> tuple[np.ndarray, CandidateSplits]:
    """Return the sorted non-empty slots and the candidate splits between their per-slot sums."""
    is_used = np.zeros(slot_ends[-1], bool)
    is_used[slots] = True
    used_slots = np.flatnonzero(is_used)

    def sum_by_slot(values: np.ndarray) -> np.ndarray:
        sums = np.empty(len(is_used), values.dtype)
        sums[used_slots] = 0
        scatter_add(sums, slots, values)
        return sums.take(used_slots)

    ends = used_slots.searchsorted(slot_ends)
    starts = np.concatenate([[0], ends[:-1]])
    node_idx = np.arange(len(ends)).repeat(ends - starts - 1)
    return used_slots, CandidateSplits(
        sum_by_slot, starts, node_idx, np.arange(len(node_idx)) + node_idx
    )


def _sort_by_slot(
    slots: np.ndarray, entries: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, CandidateSplits]:
    """Sort entries by slot and return the sorted slots and the candidate splits between them."""
    # Pack the slot and entry index into a single integer key, which is fastest to sort.
    entry_bits = int(entries.max()).bit_length()
    ends = sizes.cumsum()
    keys = slots << entry_bits | entries
    keys.sort()
    sorted_entries = keys & (1 << entry_bits) - 1
    slots = keys >> entry_bits
    is_boundary = slots[1:] != slots[:-1]
    is_boundary[ends[:-1] - 1] = False
    last_left = np.flatnonzero(is_boundary)
    node_idx = np.arange(len(sizes)).repeat(sizes).take(last_left)
    return slots, CandidateSplits(
        lambda values: values.take(sorted_entries), ends - sizes, node_idx, last_left
    )

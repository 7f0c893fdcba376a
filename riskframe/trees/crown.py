"""Distributed splitting of the upper tree nodes by aggregating over all row blocks.

Each level takes a single pass for all trees. Every task routes its rows through the upper trees
and computes partial bin statistics per node. These are shuffled by node and merged to select each
node's split. The map-side aggregation keeps a node with most of the rows from becoming a hot key.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import functions as F

from riskframe.cluster import task_slots
from riskframe.trees import parcels, tallies
from riskframe.trees.bins import Bins, packed_type
from riskframe.trees.branches import Path
from riskframe.trees.parcels import MESSAGE_SCHEMA, Batches, GroupedRecords
from riskframe.trees.rule import TreeParams
from riskframe.trees.training_sets import BinnedSets

# Number of levels that Spark always splits, regardless of row count.
MIN_LEVELS = 2
NODE_DTYPE = np.dtype(
    [
        *(
            (name, "i4")
            for name in ("model", "tree_no", "depth", "parent", "left", "feature")
        ),
        *(
            ("below", "i4"),
            ("above", "i4"),
            ("n_rows", "i8"),
            ("gain", "f8"),
            ("seed", "u8"),
        ),
    ]
)

_PAIRS_PER_STEP = 40_000
_BIN_STATS_PER_STEP = 100_000
_BIN_STATS_PER_TASK = 20_000_000
_SENTINEL_BIN = np.iinfo(np.int32).max

FitSpec = tuple[int, TreeParams]


class _Block:
    """A row block shared by all its trees, as ``columns`` and feature-major bins (``cells``)."""

    def __init__(self, rows: np.ndarray, bins: Bins, kind: np.dtype):
        self._rows = rows
        self._bins = bins
        self._kind = kind
        self.cells = np.ascontiguousarray(rows["cells"].T)
        self.columns = {
            name: rows[name].copy() for name in ("target", "copies", "row_key")
        }

    @cached_property
    def packed(self) -> np.ndarray:
        return self._bins.packed(self._rows, self._kind)


class Share(NamedTuple):
    """A block's rows that reach a node, as indices (``places``) and sample counts (``copies``)."""

    node: int
    sender: int
    block: _Block
    places: np.ndarray
    copies: np.ndarray

    def target(self) -> np.ndarray:
        return self.block.columns["target"].take(self.places)

    def rows(self) -> np.ndarray:
        """Return the rows packed to reduce shuffle size, as each tree shuffles its own sample."""
        sampled = self.block.packed.take(self.places)
        sampled["copies"] = self.copies
        return sampled


class UpperTrees:
    """The upper ``nodes`` of several trees in level order. An unsplit node's ``left`` is itself."""

    def __init__(
        self,
        sets: BinnedSets,
        fits: Sequence[FitSpec],
        trees: Sequence[tuple[int, int]],
    ):
        """Initialize a root node for each (fit index, tree index) pair in ``trees``."""
        self.fits = fits
        self.bins = sets.bins
        self.row_type = sets.row_type
        self.packed_type = packed_type(max(bins.n_words for bins in sets.bins.values()))
        self.nodes = roots = np.zeros(len(trees), NODE_DTYPE)
        roots["model"], roots["tree_no"] = np.transpose(trees)
        roots["parent"], roots["below"] = -1, _SENTINEL_BIN
        roots["left"] = np.arange(len(trees))
        self._roots = {
            m: np.flatnonzero(roots["model"] == m) for m in np.unique(roots["model"])
        }
        for model, root_ids in self._roots.items():
            roots["seed"][root_ids] = fits[model][1].root_seeds(
                roots["tree_no"][root_ids]
            )

    def route(self, blocks: Batches, node_mask: np.ndarray) -> Iterator[Share]:
        """Yield each block's rows for each node in ``node_mask``, skipping unrelated subtrees."""
        is_on_path = node_mask.copy()
        ancestors = np.flatnonzero(node_mask)
        while len(ancestors := np.setdiff1d(self.nodes["parent"][ancestors], [-1])):
            is_on_path[ancestors] = True
        feature, below, left = (
            self.nodes[name].tolist() for name in ("feature", "below", "left")
        )
        for set_no, sender, rows in parcels.iter_messages(blocks, self.row_type):
            block = _Block(rows, self.bins[set_no], self.packed_type)
            for root, counts in self._draws(set_no, block.columns, is_on_path):
                stack = [(root, np.flatnonzero(counts > 0))]
                while stack:
                    node, row_indices = stack.pop()
                    if left[node] != node:
                        goes_right = (
                            block.cells[feature[node]].take(row_indices) > below[node]
                        )
                        for child, row_mask in enumerate(
                            (~goes_right, goes_right), left[node]
                        ):
                            if is_on_path[child]:
                                stack.append((child, row_indices.compress(row_mask)))
                    elif len(row_indices):
                        yield Share(
                            node, sender, block, row_indices, counts.take(row_indices)
                        )

    def _draws(
        self, set_no: int, rows: dict[str, np.ndarray], node_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each selected root for a training set with its tree's per-row sample counts."""
        batch_size = max(1, _PAIRS_PER_STEP // len(rows["copies"]))
        for model, roots in self._roots.items():
            if self.fits[model][0] == set_no:
                roots = roots[node_mask[roots]]
                for batch in (
                    roots[i : i + batch_size] for i in range(0, len(roots), batch_size)
                ):
                    yield from zip(
                        batch, self.fits[model][1].draw(rows, self.nodes["seed"][batch])
                    )

    def by_model(
        self, nodes: np.ndarray, records: np.ndarray
    ) -> Iterator[tuple[int, GroupedRecords]]:
        model_starts = parcels.find_run_starts(self.nodes["model"][nodes])
        for group in zip(
            np.split(nodes, model_starts)[1:], np.split(records, model_starts)[1:]
        ):
            yield self.nodes["model"][group[0][0]], group

    def split(self, nodes: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Record row counts for ``nodes``, apply the valid ``splits`` and return the child IDs."""
        self.nodes["n_rows"][nodes] = splits["n_rows"]
        nodes = nodes[splits["below"] >= 0]
        splits = splits[splits["below"] >= 0]
        child_ids = len(self.nodes) + np.arange(2 * len(nodes))
        children = self.nodes[nodes].repeat(2)
        children["depth"] += 1
        children["parent"], children["left"] = nodes.repeat(2), child_ids
        children["seed"] = TreeParams.child_seeds(self.nodes["seed"][nodes])
        children["n_rows"] = np.c_[
            splits["n_left"], splits["n_rows"] - splits["n_left"]
        ].ravel()
        self.nodes["left"][nodes] = child_ids[::2]
        for name in ("below", "above", "gain"):
            self.nodes[name][nodes] = splits[name]
        for model, (node_ids, bin_ids) in self.by_model(nodes, splits["below"]):
            self.nodes["feature"][node_ids] = self.bins[self.fits[model][0]].feature[
                bin_ids
            ]
        self.nodes = np.concatenate([self.nodes, children])
        return child_ids

    def ends(self) -> np.ndarray:
        """Return the IDs of non-empty unsplit nodes, ordered by model and tree."""
        nodes = self.nodes
        leaves = np.flatnonzero(
            (nodes["left"] == np.arange(len(nodes))) & (nodes["n_rows"] > 0)
        )
        return leaves[np.lexsort((nodes["tree_no"][leaves], nodes["model"][leaves]))]

    def path_to(self, node: int) -> tuple[Path, np.ndarray]:
        """Return the path to ``node`` and the per-feature gain attributed to it.

        Each split's gain is attributed to its leftmost descendant.
        """
        path = [node]
        while self.nodes["parent"][path[0]] >= 0:
            path.insert(0, self.nodes["parent"][path[0]])
        splits = self.nodes[path[:-1]]
        bins = self.bins[self.fits[self.nodes["model"][node]][0]]
        side = path[1:] - splits["left"]
        is_leftmost = np.cumsum(side[::-1])[::-1] == 0
        gain = np.bincount(
            splits["feature"], splits["gain"] * is_leftmost, len(bins.edges)
        )
        return (
            Path(
                splits["feature"],
                bins.threshold(splits["below"], splits["above"]),
                side,
            ),
            gain,
        )


def grow_upper_trees(trees: UpperTrees, sets: BinnedSets, max_rows: int) -> None:
    """Split the first ``MIN_LEVELS`` levels, then every splittable node over ``max_rows`` rows."""
    level, depth = np.arange(len(trees.nodes)), 0
    while len(level):
        children = trees.split(*_find_best_splits(trees, sets, level, depth))
        depth = depth + 1
        level = children[
            (trees.nodes["n_rows"][children] > max_rows) | (depth < MIN_LEVELS)
        ]


def _find_best_splits(
    trees: UpperTrees, sets: BinnedSets, level: np.ndarray, depth: int
) -> GroupedRecords:
    """Find each node's best split in one pass. Messages are keyed by position in ``level``."""

    def compute_node_stats(subset: Share) -> tuple[int, int, np.ndarray]:
        params = trees.fits[trees.nodes["model"][subset.node]][1]
        (order,) = params.feature_order(
            trees.nodes["seed"][[subset.node]], len(subset.block.cells)
        )
        columns = (subset.block.cells[feature].take(subset.places) for feature in order)
        bin_stats = tallies.tally(params, columns, subset.target(), subset.copies)
        return level.searchsorted(subset.node), subset.sender, bin_stats

    def compute_partial_stats(blocks: Batches) -> Batches:
        is_open = np.isin(np.arange(len(trees.nodes)), level)
        return parcels.pack_message_batches(
            map(compute_node_stats, trees.route(blocks, is_open))
        )

    def select_splits(messages: Batches) -> Batches:
        batches = parcels.iter_group_batches(
            messages, tallies.TALLY, _BIN_STATS_PER_STEP, tallies.pool
        )
        for positions, bin_stats in batches:
            for model, model_stats in trees.by_model(level[positions], bin_stats):
                set_no, params = trees.fits[model]
                bins = trees.bins[set_no]
                seeds = trees.nodes["seed"]
                yield parcels.pack_messages(
                    *tallies.split(params, bins, model_stats, seeds, depth)
                )

    n_senders = max(sets.n_blocks.values())
    stats_df = sets.blocks.mapInArrow(compute_partial_stats, MESSAGE_SCHEMA)
    stats_df = parcels.tree_reduce_messages(
        stats_df, n_senders, tallies.TALLY, tallies.pool
    )
    stats_per_node = min(n_senders, parcels.FAN_IN) * max(
        b.n_cells for b in sets.bins.values()
    )
    min_tasks = math.ceil(len(level) * stats_per_node / _BIN_STATS_PER_TASK)
    n_tasks = min(len(level), max(task_slots(stats_df.sparkSession), min_tasks))
    shuffled_df = parcels.shuffle_messages(
        stats_df, n_tasks, F.col("group") * n_tasks / len(level)
    )
    best_splits = shuffled_df.mapInArrow(select_splits, MESSAGE_SCHEMA).toArrow()
    return parcels.unpack_messages(best_splits.sort_by("group"), tallies.SPLIT)

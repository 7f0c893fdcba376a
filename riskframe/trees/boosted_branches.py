"""Task-local growth of deep boosted trees below nodes that hold a small fraction of the rows.

Such a node's rows take fewer bytes than the histograms of all its descendants. They are shuffled
once with their gradients, and one task grows the branch with the same split criterion as the
distributed passes.
"""

import math
from collections.abc import Iterator

import numpy as np

from riskframe.trees.histograms import (
    ROWS_PER_PART,
    Block,
    RoundTrees,
    descend_one_level,
)
from riskframe.trees.parcels import (
    Batches,
    pack_messages,
    find_run_starts,
    iter_group_batches,
)
from riskframe.trees.training_sets import BinnedSets

# Limits the total histogram size of the level that a task splits.
_CELLS_PER_LEVEL = 1 << 19
_ROWS_PER_BATCH = 200_000


def gradient_row_dtype(sets: BinnedSets) -> np.dtype:
    """Return the dtype that holds a row's per-feature bin indices and its gradient."""
    edges = [bins.edges for bins in sets.bins.values()]
    max_bin_index = max(
        len(feature_edges) for set_edges in edges for feature_edges in set_edges
    )
    bins_field = ("bins", np.min_scalar_type(max_bin_index), (len(edges[0]),))
    return np.dtype([bins_field, ("gradient", "c16")], align=True)


def iter_deferred_node_rows(
    block: Block, trees: RoundTrees, kind: np.dtype
) -> Iterator[tuple]:
    """Yield each deferred node with the block's sampled rows that reach it."""
    sample_weights = block.drawn(trees.settings, trees.salt)
    records = np.zeros(len(block.target), kind)
    for feature, offset in enumerate(trees.bins.first_cell.tolist()):
        records["bins"][:, feature] = block.cells[feature] - offset
    for node, row_indices in trees.rows_at(
        np.flatnonzero(trees.is_put_off), block.cells, sample_weights > 0
    ):
        node_records = records.take(row_indices)
        node_records["gradient"] = block.gradients(
            row_indices, trees.tree[node], sample_weights
        )
        yield node, node_records


def grow_deferred_branches(
    batches: Batches, trees_by_model: dict[int, RoundTrees], kind: np.dtype
) -> Batches:
    """Grow a branch from the rows of each (model, node) group and yield its nodes, keyed by model."""
    for group_keys, records in iter_group_batches(batches, kind, _ROWS_PER_BATCH):
        model_boundaries = find_run_starts(group_keys >> 32)[1:]
        for model_keys, rows in zip(
            np.split(group_keys, model_boundaries), np.split(records, model_boundaries)
        ):
            model = model_keys[0] >> 32
            starts = find_run_starts(model_keys)
            trees = trees_by_model[model]
            roots = model_keys[starts] & 0xFFFFFFFF
            bin_offsets = trees.bins.first_cell.astype(
                np.min_scalar_type(trees.bins.n_cells)
            )
            bins_and_features = zip(
                np.split(rows["bins"], starts[1:]), trees.features[trees.tree[roots]]
            )
            cells = np.hstack(
                [
                    bins.T[features] + bin_offsets[features, None]
                    for bins, features in bins_and_features
                ]
            )
            row_nodes = np.arange(len(roots)).repeat(
                np.diff(starts, append=len(model_keys))
            )
            branch_nodes = _grow_branches(
                trees, roots, row_nodes, cells, rows["gradient"].astype(complex)
            )
            yield pack_messages(np.full(len(branch_nodes), model), branch_nodes)


def _grow_branches(
    parent_trees: RoundTrees,
    roots: np.ndarray,
    row_nodes: np.ndarray,
    cells: np.ndarray,
    gradients: np.ndarray,
) -> np.ndarray:
    """Grow the branches below ``roots``, given each row's index into them and its usable features' ``cells``."""
    trees = parent_trees.rooted_at(roots)
    parent_histograms = None
    row_indices = np.arange(len(row_nodes))
    n_cells = trees.bins.n_cells
    cells = np.ascontiguousarray(cells)
    feature_offsets = np.maximum(trees.may_use.cumsum(1) - 1, 0) * len(row_nodes)
    while trees.is_open:
        n_open = len(trees.open_nodes)
        if n_open > 1 and n_open * n_cells > _CELLS_PER_LEVEL:
            trees.graft(
                np.concatenate(
                    list(_grow_branches_in_batches(trees, row_nodes, cells, gradients))
                )
            )
            break
        needs_histogram = np.zeros(len(trees.tree), bool)
        needs_histogram[trees.nodes_to_count(parent_histograms is not None)] = True
        active_rows = np.flatnonzero(needs_histogram[row_nodes])
        histograms = np.zeros(n_open * n_cells, complex)
        for start in range(0, len(active_rows), ROWS_PER_PART):
            chunk = active_rows[start : start + ROWS_PER_PART]
            histogram_offsets = (row_nodes[chunk] - trees.first_open) * n_cells
            chunk_gradients = gradients[chunk]
            for column in cells.take(chunk, axis=1, mode="clip"):
                np.add.at(histograms, histogram_offsets + column, chunk_gradients)
        parent_histograms = trees.split_level(
            histograms.reshape(n_open, n_cells), parent_histograms
        )
        split_offsets = feature_offsets[trees.tree, trees.bins.feature[trees.cell]]
        row_nodes = descend_one_level(
            row_nodes,
            row_indices,
            cells,
            (split_offsets, trees.cell.astype(cells.dtype), trees.left),
        )
    return trees.as_branches(roots)


def _grow_branches_in_batches(
    trees: RoundTrees, row_nodes: np.ndarray, cells: np.ndarray, gradients: np.ndarray
) -> Iterator[np.ndarray]:
    """Grow branches in batches when a level has too many nodes to split at once."""
    level_nodes = trees.nodes_to_count(lighter_only=False)
    batch_size = math.ceil(len(level_nodes) / 4)
    for roots in (
        level_nodes[start : start + batch_size]
        for start in range(0, len(level_nodes), batch_size)
    ):
        batch_rows = np.flatnonzero(np.isin(row_nodes, roots))
        yield _grow_branches(
            trees,
            roots,
            roots.searchsorted(row_nodes[batch_rows]),
            cells[:, batch_rows],
            gradients[batch_rows],
        )

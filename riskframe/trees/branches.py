"""Tree storage format and task-local inference.

A *branch* is a tree or subtree small enough for one task. It is stored as one row together with
its path from the root, so any subset of branches can be evaluated independently of the rest.
A row goes left if its feature value is at most the threshold.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.functions.vectors import scatter_add, to_list_array

LEAF = -1

BRANCH_SCHEMA = """model int, bundle int, tree_no int, slot int,
    path_feature array<smallint>, path_threshold array<double>, path_side array<smallint>,
    feature array<smallint>, threshold array<double>, leaf_values array<double>,
    gain array<double>"""

_FIXED_POINT_SCALE = float(1 << 30)
_TRAVERSALS_PER_STEP = 1 << 15
# Below this row count, partitioning one node at a time is not worth the overhead.
_MIN_ROWS_TO_PARTITION = 256


class Path(NamedTuple):
    """The splits from a tree's root to a branch, and the side taken at each (0 = left, 1 = right)."""

    path_feature: np.ndarray = np.zeros(0)
    path_threshold: np.ndarray = np.zeros(0)
    path_side: np.ndarray = np.zeros(0)


class BranchStructure(NamedTuple):
    """A branch's nodes in level order: the children of the n-th split are 2n + 1 and 2n + 2.

    ``feature`` has an entry per node, ``threshold`` one per split and ``gain`` one per feature.
    ``leaf_values`` has the same number of entries for each leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf_values: np.ndarray
    gain: np.ndarray


class Branch(NamedTuple):
    """One row of ``BRANCH_SCHEMA``.

    Branches in a ``bundle`` belong to the same ``model`` and together fit in one task. Leaf values
    are added to a row's totals starting at index ``slot``.
    """

    model: int
    bundle: int
    tree_no: int
    slot: int
    path: Path
    shape: BranchStructure


def branches_to_arrow(branches: Iterable[Branch]) -> pa.Table:
    names = (*Branch._fields[:4], *Path._fields, *BranchStructure._fields)
    columns = list(zip(*((*b[:4], *b.path, *b.shape) for b in branches))) or [()] * len(
        names
    )
    dtypes = (np.int16, float, np.int16, np.int16, float, float, float)
    list_arrays = [
        to_list_array(
            np.concatenate([[], *values]).astype(dtype),
            [len(value) for value in values],
        )
        for values, dtype in zip(columns[4:], dtypes)
    ]
    return pa.table(
        [np.array(values, np.int32) for values in columns[:4]] + list_arrays,
        names=names,
    )


def quantize_values(values: np.ndarray) -> np.ndarray:
    """Round values to multiples of 2**-30 so that their sums are exact and order-independent."""
    return np.rint(values * _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE


def _rebuild_upper_nodes(
    branches: pa.Table, branch_roots: np.ndarray, sentinel: int
) -> tuple[dict, list[tuple]]:
    """Rebuild the nodes above the branches, numbered from ``sentinel``, a zero-valued leaf.

    Returns each tree's root by (model, tree_no, slot), and each node's feature, threshold and left
    child. A node with an infinite threshold forwards all rows to a branch or to the sentinel.
    """
    placeholder = (0, np.inf, sentinel)
    roots, nodes = {}, [placeholder]
    columns = (
        branches[name].to_pylist()
        for name in ("model", "tree_no", "slot", *Path._fields)
    )
    for branch_root, model, tree_no, slot, *path in zip(
        branch_roots.tolist(), *columns
    ):
        if (model, tree_no, slot) not in roots:
            roots[model, tree_no, slot] = sentinel + len(nodes)
            nodes.append(placeholder)
        index = roots[model, tree_no, slot] - sentinel
        for feature, threshold, side in zip(*path):
            if nodes[index] is placeholder:
                nodes[index] = (feature, threshold, sentinel + len(nodes))
                nodes += [placeholder, placeholder]
            index = nodes[index][2] + side - sentinel
        nodes[index] = (0, np.inf, branch_root)
    return roots, nodes


class TreeTraverser(NamedTuple):
    """Trees stored in flat arrays for vectorized traversal of many rows and trees at once.

    Branch nodes come first, followed by their ancestors starting at the sentinel leaf ``nowhere``.
    """

    roots: np.ndarray
    model: np.ndarray
    tree_no: np.ndarray
    slot: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    leaf_no: np.ndarray
    leaf_values: np.ndarray
    nowhere: int

    @classmethod
    def of(cls, branches: pa.Table) -> Self:
        """Build a traverser from ``branches``. Rows routed to a missing branch get zeros."""
        feature, split_thresholds, values = (
            np.asarray(pc.list_flatten(branches[name]))
            for name in ("feature", "threshold", "leaf_values")
        )
        sizes = np.asarray(pc.list_value_length(branches["feature"]), int)
        is_split = feature != LEAF
        threshold = np.full(len(feature), np.inf)
        threshold[is_split] = split_thresholds
        # Every branch has two nodes per split, plus its root. A leaf points to itself.
        first_child = (
            2 * np.cumsum(is_split) - 1 + np.repeat(np.arange(len(sizes)), sizes)
        )
        left = np.where(is_split, first_child, np.arange(len(feature)))
        n_leaves = len(feature) - len(split_thresholds)
        values = values.reshape(n_leaves, len(values) // max(n_leaves, 1))

        roots, upper_nodes = _rebuild_upper_nodes(
            branches, np.cumsum(sizes) - sizes, len(feature)
        )
        branch_cols = np.maximum(feature, 0), threshold, left
        return cls(
            np.array(list(roots.values()), int),
            *np.array(list(roots), int).reshape(-1, 3).T,
            *(
                np.append(branch_col, np.array(upper_col, branch_col.dtype))
                for branch_col, upper_col in zip(branch_cols, zip(*upper_nodes))
            ),
            leaf_no=np.append(
                np.cumsum(~is_split) - 1, [n_leaves] * len(upper_nodes)
            ).astype(np.int32),
            leaf_values=np.pad(values, [(0, 1), (0, 0)]),
            nowhere=len(feature),
        )

    def reach(
        self, features: np.ndarray, trees: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Traverse ``trees`` and yield batches of (row indices, slots, leaf values).

        Traversals that lead to a missing branch may be omitted.
        """
        values = features.ravel()
        width = features.shape[1]

        def traverse_batch() -> tuple[np.ndarray, ...]:
            slots, nodes, offset_arrays = zip(*batch)
            sizes = list(map(len, offset_arrays))
            row_offsets = np.concatenate(offset_arrays)
            leaves = self._leaves(values, row_offsets, np.repeat(nodes, sizes))
            return (
                row_offsets // width,
                np.repeat(slots, sizes),
                self.leaf_values.take(leaves, 0),
            )

        batch, batch_size = [], 0
        for entry in self._entries(values, width, trees):
            batch.append(entry)
            batch_size += len(entry[-1])
            if batch_size >= _TRAVERSALS_PER_STEP:
                yield traverse_batch()
                batch, batch_size = [], 0
        if batch:
            yield traverse_batch()

    def totals(
        self, features: np.ndarray, width: int, trees: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum each row's leaf values over ``trees`` (all trees by default)."""
        trees = np.arange(len(self.roots)) if trees is None else trees
        totals = np.zeros(len(features) * width)
        for row_indices, slots, values in self.reach(features, trees):
            flat_indices = row_indices * width + slots
            for offset, column in enumerate(values.T):
                scatter_add(totals[offset:], flat_indices, column)
        return totals.reshape(len(features), width)

    def _entries(
        self, values: np.ndarray, width: int, trees: np.ndarray
    ) -> Iterator[tuple]:
        """Partition rows among each tree's branches, yielding (slot, node, row offsets into ``values``).

        A bundle holds only part of each tree, so most rows are filtered out after a split or two.
        """
        all_row_offsets = np.arange(0, len(values), width)
        for slot, root in zip(self.slot[trees].tolist(), self.roots[trees].tolist()):
            stack = [(root, all_row_offsets)]
            while stack:
                node, row_offsets = stack.pop()
                if (left := self.left[node]) < self.nowhere:
                    yield slot, left, row_offsets
                elif len(row_offsets) < _MIN_ROWS_TO_PARTITION:
                    yield slot, node, row_offsets
                else:
                    goes_right = (
                        values[self.feature[node] :].take(row_offsets)
                        > self.threshold[node]
                    )
                    for child, mask in ((left, ~goes_right), (left + 1, goes_right)):
                        if self.left[child] != self.nowhere:
                            stack.append((child, row_offsets.compress(mask)))

    def _leaves(
        self, values: np.ndarray, row_offsets: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        final_nodes, active_indices = nodes, np.flatnonzero(
            self.left.take(nodes) != nodes
        )
        nodes, row_offsets = nodes.take(active_indices), row_offsets.take(
            active_indices
        )
        while len(nodes):
            for _ in range(4):
                feature_values = values.take(row_offsets + self.feature.take(nodes))
                nodes = self.left.take(nodes) + (
                    feature_values > self.threshold.take(nodes)
                )
            final_nodes[active_indices] = nodes
            unfinished = np.flatnonzero(self.left.take(nodes) != nodes)
            nodes, row_offsets, active_indices = (
                array.take(unfinished) for array in (nodes, row_offsets, active_indices)
            )
        return self.leaf_no.take(final_nodes)

"""NumPy routines for gradient boosting: gradients, histograms and split finding.

Each gradient and Hessian pair is stored as the real and imaginary parts of a complex number, so
one operation sums both. Both are quantized, which makes their sums independent of summation order.
"""

from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from riskframe.functions.draws import SEED, splitmix64
from riskframe.schema import RISK_LEVEL_NAMES
from riskframe.trees.bins import Bins
from riskframe.trees.branches import LEAF, BranchStructure, quantize_values

# A branch node at depth ``level`` relative to the branch root ``top``.
BRANCH_NODE_DTYPE = np.dtype(
    [("top", "i8"), ("level", "i4"), ("cell", "i4"), ("gain", "f8"), ("sum", "c16")]
)

_NODE_COLUMNS = "tree", "left", "cell", "gain", "sums", "depths", "is_put_off"
_MIN_GAIN = 1e-6
_MIN_WEIGHT = 1e-6
_MIN_HESSIAN = 1e-9
# Process arrays in chunks that fit in the CPU cache.
_BINS_PER_STEP = 1 << 16
ROWS_PER_PART = 1 << 14


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    ``row_share`` is the fraction of rows sampled per round, and ``feature_share`` the fraction of
    features sampled per tree. A split requires a Hessian sum of at least ``min_child_weight`` in
    each child and a gain above ``min_split_gain``. ``l2_penalty`` regularizes the leaf values. A
    feature with more than ``max_bins`` distinct values is only split at that many quantiles.
    """

    n_rounds: int = 100
    learning_rate: float = 0.3
    max_depth: int = 6
    row_share: float = 1.0
    feature_share: float = 1.0
    min_child_weight: float = 1
    min_split_gain: float = 0.0
    l2_penalty: float = 1.0
    max_bins: int = 256
    n_classes: int = len(RISK_LEVEL_NAMES)
    seed: int = SEED


class Block(NamedTuple):
    """Columnar training rows in a task: bin IDs (``cells``) by feature and ``margins`` by class."""

    cells: np.ndarray
    target: np.ndarray
    copies: np.ndarray
    row_key: np.ndarray
    margins: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, margins: np.ndarray) -> Self:
        """Build a block from binned rows and their margins in class-major order."""
        columns = (np.ascontiguousarray(rows[name].T) for name in cls._fields[:-1])
        return cls(*columns, margins.reshape(-1, len(rows)))

    def drawn(self, settings: BoostingSettings, salt: np.uint64) -> np.ndarray:
        """Return each row's sample count for the round with the given ``salt``."""
        if settings.row_share >= 1:
            return self.copies
        uniform = (splitmix64(self.row_key ^ salt) >> 11).view(np.int64) / 2.0**53
        return np.floor(self.copies * settings.row_share + uniform)

    def gradients(
        self, rows: np.ndarray, class_id: int, counts: np.ndarray
    ) -> np.ndarray:
        """Compute softmax loss gradients and Hessians of ``rows`` for the ``class_id`` margin."""
        logits = self.margins.take(rows, axis=1, mode="clip")
        logits -= logits.max(0)
        p = np.exp(logits, out=logits)[class_id] / logits.sum(0)
        gradients = np.empty(len(rows), complex)
        counts = counts[rows]
        gradients.real = quantize_values(p - (self.target[rows] == class_id)) * counts
        gradients.imag = quantize_values(np.maximum(p * (1 - p), _MIN_HESSIAN)) * counts
        return gradients


class Splits(NamedTuple):
    """Node splits. A row goes right if its bin for the split feature is greater than ``cell``."""

    node: np.ndarray
    cell: np.ndarray
    gain: np.ndarray
    left_sum: np.ndarray
    right_sum: np.ndarray


def descend_one_level(
    node: np.ndarray,
    rows: np.ndarray,
    bin_ids: np.ndarray,
    splits: tuple[np.ndarray, ...],
) -> np.ndarray:
    """Return the next node for each of ``rows``.

    ``splits`` contains three arrays indexed by node: the split feature's offset in ``bin_ids``,
    the highest bin that goes left, and the left child.
    """
    offset, split_bin, left = (column.take(node, mode="clip") for column in splits)
    offset += rows
    left += bin_ids.take(offset, mode="clip") > split_bin
    return left


class RoutingTable(NamedTuple):
    """Node arrays and per-tree ``depths`` for the fitted trees of one round."""

    feature: np.ndarray
    cell: np.ndarray
    left: np.ndarray
    values: np.ndarray
    depths: list[int]

    def new_margins(self, block: Block) -> np.ndarray:
        """Return the block's margins with each row's leaf values added."""
        margins = block.margins.copy()
        n_rows = len(block.target)
        splits = self.feature * n_rows, self.cell.astype(block.cells.dtype), self.left
        for start in range(0, n_rows, ROWS_PER_PART):
            rows = np.arange(start, min(start + ROWS_PER_PART, n_rows))
            for root, depth in enumerate(self.depths):
                node = np.full(len(rows), root)
                for _ in range(depth):
                    node = descend_one_level(node, rows, block.cells, splits)
                margins[root, start : start + len(rows)] += self.values[node]
        return margins


class RoundTrees:
    """The trees of one boosting round, one per class, grown level-wise in shared node arrays.

    Nodes from ``first_open`` onward form the open level, at ``depth``, which is split next. A node
    flagged ``is_put_off`` is deferred: its branch is grown separately and attached by ``graft``.
    """

    def __init__(self, settings: BoostingSettings, bins: Bins, round_no: int):
        self.settings = settings
        self.bins = bins
        self.round_no = round_no
        n_classes = settings.n_classes
        n_features = len(bins.edges)
        rand = np.random.default_rng([settings.seed, round_no, 1]).random(
            (n_classes, n_features)
        )
        self.may_use = np.argsort(rand) < max(
            1, int(settings.feature_share * n_features)
        )
        self.features = self.may_use.nonzero()[1].reshape(n_classes, -1)
        row_rng = np.random.default_rng([settings.seed, round_no, 0])
        self.salt = np.uint64(row_rng.bit_generator.random_raw())
        self.n_roots = n_classes
        self.first_open = 0
        self.depth = 0
        self.tree = np.arange(n_classes)
        self.left = np.arange(n_classes)
        # A leaf is its own left child and uses the last bin, so no row ever goes right.
        self.cell = np.full(n_classes, bins.n_cells - 1)
        self.gain = np.zeros(n_classes)
        self.sums = np.zeros(n_classes, complex)
        self.depths = np.zeros(n_classes, int)
        self.is_put_off = np.zeros(n_classes, bool)

    @property
    def open_nodes(self) -> np.ndarray:
        return np.arange(self.first_open, len(self.tree))

    @property
    def lighter_children(self) -> np.ndarray:
        """The open-level index of each split's lower-weight child. Only valid below the roots."""
        weights = self.sums[self.first_open :].imag
        return np.arange(0, len(weights), 2) + (weights[1::2] < weights[::2])

    @property
    def _lightest_child(self) -> float:
        return max(self.settings.min_child_weight, _MIN_WEIGHT)

    def _may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Check which open nodes can be split now. Root weights are unknown, so are not checked."""
        depths = self.depths[nodes]
        has_min_weight = (self.sums[nodes].imag >= 2 * self._lightest_child) | (
            depths == 0
        )
        return (
            has_min_weight
            & (depths < self.settings.max_depth)
            & ~self.is_put_off[nodes]
        )

    @property
    def is_open(self) -> bool:
        """Whether any node in the open level can be split."""
        return self._may_split(self.open_nodes).any()

    def nodes_to_count(self, lighter_only: bool) -> np.ndarray:
        """Return the open nodes whose histograms must be computed.

        These are the splittable nodes or, with ``lighter_only``, the lower-weight node of each
        sibling pair that contains a splittable node.
        """
        if lighter_only:
            smaller = self.lighter_children
            return (
                self.first_open
                + smaller[self._may_split(self.first_open + (smaller ^ 1))]
            )
        return self.open_nodes[self._may_split(self.open_nodes)]

    def best_splits(self, nodes: np.ndarray, histograms: np.ndarray) -> Splits:
        """Find the best split for each splittable node. Gain is non-positive if none is valid."""
        indices = np.flatnonzero(self._may_split(nodes))
        chunk_size = max(1, _BINS_PER_STEP // self.bins.n_cells)
        chunks = (
            indices[i : i + chunk_size]
            for i in range(0, max(1, len(indices)), chunk_size)
        )
        bin_mask = self.may_use[:, self.bins.feature]
        splits = [
            self._best_of_each(nodes[chunk], histograms[chunk], bin_mask)
            for chunk in chunks
        ]
        return Splits(*map(np.concatenate, zip(*splits)))

    def _best_of_each(
        self, nodes: np.ndarray, histograms: np.ndarray, bin_mask: np.ndarray
    ) -> Splits:
        """Find the best splits on sampled features, skipping empty bins (deep nodes are sparse)."""
        first_bins = self.bins.first_cell
        trees = self.tree[nodes]
        is_used = histograms.imag > 0
        is_used[:, first_bins] = True
        is_used &= bin_mask[trees]
        used = np.flatnonzero(is_used)
        offsets = np.arange(len(nodes) + 1) * self.bins.n_cells
        bounds = used.searchsorted(offsets)
        starts = bounds[:-1]
        sizes = bounds[1:] - bounds[:-1]
        resets = used.searchsorted(
            (offsets[:-1, None] + first_bins[self.features[trees]]).ravel()
        )
        left = histograms.take(used, mode="clip")
        feature_totals = np.add.reduceat(left, resets)
        # Each feature's bins sum to the node total, so this resets the cumulative sum per feature.
        left[resets[1:]] -= feature_totals[:-1]
        left = left.cumsum()
        node_totals = feature_totals[:: self.features.shape[1]]
        right = node_totals.repeat(sizes) - left
        is_valid = np.minimum(left.imag, right.imag) >= self._lightest_child
        score = self._score(left) + self._score(right)
        score *= is_valid
        # Compare in single precision so that scores differing only by summation order tie.
        score_f32 = score.astype(np.float32)
        best = np.flatnonzero(
            score_f32 == np.maximum.reduceat(score_f32, starts).repeat(sizes)
        )
        best = best[best.searchsorted(starts)]
        gain = score[best] - self._score(node_totals)
        return Splits(nodes, used[best] - offsets[:-1], gain, left[best], right[best])

    def _score(self, sums: np.ndarray) -> np.ndarray:
        return sums.real**2 / (sums.imag + max(self.settings.l2_penalty, _MIN_WEIGHT))

    def split(self, candidates: Splits) -> Splits:
        """Apply and return the open nodes' candidate splits that exceed the minimum gain.

        Nodes must be in ascending order. The new children become the open level.
        """
        self.sums[candidates.node] = candidates.left_sum + candidates.right_sum
        exceeds_min_gain = candidates.gain > max(
            self.settings.min_split_gain, _MIN_GAIN
        )
        splits = Splits(*(column[exceeds_min_gain] for column in candidates))
        self.first_open, self.depth = len(self.tree), self.depth + 1
        children = self.first_open + np.arange(2 * len(splits.node))
        self.cell[splits.node], self.gain[splits.node] = splits.cell, splits.gain
        self.left[splits.node] = children[::2]
        sums = np.array([splits.left_sum, splits.right_sum]).T.ravel()
        self.tree = np.concatenate([self.tree, self.tree[splits.node].repeat(2)])
        self.left = np.concatenate([self.left, children])
        self.cell = np.concatenate(
            [self.cell, np.full(len(children), self.bins.n_cells - 1)]
        )
        self.gain = np.concatenate([self.gain, np.zeros(len(children))])
        self.sums = np.concatenate([self.sums, sums])
        self.depths = np.concatenate(
            [self.depths, self.depths[splits.node].repeat(2) + 1]
        )
        self.is_put_off = np.concatenate(
            [self.is_put_off, np.zeros(len(children), bool)]
        )
        return splits

    def split_level(
        self, histograms: np.ndarray, parent_hists: np.ndarray | None
    ) -> np.ndarray:
        """Split the open level and return the histograms of the nodes that were split.

        If ``parent_hists`` is given, only the lower-weight children need histograms; their
        siblings' are derived by histogram subtraction.
        """
        level = self.open_nodes
        if parent_hists is not None:
            smaller = self.lighter_children
            parent_hists -= histograms[smaller]
            histograms[smaller ^ 1] = parent_hists
        splits = self.split(self.best_splits(level, histograms[:, : self.bins.n_cells]))
        return histograms[splits.node - level[0]]

    def put_off_children(self, parents: np.ndarray) -> None:
        """Defer the children of last-level ``parents``, excluding them from level-wise growth."""
        left_children = self.left[parents]
        children = (left_children[left_children != parents, None] + [0, 1]).ravel()
        self.is_put_off[children] = self._may_split(children)

    def rooted_at(self, roots: np.ndarray) -> Self:
        """Return new trees containing only the unsplit nodes ``roots`` as their open level."""
        branches = copy(self)
        branches._keep(roots)
        branches.is_put_off[:] = False
        branches.n_roots, branches.first_open, branches.depth = len(roots), 0, 0
        return branches

    def as_branches(self, roots: np.ndarray) -> np.ndarray:
        """Export the nodes of trees from ``rooted_at(roots)`` as ``BRANCH_NODE_DTYPE`` records."""
        nodes = np.empty(len(self.tree), BRANCH_NODE_DTYPE)
        nodes["cell"], nodes["gain"], nodes["sum"] = self.cell, self.gain, self.sums
        for depth, level in enumerate(self._levels()):
            nodes["top"][level], nodes["level"][level] = roots, depth
            roots = roots[self.left[level] != level].repeat(2)
        return nodes

    def graft(self, nodes: np.ndarray) -> None:
        """Complete the trees by attaching branch ``nodes``. Each branch must be in level order."""
        nodes = nodes.take(np.lexsort((nodes["top"], nodes["level"])))
        roots = nodes["top"][nodes["level"] == 0]
        n_existing = len(self.tree)
        descendants = nodes[len(roots) :]
        for name in _NODE_COLUMNS:
            column = getattr(self, name)
            setattr(self, name, np.concatenate([column, column[descendants["top"]]]))
        node_ids = np.concatenate([roots, np.arange(n_existing, len(self.tree))])
        self.cell[node_ids], self.gain[node_ids] = nodes["cell"], nodes["gain"]
        self.sums[node_ids], self.left[node_ids] = nodes["sum"], node_ids
        self.left[node_ids[nodes["gain"] > 0]] = np.arange(
            n_existing, len(self.tree), 2
        )
        self.depths[n_existing:] += descendants["level"]
        self.is_put_off[node_ids] = False
        self._keep(np.concatenate(list(self._levels())))
        self.first_open, self.depth = len(self.tree), int(self.depths.max())

    def _levels(self) -> Iterator[np.ndarray]:
        level = np.arange(self.n_roots)
        while len(level):
            yield level
            left_children = self.left[level]
            level = (left_children[left_children != level, None] + [0, 1]).ravel()

    def _keep(self, nodes: np.ndarray) -> None:
        """Keep only ``nodes`` and reindex them in the given order."""
        new_ids = np.empty(len(self.tree), int)
        new_ids[nodes] = np.arange(len(nodes))
        for name in _NODE_COLUMNS:
            setattr(self, name, getattr(self, name)[nodes])
        self.left = new_ids[self.left]

    def rows_at(
        self, nodes: np.ndarray, bin_ids: np.ndarray, is_sampled: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (node, row indices) for each of the unsplit ``nodes`` that sampled rows reach.

        Compares whole columns, which is much faster than per-row bin lookups for a few nodes.
        """
        split_nodes = np.flatnonzero(self.left != np.arange(len(self.left)))
        is_on_path = np.zeros(len(self.left), bool)
        n_roots = self.n_roots
        while len(nodes):
            is_on_path[nodes] = True
            nodes = split_nodes[(nodes[nodes >= n_roots] - n_roots) // 2]
        stack = [(root, is_sampled) for root in range(n_roots) if is_on_path[root]]
        while stack:
            node, row_mask = stack.pop()
            left = int(self.left[node])
            split_bin = int(self.cell[node])
            if left != node:
                goes_right = row_mask & (
                    bin_ids[self.bins.feature[split_bin]] > split_bin
                )
                children = enumerate((row_mask ^ goes_right, goes_right), left)
                stack += [
                    (child, mask) for child, mask in children if is_on_path[child]
                ]
            elif len(rows := np.flatnonzero(row_mask)):
                yield node, rows

    def routes(self) -> RoutingTable:
        """Build the routing table used to score rows with the fitted trees."""
        depths = [
            int(self.depths[self.tree == root].max()) for root in range(self.n_roots)
        ]
        return RoutingTable(
            self.bins.feature[self.cell], self.cell, self.left, self.values(), depths
        )

    def values(self) -> np.ndarray:
        """Compute each node's leaf value, a damped Newton step on its class's margin."""
        weight = np.maximum(self.sums.imag + self.settings.l2_penalty, _MIN_WEIGHT)
        return quantize_values(-self.settings.learning_rate * self.sums.real / weight)

    def shapes(self) -> list[BranchStructure]:
        """Return the fitted tree structure for each class."""
        is_leaf = self.left == np.arange(len(self.left))
        feature = np.where(is_leaf, LEAF, self.bins.feature[self.cell])
        values, structures = self.values(), []
        for class_id in range(self.settings.n_classes):
            mask = self.tree == class_id
            is_split = mask & ~is_leaf
            gains = np.bincount(
                feature[is_split], self.gain[is_split], len(self.bins.edges)
            )
            nodes = (
                feature[mask],
                self.bins.upper_edge[self.cell[is_split]],
                values[mask & is_leaf],
            )
            structures.append(BranchStructure(*nodes, gains))
        return structures

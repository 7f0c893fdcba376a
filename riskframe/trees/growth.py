"""Distributed training of unpruned trees at any scale, based on PLANET (Panda et al., 2009).

Spark splits the upper levels of each tree by aggregating over row blocks until every node's rows
fit in one task. Rows are then shuffled by node, and tasks grow the remaining branches with the same
split logic. The result remains a DataFrame. By contrast, MLlib runs a job per level for each group
of nodes and keeps the whole model in one process, which makes it impractical for unpruned trees.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.cluster import task_slots
from riskframe.trees import parcels
from riskframe.trees.branch_growth import grow_branches
from riskframe.trees.branches import BRANCH_SCHEMA, Branch, branches_to_arrow
from riskframe.trees.crown import MIN_LEVELS, UpperTrees, FitSpec, grow_upper_trees
from riskframe.trees.ensemble import TreeEnsemble
from riskframe.trees.parcels import MESSAGE_SCHEMA, Batches
from riskframe.trees.training_sets import BinnedSets, TrainingSets

# Limits training rows per bundle, the group of branches that one task grows or later scores.
_MAX_BUNDLE_ROWS = 2_000_000
# Large bundles only reduce shuffling if they span many trees, so cap full-size branches per tree.
_MAX_BRANCHES_PER_TREE = 3
# Each tree's branches are divided into this many similarly sized parts, which never share a task.
_PARTS_PER_TREE = 8
# Upper trees are serialized with each task, so train in batches of roughly this many upper nodes.
_MAX_CROWN_NODES = 500_000
_ROWS_PER_STEP = 30_000


def grow_trees(
    training: TrainingSets, fits: Sequence[FitSpec], max_bins: int, max_rows: int
) -> TreeEnsemble:
    """Train a model per (set_no, params). Nodes over ``max_rows`` rows never go to a single task.

    ``max_rows`` does not affect the trees. Branches are grown lazily, when used or stored.
    """
    spark = training.rows.sparkSession
    sets = training.binned(max_bins)
    tree_keys = [
        (model, tree_no)
        for model, (set_no, params) in enumerate(fits)
        if set_no in sets.sizes
        for tree_no in range(params.n_trees)
    ]
    nodes_per_tree = (2 << MIN_LEVELS) + 8 * max(sets.sizes.values(), default=0) // max(
        max_rows, 1
    )
    dfs, n_bundles = [], 0
    for batch in batched(tree_keys, math.ceil(_MAX_CROWN_NODES / nodes_per_tree)):
        upper_trees = UpperTrees(sets, fits, batch)
        grow_upper_trees(upper_trees, sets, max_rows)
        bundles = _assign_bundles(upper_trees, task_slots(spark), max_rows)
        dfs.append(
            _shuffle_and_grow_branches(upper_trees, sets, bundles, n_bundles, max_rows)
        )
        n_bundles += int(bundles.max()) + 1
    branches_df = reduce(
        DataFrame.union, dfs or [spark.createDataFrame(branches_to_arrow([]))]
    )
    width = max((params.slot + params.criterion.width for _, params in fits), default=0)
    return TreeEnsemble(branches_df, width)


def _assign_bundles(trees: UpperTrees, n_slots: int, max_rows: int) -> np.ndarray:
    """Return each node's bundle ID, or -1 for internal and empty nodes.

    A bundle contains one part from each of several consecutive trees of the same model.
    """
    leaves = trees.ends()
    keys = trees.nodes["model"][leaves] * _PARTS_PER_TREE + _assign_tree_parts(
        trees.nodes[leaves]
    )
    order = np.argsort(keys, kind="stable")
    sizes = trees.nodes["n_rows"][leaves[order]]
    n_branches = _MAX_BRANCHES_PER_TREE * max(
        params.n_trees for _, params in trees.fits
    )
    rows_per_slot = math.ceil(sizes.sum() / n_slots)
    rows_per_bundle = min(
        _MAX_BUNDLE_ROWS, n_branches * max(max_rows, 1), rows_per_slot
    )
    buckets = (np.cumsum(sizes) - sizes // 2) // rows_per_bundle
    bundles = np.full(len(trees.nodes), -1)
    bundles[leaves[order]] = np.unique(buckets + keys[order], return_inverse=True)[1]
    return bundles


def _assign_tree_parts(roots: np.ndarray) -> np.ndarray:
    """Range-partition each tree's branches by row midpoint. ``roots`` must be grouped by tree."""
    sizes = roots["n_rows"]
    tree_starts = parcels.find_run_starts(
        roots["model"].astype(np.int64) << 32 | roots["tree_no"]
    )
    tree = np.searchsorted(tree_starts, np.arange(len(roots)), "right") - 1
    offsets = np.cumsum(sizes) - sizes
    midpoints = offsets - offsets[tree_starts][tree] + sizes // 2
    return midpoints * _PARTS_PER_TREE // np.add.reduceat(sizes, tree_starts)[tree]


def _shuffle_and_grow_branches(
    trees: UpperTrees,
    sets: BinnedSets,
    bundles: np.ndarray,
    bundle_offset: int,
    max_rows: int,
) -> DataFrame:
    """Shuffle rows to the leaves of the upper trees and grow a branch from each leaf."""
    keys = bundles << 32 | np.arange(len(bundles))
    is_oversized = (bundles >= 0) & (trees.nodes["n_rows"] > max_rows)

    def route_rows(blocks: Batches) -> Batches:
        subsets = trees.route(blocks, (bundles >= 0) & ~is_oversized)
        return parcels.pack_message_batches(
            (keys[s.node], s.sender, s.rows()) for s in subsets
        )

    def grow_partition_branches(messages: Batches) -> Batches:
        for row_keys, rows in parcels.iter_group_batches(
            messages, trees.packed_type, _ROWS_PER_STEP
        ):
            root_ids, sizes = np.unique(row_keys & 0xFFFFFFFF, return_counts=True)
            roots, branches = trees.nodes[root_ids], []
            set_no, params = trees.fits[roots["model"][0]]
            bins = trees.bins[set_no]
            subtrees = grow_branches(
                params, bins, rows, sizes, roots["seed"], roots["depth"]
            )
            for root_id, root, subtree in zip(root_ids, roots, subtrees):
                path, gain = trees.path_to(root_id)
                ids = (
                    root["model"],
                    bundle_offset + bundles[root_id],
                    root["tree_no"],
                    params.slot,
                )
                branches.append(
                    Branch(*ids, path, subtree._replace(gain=subtree.gain + gain))
                )
            yield from branches_to_arrow(branches).to_batches()

    routed_df = sets.blocks.mapInArrow(route_rows, MESSAGE_SCHEMA)
    if is_oversized.any():
        routed_df = routed_df.union(
            _aggregate_large_leaves(trees, sets, keys, is_oversized)
        )
    shuffled_df = parcels.shuffle_messages(
        routed_df, int(bundles.max()) + 1, F.shiftright("group", 32)
    )
    return shuffled_df.mapInArrow(grow_partition_branches, BRANCH_SCHEMA)


def _aggregate_large_leaves(
    trees: UpperTrees, sets: BinnedSets, keys: np.ndarray, leaf_mask: np.ndarray
) -> DataFrame:
    """Aggregate oversized, unsplittable nodes to the top target counts needed for leaf values."""
    dtype = trees.packed_type
    width = max(params.criterion.width for _, params in trees.fits)

    def extract_targets(blocks: Batches) -> Batches:
        for subset in trees.route(blocks, leaf_mask):
            cols = [
                np.full(len(subset.places), keys[subset.node]),
                subset.target(),
                subset.copies,
            ]
            yield pa.record_batch(cols, ["group", "target", "copies"])

    def pack_counts(counts: pa.Table) -> pa.Table:
        rows = np.zeros(len(counts), dtype)
        rows["target"], rows["copies"] = (
            counts["target"].to_numpy(),
            counts["copies"].to_numpy(),
        )
        return pa.table(parcels.pack_messages(counts["group"].to_numpy(), rows))

    frequency_window = Window.partitionBy("group").orderBy(F.desc("copies"), "target")
    return (
        sets.blocks.mapInArrow(
            extract_targets, "group bigint, target double, copies bigint"
        )
        .groupBy("group", "target")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(f"place <= {width}")
        .groupBy("group")
        .applyInArrow(pack_counts, MESSAGE_SCHEMA)
    )

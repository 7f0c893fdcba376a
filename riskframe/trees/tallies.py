"""Split nodes whose rows span many tasks, using histograms aggregated by bin (cell) and channel."""

from collections.abc import Iterable

import numpy as np
import pandas as pd

from riskframe.functions.vectors import scatter_add
from riskframe.trees.bins import Bins
from riskframe.trees.parcels import GroupedRecords, concat_records, find_run_starts
from riskframe.trees.rule import FeatureTrial, TreeParams

TALLY = np.dtype(
    [(name, "i8") for name in ("cell", "channel", "amount", "copies", "n_rows")]
)
SPLIT = np.dtype(
    [
        ("below", "i8"),
        ("above", "i8"),
        ("n_left", "i8"),
        ("n_rows", "i8"),
        ("gain", "f8"),
    ]
)

# Sentinel bin in which a block reports a node's minimum and maximum target, as two channels.
_TARGET = -1
# Keys within a range of this size are counted in a dense array instead of being hashed.
_MAX_DENSE_RANGE = 4096


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode keys as (codes, sorted dictionary). The dictionary may include unused values."""
    low, high = int(keys.min()), int(keys.max())
    if high - low < max(2 * len(keys), _MAX_DENSE_RANGE):
        return keys - low, np.arange(low, high + 1)
    return pd.factorize(keys, sort=True)


def pool(nodes: np.ndarray, tallies: np.ndarray) -> GroupedRecords:
    """Sum bin statistics by node, bin and channel, and sort the result by node and bin."""
    codes, channels = pd.factorize(tallies["channel"], size_hint=_MAX_DENSE_RANGE)
    min_node = nodes.min()
    n_cells = int(tallies["cell"].max()) + 1 - _TARGET
    codes += ((nodes - min_node) * n_cells + tallies["cell"] - _TARGET) * len(channels)
    codes, keys = _places(codes)
    used_codes = np.flatnonzero(np.bincount(codes))
    merged = np.empty(len(used_codes), TALLY)
    n_keys = len(keys)
    keys = keys[used_codes]
    for name in TALLY.names[2:]:
        sums = np.zeros(n_keys, np.int64)
        scatter_add(sums, codes, tallies[name])
        merged[name] = sums[used_codes]
    merged["channel"] = channels[keys % len(channels)]
    keys //= len(channels)
    merged["cell"] = keys % n_cells + _TARGET
    return min_node + keys // n_cells, merged


def tally(
    rule: TreeParams,
    columns: Iterable[np.ndarray],
    target: np.ndarray,
    copies: np.ndarray,
) -> np.ndarray:
    """Compute one block's partial histogram for a node, for every feature it might evaluate.

    ``columns`` yields the rows' bin IDs per feature, in the node's evaluation order. The node
    evaluates the first features that vary across all blocks. A feature that varies in this block
    also varies globally, so it is safe to stop once enough features vary locally.
    """
    channel, amount = rule.criterion.amounts(target, copies)
    channel_codes, channels = _places(channel)
    target_range = np.zeros(2, TALLY)
    target_range["cell"] = _TARGET
    target_range["channel"] = np.array([target.min(), target.max()]).view(np.int64)
    parts, n_varying = [target_range], 0
    for cells in columns:
        codes, keys = _places(
            np.multiply(cells, len(channels), dtype=np.int64) + channel_codes
        )
        n_rows = np.bincount(codes)
        sums = np.zeros((2, len(keys)), np.int64)
        scatter_add(sums[0], codes, amount)
        if amount is copies:
            sums[1] = sums[0]
        else:
            scatter_add(sums[1], codes, copies)
        used_codes = np.flatnonzero(n_rows)
        histogram = np.empty(len(used_codes), TALLY)
        histogram["cell"], channel_idx = np.divmod(keys[used_codes], len(channels))
        histogram["channel"], histogram["n_rows"] = (
            channels[channel_idx],
            n_rows[used_codes],
        )
        histogram["amount"], histogram["copies"] = sums.take(used_codes, axis=1)
        parts.append(histogram)
        n_varying += histogram["cell"][0] < histogram["cell"][-1]
        if n_varying == (rule.features_per_split or -1):
            break
    return concat_records(parts, TALLY)


def split(
    rule: TreeParams, bins: Bins, parts: GroupedRecords, seeds: np.ndarray, depth: int
) -> GroupedRecords:
    """Merge the partial histograms from all blocks and return the best split for each node."""
    nodes, bin_stats = pool(*parts)
    unique_nodes = nodes[find_run_starts(nodes)]
    nodes, node_idx = unique_nodes, unique_nodes.searchsorted(nodes)
    cell, channel, amount, copies, n_rows = (
        bin_stats[name].copy() for name in TALLY.names
    )
    del bin_stats

    # Each node has one contiguous run of records for its target range, then one per feature.
    n_columns = len(bins.edges) + 1
    run_ids = node_idx * n_columns + np.where(
        cell == _TARGET, 0, bins.feature[cell] + 1
    )
    bounds = np.searchsorted(run_ids, np.arange(len(nodes) * n_columns + 1))
    starts, ends = bounds[:-1].reshape(-1, n_columns), bounds[1:].reshape(-1, n_columns)
    is_impure, starts, ends = ends[:, 0] - starts[:, 0] > 1, starts[:, 1:], ends[:, 1:]
    is_varying = (starts < ends) & (cell.take(starts, mode="clip") < cell[ends - 1])
    cum_copies, cum_rows = (
        np.append(0, np.cumsum(values)) for values in (copies, n_rows)
    )
    first_feature_idx = (
        np.arange(len(nodes)),
        rule.feature_order(seeds[nodes], n_columns - 1)[:, 0],
    )

    splits = np.zeros(len(nodes), SPLIT)
    splits["below"] = -1
    splits["n_rows"] = (
        cum_rows[ends[first_feature_idx]] - cum_rows[starts[first_feature_idx]]
    )
    n_samples = (
        cum_copies[ends[first_feature_idx]] - cum_copies[starts[first_feature_idx]]
    )
    splittable = np.flatnonzero(rule.may_split(is_impure, n_samples, depth))
    if len(splittable) == 0:
        return nodes, splits

    def build_trial(features: np.ndarray) -> FeatureTrial:
        sizes = ends[splittable, features] - starts[splittable, features]
        entries = np.arange(sizes.sum()) + np.repeat(
            ends[splittable, features] - sizes.cumsum(), sizes
        )
        return FeatureTrial(entries, cell[entries], sizes)

    candidate_features = rule.features_to_try(
        is_varying[splittable], seeds[nodes[splittable]]
    )
    scorer = rule.criterion.scorer(
        np.where(cell == _TARGET, 0, channel), amount, copies
    )
    best = rule.best_splits(
        scorer, map(build_trial, candidate_features), len(splittable)
    )
    for name, values in best._asdict().items():
        splits[name][splittable] = values
    stride = bins.n_cells + 1
    left_ends = np.searchsorted(
        node_idx * stride + cell, splittable * stride + best.below, "right"
    )
    feature_starts = starts[splittable, bins.feature[best.below]]
    splits["n_left"][splittable] = cum_rows[left_ends] - cum_rows[feature_starts]
    return nodes, splits

"""Split criteria and leaf value computation for decision trees.

Each row contributes an *amount* to one *channel* and has a *weight*. The purity of a set of rows
is the sum of its squared channel totals divided by its weight, and a split's score is the combined
purity of both sides. One channel per class gives the Gini criterion; a single channel with the
target as the amount gives squared error. Amounts are integers, so scores are identical whether
computed from individual rows or from partial sums, regardless of partitioning or summation order.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from riskframe.trees.branches import quantize_values

_TINY = np.finfo(float).tiny
_TIE_BREAK = 1e-12


class CandidateSplits(NamedTuple):
    """Candidate splits over rows stored contiguously by node, with node offsets in ``starts``.

    ``arrange`` maps per-row values into that layout. If the criterion ``is_additive``, several
    rows may be summed into one position. Split i divides node ``owner[i]`` after position
    ``last_left[i]`` and is valid only if both sides have at least ``min_copies`` samples.
    """

    arrange: Callable[[np.ndarray], np.ndarray]
    starts: np.ndarray
    owner: np.ndarray
    last_left: np.ndarray
    min_copies: int = 0

    def sides(self, values: np.ndarray) -> np.ndarray:
        """Return the left and right sums of the per-position ``values`` for each split."""
        cumsum = np.cumsum(values)
        node_prefix = np.concatenate([[0], cumsum[self.starts[1:] - 1], cumsum[-1:]])
        split_prefix = cumsum[self.last_left]
        sums = np.empty((2, len(self.owner)), cumsum.dtype)
        np.subtract(split_prefix, node_prefix[self.owner], out=sums[0])
        np.subtract(node_prefix[1:][self.owner], split_prefix, out=sums[1])
        return sums

    def purity(
        self, sum_squares: np.ndarray, weight: np.ndarray, counts: np.ndarray | None
    ) -> np.ndarray:
        """Compute each split's purity from its left and right sums; invalid splits get -inf."""
        left, right = sum_squares / (weight + _TINY)
        purity = left + right
        if self.min_copies > 1:
            purity[np.minimum(*counts) < self.min_copies] = -np.inf
        return purity


SplitScorer = Callable[[CandidateSplits], np.ndarray]


@dataclass(frozen=True)
class WeightedGiniCriterion:
    """Gini criterion for a few weighted classes. Leaves store weighted class proportions."""

    weights: tuple[float, ...]

    is_additive = True

    @property
    def width(self) -> int:
        return len(self.weights)

    def amounts(
        self, target: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's channel (class index) and amount (sample count)."""
        return target.astype(np.int64), counts

    def scorer(
        self, channel: np.ndarray, amounts: np.ndarray, counts: np.ndarray
    ) -> SplitScorer:
        # Bit-pack as many class counts as fit into each integer so they share one cumulative sum.
        bits = int(counts.sum()).bit_length()
        mask = (1 << bits) - 1
        words, slots = np.divmod(np.arange(self.width), 63 // bits)
        multipliers = ((words == word) << bits * slots for word in range(words[-1] + 1))
        packed = [amounts * multiplier.take(channel) for multiplier in multipliers]

        def score_splits(splits: CandidateSplits) -> np.ndarray:
            packed_sums = [splits.sides(splits.arrange(values)) for values in packed]
            totals = [
                packed_sums[word] >> bits * slot & mask
                for word, slot in zip(words, slots)
            ]
            weight = totals[0] * float(self.weights[0])
            squares = np.square(weight)
            for class_total, class_weight in zip(totals[1:], self.weights[1:]):
                weighted_total = class_total * class_weight
                weight += weighted_total
                squares += np.square(weighted_total, out=weighted_total)
            return splits.purity(
                squares, weight, sum(totals) if splits.min_copies > 1 else None
            )

        return score_splits

    def leaf_values(
        self, leaf: np.ndarray, target: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        flat_indices = leaf * self.width + target.astype(np.int64)
        class_counts = np.bincount(flat_indices, counts, (leaf.max() + 1) * self.width)
        weighted_counts = class_counts.reshape(-1, self.width) * self.weights
        return quantize_values(weighted_counts / weighted_counts.sum(1, keepdims=True))


class _ModeLeafCriterion:
    """Leaves store the target mode (smallest on ties), which is always an observed value."""

    width = 1

    def leaf_values(
        self, leaf: np.ndarray, target: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        values, codes = np.unique(target, return_inverse=True)
        pairs, pair_indices = np.unique(leaf * len(values) + codes, return_inverse=True)
        pair_leaf, pair_code = np.divmod(pairs, len(values))
        by_count_desc = np.lexsort((-np.bincount(pair_indices, counts), pair_leaf))
        leaf_starts = np.flatnonzero(np.diff(pair_leaf, prepend=-1))
        return values[pair_code[by_count_desc[leaf_starts]], None]


@dataclass(frozen=True)
class SquaredErrorCriterion(_ModeLeafCriterion):
    """Squared error criterion for a numeric target, summed in integer multiples of ``unit``."""

    unit: float = 1.0

    is_additive = True

    @classmethod
    def for_total(cls, magnitude: float) -> Self:
        """Create a criterion with the smallest unit that is safe for sums up to ``magnitude``."""
        return cls(math.ldexp(1, math.frexp(magnitude)[1] - 58))

    def amounts(
        self, target: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.zeros_like(counts),
            np.rint(target / self.unit).astype(np.int64) * counts,
        )

    def scorer(
        self, channel: np.ndarray, amounts: np.ndarray, counts: np.ndarray
    ) -> SplitScorer:
        def score_splits(splits: CandidateSplits) -> np.ndarray:
            # Centre on the node mean to avoid losing precision when targets have a large offset.
            n = splits.sides(splits.arrange(counts))
            sums = splits.sides(splits.arrange(amounts))
            centred = (sums - n * (sums.sum(0) / n.sum(0))) * self.unit
            return splits.purity(centred**2, n, n)

        return score_splits


class HighCardinalityGiniCriterion(_ModeLeafCriterion):
    """Gini criterion whose cost is independent of the number of classes."""

    is_additive = False

    def amounts(
        self, target: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return target.astype(np.int64), counts

    def scorer(
        self, channel: np.ndarray, amounts: np.ndarray, counts: np.ndarray
    ) -> SplitScorer:
        classes, class_codes = np.unique(channel, return_inverse=True)
        class_codes = class_codes.astype(np.min_scalar_type(len(classes)))
        if counts.sum() >= 1 << 31:
            # Squared counts would overflow 64-bit integers.
            counts = counts.astype(np.longdouble)

        def score_splits(splits: CandidateSplits) -> np.ndarray:
            # Adding a row to a side changes only the squared count of its class. The delta depends
            # on how many rows of the same class and node precede it (left) or follow it (right).
            codes = splits.arrange(class_codes)
            row_counts = splits.arrange(counts)
            by_class = np.argsort(codes, kind="stable")
            node = np.repeat(
                splits.starts, np.diff(splits.starts, append=len(by_class))
            )[by_class]
            codes = codes[by_class]
            sorted_counts = row_counts[by_class]
            is_run_start = (node[1:] != node[:-1]) | (codes[1:] != codes[:-1])
            bounds = np.concatenate(
                [[0], np.flatnonzero(is_run_start) + 1, [len(sorted_counts)]]
            )
            cumsum = np.cumsum(sorted_counts)
            bound_sums = np.concatenate([[0], 2 * cumsum[bounds[1:] - 1]])
            midpoints = 2 * cumsum - sorted_counts
            sizes = np.diff(bounds)
            left_delta = np.empty_like(sorted_counts)
            right_delta = np.empty_like(sorted_counts)
            left_delta[by_class] = sorted_counts * (
                midpoints - np.repeat(bound_sums[:-1], sizes)
            )
            right_delta[by_class] = sorted_counts * (
                np.repeat(bound_sums[1:], sizes) - midpoints
            )
            squares = np.array(
                [splits.sides(left_delta)[0], splits.sides(right_delta)[1]]
            )
            weight = splits.sides(row_counts)
            # Ties are common with many classes. Prefer balanced splits to keep the tree shallow.
            balance_bonus = _TIE_BREAK * np.minimum(*weight)
            return np.asarray(
                splits.purity(squares, weight, weight) + balance_bonus, float
            )

        return score_splits


Criterion = WeightedGiniCriterion | SquaredErrorCriterion | HighCardinalityGiniCriterion

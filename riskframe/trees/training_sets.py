"""Deduplicate, bin and partition training data."""

import math
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate
from threading import Lock
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.cluster import ENSEMBLE_ROWS, materialize, task_slots
from riskframe.functions.vectors import to_matrix
from riskframe.operators.splitting import map_class_values
from riskframe.trees.bins import Bins, fit_bins
from riskframe.trees.parcels import (
    MESSAGE_SCHEMA,
    Batches,
    concat_records,
    pack_messages,
)

# Smaller blocks do not justify the overhead of a separate task.
_MIN_BLOCK_ROWS = 2_000
_MAX_BRANCH_FRACTION = 1 / 8


def row_type(n_features: int, n_cells: int) -> np.dtype:
    """Return the dtype of a binned row. ``row_key`` seeds the row's random sampling."""
    cells_field = ("cells", np.min_scalar_type(n_cells), (n_features,))
    return np.dtype(
        [cells_field, ("target", "f8"), ("copies", "i8"), ("row_key", "u8")], align=True
    )


@dataclass(frozen=True)
class BinnedSets:
    """Training sets stored as ``blocks`` of binned rows, one block per partition.

    Each block is a message whose group is the set number and whose sender is the block's index
    within that set.
    """

    blocks: DataFrame
    row_type: np.dtype
    bins: dict[int, Bins]
    sizes: dict[int, int]
    n_blocks: dict[int, int]


@dataclass(frozen=True)
class TrainingSets:
    """One or more numbered training sets, such as the training splits of all folds.

    ``rows`` has the columns set_no, features, target and copies. Duplicates are collapsed into one
    row weighted by ``copies``, so they keep their full weight at the cost of a single row.
    ``sizes`` holds the distinct row count of each non-empty set, and ``magnitudes`` bounds its sum
    of targets. ``fingerprint`` is a content hash that prevents a restarted job from resuming with
    results computed from different data.
    """

    rows: DataFrame
    sizes: dict[int, int]
    magnitudes: dict[int, float]
    n_features: int
    fingerprint: str
    _binned: dict[tuple, BinnedSets] = field(
        default_factory=dict, repr=False, compare=False
    )
    _lock: Lock = field(default_factory=Lock, repr=False, compare=False)

    @classmethod
    def of(
        cls, samples: DataFrame, target: Column | str, set_no: str | None = None
    ) -> Self:
        rows = materialize(
            samples.select(set_no or F.lit(0), "features", target)
            .toDF("set_no", "features", "target")
            .groupBy("set_no", "features", "target")
            .agg(F.count("*").alias("copies"))
        )
        stats_df = rows.groupBy("set_no").agg(
            F.count("*").alias("n_rows"),
            F.expr("max(abs(double(target))) * sum(copies) AS magnitude"),
            F.max(F.size("features")).alias("n_features"),
            F.bit_xor(F.xxhash64(*rows.columns)).alias("content"),
        )
        set_stats = stats_df.collect()
        return cls(
            rows,
            sizes={stats.set_no: stats.n_rows for stats in set_stats},
            magnitudes={stats.set_no: stats.magnitude for stats in set_stats},
            n_features=max((stats.n_features for stats in set_stats), default=0),
            fingerprint=f"{sum(stats.content for stats in set_stats) % 2**64:016x}",
        )

    @property
    def fit_a_task(self) -> bool:
        """Whether every set is within the per-task row limit."""
        return max(self.sizes.values(), default=0) <= ENSEMBLE_ROWS.of(
            self.rows.sparkSession
        )

    @property
    def branch_rows(self) -> int:
        """Maximum row count of a node whose subtree can be built in a single task.

        This is a fraction of the smallest set or the minimum block size, whichever is larger,
        capped at the per-task row limit.
        """
        fractional_limit = math.ceil(
            min(self.sizes.values(), default=0) * _MAX_BRANCH_FRACTION
        )
        return min(
            max(fractional_limit, _MIN_BLOCK_ROWS),
            ENSEMBLE_ROWS.of(self.rows.sparkSession),
        )

    @cached_property
    def class_sizes(self) -> dict[int, dict[int, int]]:
        """Row counts by set and class, including duplicates. Assumes targets are class labels."""
        sizes = {set_no: {} for set_no in self.sizes}
        for set_no, label, size in (
            self.rows.groupBy("set_no", "target").sum("copies").collect()
        ):
            sizes[set_no][label] = size
        return sizes

    def binned(self, max_bins: int) -> BinnedSets:
        """Bin the rows and partition them into at least two blocks per set. The result is cached."""
        max_rows = max(ENSEMBLE_ROWS.of(self.rows.sparkSession), 1)
        with self._lock:
            if (max_bins, max_rows) not in self._binned:
                self._binned[max_bins, max_rows] = self._bin(max_bins, max_rows)
        return self._binned[max_bins, max_rows]

    def _bin(self, max_bins: int, max_rows: int) -> BinnedSets:
        bins = fit_bins(self.rows, list(self.sizes), self.n_features, max_bins)
        dtype = row_type(
            self.n_features,
            max((set_bins.n_cells for set_bins in bins.values()), default=0),
        )
        slots_per_set = math.ceil(
            task_slots(self.rows.sparkSession) / max(len(self.sizes), 1)
        )
        n_blocks = {
            set_no: max(
                math.ceil(size / max_rows),
                min(slots_per_set, size // _MIN_BLOCK_ROWS),
                2,
            )
            for set_no, size in self.sizes.items()
        }
        block_offsets = dict(zip(n_blocks, accumulate(n_blocks.values(), initial=0)))

        def build_block(batches: Batches) -> Batches:
            parts = []
            for batch in batches:
                set_no = batch["set_no"][0].as_py()
                block_id = batch["block"][0].as_py()
                parts.append(np.zeros(len(batch), dtype))
                parts[-1]["cells"] = bins[set_no].cells_of(to_matrix(batch["features"]))
                for name in ("target", "copies", "row_key"):
                    parts[-1][name] = batch[name].to_numpy(zero_copy_only=False)
            if parts:
                records = concat_records(parts, dtype)
                parts = None
                records = records.take(np.argsort(records["row_key"].view(np.int64)))
                yield pack_messages(
                    np.full(len(records), set_no),
                    records,
                    block_id - block_offsets[set_no],
                )

        block_in_set = F.pmod("row_key", map_class_values(n_blocks, "set_no"))
        blocks = (
            self.rows.withColumn("row_key", F.xxhash64("features", "target"))
            .withColumn(
                "block",
                (map_class_values(block_offsets, "set_no") + block_in_set).cast("int"),
            )
            .repartitionById(max(sum(n_blocks.values()), 1), "block")
            .mapInArrow(build_block, MESSAGE_SCHEMA)
        )
        return BinnedSets(
            materialize(blocks, lasting=True), dtype, bins, self.sizes, n_blocks
        )

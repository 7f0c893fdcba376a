"""Spatial partitioning of a feature space into cells with a bounded number of points.

Oversized cells are recursively split into slabs at quantiles of their highest-variance axis. Each
level's splits are stored in a table, and points are assigned to cells by joining those tables in
order, so there is no limit on the number of points or cells. A cell is identified by its path,
such as ``<group>/3/12``.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.cluster import ConfigurableLimit
from riskframe.functions.draws import SEED, uniform
from riskframe.functions.vectors import to_matrix
from riskframe.operators.joins import (
    SizedTable,
    lookup_join,
    materialize_small_with_size,
)

# Maximum number of points per cell in a nearest-neighbour search.
CELL_POINTS = ConfigurableLimit("spark.riskframe.cellPoints", 4096)

_MAX_SLABS = 32
_QUANTILE_SAMPLE_SIZE = 2048


def partition_points(
    points: SizedTable, min_points: int, max_points: int
) -> tuple[DataFrame, list[SizedTable]]:
    """Return ``points`` (group, member, features) with a ``cell`` column, and each level's splits.

    A cell has at least ``min_points`` points, unless its whole group is smaller. It has at most
    ``max_points``, unless every possible split would leave fewer than ``min_points`` on one side.
    """
    assigned_df = points.rows.withColumn("cell", F.col("group"))
    levels = []
    while points.n_rows > max_points:
        cell_sizes_df = assigned_df.groupBy("cell").agg(F.count("*").alias("n_points"))
        oversized_cells = materialize_small_with_size(
            cell_sizes_df.filter(f"n_points > {max_points}")
        )
        if oversized_cells.n_rows == 0:
            break
        splits = materialize_small_with_size(
            _compute_splits(assigned_df, oversized_cells, min_points, max_points)
        )
        if splits.n_rows == 0:
            break
        levels.append(splits)
        assigned_df = lookup_join(assigned_df, splits, ["cell"], "left").selectExpr(
            *points.rows.columns,
            f"concat_ws('/', cell, {_slab_index_sql('get(features, axis)')}) AS cell",
        )
    return assigned_df, levels


def find_cells_within_radius(
    queries_df: DataFrame, levels: Sequence[SizedTable], radius_sq: str
) -> DataFrame:
    """Explode each query into one row per ``cell`` of its group within squared distance ``radius_sq``.

    At each level, the query's distance to the slab along the split axis is recorded. These
    distances are squared and subtracted from ``radius_sq`` to narrow the search on the other axes.
    """
    slab_range = f"sequence({_slab_index_sql('value - reach')}, {_slab_index_sql('value + reach')})"
    routed_df = queries_df.withColumn("cell", F.col("group"))
    for level, splits in enumerate(levels):
        same_axis_gaps = [f"if(axis{i} = axis, gap{i}, 0D)" for i in range(level)]
        other_axis_gaps = [f"if(axis{i} = axis, 0D, gap{i})" for i in range(level)]
        remaining_radius_sq = " - ".join(
            [radius_sq, *(f"pow({gap}, 2)" for gap in other_axis_gaps)]
        )
        gaps = [
            "0D",
            "get(cuts, slab - 1) - value",
            "value - get(cuts, slab)",
            *same_axis_gaps,
        ]
        routed_df = (
            lookup_join(routed_df, splits, ["cell"], "left")
            .selectExpr("*", "get(features, axis) AS value")
            .selectExpr("*", f"sqrt(greatest({remaining_radius_sq}, 0D)) AS reach")
            .selectExpr("*", f"explode_outer({slab_range}) AS slab")
            .selectExpr(
                *queries_df.columns,
                "concat_ws('/', cell, slab) AS cell",
                *(f"axis{i}" for i in range(level)),
                *(f"{gap} AS gap{i}" for i, gap in enumerate(other_axis_gaps)),
                f"axis AS axis{level}",
                f"greatest({', '.join(gaps)}) AS gap{level}",
            )
        )
    return routed_df.select(*queries_df.columns, "cell")


def _slab_index_sql(value: str) -> str:
    """Return SQL counting the split points below ``value``. Avoids lambdas, which lack Spark codegen."""
    # Spark only sorts doubles without boxing when it knows the elements are non-nullable.
    sorted_sql = f"sort_array(concat(cuts, array(coalesce({value}, 0D))))"
    return f"int(array_position({sorted_sql}, {value})) - 1"


def _compute_splits(
    assigned_df: DataFrame,
    oversized_cells: SizedTable,
    min_points: int,
    max_points: int,
) -> DataFrame:
    """Choose each oversized cell's axis and split points, targeting ``max_points / 2`` per slab.

    Split points only affect load balancing, so they are computed from a bounded random sample.
    """

    def split_cell(sample: pa.Table) -> pa.Table:
        # Trim the extreme values so that every split has enough points on both sides.
        values = np.sort(to_matrix(sample["features"]), axis=0)
        trimmed = values[min_points - 1 : len(values) - min_points + 1]
        axis = np.argmax(np.where(trimmed[0] < trimmed[-1], trimmed.std(0), -1))
        n_slabs = min(
            math.ceil(2 * sample["n_points"][0].as_py() / max_points), _MAX_SLABS
        )
        splits = _quantile_split_points(
            trimmed[:, axis], max(math.ceil(len(trimmed) / n_slabs), min_points)
        )
        return pa.table(
            {"cell": sample["cell"][:1], "axis": [np.int32(axis)], "cuts": [splits]}
        )

    sample_size = max(_QUANTILE_SAMPLE_SIZE, 4 * min_points)
    return (
        lookup_join(assigned_df, oversized_cells, ["cell"])
        .filter(
            uniform(SEED, "cuts", "cell", "member") * F.col("n_points") < sample_size
        )
        .select("cell", "n_points", "features")
        .groupBy("cell")
        .applyInArrow(split_cell, "cell string, axis int, cuts array<double>")
        .filter("size(cuts) > 0")
        .withColumn("cuts", F.expr("transform(cuts, cut -> coalesce(cut, 0D))"))
    )


def _quantile_split_points(values: np.ndarray, step: int) -> np.ndarray:
    """Pick split points at least ``step`` positions apart in sorted ``values``; empty only if constant."""
    boundaries = np.flatnonzero(np.diff(values))
    split_indices = [-1]
    for boundary in boundaries:
        if boundary - split_indices[-1] >= step:
            split_indices.append(boundary)
    return values[split_indices[1:] or boundaries[-1:]]

"""Tests and brute-force checks for nearest-neighbour search and the resampling built on it."""

import numpy as np
import pandas as pd
import pytest

from riskframe.operators.cells import CELL_POINTS, partition_points
from riskframe.operators.joins import materialize_with_size
from riskframe.schema import FEATURES
from tests.support import read_rows, settings

MANY_CELLS_CONF = {CELL_POINTS.setting: 64}
FEATURE_COLUMNS = list(FEATURES)


def pairwise_squared_distances(points):
    """Return the squared Euclidean distance matrix, with self-distances set to infinity."""
    points = np.asarray(points, float)
    distances = np.array([((points - point) ** 2).sum(1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def shapes():
    rng = np.random.default_rng(3)
    return {
        "ball": rng.normal(size=(700, 6)),
        "grid with ties": rng.integers(0, 5, (900, 3)),
        "a third are copies": np.vstack([np.ones((300, 2)), rng.normal(size=(600, 2))]),
        "far outliers": np.vstack(
            [rng.random((500, 3)), 10.0 ** rng.integers(3, 9, (8, 3))]
        ),
        "far from the origin": 2**31 - rng.integers(1, 40, (600, 3)),
        "one line": np.column_stack([np.arange(400) ** 2, np.zeros(400)]),
        "fewer than k": rng.random((3, 2)),
        "alone": rng.random((1, 2)),
    }


def make_points_df(spark, points):
    rows = [(n, point) for n, point in enumerate(np.asarray(points, float).tolist())]
    return spark.createDataFrame(rows, "key bigint, features array<double>")


def load_samples(data_dir):
    return pd.DataFrame(read_rows(data_dir, "training_samples")).set_index("sample_id")


def test_partition_points_keeps_cell_sizes_within_bounds(spark):
    df = make_points_df(spark, shapes()["far outliers"])
    points_df = df.selectExpr("'' AS group", "key AS member", "features")
    partitioned_df, levels = partition_points(materialize_with_size(points_df), 3, 8)
    assert len(levels) > 1
    assert (
        partitioned_df.groupBy("cell").count().toPandas()["count"].between(3, 8).all()
    )


def compute_keep_bounds(points, labels):
    """Return masks of rows that cleaning keeps under every distance tie-break and at least one."""
    distances = pairwise_squared_distances(points)
    labels = np.asarray(labels)
    is_same_class = labels[:, None] == labels
    third_same_class_dist = np.sort(np.where(is_same_class, distances, np.inf))[:, 2]
    min_other_class_dist = np.where(is_same_class, np.inf, distances).min(1)
    return (
        third_same_class_dist < min_other_class_dist - 1e-9,
        third_same_class_dist <= min_other_class_dist + 1e-9,
    )


def assert_valid_synthetic_rows(synthetic, samples, sequence_col, min_recall=1.0):
    class_sizes = samples.risk_level.value_counts()
    for level, class_samples in samples.groupby("risk_level"):
        rows = synthetic[synthetic.risk_level == level]
        assert sorted(rows[sequence_col]) == list(
            range(1, class_sizes.max() - class_sizes[level] + 1)
        )
        base, neighbour = (
            class_samples.index.get_indexer(rows[c])
            for c in ("base_id", "neighbour_id")
        )
        assert (base >= 0).all() and (neighbour >= 0).all()
        assert rows.gap.between(0, 1, inclusive="left").all()
        points = class_samples[FEATURE_COLUMNS].to_numpy(float)
        if len(class_samples) > 1 and len(rows):
            distances = pairwise_squared_distances(points)
            kth_neighbour_dist = np.sort(distances)[
                base, min(4, len(class_samples) - 2)
            ]
            assert (
                distances[base, neighbour] <= kth_neighbour_dist
            ).mean() >= min_recall
        expected = points[base] + rows.gap.to_numpy()[:, None] * (
            points[neighbour] - points[base]
        )
        np.testing.assert_allclose(rows[FEATURE_COLUMNS], expected)


def assert_valid_cleaning(result):
    must_keep, may_keep = compute_keep_bounds(
        result[FEATURE_COLUMNS], result.risk_level
    )
    assert np.where(result.outcome == "removed", ~must_keep, may_keep).all()

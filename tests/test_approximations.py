"""Tests that sketch-based jobs meet their error bounds, even when inputs exceed sketch capacity."""

import math

import numpy as np
import pandas as pd
import pytest

from riskframe.plans import evaluation, evaluation_sql, outliers
from riskframe.schema import NUMERIC_ATTRIBUTES
from tests.support import assert_same_rows, read_rows, run_sql, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write high-cardinality tables with scores clustered within about 1e-9 of 0.5."""
    rng, n_rows = np.random.default_rng(5), 60_000
    y_true = rng.choice(3, n_rows, p=[0.002, 0.3, 0.698])
    scores = 0.5 + 1e-9 * (rng.normal(size=(n_rows, 3)) + np.eye(3)[y_true])
    scores[::3] = 0.5
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        prediction_log=[
            (0, "m", 0, c, c, *p) for c, p in zip(y_true.tolist(), scores.tolist())
        ],
        applications=[
            {"amt_income_total": x} for x in rng.lognormal(10, 1, n_rows).tolist()
        ],
    )


@pytest.fixture(params=["medium_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_auc_is_within_tolerance(spark, data_dir):
    exact = run_sql(evaluation_sql.CLASS_AUC, data_dir)
    assert_same_rows(evaluation.approx_auc(spark, data_dir), exact, tolerance=0.001)


def test_approx_roc_curve_is_within_tolerance(spark, data_dir):
    group_keys = ["model_name", "class_code"]
    exact_curves = (
        run_sql(evaluation_sql.ROC_CURVE, data_dir).to_pandas().groupby(group_keys)
    )
    result = evaluation.approx_roc_curve(spark, data_dir).orderBy("step_no")
    approx_curves = result.toPandas().groupby(group_keys)
    assert approx_curves.groups.keys() == exact_curves.groups.keys()
    for key, approx in approx_curves:
        exact = exact_curves.get_group(key)
        assert list(approx.fpr) == [step / 100 for step in range(101)]
        assert approx.tpr.is_monotonic_increasing and approx.tpr.iloc[-1] == 1
        for fpr, tpr in zip(approx.fpr, approx.tpr):
            low, high = (
                (exact.tpr * (exact.fpr <= fpr + d)).max() for d in (-0.005, 0.005)
            )
            assert low - 0.005 <= tpr <= high + 0.005


def test_approx_box_stats_has_bounded_rank_error_and_exact_counts(spark, data_dir):
    applications = pd.DataFrame(read_rows(data_dir, "applications"))
    stats = outliers.approx_box_stats(spark, data_dir).collect()
    assert {row.column_name for row in stats} == set(NUMERIC_ATTRIBUTES)
    for row in stats:
        values = applications[row.column_name].astype(float).to_numpy()
        values = np.sort(values[np.isfinite(values)])
        n = len(values)
        rank_error = 0.001 * len(values) + 1
        assert row.n_values == n
        if n == 0:
            assert row[2:] == (None, None, None, None, None, 0, 0)
            continue
        for q, quartile in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = np.clip(
                [math.floor(q * n - rank_error), math.ceil(q * n + rank_error)], 1, n
            )
            assert values[ranks[0] - 1] <= quartile <= values[ranks[1] - 1]
        assert row.high_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        assert row.n_low == sum(values < row.low_fence)
        assert row.n_high == sum(values > row.high_fence)

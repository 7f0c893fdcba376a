"""Hyperparameter search and end-to-end workflow tests. Short lists replace random candidates."""

import math

import numpy as np
import pandas as pd
import pytest

from riskframe.cluster import ENSEMBLE_ROWS, TASK_ROWS
from riskframe.models.boosting import GradientBoosting
from riskframe.models.forest import RandomForest
from riskframe.plans import imputation, training
from riskframe.sources.outputs import Output
from tests.support import (
    assert_same_rows,
    settings,
)

FORESTS = [
    RandomForest(n_trees=6, max_depth=1),
    RandomForest(n_trees=12, min_leaf_rows=2),
]
BOOSTERS = [
    GradientBoosting(n_rounds=1, max_depth=1),
    GradientBoosting(n_rounds=15, row_share=0.8),
]


def assert_valid_search_results(results, n_candidates):
    assert (
        len(results)
        == len(results.groupby(["candidate_no", "fold_no"]))
        == 5 * n_candidates
    )
    mean_f1 = results.groupby("candidate_no").fold_f1.mean()
    np.testing.assert_allclose(results.mean_f1, mean_f1[results.candidate_no])
    assert results.is_best.equals(results.candidate_no == mean_f1.idxmax())
    assert results.test_f1.notna().equals(
        results.is_best
    ) and results.test_auc.notna().equals(results.is_best)


@pytest.mark.parametrize(
    "job", [training.random_forest, imputation.impute_missing_values]
)
def test_row_limits_do_not_change_predictions(spark, small_dir, job):
    expected = job(spark, small_dir).toArrow()
    for limit in (200, 70):
        with settings(spark, {TASK_ROWS.setting: limit, ENSEMBLE_ROWS.setting: limit}):
            assert_same_rows(job(spark, small_dir), expected, tolerance=0)

"""Tests for saved-model scoring, evaluation and importances against row-by-row tree traversal."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from riskframe.plans import labelling_sql, saved_models
from riskframe.schema import CATEGORICALS, FEATURES, RISK_LEVEL_NAMES
from riskframe.sources.outputs import Output
from tests.support import LARGE_DATA_CONF, read_rows, run_sql, settings, write_tables

NUMERIC_COLUMNS = (
    "cnt_children",
    "amt_income_total",
    "flag_work_phone",
    "flag_email",
    "cnt_fam_members",
)


def load_trees_by_target(data_dir):
    trees = defaultdict(lambda: defaultdict(dict))
    for node in read_rows(data_dir, "saved_nodes"):
        trees[node["target"]][node["tree_no"]][node["node_no"]] = node
    return {
        target: list(target_trees.values()) for target, target_trees in trees.items()
    }


def predict_leaf_probabilities(tree, row):
    node = tree[0]
    while node["left_no"] != -1:
        node = tree[
            node["left_no" if row[node["feature"]] <= node["threshold"] else "right_no"]
        ]
    return np.divide(node["weights"], sum(node["weights"]))


def reference_probabilities(row, codes, trees):
    encoded = {
        f: -1 if row[f] is None else codes.get((f, row[f]), -1) for f in FEATURES
    }
    if any(row[name] is not None and encoded[name] == -1 for name in CATEGORICALS):
        return [np.nan] * 3
    imputer_input = encoded | {
        name: row[name] for name in (*NUMERIC_COLUMNS, "age") if row[name] is not None
    }
    for name in ("experience_level", "occupation_type"):
        if row[name] is None:
            encoded[name] = predict_leaf_probabilities(
                trees[name][0], imputer_input
            ).argmax()
    return np.mean(
        [predict_leaf_probabilities(tree, encoded) for tree in trees["risk_level"]],
        axis=0,
    ).round(9)


def test_evaluation_report_matches_reference(spark, small_dir):
    codes = {
        (entry["feature"], entry[field]): entry["code"]
        for entry in read_rows(small_dir, "saved_codes")
        for field in ("text_value", "number_value")
    }
    samples = run_sql(labelling_sql.LABELED_FEATURES, small_dir)
    trees = load_trees_by_target(small_dir)
    scores = np.array(
        [reference_probabilities(row, codes, trees) for row in samples.to_pylist()]
    )
    is_scored, expected = ~np.isnan(scores[:, 0]), []
    for code, level in enumerate(RISK_LEVEL_NAMES):
        is_level = samples["risk_level"].to_numpy() == level
        true_mask = is_level & is_scored
        pred_mask = (scores.argmax(1) == code) & is_scored
        support = true_mask.sum()
        n_predicted = pred_mask.sum()
        tp = (true_mask & pred_mask).sum()
        concordance = np.sign(
            scores[true_mask, code, None] - scores[~is_level & is_scored, code]
        )
        metrics = tp / n_predicted, tp / support, 2 * tp / (support + n_predicted)
        counts = (is_level & ~is_scored).sum(), support, n_predicted, tp
        expected.append([*counts, *metrics, (concordance.mean() + 1) / 2])
    expected = np.array(expected)
    overall = [*expected[:, :4].sum(0), *np.average(expected[:, 4:], 0, expected[:, 1])]
    report = sorted(saved_models.evaluate_saved_model(spark, small_dir).collect())
    assert [row.row_label for row in report] == [*RISK_LEVEL_NAMES, "weighted avg"]
    np.testing.assert_allclose([row[1:] for row in report], [*expected, overall])


def test_importances_match_reference(spark, small_dir):
    def impurity(node):
        return sum(node["weights"]) - np.square(node["weights"]).sum() / sum(
            node["weights"]
        )

    def impurity_decrease(tree, node):
        return impurity(node) - sum(
            impurity(tree[node[side]]) for side in ("left_no", "right_no")
        )

    splits = pd.DataFrame(
        (tree_no, node["feature"], impurity_decrease(tree, node))
        for tree_no, tree in enumerate(load_trees_by_target(small_dir)["risk_level"])
        for node in tree.values()
        if node["left_no"] != -1
    )
    gains = splits.pivot_table(2, 1, 0, "sum", fill_value=0)
    expected = (gains / gains.sum()).mean(axis=1).sort_values(ascending=False)
    actual = saved_models.saved_model_importances(spark, small_dir).orderBy(
        "importance_rank"
    )
    assert actual.collect() == [
        (name, (splits[1] == name).sum(), pytest.approx(importance), rank)
        for rank, (name, importance) in enumerate(expected.items(), 1)
    ]


@pytest.mark.parametrize("limits", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_scoring_handles_sparse_codes_boundary_values_ties_and_unseen_categories(
    spark, tmp_path, limits
):
    def make_stump(tree_no, target, feature, threshold, left, right):
        return [
            (tree_no, 0, target, feature, threshold, 9, 4, np.add(left, right)),
            (tree_no, 9, target, "", 0, -1, -1, left),
            (tree_no, 4, target, "", 0, -1, -1, right),
        ]

    data_dir = write_tables(
        tmp_path,
        applications=[],
        credit_history=[],
        saved_codes=[
            ("code_gender", 7, "F"),
            ("code_gender", 0),
            ("occupation_type", 1, "Cook"),
        ],
        saved_nodes=[
            *make_stump(-5, "occupation_type", "amt_income_total", 100, [2, 2], [1, 3]),
            (2**40, 0, "experience_level", "", 0, -1, -1, [1]),
            *make_stump(8, "risk_level", "occupation_type", 0, [1, 2, 7], [6, 2, 2]),
            *make_stump(3, "risk_level", "code_gender", 6.5, [2, 7, 1], [7, 2, 1]),
        ],
        scoring_requests=[
            {"request_id": 1, "code_gender": "F", "amt_income_total": 100},
            {"request_id": 2, "amt_income_total": float("inf")},
            {"request_id": 3, "amt_income_total": 101, "occupation_type": "Pilot"},
            *[{"request_id": 4, "code_gender": "f"}] * 2,
        ],
    )
    with settings(spark, limits):
        predictions = sorted(
            saved_models.score_with_saved_model(spark, data_dir).collect()
        )
    assert list(map(tuple, predictions)) == [
        pytest.approx((1, True, "High Risk", 0.4, 0.2, 0.4)),
        pytest.approx((2, True, "Medium Risk", 0.4, 0.45, 0.15)),
        pytest.approx((3, True, "Medium Risk", 0.15, 0.45, 0.4)),
        (4, False, None, None, None, None),
    ]
    if not limits:
        report = saved_models.evaluate_saved_model(spark, data_dir).collect()
        assert [row[1:] for row in report] == [(0, 0, 0, 0, 0, 0, 0, None)] * 4

"""Tests for the three classifiers: numerical correctness, model quality and large-data paths."""

import math
from dataclasses import replace
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from riskframe.cluster import BROADCAST_BYTES, ENSEMBLE_ROWS
from riskframe.models.adaboost import AdaBoost
from riskframe.models.boosting import GradientBoosting
from riskframe.models.forest import RandomForest
from riskframe.models.holdout import DEFAULT_LEARNERS, Holdout
from riskframe.operators.splitting import with_class_weights
from riskframe.plans import training
from riskframe.schema import FEATURES, RISK_LEVEL_NAMES, PROBABILITY_COLUMNS
from riskframe.sources.outputs import Output, StoredTable
from riskframe.sources.tables import read_samples
from riskframe.trees import boosting_passes
from riskframe.trees.histograms import BoostingSettings
from riskframe.trees.training_sets import TrainingSets
from tests.support import (
    assert_better_than_chance,
    assert_same_rows,
    assert_valid_predictions,
    read_rows,
    settings,
    weighted_auc,
)

MULTI_PASS_CONF = {ENSEMBLE_ROWS.setting: 50}
NO_BROADCAST_CONF = {BROADCAST_BYTES.setting: 0}


def load_features_and_labels(data_dir):
    samples = pd.DataFrame(read_rows(data_dir, "training_samples")).sort_values(
        "sample_id"
    )
    return (
        samples[list(FEATURES)].to_numpy(float),
        samples.risk_level.map(RISK_LEVEL_NAMES.index).to_numpy(),
    )


def make_training_set(spark, rows):
    return TrainingSets.of(
        spark.createDataFrame(rows, "features array<double>, c int"), "c"
    )


@cache
def result_of(job, spark, data_dir):
    return job(spark, data_dir).toPandas()


def predict_probabilities(model, samples):
    predictions = model.predict(samples, ["sample_id"]).orderBy("sample_id")
    return predictions.select("p0", "p1", "p2").toPandas().to_numpy()


@pytest.mark.parametrize(
    "job", [training.random_forest, training.adaboost, training.gradient_boosting]
)
def test_holdout_predictions_are_better_than_chance(spark, medium_dir, job):
    result = result_of(job, spark, medium_dir)
    assert_valid_predictions(result)
    assert_better_than_chance(result[result.is_test])
    result = result.merge(
        pd.DataFrame(read_rows(medium_dir, "training_samples")), validate="1:1"
    )
    assert result.is_test.sum() == math.ceil(len(result) / 5)
    assert (result.true_level == result.risk_level).all()
    assert (
        result.groupby(list(FEATURES))[list(PROBABILITY_COLUMNS)].nunique() == 1
    ).all(axis=None)


@pytest.mark.parametrize(
    "job",
    [
        training.random_forest,
        training.gradient_boosting,
        training.cross_validate_forest,
    ],
)
def test_predicts_every_sample_with_duplicates_and_singleton_class(
    spark, awkward_dir, job
):
    result = job(spark, awkward_dir).toPandas()
    samples = read_rows(awkward_dir, "training_samples")
    assert sorted(result.sample_id) == sorted(sample["sample_id"] for sample in samples)
    assert_valid_predictions(result)


def test_out_of_fold_predictions_are_better_than_chance_without_leakage(
    spark, medium_dir
):
    result = training.cross_validate_forest(spark, medium_dir).toPandas()
    assert_valid_predictions(result)
    assert_better_than_chance(result)
    assert result.sample_id.is_unique and set(result.fold_no) == set(range(5))
    assert (result.true_level == result.predicted_level).mean() < 0.92


def test_forest_auc_is_comparable_to_mllib_across_row_limits(spark, medium_dir):
    holdout = Holdout.of(read_samples(spark, medium_dir), ["sample_id"])
    test_df = holdout.rows.where("is_test")
    y_true = test_df.orderBy("sample_id").toPandas().risk_level

    vector_df = holdout.rows.withColumn("features", array_to_vector("features"))
    mllib_model = RandomForestClassifier(
        labelCol="true_class",
        weightCol="weight",
        numTrees=40,
        maxDepth=10,
        maxBins=256,
        seed=1,
    ).fit(with_class_weights(vector_df.where("NOT is_test"), "true_class"))
    scored_df = mllib_model.transform(vector_df.where("is_test")).orderBy("sample_id")
    mllib_auc = weighted_auc(
        y_true, np.vstack(scored_df.select(vector_to_array("probability")).collect())
    )

    for limit in (10_000, 400):
        with settings(spark, {ENSEMBLE_ROWS.setting: limit}):
            model = RandomForest(n_trees=40, max_depth=10).fit(holdout.training)
        assert (model.trees.branches.count() > 4 * 40) == (limit == 400)
        assert (
            weighted_auc(y_true, predict_probabilities(model, test_df))
            > mllib_auc - 0.015
        )
        assert model.importances(FEATURES).toPandas().importance.sum() == pytest.approx(
            1
        )


def test_importances_rank_most_correlated_feature_in_top_three(spark, medium_dir):
    features, labels = load_features_and_labels(medium_dir)
    correlations = np.abs(np.corrcoef(features.T, labels == 2)[-1, :-1])
    ranked = (
        training.feature_importances(spark, medium_dir).toPandas().set_index("feature")
    )
    assert ranked.importance.sum() == pytest.approx(1)
    assert list(ranked.importance_rank[ranked.importance.nlargest(15).index]) == [
        *range(1, 16)
    ]
    assert ranked.importance_rank[FEATURES[correlations.argmax()]] <= 3


def test_importance_is_zero_for_unused_features(spark):
    for rows, expected in (
        (
            [([5.0, x], int(x > 9)) for x in map(float, range(20))],
            [("b", 1, 1), ("a", 0, 2)],
        ),
        ([([5.0, x], 1) for x in map(float, range(20))], [("a", 0, 1), ("b", 0, 2)]),
    ):
        forest = RandomForest(n_trees=5).fit(make_training_set(spark, rows))
        assert forest.importances(["a", "b"]).collect() == expected


def reference_adaboost(features, labels):
    weights, n_classes = np.full(len(labels), 1 / len(labels)), len(set(labels))
    for round_no in range(1, 51):
        stumps = []
        for feature, column in enumerate(features.T):
            values = np.unique(column)
            for threshold in (values[1:] + values[:-1]) / 2:
                left_mask = column <= threshold
                histograms = [
                    np.bincount(labels[s], weights[s], 3)
                    for s in (left_mask, ~left_mask)
                ]
                gini = sum(
                    hist.sum() - (hist**2).sum() / hist.sum() for hist in histograms
                )
                leaf_classes = [
                    np.argmax(hist >= hist.max() - 1e-12) for hist in histograms
                ]
                stumps.append((gini, feature, threshold, *leaf_classes))
        min_gini = min(stumps)[0]
        _, feature, threshold, left, right = next(
            s for s in stumps if s[0] <= min_gini + 1e-12
        )
        is_misclassified = (
            np.where(features[:, feature] <= threshold, left, right) != labels
        )
        error = weights[is_misclassified].sum()
        alpha = math.log((1 - error) / error) + math.log(n_classes - 1)
        yield round_no, FEATURES[feature], threshold, RISK_LEVEL_NAMES[
            left
        ], RISK_LEVEL_NAMES[right], error, alpha
        weights = weights * np.exp(alpha * is_misclassified)
        weights /= weights.sum()


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_adaboost_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    stumps = training.adaboost_rounds(spark, data_dir).collect()
    for stump, expected in zip(
        stumps, reference_adaboost(*load_features_and_labels(data_dir)), strict=True
    ):
        assert stump[:5] == expected[:5]
        assert stump[5:] == pytest.approx(expected[5:], rel=1e-9)


def test_distributed_adaboost_matches_in_memory_fit(spark, small_dir):
    training_sets = TrainingSets.of(read_samples(spark, small_dir), "true_class")
    with settings(spark, MULTI_PASS_CONF):
        distributed = AdaBoost(n_rounds=4).fit(training_sets)
    assert_same_rows(
        distributed.table(spark), AdaBoost(n_rounds=4).fit(training_sets).table(spark)
    )


@pytest.mark.parametrize(
    "limits", [{}, {ENSEMBLE_ROWS.setting: 0}], ids=["few", "many"]
)
def test_adaboost_stops_early_on_perfect_fit_chance_error_or_no_split(spark, limits):
    def fit_stumps(rows):
        with settings(spark, limits):
            return AdaBoost().fit(make_training_set(spark, rows)).table(spark).collect()

    assert fit_stumps([([0.0], 0), ([3.0], 2)]) == [(1, 0, 1.5, 0, 2, 0.0, 1.0)]
    assert fit_stumps([([0.0], 0), ([0.0], 1), ([1.0], 0), ([1.0], 1)]) == []
    assert fit_stumps([([0.0], 0), ([0.0], 1), ([0.0], 1)]) == []


def reference_gradient_boosting(features, labels, params):
    def fit_predict_tree(indices, g, h, depth):
        def score(subset):
            return g[subset].sum() ** 2 / (h[subset].sum() + params.l2_penalty)

        candidate_splits = [
            (score(indices[left]) + score(indices[~left]) - score(indices), left)
            for column in features[indices].T
            for left in (column <= value for value in np.unique(column)[:-1])
            if depth < params.max_depth
            and min(h[indices[left]].sum(), h[indices[~left]].sum())
            >= params.min_child_weight
        ]
        gain, left = max(
            candidate_splits, key=lambda split: round(split[0], 9), default=(0, None)
        )
        if gain > max(params.min_split_gain, 1e-6):
            return fit_predict_tree(indices[left], g, h, depth + 1) + fit_predict_tree(
                indices[~left], g, h, depth + 1
            )
        leaf_value = (
            -params.learning_rate
            * g[indices].sum()
            / (h[indices].sum() + params.l2_penalty)
        )
        return leaf_value * np.isin(all_indices, indices)

    all_indices = np.arange(len(labels))
    margins = np.zeros((3, len(labels)))
    for _ in range(params.n_rounds + 1):
        p = np.exp(margins) / np.exp(margins).sum(0)
        margins += [
            fit_predict_tree(all_indices, p[c] - (labels == c), p[c] * (1 - p[c]), 0)
            for c in range(3)
        ]
    return p.T


def test_fit_many_takes_no_more_passes_than_longest_fit(spark, small_dir, monkeypatch):
    passes = []
    split_level = boosting_passes._split_level
    monkeypatch.setattr(
        boosting_passes, "_split_level", lambda *a: passes.append(split_level(*a))
    )
    samples = read_samples(spark, small_dir)
    longest = GradientBoosting(n_rounds=3, max_depth=2)
    split_df = samples.withColumn("half", F.expr("int(sample_id % 2)"))
    training_sets = TrainingSets.of(split_df, "true_class", set_no="half")
    candidates = (
        longest,
        replace(longest, max_depth=1),
        replace(longest, n_rounds=2, row_share=0.5),
    )
    fits = [(set_no, candidate) for set_no in (0, 1) for candidate in candidates]
    scoring_df = samples.withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(5))))

    def fit_and_predict():
        models = GradientBoosting.fit_many(training_sets, fits)
        return models.predict(scoring_df, ["model", "sample_id"], F.col("model")).drop(
            "features"
        )

    with settings(spark, MULTI_PASS_CONF):
        multi_pass_df = fit_and_predict()
    assert len(passes) == 3 * 2
    assert_same_rows(multi_pass_df, fit_and_predict(), tolerance=0)


def test_loss_by_round_matches_with_and_without_broadcast(spark, small_dir):
    holdout = Holdout.of(read_samples(spark, small_dir), ["sample_id"])
    model = GradientBoosting(n_rounds=2, max_depth=2).fit(holdout.training)
    args = holdout.rows, holdout.keys, "true_class", "is_test"
    with settings(spark, NO_BROADCAST_CONF):
        no_broadcast_losses = model.loss_by_round(*args)
    assert_same_rows(no_broadcast_losses, model.loss_by_round(*args))


def test_high_cardinality_feature_uses_equal_frequency_bins(spark):
    df = spark.range(1000).selectExpr("array(double(id * id), id % 3) AS features")
    quantile_edges, exact_edges = (
        TrainingSets.of(df, F.lit(0)).binned(max_bins=100).bins[0].edges
    )
    assert list(exact_edges) == [0.5, 1.5]
    assert set(np.bincount(np.searchsorted(quantile_edges, np.arange(1000) ** 2))) == {
        10
    }


@pytest.mark.parametrize(
    "limits", [{}, MULTI_PASS_CONF | NO_BROADCAST_CONF], ids=["small", "large"]
)
def test_boosting_resumed_from_checkpoint_matches_uninterrupted_fit(
    spark, small_dir, tmp_path, monkeypatch, limits
):
    estimator = GradientBoosting(n_rounds=4, max_depth=2)
    samples = read_samples(spark, small_dir)
    training_sets = TrainingSets.of(samples, "true_class")
    original_add = StoredTable.add

    def add_then_interrupt(table, trees):
        original_add(table, trees)
        raise InterruptedError

    with settings(spark, limits):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(StoredTable, "add", add_then_interrupt)
            estimator.fit_restartably(training_sets, str(tmp_path), save_every=2)
        resumed = estimator.fit_restartably(training_sets, str(tmp_path), save_every=2)
    assert len(list(tmp_path.glob("*/v*"))) == 2
    expected = predict_probabilities(estimator.fit(training_sets), samples)
    np.testing.assert_allclose(
        predict_probabilities(resumed, samples), expected, atol=1e-8
    )


def test_loss_curve_decreases_and_ends_at_final_model_loss(spark, medium_dir):
    curve = (
        training.boosting_loss_curve(spark, medium_dir).orderBy("round_no").toPandas()
    )
    assert list(curve.round_no) == list(range(101))
    assert [curve.train_loss[0], curve.test_loss[0]] == pytest.approx([math.log(3)] * 2)
    assert curve.train_loss.diff().max() < 0.001
    assert list(curve.round_no[curve.is_best]) == [curve.test_loss.argmin()]

    test_pdf = (
        result_of(training.gradient_boosting, spark, medium_dir)
        .query("is_test")
        .reset_index()
    )
    true_class_probs = test_pdf[list(PROBABILITY_COLUMNS)].to_numpy()[
        test_pdf.index, test_pdf.true_level.map(RISK_LEVEL_NAMES.index)
    ]
    assert curve.test_loss[100] == pytest.approx(-np.log(true_class_probs).mean())
    class_priors = test_pdf.true_level.value_counts(normalize=True)
    assert curve.test_loss.min() < -(class_priors * np.log(class_priors)).sum()


def test_models_are_compared_on_same_split_and_saved(spark, medium_dir, tmp_path):
    comparison = training.train_and_compare_models(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    assert len(comparison) == 27 and comparison.roc_auc.min() > 0.75
    test_df = Holdout.of(read_samples(spark, medium_dir), ["sample_id"]).rows.where(
        "is_test"
    )
    y_true = test_df.orderBy("sample_id").toPandas().risk_level
    output = Output(spark, str(tmp_path))
    for name, metrics in comparison.groupby("model_name"):
        matrix = metrics.pivot_table(
            "n_rows", "true_level", "predicted_level"
        ).to_numpy()
        assert list(matrix.sum(1)) == [
            (y_true == level).sum() for level in RISK_LEVEL_NAMES
        ]
        f1 = 2 * matrix.diagonal() / (matrix.sum(0) + matrix.sum(1))
        np.testing.assert_allclose(
            metrics.weighted_f1, np.average(f1, weights=matrix.sum(1))
        )
        saved_model = output.part("models").load(
            name, DEFAULT_LEARNERS[name].model_type
        )
        np.testing.assert_allclose(
            metrics.roc_auc,
            weighted_auc(y_true, predict_probabilities(saved_model, test_df)),
        )
    assert output.table("class_report").read().count() == 3 * 6
    assert (
        output.table("roc_points")
        .read()
        .select("model_name", "class_code")
        .distinct()
        .count()
        == 9
    )


def test_resampling_before_split_inflates_scores(spark, medium_dir):
    result = training.compare_resampling_orders(spark, medium_dir).toPandas()
    variants = result.sort_values("risk_level").groupby("variant")
    assert len(result) == 9 and variants.recall.mean().min() > 0.45
    assert variants.support.sum().equals(variants.n_predicted.sum())
    assert (
        variants.support.agg(list)["none"] == variants.support.agg(list)["after_split"]
    )
    assert variants.f1.mean()["before_split"] > variants.f1.mean()["after_split"]


def test_boosting_runs_share_block_replicas(spark):
    df = spark.range(300).selectExpr(
        "array(double(id), id % 7) AS features", "id % 3 AS target"
    )
    binned_sets = TrainingSets.of(df, "target").binned(256)
    runs = [
        boosting_passes.BoostingRun(0, GradientBoosting(seed=n), range(1))
        for n in range(20)
    ]
    state = boosting_passes.build_initial_state(binned_sets, runs).collect()
    assert (
        sum(len(row.records) for row in state)
        == 4 * 300 * binned_sets.row_type.itemsize
    )
    assignments = sorted((row.sender, model) for row in state for model in row.models)
    assert assignments == [(block, model) for block in range(2) for model in range(20)]


def test_skips_pass_when_min_child_weight_prevents_splits(spark, monkeypatch):
    passes = []
    split_level = boosting_passes._split_level
    monkeypatch.setattr(
        boosting_passes, "_split_level", lambda *a: passes.append(split_level(*a))
    )
    df = spark.range(12).selectExpr(
        "array(double(id)) AS features", "id DIV 6 AS target"
    )
    # Each row has a Hessian of 2/9, so no depth-1 node can split and satisfy min_child_weight=1.
    model = GradientBoosting(n_rounds=1).fit(TrainingSets.of(df, "target"))
    assert len(passes) == 1
    assert sorted(row.threshold for row in model.trees.branches.collect()) == [
        [],
        [5.5],
        [5.5],
    ]


def make_hard_to_separate_rows(spark, n_rows):
    """Build a training set that needs deep trees to separate and has duplicate feature vectors."""
    features = ", ".join(
        f"double(pmod(hash(id % 800, {n}), {n}))" for n in (2, 9, 40, 700)
    )
    df = spark.range(n_rows).selectExpr("id", f"array({features}) AS features")
    return TrainingSets.of(df, F.expr("pmod(hash(id), 3)"))


def test_deep_trees_skip_per_level_passes_for_small_nodes(spark, monkeypatch):
    passes = []
    split_level = boosting_passes._split_level
    monkeypatch.setattr(
        boosting_passes, "_split_level", lambda *a: passes.append(split_level(*a))
    )
    binned_sets = make_hard_to_separate_rows(spark, 900).binned(256)
    runs = [boosting_passes.BoostingRun(0, BoostingSettings(max_depth=12), range(1))]
    state = boosting_passes.build_initial_state(binned_sets, runs)
    (trees,) = boosting_passes.run_distributed_boosting(state, binned_sets, runs)
    assert (trees[0].depth, len(passes)) == (12, 2)


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {ENSEMBLE_ROWS.setting: 250},
        {ENSEMBLE_ROWS.setting: 250} | NO_BROADCAST_CONF,
    ],
    ids=["below two levels", "at several depths", "after passes that shuffle"],
)
def test_task_local_subtrees_match_multi_pass_subtrees(spark, limits, monkeypatch):
    deep = GradientBoosting(n_rounds=2, max_depth=7, max_bins=300)
    subsampled = replace(
        deep, max_depth=8, row_share=0.7, feature_share=0.75, min_split_gain=0.5
    )
    fits = [(0, deep), (0, subsampled), (0, replace(deep, max_depth=2))]
    training_sets = make_hard_to_separate_rows(spark, 900)
    with settings(spark, limits):
        task_local = GradientBoosting.fit_many(
            training_sets, fits
        ).trees.branches.collect()
    monkeypatch.setattr(boosting_passes, "_SHALLOW_DEPTH", math.inf)
    multi_pass = GradientBoosting.fit_many(training_sets, fits).trees.branches.collect()
    assert sorted(task_local) == sorted(multi_pass)

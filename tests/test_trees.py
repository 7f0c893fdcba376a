"""Tests for the tree learner against a brute-force reference and across size limits."""

import pickle
import time
import timeit
import tracemalloc
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from riskframe.cluster import BROADCAST_BYTES, ENSEMBLE_ROWS, TASK_ROWS
from riskframe.functions.draws import poisson, splitmix64
from riskframe.functions.vectors import from_matrix
from riskframe.models.forest import RandomForest
from riskframe.operators.joins import compute_table_size
from riskframe.trees import boosted_branches, boosting_passes, parcels, tallies, visits
from riskframe.trees import rule as tree_rule
from riskframe.trees.bins import Bins
from riskframe.trees.branch_growth import grow_branches
from riskframe.trees.branches import (
    LEAF,
    Branch,
    Path,
    BranchStructure,
    TreeTraverser,
    branches_to_arrow,
)
from riskframe.trees.criteria import (
    HighCardinalityGiniCriterion,
    WeightedGiniCriterion,
    SquaredErrorCriterion,
)
from riskframe.trees.ensemble import TreeEnsemble
from riskframe.trees.growth import grow_trees
from riskframe.trees.histograms import Block, BoostingSettings, RoundTrees
from riskframe.trees.rule import TreeParams
from riskframe.trees.training_sets import TrainingSets, row_type
from tests.support import LARGE_DATA_CONF, settings, sum_shuffle_metric

CLASS_WEIGHTS = (3.1, 1.7, 0.6)
CRITERIA = {
    "shares": WeightedGiniCriterion(CLASS_WEIGHTS),
    "category": HighCardinalityGiniCriterion(),
    "quantity": SquaredErrorCriterion(),
}


def make_noisy_rows(n_rows, n_classes=3, seed=0):
    rng = np.random.default_rng(seed)
    features = (
        np.column_stack([rng.integers(0, high, n_rows) for high in (40, 7, 2, 25)])
        * 1.0
    )
    signal = (features[:, 0] / 40 + features[:, 1] / 7 + rng.random(n_rows)) / 3
    features[rng.random(n_rows) < 0.05, 3] = -np.inf
    return features, (signal * n_classes).astype(np.int32), rng.integers(1, 6, n_rows)


def grow_tree_locally(features, target, counts, rule):
    values = [np.unique(column) for column in features.T]
    bin_features = np.repeat(range(len(values)), list(map(len, values)))
    bins = Bins(bin_features, np.concatenate(values), np.concatenate(values))
    rows = np.zeros(len(target), row_type(len(values), bins.n_cells))
    rows["cells"], rows["target"], rows["copies"] = (
        bins.cells_of(features),
        target,
        counts,
    )
    root = np.zeros(1, int)
    return list(
        grow_branches(rule, bins, rows, root + len(rows), rule.root_seeds(root), root)
    )


def reference_impurity(kind, target, counts):
    if kind == "quantity":
        return (counts * (target - np.average(target, weights=counts)) ** 2).sum()
    weights = np.bincount(
        target, counts * (np.take(CLASS_WEIGHTS, target) if kind == "shares" else 1)
    )
    return weights.sum() * (1 - ((weights / weights.sum()) ** 2).sum())


@pytest.mark.parametrize(
    "limits", [{}, {"min_leaf_rows": 6, "min_split_rows": 20, "max_depth": 5}]
)
@pytest.mark.parametrize("kind", CRITERIA)
def test_splits_maximize_gain_and_leaves_meet_stopping_criteria(kind, limits):
    features, target, counts = make_noisy_rows(250, 3 if kind == "shares" else 30)
    params = TreeParams(CRITERIA[kind], **limits)
    (tree,) = grow_tree_locally(features, target, counts, params)

    def compute_gain(rows, left_mask):
        children = rows[left_mask], rows[~left_mask]
        if min(counts[child].sum() for child in children) < params.min_leaf_rows:
            return -1
        parent, left, right = (
            reference_impurity(kind, target[r], counts[r]) for r in (rows, *children)
        )
        return parent - left - right

    nodes = [(np.arange(250), 0)]
    thresholds = iter(tree.threshold)
    gains = np.zeros(4)
    for feature, (rows, depth) in zip(tree.feature, nodes, strict=True):
        best_gain = max(
            compute_gain(rows, column <= x)
            for column in features[rows].T
            for x in set(column)
        )
        can_split = (
            depth < params.max_depth and counts[rows].sum() >= params.min_split_rows
        )
        assert (feature != LEAF) == (
            can_split and best_gain > -1 and len(set(target[rows])) > 1
        )
        if feature != LEAF:
            left_mask = features[rows, feature] <= next(thresholds)
            assert compute_gain(rows, left_mask) == pytest.approx(best_gain, abs=1e-8)
            gains[feature] += best_gain
            nodes += [(rows[left_mask], depth + 1), (rows[~left_mask], depth + 1)]
    np.testing.assert_allclose(tree.gain, gains, atol=1e-7)


def test_leaf_with_identical_features_predicts_mode_or_weighted_class_probabilities():
    rows = np.zeros((3, 2)), np.array([2, 0, 1], np.int32), np.array([4, 1, 4])
    assert grow_tree_locally(*rows, TreeParams(SquaredErrorCriterion()))[
        0
    ].leaf_values == [1]
    weighted_counts = np.multiply([1, 4, 4], CLASS_WEIGHTS)
    (tree,) = grow_tree_locally(*rows, TreeParams(CRITERIA["shares"]))
    np.testing.assert_allclose(
        tree.leaf_values, weighted_counts / weighted_counts.sum()
    )


def make_samples_df(spark, features, target, counts):
    features = np.repeat(features, counts, axis=0)
    target = np.repeat(target, counts)
    columns = {
        "key": np.arange(len(target)),
        "features": from_matrix(features),
        "target": target,
    }
    return spark.createDataFrame(pa.table(columns))


def totals(trees, samples_df):
    rows = trees.with_totals(samples_df, ["key"]).select("key", "totals").collect()
    return np.array([row.totals for row in sorted(rows)])


def test_random_trees_are_distinct_and_independent_of_row_order(spark):
    def fit_forest(rows, rule):
        training_sets = TrainingSets.of(make_samples_df(spark, *rows), "target")
        return grow_trees(training_sets, [(0, rule)], 256, 1000).materialized()

    rows = make_noisy_rows(300)
    samples_df = make_samples_df(spark, *rows)
    reversed_rows = [column[::-1] for column in rows]
    params = TreeParams(
        CRITERIA["shares"], n_trees=8, features_per_split=2, bootstrap=True
    )
    trees = fit_forest(rows, params)
    expected = totals(trees, samples_df)
    np.testing.assert_array_equal(
        totals(fit_forest(reversed_rows, params), samples_df), expected
    )
    assert (
        totals(fit_forest(rows, replace(params, seed=1)), samples_df) != expected
    ).any()
    assert (
        trees.branches.dropDuplicates(["feature"]).select("tree_no").distinct().count()
        == 8
    )
    np.testing.assert_allclose(expected.sum(1), 8)


def test_distributed_and_local_splits_produce_same_trees(spark, monkeypatch):
    features, target, counts = make_noisy_rows(600)
    features[:, 0] += np.linspace(0, 0.5, 600)
    features[7, 0] = 1e12
    samples_df = make_samples_df(spark, features, target, counts)
    holdout_df = make_samples_df(spark, *make_noisy_rows(600, seed=1)[:2], 1)
    training_sets = TrainingSets.of(samples_df, "target")
    bagging_options = {"n_trees": 4, "bootstrap": True}
    for param_sets in (
        [
            TreeParams(
                CRITERIA["shares"],
                features_per_split=2,
                min_leaf_rows=2,
                **bagging_options,
            )
        ],
        [
            TreeParams(HighCardinalityGiniCriterion(), **bagging_options),
            TreeParams(SquaredErrorCriterion(2**-40), slot=1, max_depth=9),
        ],
    ):
        fit_specs = [(0, params) for params in param_sets]
        results = []
        for limit in (1000, 150, 60):
            monkeypatch.setattr(
                "riskframe.trees.parcels.FAN_IN", 3 if limit == 150 else 64
            )
            with settings(spark, {ENSEMBLE_ROWS.setting: limit}):
                trees = grow_trees(training_sets, fit_specs, 64, limit).materialized()
            gains = (
                trees.gains()
                .groupBy("feature")
                .sum("gain")
                .orderBy("feature")
                .collect()
            )
            n_splits = trees.tested_features().count()
            n_branches = trees.branches.count()
            results.append((totals(trees, holdout_df), gains, n_splits, n_branches))
        for predictions, gains, n_splits, n_branches in results[1:]:
            np.testing.assert_array_equal(predictions, results[0][0])
            np.testing.assert_allclose(gains, results[0][1])
            assert n_splits == results[0][2] and n_branches > results[0][3]


def test_tree_deeper_than_62_levels_is_independent_of_row_limit(spark):
    # Targets grow exponentially, so each split isolates the row with the largest target.
    rows = np.eye(70), 1.5 ** np.arange(70), np.ones(70, int)
    samples_df = make_samples_df(spark, *rows)
    training_sets = TrainingSets.of(samples_df, "target")
    params = TreeParams(SquaredErrorCriterion(2**-10))
    for limit, n_levels in ((1000, 2), (6, 64)):
        trees = grow_trees(training_sets, [(0, params)], 256, limit).materialized()
        assert trees.branches.selectExpr("max(size(path_side))").first()[0] == n_levels
        np.testing.assert_array_equal(totals(trees, samples_df)[:, 0], rows[1])


def test_small_model_is_broadcast_and_large_model_is_cogrouped_by_bundle(
    spark, tmp_path, monkeypatch
):
    def has_cogroup(trees):
        return (
            "CoGroups"
            in trees.with_totals(samples_df, ["key"])._jdf.queryExecution().toString()
        )

    monkeypatch.setattr("riskframe.trees.growth._MAX_CROWN_NODES", 300)
    monkeypatch.setattr("riskframe.trees.ensemble._ROUTER_BYTES", 15_000)
    samples_df = make_samples_df(spark, *make_noisy_rows(300))
    params = TreeParams(CRITERIA["shares"], n_trees=30, features_per_split=2)
    grow_trees(TrainingSets.of(samples_df, "target"), [(0, params)], 256, 200).save(
        spark, str(tmp_path)
    )
    small_model, large_model = (
        TreeEnsemble.load(spark, str(tmp_path)) for _ in range(2)
    )
    with settings(spark, LARGE_DATA_CONF):
        bundled_totals = totals(large_model, samples_df)
    assert has_cogroup(large_model) and not has_cogroup(small_model)
    np.testing.assert_array_equal(bundled_totals, totals(small_model, samples_df))


def test_task_row_limit_holds_for_rows_with_identical_features(spark, monkeypatch):
    def grow_with_row_limit(rule, bins, rows, node_sizes, *args):
        if max(node_sizes) > 200:
            raise MemoryError
        return grow_branches(rule, bins, rows, node_sizes, *args)

    monkeypatch.setattr("riskframe.trees.growth.grow_branches", grow_with_row_limit)
    ids = np.arange(900.0)
    samples_df = make_samples_df(
        spark, np.where(ids < 400, 0, ids)[:, None], ids, 1 + (ids == 77)
    )
    trees = grow_trees(
        TrainingSets.of(samples_df, "target"),
        [(0, TreeParams(SquaredErrorCriterion()))],
        1024,
        200,
    )
    assert list(totals(trees.materialized(), samples_df)[:, 0]) == [77] * 401 + [
        *range(400, 900)
    ]


def test_each_task_gets_small_fraction_of_each_forest_tree(spark):
    # Labels are random and rows are distinct, so a branch's leaf count is a proxy for its row count.
    rng, n_rows = np.random.default_rng(0), 16_000
    rows = rng.random((n_rows, 4)), rng.integers(0, 3, n_rows, np.int32), 1
    samples_df = make_samples_df(spark, *rows)
    trees = (
        RandomForest(n_trees=24, bootstrap=False)
        .fit(TrainingSets.of(samples_df, "target"))
        .trees
    )
    branches = trees.branches.selectExpr(
        "tree_no", "bundle", "size(feature) AS n"
    ).toPandas()
    fractions = branches.n / branches.groupby("tree_no").n.transform("sum")
    assert fractions.max() < 0.15
    assert fractions.groupby([branches.tree_no, branches.bundle]).sum().max() < 0.3
    with settings(spark, {BROADCAST_BYTES.setting: 0}):
        np.testing.assert_array_equal(
            totals(trees, samples_df), 24 * np.eye(3)[rows[1]]
        )


@pytest.mark.parametrize("mean", [1, 3, 1000])
def test_bootstrap_draws_follow_poisson_distribution(mean):
    draws = poisson(
        np.array([mean]), splitmix64(np.arange(200_000, dtype=np.uint64))[:, None]
    )[:, 0]
    expected = np.random.default_rng(0).poisson(mean, 2_000_000)
    frequencies = (
        np.bincount(values, minlength=2000) / len(values)
        for values in (draws, expected)
    )
    np.testing.assert_allclose(*frequencies, atol=0.005)
    assert draws.mean() == pytest.approx(mean, rel=0.01)


def test_bundles_are_not_replicated_per_row_batch(spark):
    samples_df = make_samples_df(spark, *make_noisy_rows(300))
    params = TreeParams(CRITERIA["shares"], n_trees=30, features_per_split=2)
    trees = grow_trees(
        TrainingSets.of(samples_df, "target"), [(0, params)], 256, 200
    ).materialized()
    # Each column needs a different dtype to be stored losslessly.
    requests = make_noisy_rows(1600, seed=1)[0] * [1, 200, 0.1, 1]
    requests = make_samples_df(spark, requests, np.zeros(1600), 1)
    limits = {BROADCAST_BYTES.setting: 0, TASK_ROWS.setting: 50}
    with settings(spark, limits | {"spark.sql.adaptive.enabled": False}):
        large_model = TreeEnsemble(trees.branches, trees.width)
        n_shuffled = sum_shuffle_metric(
            large_model.with_totals(requests, ["key"]), "shuffleRecordsWritten"
        )
        bundled_totals = totals(large_model, requests)
    # Allow four shuffle records per row, one request and response per bundle for each of the
    # 32 batches, and the replicated branches.
    n_bundles = trees.branches.select("bundle").distinct().count()
    n_replicas = -(-spark.sparkContext.defaultParallelism // n_bundles)
    assert (
        n_shuffled
        <= 4 * 1600 + 2 * 32 * n_bundles + n_replicas * trees.branches.count()
    )
    np.testing.assert_array_equal(bundled_totals, totals(trees, requests))


def test_bin_stats_peak_memory_stays_close_to_block_size(spark, monkeypatch):
    original_tally, n_rows = tallies.tally, 40_000

    def tally_with_memory_limit(*args):
        tracemalloc.start()
        bin_stats = original_tally(*args)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        if peak_bytes > 100 * n_rows:
            raise MemoryError
        return bin_stats

    mock_tallies = SimpleNamespace(
        TALLY=tallies.TALLY, SPLIT=tallies.SPLIT, tally=tally_with_memory_limit
    )
    mock_tallies.pool, mock_tallies.split = tallies.pool, tallies.split
    monkeypatch.setattr("riskframe.trees.crown.tallies", mock_tallies)
    monkeypatch.setattr("riskframe.trees.training_sets.task_slots", lambda _: 2)
    features = np.random.default_rng(0).integers(0, 4, (n_rows, 16)) * 1.0
    samples_df = make_samples_df(spark, features, features[:, 0] // 2, 1)
    trees = grow_trees(
        TrainingSets.of(samples_df, "target"),
        [(0, TreeParams(HighCardinalityGiniCriterion()))],
        64,
        n_rows,
    )
    np.testing.assert_array_equal(
        totals(trees.materialized(), samples_df)[:, 0], features[:, 0] // 2
    )


def test_buffered_bin_stats_per_node_stay_bounded_with_many_senders():
    bin_stats = np.zeros(20_000, tallies.TALLY)
    bin_stats["cell"], bin_stats["copies"] = np.arange(len(bin_stats)), 1
    messages = parcels.pack_message_batches(
        (node, sender, bin_stats) for node in (3, 5) for sender in range(60)
    )
    batches = parcels.iter_group_batches(messages, tallies.TALLY, 1, tallies.pool)
    for node, batch in zip((3, 5), batches, strict=True):
        assert len(batch[1]) < 15 * len(bin_stats)
        nodes, merged_stats = tallies.pool(*batch)
        assert (nodes == node).all() and list(merged_stats["copies"]) == [60] * len(
            bin_stats
        )


@pytest.mark.parametrize("kind", ["shares", "quantity"])
def test_histogram_and_sort_based_splits_produce_same_tree(kind, monkeypatch):
    features, target, counts = make_noisy_rows(2000)
    # Add enough bins that a packed row needs more than one word.
    features = np.hstack([features, np.random.default_rng(1).random((2000, 8))])
    params = TreeParams(CRITERIA[kind], features_per_split=3)
    (histogram_tree,) = grow_tree_locally(features, target, counts, params)
    monkeypatch.setattr("riskframe.trees.rule._CELLS_PER_ROW", 0)
    (sort_based_tree,) = grow_tree_locally(features, target, counts, params)
    assert set(histogram_tree.feature) == {LEAF, *range(12)}
    for actual, expected in zip(histogram_tree, sort_based_tree):
        np.testing.assert_array_equal(actual, expected)


def test_traversal_skips_rows_routed_to_missing_branch():
    path = Path(np.array([0, 1]), np.array([0.5, 0.75]), np.array([0, 1]))
    stump = BranchStructure(
        np.array([2, LEAF, LEAF]), np.array([0.5]), np.array([1.0, 2.0]), np.zeros(3)
    )
    traverser = TreeTraverser.of(
        branches_to_arrow(Branch(0, 0, tree_no, 0, path, stump) for tree_no in range(5))
    )
    features = np.random.default_rng(0).random((4000, 3))
    matches_path = (features[:, 0] <= 0.5) & (features[:, 1] > 0.75)
    assert (
        sum(len(batch[-1]) for batch in traverser.reach(features, np.arange(5)))
        == 5 * matches_path.sum()
    )
    expected = 5 * matches_path * (1 + (features[:, 2] > 0.5))
    for n_rows in (4000, 300, 1):
        np.testing.assert_array_equal(
            traverser.totals(features[:n_rows], 1)[:, 0], expected[:n_rows]
        )


def test_single_tree_bundle_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr("riskframe.trees.growth.task_slots", lambda _: 2)
    # Each leaf holds exactly one row.
    ids = np.arange(3200.0)
    samples_df = make_samples_df(spark, ids[:, None], ids, 1)
    trees = grow_trees(
        TrainingSets.of(samples_df, "target"),
        [(0, TreeParams(SquaredErrorCriterion()))],
        4096,
        50,
    )
    branches = trees.branches.selectExpr(
        "bundle", "size(leaf_values) AS n_rows"
    ).toPandas()
    assert branches.n_rows.sum() == 3200
    assert branches.groupby("bundle").n_rows.sum().max() <= 4 * 50


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_merging_bin_stats_allocates_less_than_input_size():
    bin_stats = np.zeros(200_000, tallies.TALLY)
    nodes = np.full(200_000, 7)
    bin_stats["cell"], bin_stats["channel"] = np.divmod(
        np.arange(len(bin_stats)) % 50_000, 20
    )
    bin_stats["copies"] = 1
    assert (
        measure_peak_memory(lambda: tallies.pool(nodes, bin_stats)) < bin_stats.nbytes
    )
    merged_nodes, merged_stats = tallies.pool(nodes, bin_stats)
    assert set(merged_nodes) == {7} and set(merged_stats["copies"]) == {4}
    np.testing.assert_array_equal(
        merged_stats[["cell", "channel"]], bin_stats[["cell", "channel"]][:50_000]
    )


def test_training_rows_are_shuffled_in_packed_form(spark):
    rng, n_rows = np.random.default_rng(0), 3000
    rows = (
        rng.integers(0, 6, (n_rows, 15)) * 1.0,
        rng.integers(0, 3, n_rows, np.int32),
        1,
    )
    training_sets = TrainingSets.of(make_samples_df(spark, *rows), "target")
    params = TreeParams(CRITERIA["shares"], n_trees=10, features_per_split=3)
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        n_bytes = sum_shuffle_metric(
            grow_trees(training_sets, [(0, params)], 256, n_rows).branches, "dataSize"
        )
    assert 0 < n_bytes < 26 * n_rows * params.n_trees


def test_boosting_pass_allocates_less_than_block_size():
    values, n_rows = np.arange(10.0), 300_000
    bins = Bins(np.zeros(10), values, values)
    rows = np.zeros(n_rows, row_type(1, 10))
    rows["cells"][:, 0], rows["copies"] = np.arange(n_rows) % 10, 1
    block = Block.of(rows, np.zeros(3 * n_rows))
    trees = RoundTrees(BoostingSettings(), bins, 0)
    batches = []
    bin_sums_iter = boosting_passes._compute_bin_sums(block, trees, False)
    assert measure_peak_memory(lambda: batches.extend(bin_sums_iter)) < rows.nbytes
    ((nodes, bin_sums),) = batches
    np.testing.assert_allclose(
        bin_sums["sum"], n_rows / 10 * (1 / 3 - (nodes == 0) + 2j / 9)
    )


def test_multi_model_scoring_batches_rows_into_few_shuffle_records(spark):
    samples_df = make_samples_df(spark, *make_noisy_rows(200)[:2], 1)
    fit_specs = [
        (0, TreeParams(CRITERIA["shares"], features_per_split=2, seed=n))
        for n in range(12)
    ]
    trees = grow_trees(
        TrainingSets.of(samples_df, "target"), fit_specs, 256, 200
    ).materialized()
    requests_df = samples_df.selectExpr("*", "explode(sequence(0, 11)) AS model")
    with settings(spark, {TASK_ROWS.setting: 20, "spark.sql.adaptive.enabled": False}):
        scored_df = trees.with_totals(
            requests_df, ["model", "key"], requests_df["model"]
        )
        n_shuffled = sum_shuffle_metric(scored_df, "shuffleRecordsWritten")
    # Allow four shuffle records per row, one request and response per bundle for each of its
    # model's ten batches, and the replicated branches.
    n_bundles = trees.branches.select("bundle").distinct().count()
    n_replicas = -(-max(spark.sparkContext.defaultParallelism, 30) // n_bundles)
    assert (
        n_shuffled
        <= 4 * 2400 + 2 * 10 * n_bundles + n_replicas * trees.branches.count()
    )
    np.testing.assert_allclose(
        [sum(row.totals) for row in scored_df.collect()], [1] * 2400
    )


def test_boosting_scores_only_non_empty_bins(monkeypatch):
    scored_sizes = []
    original_score = RoundTrees._score
    monkeypatch.setattr(
        RoundTrees,
        "_score",
        lambda self, sums: scored_sizes.append(sums.size) or original_score(self, sums),
    )
    values = np.tile(np.arange(256.0), 2)
    trees = RoundTrees(
        BoostingSettings(), Bins(np.arange(2).repeat(256), values, values), 0
    )
    histograms = np.zeros((3, 512), complex)
    histograms[0, [7, 200, 300]] = -4 + 3j, 4 + 3j, 6j
    histograms[1, [9, 260, 511]] = 2 + 4j, 3 + 2j, -1 + 2j
    histograms[2, [5, 400]] = 1 + 4j
    splits = trees.split(trees.best_splits(np.arange(3), histograms))
    assert (list(splits.node), list(splits.cell)) == ([0, 1], [7, 260])
    np.testing.assert_allclose(splits.gain, [8, 10 / 3 - 4 / 5])
    assert sum(scored_sizes) < 40


def test_node_rows_are_aggregated_once_per_candidate_feature(monkeypatch):
    input_sizes = []
    original_sum_by_slot = tree_rule._summed_by_slot

    def spy_sum_by_slot(slots, slot_ends):
        used_slots, candidates = original_sum_by_slot(slots, slot_ends)
        return used_slots, candidates._replace(
            arrange=lambda values: input_sizes.append(len(values))
            or candidates.arrange(values)
        )

    monkeypatch.setattr(tree_rule, "_summed_by_slot", spy_sum_by_slot)
    ids = np.arange(40)
    (tree,) = grow_tree_locally(
        ids[:, None] * 1.0, ids // 20, ids % 3 + 1, TreeParams(CRITERIA["shares"])
    )
    assert list(tree.threshold) == [19.5]
    assert input_sizes == [40]


def test_small_requests_are_batched_for_bundle_traversal(monkeypatch):
    traversal_sizes = []
    original_totals = TreeTraverser.totals
    monkeypatch.setattr(
        TreeTraverser,
        "totals",
        lambda *args: traversal_sizes.append(len(args[1])) or original_totals(*args),
    )
    stump = BranchStructure(
        np.array([0, LEAF, LEAF]), np.array([50.5]), np.array([1.0, 2.0]), np.zeros(1)
    )
    bundle = branches_to_arrow([Branch(0, 0, 0, 0, Path(), stump)]).append_column(
        "host", [[0]]
    )
    row_indices = np.arange(500, dtype=np.int16)
    batch_ids = range(100)
    payloads = [
        np.rec.fromarrays([row_indices, row_indices % 7 + batch_id]).tobytes()
        for batch_id in batch_ids
    ]
    requests = pa.table(
        {
            "host": [0] * 100,
            "lot": batch_ids,
            "layout": ["hh"] * 100,
            "visitors": payloads,
        }
    )
    record_batches = pa.concat_tables(
        [bundle, requests], promote_options="default"
    ).to_batches(7)
    response_dtype = np.dtype([("place", "i4"), ("totals", "f8", (1,))])
    responses = list(visits._process_requests(iter(record_batches), response_dtype))
    assert [batch_id for batch_id, _, _ in responses] == list(batch_ids)
    for batch_id, _, scores in responses:
        np.testing.assert_array_equal(scores["place"], row_indices)
        np.testing.assert_array_equal(
            scores["totals"][:, 0], 1 + (row_indices % 7 + batch_id > 50)
        )
    assert traversal_sizes == [30_000, 20_000]


def test_trees_are_broadcast_only_if_all_worker_copies_fit_limit(spark):
    ids = np.arange(400.0)
    samples_df = make_samples_df(spark, ids[:, None], ids, 1)
    lazy_trees = grow_trees(
        TrainingSets.of(samples_df, "target"),
        [(0, TreeParams(SquaredErrorCriterion()))],
        512,
        400,
    )
    trees = lazy_trees.materialized()
    n_bytes = compute_table_size(trees.branches).n_bytes
    for n_copies, is_broadcast in ((4, True), (3, False)):
        with settings(spark, {BROADCAST_BYTES.setting: n_copies * n_bytes}):
            trees_copy = replace(trees)
            assert (trees_copy.shared_walker is not None) == is_broadcast
            assert (
                trees_copy.with_totals(samples_df, ["key"])
                .where("totals[0] = target")
                .count()
                == 400
            )


def test_boosting_aggregates_only_features_sampled_for_each_tree():
    values = np.tile([0.0, 1.0], 4)
    rows = np.zeros(10, row_type(4, 8))
    rows["cells"], rows["copies"] = [0, 2, 4, 6], 1
    bins = Bins(np.arange(4).repeat(2), values, values)
    trees = RoundTrees(BoostingSettings(feature_share=0.5), bins, 0)
    ((nodes, bin_sums),) = boosting_passes._compute_bin_sums(
        Block.of(rows, np.zeros(30)), trees, False
    )
    assert (
        len(bin_sums) == 3 * 2
        and trees.may_use[nodes, bins.feature[bin_sums["cell"]]].all()
    )


def test_bin_limit_reduces_memory_without_changing_wide_boosted_branches(monkeypatch):
    rng = np.random.default_rng(0)
    values = np.tile(np.arange(256.0), 4)
    n_rows = 6000
    bins = Bins(np.arange(4).repeat(256), values, values)
    trees = RoundTrees(BoostingSettings(max_depth=30, min_child_weight=0), bins, 0)
    bin_indices = rng.integers(256, size=(4, n_rows)) + bins.first_cell[:, None]
    rows = np.arange(n_rows) % 3, bin_indices, rng.choice([-0.5, 0.5], n_rows) + 0.25j
    results, peak_bytes = [], []

    def grow():
        results.append(boosted_branches._grow_branches(trees, np.arange(3), *rows))

    for n_nodes in (n_rows, 8):
        monkeypatch.setattr(
            boosted_branches, "_CELLS_PER_LEVEL", n_nodes * bins.n_cells
        )
        peak_bytes.append(measure_peak_memory(grow))
    np.testing.assert_array_equal(*results)
    assert len(results[0]) > 1000 and peak_bytes[1] < peak_bytes[0] / 2


def test_merging_bin_stats_stays_fast_after_dtype_pickle_round_trip():
    bin_stats = np.ones(100_000, tallies.TALLY)
    nodes = np.zeros(100_000, int)
    deserialized = np.frombuffer(
        bin_stats.tobytes(), pickle.loads(pickle.dumps(tallies.TALLY))
    )

    def time_merge(records):
        timer = timeit.Timer(
            lambda: tallies.pool(nodes, records), timer=time.thread_time
        )
        return min(timer.repeat(repeat=7, number=3))

    assert tallies.pool(nodes, deserialized)[1].tolist() == [
        (1, 1, 100_000, 100_000, 100_000)
    ]
    assert time_merge(deserialized) < 3 * time_merge(bin_stats)

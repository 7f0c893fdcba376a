"""Tests for operators on small inputs with hand-calculated expected results."""

import pytest
from pyspark.sql import functions as F

from riskframe.functions.features import experience_level, whole_years
from riskframe.functions.risk import RiskRule
from riskframe.operators.encoding import UNSEEN, OrdinalEncoder
from riskframe.operators.evaluation import Evaluation
from riskframe.operators.labels import score_accounts
from riskframe.operators.resampling import flag_enn_kept


def make_single_column_df(spark, *values):
    return spark.range(1).select(F.explode(F.lit(list(values))).alias("x"))


def test_custom_risk_rule_overrides_weights_and_thresholds(spark):
    history_df = spark.sql(
        "FROM VALUES (1, 0, '2'), (1, -1, '4'), (1, -3, '2') AS t(id, months_balance, status)"
    )
    custom_rule = RiskRule({"2": 2, "4": 4.5}, medium_risk_up_to=4.5)
    assert score_accounts(history_df).collect() == [(1, 3, 2.5, "Medium Risk")]
    assert score_accounts(history_df, custom_rule).collect() == [
        (1, 3, 4.75, "High Risk")
    ]


def test_large_account_score_is_exact_regardless_of_partitioning(spark):
    for n_partitions in (1, 7):
        history_df = spark.range(3_000_000, numPartitions=n_partitions).selectExpr(
            "1 AS id", "-2 AS months_balance", "'1' AS status"
        )
        assert score_accounts(history_df).first().risk_score == 1_000_000


def test_years_are_floored_and_experience_levels_change_at_exact_boundaries(spark):
    days_df = make_single_column_df(
        spark, 10, -364, -365, -2189, -2190, -4014, -4015, -7664, -7665
    )
    assert days_df.select(
        whole_years(days_df.x), experience_level(days_df.x)
    ).collect() == [
        (-1, None),
        (0, None),
        (1, "Low Experience"),
        (5, "Low Experience"),
        (6, "Medium Experience"),
        (10, "Medium Experience"),
        (11, "High Experience"),
        (20, "High Experience"),
        (21, "Very High Experience"),
    ]


def test_ordinal_encoder_sorts_numerically_and_flags_unseen_values(spark):
    encoder = OrdinalEncoder.fit(make_single_column_df(spark, 100, 2, 10), ["x"])
    encoded_df = encoder.encode(make_single_column_df(spark, 2, 10, 100, 50, None))
    assert [row.x for row in encoded_df.collect()] == [0, 1, 2, UNSEEN, None]


def test_bigints_beyond_double_precision_get_distinct_codes(spark):
    for n_values in (2, 200):
        values_df = spark.range(2**53, 2**53 + n_values).toDF("x")
        encoder = OrdinalEncoder.fit(values_df, ["x"])
        encoded_df = encoder.encode(values_df, prefix="code_")
        decoded_rows = sorted(
            encoder.decode(encoded_df, "x", F.col("code_x"), "back").collect()
        )
        assert decoded_rows == [(2**53 + n, n, 2**53 + n) for n in range(n_values)]


def test_enn_removes_samples_on_both_sides_of_class_boundary(spark):
    samples_df = make_single_column_df(
        spark, 0, 1, 2, 3, 18.5, 20, 21, 22, 23, 24
    ).selectExpr("x", "array(x) AS features", "if(x < 20, 'A', 'B') AS label")
    removed_df = flag_enn_kept(samples_df, ["x"], "label").filter("NOT kept")
    assert sorted(row.x for row in removed_df.collect()) == [18.5, 20]


def test_evaluation_metrics_with_tied_probabilities(spark):
    predictions_df = spark.sql("""SELECT 'm' AS model_name, * FROM VALUES
            (0, 0, .7D, .2D, .1D), (0, 1, .3D, .5D, .2D), (1, 1, .3D, .6D, .1D),
            (2, 2, .1D, .2D, .7D), (2, 2, .2D, .2D, .6D), (2, 0, .5D, .3D, .2D)
        AS t(true_class, predicted_class, p0, p1, p2)""")
    metrics = Evaluation.of(predictions_df).scores().first()
    assert metrics.accuracy == pytest.approx(4 / 6)
    assert metrics.weighted_f1 == pytest.approx((2 * 0.5 + 2 / 3 + 3 * 0.8) / 6)
    assert metrics.weighted_auc == pytest.approx((2 * 6.5 / 8 + 1 + 3 * 8.5 / 9) / 6)
    assert metrics.macro_auc == pytest.approx((6.5 / 8 + 1 + 8.5 / 9) / 3)

"""Tests for the tree imputers and the preprocessing built on them."""

import math

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder

from riskframe.cluster import BROADCAST_BYTES, TASK_ROWS
from riskframe.ml_stages import (
    ClipToFences,
    DeriveFeatures,
    EncodeRanks,
    ImputeWithTree,
)
from riskframe.models.imputation import (
    AttributeImputer,
    TreeImputer,
    attribute_predictors,
)
from riskframe.plans import features, features_sql, imputation, labelling_sql
from riskframe.schema import ATTRIBUTES
from riskframe.sources.outputs import Output
from riskframe.sources.tables import read_table
from tests.support import assert_same_rows, read_rows, run_sql, settings, write_tables


def to_indexed_pandas(result, key="row_id"):
    table = result if hasattr(result, "to_pandas") else result.toArrow()
    return table.to_pandas().set_index(key, verify_integrity=True).sort_index()


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_imputes_only_missing_values_using_observed_values(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    original = to_indexed_pandas(run_sql(labelling_sql.LABELED_APPLICANTS, data_dir))
    imputed = to_indexed_pandas(imputation.impute_missing_values(spark, data_dir))
    observed = {
        "occupation": original.occupation_type.dropna(),
        "days": original.days_employed[original.days_employed <= 0],
    }
    for name, values in observed.items():
        predictions = imputed[f"tree_{name}"]
        assert list(imputed[f"{name}_filled"]) == list(
            ~original.index.isin(values.index)
        )
        assert predictions.isin(values).all()
        assert list(imputed[values.name]) == list(values.combine_first(predictions))
    predictors = [original[name] for name in attribute_predictors("occupation_type")]
    assert (
        imputed.tree_occupation.groupby(predictors, dropna=False).nunique().max() == 1
    )
    assert (
        imputed.tree_occupation[observed["occupation"].index] == observed["occupation"]
    ).mean() > 0.95


def test_occupation_imputer_beats_mode_baseline_on_holdout(spark, medium_dir):
    result = to_indexed_pandas(imputation.occupation_imputer_holdout(spark, medium_dir))
    holdout = result[result.is_hidden]
    train = result[~result.is_hidden]
    assert len(holdout) == math.ceil(len(result) / 5)
    assert result.predicted.isin(train.actual).all()
    baseline_accuracy = holdout.actual.value_counts(normalize=True).max()
    assert (
        baseline_accuracy + 0.15 <= (holdout.predicted == holdout.actual).mean() < 0.95
    )


def test_days_employed_imputer_beats_median_baseline_on_holdout(spark, medium_dir):
    result = to_indexed_pandas(
        imputation.days_employed_imputer_holdout(spark, medium_dir)
    )
    holdout = result[result.is_hidden]
    train = result[~result.is_hidden]
    assert result.predicted.isin(train.actual).all()
    mae = (holdout.predicted - holdout.actual).abs().mean()
    assert 0 < mae < (train.actual.median() - holdout.actual).abs().mean()


def test_imputes_missing_experience_levels(spark, medium_dir):
    derived = to_indexed_pandas(
        run_sql(features_sql.ENGINEERED_FEATURES, medium_dir)
    ).experience_level
    result = to_indexed_pandas(imputation.tree_impute_experience(spark, medium_dir))
    assert result.was_filled.equals(derived.isna())
    assert result.experience_level.equals(derived.fillna(result.tree_level))
    assert (result.tree_level == derived).sum() > derived.value_counts().max()


def test_new_applicant_imputation_recovers_synthetic_rule(spark, medium_dir, tmp_path):
    def derive_occupation(row):
        return "Pilot" if (row["amt_income_total"] or 0) > 70_250 else "Cook"

    def derive_days_employed(row):
        return -400 if row["flag_email"] else -9000

    def read_non_boundary_rows(table):
        rows = read_rows(medium_dir, table)
        return [
            row for row in rows if not 70_000 < (row["amt_income_total"] or 0) < 70_500
        ]

    applications = [
        row
        | {
            "occupation_type": derive_occupation(row),
            "days_employed": derive_days_employed(row),
        }
        for row in read_non_boundary_rows("applications")
    ]
    requests = {
        row["request_id"]: row for row in read_non_boundary_rows("scoring_requests")
    }
    data_dir = write_tables(
        tmp_path, applications=applications, scoring_requests=requests.values()
    )
    imputed = imputation.impute_new_applicants(spark, data_dir).collect()
    assert len(imputed) == len(requests)
    for row in imputed:
        original = requests[row.request_id]
        assert row.occupation_filled == (original["occupation_type"] is None)
        expected = (
            derive_occupation(original)
            if row.occupation_filled
            else original["occupation_type"]
        )
        assert row.occupation_type == expected
        if row.experience_filled:
            assert row.experience_level.startswith(
                "Low" if original["flag_email"] else "Very High"
            )


def test_imputes_high_cardinality_target_without_broadcast_or_large_tasks(spark):
    df = spark.range(900).selectExpr(
        "id",
        "concat('town ', id % 300) AS town",
        "if(id < 600, concat('trade ', id % 300), NULL) AS trade",
    )
    with settings(spark, {BROADCAST_BYTES.setting: 0, TASK_ROWS.setting: 200}):
        imputed = TreeImputer.fit(df, ["trade"], ["town"]).fill(df, "id").toPandas()
    assert len(imputed) == 900
    assert list(imputed.trade) == [f"trade {n % 300}" for n in imputed.id]


def test_all_null_column_stays_null(spark):
    df = spark.range(3).selectExpr(
        "id", "id AS x", "string(NULL) AS text", "int(NULL) AS number"
    )
    imputed_df = TreeImputer.fit(df, ["text", "number"], ["x"]).fill(df, "id")
    assert imputed_df.select(df.columns).collect() == df.collect()


def test_stages_compose_and_persist_in_mllib_pipeline(spark, small_dir, tmp_path):
    applications = read_table(spark, small_dir, "applications")
    predictors = ["age", "name_income_type"]
    pipeline = Pipeline(
        stages=[
            DeriveFeatures(max_children=2),
            ClipToFences(columns=["amt_income_total"]),
            ImputeWithTree(
                target="experience_level", predictors=predictors, key="row_id"
            ),
            EncodeRanks(columns=["experience_level", "code_gender"], strict=True),
            VectorAssembler(
                inputCols=["experience_level", "n_capped"], outputCol="vector"
            ),
        ]
    )
    pipeline.save(f"{tmp_path}/pipeline")
    fitted = Pipeline.load(f"{tmp_path}/pipeline").fit(applications)
    fitted.save(f"{tmp_path}/model")
    loaded = PipelineModel.load(f"{tmp_path}/model")
    assert_same_rows(
        *(model.transform(applications).drop("vector") for model in (loaded, fitted))
    )
    rows = loaded.transform(applications).collect()
    assert len(rows) == applications.count()
    assert {row.vector[0] for row in rows} == {0, 1, 2, 3}
    assert max(row.cnt_children or 0 for row in rows) == 2
    with pytest.raises(PySparkException, match="code_gender has the unseen value Z"):
        loaded.transform(applications.replace("F", "Z", "code_gender")).collect()


def test_param_grid_overrides_max_children(spark, small_dir):
    applications = read_table(spark, small_dir, "applications")
    stage = DeriveFeatures()
    grid = ParamGridBuilder().addGrid(stage.max_children, [0, 1]).build()
    models = Pipeline(stages=[stage]).fit(applications, grid)
    assert [
        m.transform(applications).toPandas().cnt_children.max() for m in models
    ] == [0, 1]


def test_attribute_imputer_applies_trees_in_separate_stages(spark):
    overrides = {
        "occupation_type": "if(id = 0, NULL, id % 2)",
        "days_employed": "if(id = 1, 9, -100)",
    }
    columns = (
        f"{dtype}({overrides.get(c, 'id % 2')}) AS {c}"
        for c, dtype in ATTRIBUTES.items()
    )
    df = spark.range(20).selectExpr("id AS row_id", *columns)
    imputed_df = AttributeImputer.fit(df, "row_id").fill(df, "row_id")
    assert (
        imputed_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    result = to_indexed_pandas(imputed_df)
    assert list(result.occupation_type) == ["0", "1"] * 10
    assert list(result.days_employed) == [-100] * 20

"""Jobs that find missing values, impute them with decision trees and evaluate the imputers."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.cluster import materialize
from riskframe.models.imputation import (
    AttributeImputer,
    TreeImputer,
    attribute_predictors,
)
from riskframe.models.preprocessing import FEATURE_PREDICTORS, IMPUTED_FEATURES
from riskframe.operators.features import derive_features
from riskframe.operators.labels import filter_with_history
from riskframe.operators.profiling import MISSING_REASONS, split_by_missingness
from riskframe.operators.splitting import random_split
from riskframe.plans.features import engineer_features
from riskframe.sources.outputs import Output
from riskframe.sources.tables import read_requests, read_table


def missing_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the rows missing each imputed column, with the reason; write the non-missing rows."""
    missing_df, non_missing_df = split_by_missingness(
        read_table(spark, data_dir, "applications"), "row_id"
    )
    Output(spark, output, "missing_rows").write("rows_with_value", non_missing_df)
    return missing_df


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute occupation_type, then days_employed, for applicants with a credit history.

    tree_occupation and tree_days hold the predictions for every row, imputed or not.
    """
    applicants = filter_with_history(
        read_table(spark, data_dir, "applications"),
        read_table(spark, data_dir, "credit_history"),
    )
    flagged_df = applicants.selectExpr(
        "*",
        f"{MISSING_REASONS['occupation_type']} IS NOT NULL AS occupation_filled",
        f"{MISSING_REASONS['days_employed']} IS NOT NULL AS days_filled",
    )
    imputed_df = AttributeImputer.fit(applicants, "row_id").fill(flagged_df, "row_id")
    return imputed_df.selectExpr(
        "row_id",
        "occupation_filled",
        "days_filled",
        "occupation_type",
        "days_employed",
        "tree_occupation_type AS tree_occupation",
        "tree_days_employed AS tree_days",
    )


def tree_impute_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing experience levels. tree_level holds the prediction for every row."""
    features = engineer_features(spark, data_dir)
    imputer = TreeImputer.fit(features, ["experience_level"], FEATURE_PREDICTORS)
    flagged_df = features.selectExpr("*", "experience_level IS NULL AS was_filled")
    return imputer.fill(flagged_df, "row_id").selectExpr(
        "row_id",
        "was_filled",
        "experience_level",
        "tree_experience_level AS tree_level",
    )


def impute_new_applicants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an imputer on applications, then impute requests' experience and occupation."""
    features = engineer_features(spark, data_dir)
    imputer = TreeImputer.fit(features, IMPUTED_FEATURES, FEATURE_PREDICTORS)
    saved_imputer = Output(spark, output, "imputer").save("imputer", imputer)
    flagged_df = derive_features(
        read_requests(spark, data_dir), ["request_id"]
    ).selectExpr(
        "*",
        "experience_level IS NULL AS experience_filled",
        "occupation_type IS NULL AS occupation_filled",
    )
    return saved_imputer.fill(flagged_df, "request_id").select(
        "request_id", "experience_filled", "occupation_filled", *IMPUTED_FEATURES
    )


def occupation_imputer_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on known occupations with a 20% holdout, then predict both train and holdout rows."""
    return _predict_with_holdout(
        read_table(spark, data_dir, "applications"), "occupation_type"
    )


def days_employed_imputer_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on valid days_employed with a 20% holdout, then predict both train and holdout rows."""
    return _predict_with_holdout(
        read_table(spark, data_dir, "applications"), "days_employed"
    )


def _predict_with_holdout(applications: DataFrame, target: str) -> DataFrame:
    non_missing_df = applications.filter(f"{MISSING_REASONS[target]} IS NULL")
    split_df = materialize(random_split(non_missing_df, ["row_id"]))
    imputer = TreeImputer.fit(
        split_df.filter("NOT is_test"), [target], attribute_predictors(target)
    )
    return imputer.answer(split_df, "row_id").selectExpr(
        "row_id",
        f"{target} AS actual",
        "is_test AS is_hidden",
        f"tree_{target} AS predicted",
    )

"""Jobs that derive and encode the model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models.preprocessing import Preprocessor
from riskframe.operators.encoding import OrdinalEncoder
from riskframe.operators.features import derive_features
from riskframe.plans.labelling import labeled_applicants
from riskframe.schema import CATEGORICALS, FEATURES, TEXT_ATTRIBUTES
from riskframe.sources.outputs import Output
from riskframe.sources.tables import read_requests, read_table


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive age and experience level, cap the household counts and select the model features."""
    return derive_features(read_table(spark, data_dir, "applications"), ["row_id"])


def category_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted vocabulary of each text attribute, with codes and frequencies."""
    encoder = OrdinalEncoder.fit(
        read_table(spark, data_dir, "applications"), TEXT_ATTRIBUTES
    )
    return encoder.entries.selectExpr(
        "column_name", "text AS category", "code", "n_rows"
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each categorical value as its index in the column's sorted vocabulary."""
    categoricals = read_table(spark, data_dir, "applications").selectExpr(
        "row_id", *CATEGORICALS
    )
    return OrdinalEncoder.fit(categoricals, CATEGORICALS).encode(categoricals)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request categories that appear in no application and would therefore be rejected."""
    encoder = OrdinalEncoder.fit(
        read_table(spark, data_dir, "applications"), CATEGORICALS
    )
    requests = read_table(spark, data_dir, "scoring_requests")
    return encoder.unseen_values(requests, CATEGORICALS, "request_id").distinct()


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all features, including numeric ones, by rank among each column's distinct values."""
    features = engineer_features(spark, data_dir)
    return OrdinalEncoder.fit(features, FEATURES).encode(features)


def encode_new_applicants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an encoder on applications, then encode requests. Unseen values map to -1."""
    encoder = OrdinalEncoder.fit(engineer_features(spark, data_dir), FEATURES)
    saved_encoder = Output(spark, output, "dictionary").save("dictionary", encoder)
    return saved_encoder.encode(
        derive_features(read_requests(spark, data_dir), ["request_id"])
    )


def target_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit an encoder on the training labels and decode the logged classes to risk levels.

    Also writes the training labels, encoded with the same encoder.
    """
    labels = read_table(spark, data_dir, "training_samples").select(
        "sample_id", "risk_level"
    )
    encoder = OrdinalEncoder.fit(labels, ["risk_level"])
    encoded_labels = encoder.encode(labels).withColumnRenamed(
        "risk_level", "class_code"
    )
    Output(spark, output, "target_codes").write("coded_labels", encoded_labels)

    predictions = read_table(spark, data_dir, "prediction_log")
    predictions = predictions.select(
        "case_id", "model_name", "true_class", "predicted_class"
    )
    predictions = encoder.decode(
        predictions, "risk_level", F.col("true_class"), "true_level"
    )
    return encoder.decode(
        predictions, "risk_level", F.col("predicted_class"), "predicted_level"
    )


def prepare_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the preprocessor, then write the labelled applicants' encoded features."""
    out = Output(spark, output, "prepared_features")
    labeled_df = labeled_applicants(spark, data_dir)
    preprocessor = out.save("preprocessor", Preprocessor.fit(labeled_df, "row_id"))
    return out.write(
        "prepared_features", preprocessor.encode(labeled_df, "row_id", ["risk_level"])
    )

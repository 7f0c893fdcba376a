"""Jobs that use a saved model without retraining.

``model`` is the output directory of a previous run. If omitted, the model is loaded from the
saved_codes and saved_nodes tables in the data directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.cluster import run_concurrently, materialize, materialize_stage
from riskframe.functions.literals import (
    literal_array,
    class_code,
    class_name,
    literal_dataframe,
)
from riskframe.models.imported import ImportedForest, ImportedPreprocessor
from riskframe.models.scoring import RiskScorer
from riskframe.operators import metrics
from riskframe.operators.evaluation import Evaluation
from riskframe.operators.labels import with_true_class
from riskframe.operators.splitting import class_sizes, map_class_values
from riskframe.plans.labelling import labeled_applicants
from riskframe.plans.stages import decide_requests, saved_forest
from riskframe.schema import FEATURES, PROBABILITY_COLUMNS
from riskframe.sources.outputs import Output
from riskframe.sources.tables import read_table

_COUNT_COLUMNS = ("n_refused", "support", "n_predicted", "hits")
_METRIC_NAMES = ("precision", "recall", "f1")


def _load_scorer(spark: SparkSession, data_dir: str, model: str | None) -> RiskScorer:
    if model:
        return Output(spark, model).load("scorer", RiskScorer)
    codes, nodes = (
        read_table(spark, data_dir, name) for name in ("saved_codes", "saved_nodes")
    )
    loaders = lambda: ImportedPreprocessor.of(codes, nodes), lambda: ImportedForest.of(
        nodes
    )
    return RiskScorer(*run_concurrently(spark, loaders))


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score requests with the saved model, and write the decisions and rejected requests."""
    out = Output(spark, output, "decisions")
    return decide_requests(_load_scorer(spark, data_dir, model), data_dir, out)


def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Evaluate the saved model on the applicants that can currently be labelled.

    Returns counts, precision, recall, F1 and AUC per risk level, plus support-weighted averages.
    Rows the model rejects are counted but excluded from the metrics. Also writes the confusion
    matrix and ROC points.
    """

    def predict() -> DataFrame:
        labelled_df = with_true_class(labeled_applicants(spark, data_dir))
        decisions = _load_scorer(spark, data_dir, model).decide(
            labelled_df, "row_id", ["true_class"]
        )
        return decisions.select(
            F.lit("saved").alias("model_name"),
            "accepted",
            "true_class",
            F.when(decisions.accepted, class_code(decisions.predicted_level)).alias(
                "predicted_class"
            ),
            *(
                F.round(name, 9).alias(f"p{code}")
                for code, name in enumerate(PROBABILITY_COLUMNS)
            ),
        )

    predictions = materialize_stage(spark, predict)
    # A placeholder row with null classes does not affect the metrics, but ensures that every
    # risk level is reported even when there are no applicants.
    placeholder_df = literal_dataframe(
        spark, [{"model_name": "saved"}], "model_name string"
    )
    evaluation = Evaluation.of(
        predictions.unionByName(placeholder_df, allowMissingColumns=True)
    )
    evaluation.write(Output(spark, output, "saved_model_quality"))
    rejected_count = map_class_values(
        class_sizes(predictions.filter("NOT accepted"), "true_class"), "class_code"
    )
    class_metrics = materialize(
        evaluation.tallies.selectExpr("inline(classes)")
        .join(metrics.auc_by_class(evaluation.ranked, []), "class_code", "left")
        .withColumn("n_refused", F.zeroifnull(rejected_count))
        .select(
            class_name(F.col("class_code")).alias("row_label"),
            *_COUNT_COLUMNS,
            *_METRIC_NAMES,
            "auc",
        )
    )

    def weighted_average(metric: str) -> Column:
        total_support = F.sum(F.when(F.col(metric).isNotNull(), F.col("support")))
        return F.try_divide(F.sum(F.col(metric) * F.col("support")), total_support)

    averages = *(
        F.zeroifnull(weighted_average(name)) for name in _METRIC_NAMES
    ), weighted_average("auc")
    return class_metrics.union(
        class_metrics.select(
            F.lit("weighted avg"), *map(F.sum, _COUNT_COLUMNS), *averages
        )
    )


def saved_model_importances(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Rank the saved forest's features by impurity-based importance, with their split counts."""
    if model:
        forest, feature_names = saved_forest(spark, model)
    else:
        forest = ImportedForest.of(read_table(spark, data_dir, "saved_nodes"))
        feature_names = FEATURES
    feature_name = F.get(literal_array(feature_names), "feature").alias("feature")
    split_counts = forest.trees.tested_features().groupBy(feature_name).count()
    return (
        forest.importances(feature_names)
        .join(split_counts, "feature", "left")
        .select(
            "feature",
            F.zeroifnull("count").alias("n_splits"),
            "importance",
            "importance_rank",
        )
    )

"""Jobs that evaluate models using the prediction log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators import metrics
from riskframe.operators.evaluation import MODEL_KEYS, Evaluation
from riskframe.sources.outputs import Output
from riskframe.sources.tables import read_table


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, including cells with a zero count."""
    return metrics.confusion_cells(
        metrics.compute_confusion_stats(
            _read_prediction_log(spark, data_dir), MODEL_KEYS
        )
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class, with their averages."""
    return metrics.class_report(
        metrics.compute_confusion_stats(
            _read_prediction_log(spark, data_dir), MODEL_KEYS
        )
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC curve for each model and class."""
    return metrics.roc_points(
        metrics.compute_threshold_counts(
            _read_prediction_log(spark, data_dir), MODEL_KEYS
        ),
        MODEL_KEYS,
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate 101-point ROC curves in a single pass over the prediction log."""
    return metrics.downsample_roc(
        metrics.approx_threshold_counts(
            _read_prediction_log(spark, data_dir), MODEL_KEYS
        ),
        MODEL_KEYS,
    )


def class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each model and class."""
    return metrics.auc_by_class(
        metrics.compute_threshold_counts(
            _read_prediction_log(spark, data_dir), MODEL_KEYS
        ),
        MODEL_KEYS,
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC per model and class to within 0.002, in a single pass over the log."""
    return metrics.auc_by_class(
        metrics.approx_threshold_counts(
            _read_prediction_log(spark, data_dir), MODEL_KEYS
        ),
        MODEL_KEYS,
    )


def multiclass_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's log loss, the evaluation metric monitored during boosting."""
    return metrics.log_loss(_read_prediction_log(spark, data_dir), MODEL_KEYS)


def evaluate_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each model's accuracy and AUC; write its confusion matrix, class report and curves."""
    scores = Evaluation.of(_read_prediction_log(spark, data_dir)).write(
        Output(spark, output, "evaluation")
    )
    return scores.drop("weighted_f1")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's weighted F1 and AUC, numbering the models in order of first use."""
    predictions = _read_prediction_log(spark, data_dir)
    first_use = predictions.groupBy(*MODEL_KEYS).agg(
        F.min("logged_at").alias("first_used")
    )
    model_no = (
        F.row_number().over(Window.orderBy("first_used", *MODEL_KEYS)).alias("model_no")
    )
    scores = Evaluation.of(predictions).scores().join(first_use, list(MODEL_KEYS))
    return scores.select(
        *MODEL_KEYS, model_no, "weighted_f1", F.col("weighted_auc").alias("roc_auc")
    )


def best_candidate_by_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by mean weighted F1 across validation folds, as in a hyperparameter search."""
    predictions = _read_prediction_log(spark, data_dir).filter("fold_no IS NOT NULL")
    rank_window = Window.orderBy(F.round("mean_f1", 9).desc(), *MODEL_KEYS)
    return (
        metrics.summarize_metrics(
            metrics.compute_confusion_stats(predictions, [*MODEL_KEYS, "fold_no"])
        )
        .filter("n_rows > 0")
        .groupBy(*MODEL_KEYS)
        .agg(
            F.count("*").alias("n_folds"),
            F.avg("weighted_f1").alias("mean_f1"),
            F.min("weighted_f1").alias("min_f1"),
            F.max("weighted_f1").alias("max_f1"),
        )
        .withColumn("candidate_rank", F.row_number().over(rank_window))
    )

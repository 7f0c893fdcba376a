"""Jobs that train and evaluate classifiers on the encoded training samples."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.cluster import run_concurrently
from riskframe.functions.literals import literal_array, class_name, literal_dataframe
from riskframe.models.adaboost import AdaBoost
from riskframe.models.boosting import GradientBoosting
from riskframe.models.classifier import with_level_names
from riskframe.models.forest import RandomForest
from riskframe.models.holdout import DEFAULT_LEARNERS, Holdout, Learner
from riskframe.models.search import Folds
from riskframe.operators import metrics, resampling
from riskframe.operators.labels import with_true_class
from riskframe.schema import FEATURES, PROBABILITY_COLUMNS
from riskframe.sources.outputs import Output
from riskframe.sources.tables import read_samples
from riskframe.trees.training_sets import TrainingSets


def _build_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    return Holdout.of(read_samples(spark, data_dir), ["sample_id"])


def _format_sample_predictions(predictions: DataFrame, split_col: str) -> DataFrame:
    return with_level_names(predictions).selectExpr(
        "sample_id",
        "risk_level AS true_level",
        split_col,
        "predicted_level",
        *PROBABILITY_COLUMNS,
    )


def _train_and_predict(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    holdout = _build_holdout(spark, data_dir)
    return _format_sample_predictions(
        learner.fit(holdout.training).predict(holdout.rows, holdout.keys), "is_test"
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced random forest on an 80% training split and predict all samples."""
    return _train_and_predict(spark, data_dir, RandomForest())


def adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit AdaBoost on an 80% training split and predict all samples."""
    return _train_and_predict(spark, data_dir, AdaBoost())


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on an 80% training split and predict all samples."""
    return _train_and_predict(spark, data_dir, GradientBoosting())


def adaboost_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit AdaBoost on all samples and return each round's decision stump and vote weight."""
    model = AdaBoost().fit(TrainingSets.of(read_samples(spark, data_dir), "true_class"))
    return model.table(spark).select(
        "round_no",
        F.get(literal_array(FEATURES), "feature").alias("feature"),
        "threshold",
        class_name(F.col("left_class")).alias("left_level"),
        class_name(F.col("right_class")).alias("right_level"),
        "error",
        "vote_weight",
    )


def boosting_loss_curve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return training and test log loss per boosting round, for choosing the number of rounds.

    Trees are checkpointed as they complete. Pass the same ``output`` directory to resume an
    interrupted run.
    """
    holdout = _build_holdout(spark, data_dir)
    checkpoint_dir = Output(spark, output, "boosting").path("trees")
    model = GradientBoosting().fit_restartably(holdout.training, checkpoint_dir)
    loss_window = Window.orderBy("test_loss", "round_no")
    losses = model.loss_by_round(holdout.rows, holdout.keys, "true_class", "is_test")
    return losses.withColumn("is_best", F.row_number().over(loss_window) == 1)


def feature_importances(
    spark: SparkSession, data_dir: str, forest: RandomForest | None = None
) -> DataFrame:
    """Rank features by impurity-based importance in a tuned or default random forest."""
    training = TrainingSets.of(read_samples(spark, data_dir), "true_class")
    return (forest or RandomForest()).fit(training).importances(FEATURES)


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold random forest predictions from 5-fold cross-validation."""
    folds = Folds.of(read_samples(spark, data_dir), ["sample_id"])
    fold_learners = [(fold_no, RandomForest()) for fold_no in range(folds.n_folds)]
    return _format_sample_predictions(folds.predict(fold_learners), "fold_no")


def train_and_compare_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the three default classifiers on the same split and compare their confusion matrices.

    The models are saved along with their metrics, classification reports and ROC points.
    """
    out = Output(spark, output, "models")
    holdout = _build_holdout(spark, data_dir)

    def train_and_save(name: str):
        return name, out.part("models").save(
            name, DEFAULT_LEARNERS[name].fit(holdout.training)
        )

    models = dict(
        run_concurrently(
            spark, (partial(train_and_save, name) for name in DEFAULT_LEARNERS)
        )
    )
    evaluation = holdout.evaluate(models)
    confusion_df = metrics.confusion_cells(evaluation.tallies, all_classes=True)
    return confusion_df.join(evaluation.write(out), "model_name").select(
        "model_name",
        class_name(F.col("true_class")).alias("true_level"),
        class_name(F.col("predicted_class")).alias("predicted_level"),
        confusion_df["n_rows"],
        "weighted_f1",
        F.col("weighted_auc").alias("roc_auc"),
    )


def compare_resampling_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a random forest with no resampling, and with resampling after or before the split.

    The first two variants show the effect of resampling on the minority classes. The last shows
    how much data leakage (synthetic test rows and the removal of hard samples) inflates the metrics.
    """
    samples = read_samples(spark, data_dir)
    baseline = Holdout.of(samples, ["sample_id"])

    def resample_after_split() -> Holdout:
        resampled_df = resampling.rebalance(
            baseline.rows.filter("NOT is_test"), "sample_id", "risk_level"
        )
        train_df = with_true_class(resampled_df.filter("kept"))
        return replace(baseline, training=TrainingSets.of(train_df, "true_class"))

    variants = {
        "none": lambda: baseline,
        "after_split": resample_after_split,
        "before_split": lambda: Holdout.of_rebalanced(
            resampling.rebalance_and_split(samples, "sample_id", "risk_level")
        ),
    }

    def fit_and_predict(variant: str) -> DataFrame:
        holdout = variants[variant]()
        test_predictions = holdout.predict_test_rows(
            RandomForest().fit(holdout.training)
        )
        return test_predictions.selectExpr(
            f"'{variant}' AS variant", "true_class", "predicted_class"
        )

    schema = "variant string, true_class int, predicted_class int"
    placeholder_df = literal_dataframe(
        spark, [{"variant": name} for name in variants], schema
    )
    predictions = run_concurrently(
        spark, (partial(fit_and_predict, name) for name in variants)
    )
    return (
        metrics.compute_confusion_stats(
            reduce(DataFrame.union, predictions, placeholder_df), ["variant"]
        )
        .selectExpr("variant", "inline(classes)")
        .withColumn("risk_level", class_name(F.col("class_code")))
        .select(
            "variant", "risk_level", "support", "n_predicted", "hits", "recall", "f1"
        )
    )

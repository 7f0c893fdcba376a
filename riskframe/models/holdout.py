"""Model training and evaluation on a train/test split."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.cluster import run_concurrently, materialize
from riskframe.functions.literals import literal_dataframe
from riskframe.models.adaboost import AdaBoost, AdaBoostModel
from riskframe.models.boosting import GradientBoosting
from riskframe.models.classifier import TreeClassifier
from riskframe.models.forest import RandomForest
from riskframe.models.search import Candidate, Folds, refit, search
from riskframe.operators.evaluation import Evaluation
from riskframe.operators.labels import with_true_class
from riskframe.operators.resampling import SAMPLE_KEY_COLUMNS
from riskframe.operators.splitting import stratified_split
from riskframe.sources.outputs import Output
from riskframe.trees.training_sets import TrainingSets

Learner = RandomForest | AdaBoost | GradientBoosting
Classifier = TreeClassifier | AdaBoostModel

DEFAULT_LEARNERS = {
    "forest": RandomForest(),
    "adaboost": AdaBoost(),
    "boosting": GradientBoosting(),
}


@dataclass(frozen=True)
class Holdout:
    """A split and its training set. ``rows`` has features, true_class, is_test and unique ``keys``."""

    rows: DataFrame
    keys: Sequence[str]
    training: TrainingSets

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Create a stratified 80/20 train/test split of ``df``."""
        return cls._of_split(
            materialize(stratified_split(df, "true_class", keys)), keys
        )

    @classmethod
    def of_rebalanced(cls, rebalanced_df: DataFrame) -> Self:
        """Reuse the split by risk_level produced by ``rebalance_and_split``."""
        retained_df = rebalanced_df.filter("outcome != 'removed'")
        keys = ["risk_level", *SAMPLE_KEY_COLUMNS]
        split_df = retained_df.selectExpr(
            *keys, "features", "outcome = 'test' AS is_test"
        )
        return cls._of_split(with_true_class(split_df), keys)

    @classmethod
    def _of_split(cls, split_df: DataFrame, keys: Sequence[str]) -> Self:
        return cls(
            split_df,
            keys,
            TrainingSets.of(split_df.filter("NOT is_test"), "true_class"),
        )

    def folds(self) -> Folds:
        """Return stratified cross-validation folds of the training rows."""
        return Folds.of(self.rows.filter("NOT is_test"), self.keys)

    def tune(
        self, candidates: Sequence[Candidate], folds: Folds, output: Output
    ) -> tuple[DataFrame, TreeClassifier]:
        """Run a resumable hyperparameter search; return the scores and the refitted best model."""
        scores_df, best = search(candidates, folds, output.path("fold_scores"))
        return scores_df, refit(best, self.training)

    def predict_test_rows(self, model: Classifier) -> DataFrame:
        return model.predict(self.rows.filter("is_test"), self.keys).drop("features")

    def evaluate(self, models: Mapping[str, Classifier]) -> Evaluation:
        """Evaluate each named model on the test set."""
        spark = self.rows.sparkSession

        def predict(name: str) -> DataFrame:
            return self.predict_test_rows(models[name]).withColumn(
                "model_name", F.lit(name)
            )

        # Null-class rows do not affect metrics, but keep every model listed if the test set is empty.
        all_models_df = literal_dataframe(
            spark, [{"model_name": m} for m in models], "model_name string"
        )
        prediction_dfs = run_concurrently(
            spark, (partial(predict, name) for name in models)
        )
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        return Evaluation.of(
            materialize(reduce(union_by_name, prediction_dfs, all_models_df))
        )

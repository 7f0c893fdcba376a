"""Evaluate multiple models from a single prediction table."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from riskframe.cluster import run_concurrently, materialize
from riskframe.operators import metrics
from riskframe.sources.outputs import Output

MODEL_KEYS = ("model_name",)


@dataclass(frozen=True)
class Evaluation:
    """Confusion statistics (``tallies``) and threshold counts (``ranked``) used by all reports."""

    tallies: DataFrame
    ranked: DataFrame

    @classmethod
    def of(cls, predictions: DataFrame) -> Self:
        aggregation_tasks = (
            lambda: materialize(
                metrics.compute_confusion_stats(predictions, MODEL_KEYS)
            ),
            lambda: metrics.compute_threshold_counts(predictions, MODEL_KEYS),
        )
        return cls(*run_concurrently(predictions.sparkSession, aggregation_tasks))

    def scores(self) -> DataFrame:
        """Return n_rows, accuracy, weighted_f1, n_scored, weighted_auc and macro_auc per model."""
        aucs = metrics.multiclass_auc(self.ranked, MODEL_KEYS)
        scores = metrics.summarize_metrics(self.tallies).join(
            aucs, list(MODEL_KEYS), "left"
        )
        return scores.fillna({"n_scored": 0})

    def write(self, output: Output) -> DataFrame:
        """Write the scores, confusion matrices, class reports and ROC points; return the scores."""
        reports = {
            "scores": self.scores(),
            "confusion_matrix": metrics.confusion_cells(self.tallies),
            "class_report": metrics.class_report(self.tallies),
            "roc_points": metrics.roc_points(self.ranked, MODEL_KEYS),
        }
        write_tasks = (partial(output.write, name, df) for name, df in reports.items())
        return run_concurrently(output.spark, write_tasks)[0]

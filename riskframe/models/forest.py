"""Class-balanced random forest (Breiman, 2001)."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.draws import SEED
from riskframe.functions.literals import literal_array
from riskframe.functions.numbers import safe_divide
from riskframe.models.classifier import TreeClassifier
from riskframe.schema import RISK_LEVEL_NAMES
from riskframe.trees.criteria import WeightedGiniCriterion
from riskframe.trees.growth import grow_trees
from riskframe.trees.rule import TreeParams
from riskframe.trees.training_sets import TrainingSets

_MIN_GAIN = 1e-9


class ForestModel(TreeClassifier):
    """A fitted random forest that averages the class probabilities of its trees."""

    def odds(self) -> list[str]:
        return [f"totals[{c}]" for c in range(self.trees.width)]

    def importances(self, names: Sequence[str]) -> DataFrame:
        """Return each feature's importance (mean impurity decrease, normalized per tree) and rank.

        Trees with negligible total gain are excluded. Ranking uses nine decimal places.
        """
        tree_gain = F.sum("gain").over(Window.partitionBy("tree_no"))
        share = F.when(tree_gain > _MIN_GAIN, F.col("gain") / tree_gain)
        gain_shares_df = (
            self.trees.gains()
            .groupBy("tree_no", "feature")
            .agg(F.sum("gain").alias("gain"))
            .select(
                F.get(literal_array(names), "feature").alias("feature"),
                share.alias("share"),
            )
        )
        all_features_df = gain_shares_df.sparkSession.range(1).select(
            F.explode(literal_array(names)), F.lit(0.0)
        )
        importance = safe_divide(
            F.col("share"), F.sum("share").over(Window.partitionBy())
        )
        rank = F.row_number().over(
            Window.orderBy(F.round("importance", 9).desc(), "feature")
        )
        return (
            gain_shares_df.union(all_features_df)
            .groupBy("feature")
            .agg(F.sum("share").alias("share"))
            .select("feature", importance.alias("importance"))
            .withColumn("importance_rank", rank)
        )


@dataclass(frozen=True)
class RandomForest:
    """Random forest estimator using Gini impurity and inverse-frequency class weights.

    Each split considers sqrt(n_features) random features. A feature with more than ``max_bins``
    distinct values is split only at ``max_bins`` quantiles, regardless of the row count.
    """

    model_type: ClassVar = ForestModel

    n_trees: int = 100
    max_depth: int | None = None
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    bootstrap: bool = True
    max_bins: int = 1024
    n_classes: int = len(RISK_LEVEL_NAMES)
    seed: int = SEED

    @property
    def effort(self) -> float:
        """Estimated training time relative to other forests on the same data."""
        return (
            self.n_trees
            * min(self.max_depth or 18, 18)
            * (0.7 if self.bootstrap else 1)
        )

    def fit(self, training: TrainingSets) -> ForestModel:
        """Fit a model on training set 0, whose targets are class indices."""
        return ForestModel(self.fit_many(training, [(0, self)]).trees, asdict(self))

    @classmethod
    def fit_many(
        cls, training: TrainingSets, fit_specs: Sequence[tuple[int, Self]]
    ) -> ForestModel:
        """Fit one model per (set_no, forest) pair in the same passes. All must share ``max_bins``."""
        tree_specs = [
            (set_no, forest._rule(training, set_no)) for set_no, forest in fit_specs
        ]
        trees = grow_trees(
            training, tree_specs, fit_specs[0][1].max_bins, training.branch_rows
        )
        return ForestModel(trees.materialized(), {})

    def _rule(self, training: TrainingSets, set_no: int) -> TreeParams:
        sizes = training.class_sizes.get(set_no, {})
        class_weights = tuple(
            sum(sizes.values()) / (len(sizes) * sizes[c]) if c in sizes else 0.0
            for c in range(self.n_classes)
        )
        return TreeParams(
            WeightedGiniCriterion(class_weights),
            n_trees=self.n_trees,
            max_depth=math.inf if self.max_depth is None else self.max_depth,
            min_split_rows=self.min_split_rows,
            min_leaf_rows=self.min_leaf_rows,
            features_per_split=max(1, math.isqrt(training.n_features)),
            bootstrap=self.bootstrap,
            seed=self.seed,
        )

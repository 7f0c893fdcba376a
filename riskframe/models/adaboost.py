"""Multiclass AdaBoost on decision stumps (SAMME; Zhu et al., 2009).

Fitting a stump requires one aggregation of class weights per feature value. Sample weights are
stored in a column and updated with a single expression per round. The DataFrame is checkpointed
every few rounds to truncate its lineage, so the time per round stays constant.
"""

import math
from collections.abc import Sequence
from contextlib import closing
from dataclasses import asdict, dataclass
from typing import ClassVar, NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.cluster import ENSEMBLE_ROWS, materialize, stage
from riskframe.functions.literals import literal_dataframe
from riskframe.models.classifier import softmax_odds, with_prediction
from riskframe.operators.ranking import with_running_totals
from riskframe.schema import RISK_LEVEL_NAMES
from riskframe.sources.folders import RollingCheckpoint, read_json, write_json
from riskframe.trees.bins import between
from riskframe.trees.training_sets import TrainingSets

STUMP_SCHEMA = """feature int, threshold double, left_class int, right_class int,
    error double, vote_weight double"""

# Weights sum to 1, and differences below this tolerance are treated as ties.
_TIE_TOLERANCE = 1e-12
_ROUNDS_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class Stump:
    feature: int
    threshold: float
    left_class: int
    right_class: int
    error: float
    vote_weight: float


class _Split(NamedTuple):
    """A split with the per-class weights of its left and right children."""

    feature: int
    threshold: float
    left: np.ndarray
    right: np.ndarray


@dataclass(frozen=True)
class AdaBoostModel:
    stumps: Sequence[Stump]
    n_classes: int

    def predict(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Add predicted_class and probabilities p0, p1, ... (a softmax of class vote shares)."""
        total_vote_weight = sum(stump.vote_weight for stump in self.stumps) or 1.0
        scale = self.n_classes / (self.n_classes - 1) ** 2 / total_vote_weight
        vote_exprs = [["0D"] for _ in range(self.n_classes)]
        for stump in self.stumps:
            goes_left = f"features[{stump.feature}] <= double('{stump.threshold}')"
            vote_exprs[stump.left_class].append(
                f"if({goes_left}, {stump.vote_weight}D, 0D)"
            )
            vote_exprs[stump.right_class].append(
                f"if({goes_left}, 0D, {stump.vote_weight}D)"
            )
        scores_sql = ", ".join(
            f"{scale}D * ({' + '.join(terms)})" for terms in vote_exprs
        )
        scored_df = df.withColumn("totals", F.expr(f"array({scores_sql})"))
        return with_prediction(scored_df, softmax_odds(self.n_classes))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the stumps as a DataFrame with a 1-based round_no column."""
        records = [
            {"round_no": n, **asdict(stump)} for n, stump in enumerate(self.stumps, 1)
        ]
        return literal_dataframe(spark, records, f"round_no int, {STUMP_SCHEMA}")

    def save(self, spark: SparkSession, path: str) -> None:
        content = {
            "stumps": [asdict(stump) for stump in self.stumps],
            "n_classes": self.n_classes,
        }
        write_json(spark, f"{path}/stumps.json", content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        content = read_json(spark, f"{path}/stumps.json")
        return cls(
            [Stump(**stump) for stump in content["stumps"]], content["n_classes"]
        )


@dataclass(frozen=True)
class AdaBoost:
    """AdaBoost estimator with exact split search over all midpoints of adjacent feature values.

    Ties are broken by lowest feature index, then lowest threshold. Training stops early after a
    stump with zero error, or when no stump is better than chance.
    """

    model_type: ClassVar = AdaBoostModel

    n_rounds: int = 50
    learning_rate: float = 1.0
    n_classes: int = len(RISK_LEVEL_NAMES)

    def fit(self, training_sets: TrainingSets) -> AdaBoostModel:
        """Fit the model to the encoded class labels of training set 0."""
        df = training_sets.rows.filter("set_no = 0")
        class_sizes = training_sets.class_sizes.get(0, {})
        n_distinct_values = df.selectExpr("posexplode(features)").distinct().count()
        fits_on_driver = n_distinct_values <= ENSEMBLE_ROWS.of(df.sparkSession)
        find_best_split = (
            _find_best_split_local if fits_on_driver else _find_best_split_distributed
        )

        initial_weight = F.col("copies") / max(1, sum(class_sizes.values()))
        stumps = []
        df = df.select("features", "target", initial_weight.alias("weight"))
        with closing(RollingCheckpoint(df.sparkSession)) as checkpoint:
            while len(stumps) < self.n_rounds:
                if stumps and len(stumps) % _ROUNDS_PER_CHECKPOINT == 0:
                    df = checkpoint.store(df)
                with stage(df.sparkSession):
                    split = find_best_split(self._class_weights(df))
                stump = split and self._stump(split, len(class_sizes))
                if stump:
                    stumps.append(stump)
                if not stump or stump.error == 0:
                    break
                df = _update_weights(df, stump)
        return AdaBoostModel(stumps, self.n_classes)

    def _stump(self, split: _Split, n_observed_classes: int) -> Stump | None:
        """Build a stump that predicts the weighted majority class on each side of the split.

        Return None if the stump is no better than chance.
        """
        sides = split.left, split.right
        classes = [_argmax_with_tolerance(side) for side in sides]
        error_weight = sum(
            np.delete(side, label).sum() for side, label in zip(sides, classes)
        )
        error = float(error_weight / np.sum(sides))
        if error == 0:
            return Stump(
                split.feature, split.threshold, *classes, error, vote_weight=1.0
            )
        if error >= 1 - 1 / n_observed_classes - _TIE_TOLERANCE:
            return None
        vote_weight = self.learning_rate * math.log(
            (1 - error) / error * (n_observed_classes - 1)
        )
        return Stump(split.feature, split.threshold, *classes, error, vote_weight)

    def _class_weights(self, df: DataFrame) -> DataFrame:
        """Sum the sample weights by feature and value into one column per class: w0, w1, ..."""
        agg_exprs = (
            f"sum(if(target = {c}, weight, 0D)) AS w{c}" for c in range(self.n_classes)
        )
        return (
            df.selectExpr(
                "target", "weight", "posexplode(features) AS (feature, value)"
            )
            .groupBy("feature", "value")
            .agg(*map(F.expr, agg_exprs))
        )


def _update_weights(df: DataFrame, stump: Stump) -> DataFrame:
    """Upweight the rows that ``stump`` misclassifies and renormalize the weights to sum to 1."""
    goes_left = f"features[{stump.feature}] <= double('{stump.threshold}')"
    is_correct = f"target = if({goes_left}, {stump.left_class}, {stump.right_class})"
    scale = 1 / (1 + stump.error * math.expm1(stump.vote_weight))
    factor = f"if({is_correct}, {scale}D, {scale * math.exp(stump.vote_weight)}D)"
    return df.selectExpr("features", "target", f"weight * {factor} AS weight")


def _argmax_with_tolerance(weights: np.ndarray) -> int:
    return int(np.argmax(weights >= weights.max() - _TIE_TOLERANCE))


def _gini_purity(*sides: Sequence):
    """Return total weight minus weighted Gini impurity, given class weights as arrays or columns."""
    return sum(sum(w * w for w in side) / (sum(side) + 1e-300) for side in sides)


def _find_best_split_local(weights: DataFrame) -> _Split | None:
    """Find the best split on the driver. The distinct feature values must fit in driver memory."""
    table = weights.toArrow().sort_by(
        [("feature", "ascending"), ("value", "ascending")]
    )
    feature, value, *class_weights = map(np.asarray, table.columns)
    candidates = np.flatnonzero(feature[1:] == feature[:-1])
    if len(candidates) == 0:
        return None
    by_feature = np.split(
        np.array(class_weights), np.flatnonzero(np.diff(feature)) + 1, axis=1
    )
    left = np.hstack([part.cumsum(1) for part in by_feature])[:, candidates]
    right = np.hstack([part[:, ::-1].cumsum(1)[:, ::-1] for part in by_feature])[
        :, candidates + 1
    ]
    purity = _gini_purity(left, right)
    best_idx = np.argmax(purity >= purity.max() - _TIE_TOLERANCE)
    threshold = float(
        between(value[candidates[best_idx]], value[candidates[best_idx] + 1])
    )
    return _Split(
        int(feature[candidates[best_idx]]),
        threshold,
        left[:, best_idx],
        right[:, best_idx],
    )


def _find_best_split_distributed(weights: DataFrame) -> _Split | None:
    """Find the same split as ``_find_best_split_local`` using distributed running totals."""
    weight_cols = weights.columns[2:]
    sum_exprs = {name: F.col(name) for name in weight_cols} | {"values": F.lit(1)}
    cumulative_df = with_running_totals(weights, ["feature"], ["value"], sum_exprs)
    left = [F.col(f"running_{name}") for name in weight_cols]
    right = [
        F.expr(f"greatest(total_{name} - running_{name}, 0D)") for name in weight_cols
    ]
    purity = F.when(F.expr("running_values < total_values"), _gini_purity(left, right))
    splits_df = materialize(
        cumulative_df.select(
            "feature", "value", F.array(*left), F.array(*right), purity
        ).toDF("feature", "value", "left", "right", "purity")
    )
    max_purity = splits_df.agg(F.max("purity")).first()[0]
    if max_purity is None:
        return None
    best = (
        splits_df.filter(F.col("purity") >= max_purity - _TIE_TOLERANCE)
        .orderBy("feature", "value")
        .first()
    )
    right_df = splits_df.filter(
        (F.col("feature") == best.feature) & (F.col("value") > best.value)
    )
    threshold = float(between(best.value, right_df.agg(F.min("value")).first()[0]))
    return _Split(best.feature, threshold, np.array(best.left), np.array(best.right))

"""Shared prediction helpers and the base class for tree classifiers."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession

from riskframe.cluster import get_parallelism
from riskframe.functions.literals import class_name
from riskframe.schema import PROBABILITY_COLUMNS
from riskframe.sources.folders import read_json, write_json
from riskframe.trees.ensemble import TreeEnsemble


def with_prediction(
    df: DataFrame, odds: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Replace ``totals`` with probabilities p0, p1, ... and their argmax, predicted_class.

    ``odds`` holds SQL expressions over ``totals`` for the unnormalized probabilities. If all are
    zero, the distribution is uniform. Ties (at ``decimals`` places, if given) go to the lower class.
    """
    classes = range(len(odds))
    total = " + ".join(f"_odds{c}" for c in classes)
    prob_exprs = (
        f"coalesce(try_divide(_odds{c}, {total}), 1D / {len(odds)}) AS p{c}"
        for c in classes
    )
    comparison_exprs = (
        f"p{c}" if decimals is None else f"round(p{c}, {decimals})" for c in classes
    )
    probabilities = f"array({', '.join(comparison_exprs)})"
    argmax_sql = f"int(array_position({probabilities}, array_max({probabilities}))) - 1"
    return (
        df.selectExpr("*", *(f"{expr} AS _odds{c}" for c, expr in enumerate(odds)))
        .selectExpr("*", *prob_exprs)
        .selectExpr("*", f"{argmax_sql} AS predicted_class")
        .drop("totals", *(f"_odds{c}" for c in classes))
    )


def softmax_odds(n_classes: int) -> list[str]:
    return [f"exp(totals[{c}] - array_max(totals))" for c in range(n_classes)]


def with_level_names(df: DataFrame) -> DataFrame:
    """Add predicted_level and rename the probability columns after the risk levels."""
    renamed_df = df.withColumnsRenamed(
        {f"p{c}": name for c, name in enumerate(PROBABILITY_COLUMNS)}
    )
    return renamed_df.withColumn(
        "predicted_level", class_name(renamed_df["predicted_class"])
    )


@dataclass(frozen=True)
class TreeClassifier(ABC):
    """A fitted tree ensemble and its training settings."""

    trees: TreeEnsemble
    settings: dict

    tie_decimals: ClassVar[int | None] = None

    @abstractmethod
    def odds(self) -> list[str]:
        """Return SQL expressions that convert ``totals`` to unnormalized class probabilities."""

    def predict(
        self, df: DataFrame, keys: Sequence[str], model_id: Column | None = None
    ) -> DataFrame:
        """Add predicted_class and p0, p1, ... to rows with ``features`` and unique ``keys``."""
        # Repartition explicitly: tree traversal costs far more per row than Spark infers from row size.
        repartitioned_df = df.repartition(get_parallelism(df.sparkSession), *keys)
        scored_df = self.trees.with_totals(repartitioned_df, keys, model_id)
        return with_prediction(scored_df, self.odds(), self.tie_decimals)

    def save(self, spark: SparkSession, path: str) -> None:
        self.trees.save(spark, path)
        write_json(spark, f"{path}/settings.json", self.settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            TreeEnsemble.load(spark, path), read_json(spark, f"{path}/settings.json")
        )

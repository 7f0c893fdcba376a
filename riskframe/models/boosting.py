"""Second-order gradient boosting with softmax loss (Chen and Guestrin, 2016).

MLlib's gradient-boosted trees do not support multiclass classification. This implementation trains
in distributed passes over blocks of rows, and the models in a hyperparameter search share those
passes. No single task trains on an entire training set.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import batched
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.cluster import materialize, get_parallelism, materialize_stage
from riskframe.functions.vectors import from_matrix, to_matrix
from riskframe.models.classifier import TreeClassifier, softmax_odds
from riskframe.sources.outputs import StoredTable
from riskframe.trees.boosting_passes import (
    BoostingRun,
    run_distributed_boosting,
    build_initial_state,
    build_resumed_state,
)
from riskframe.trees.branches import BRANCH_SCHEMA, Branch, Path, branches_to_arrow
from riskframe.trees.ensemble import TreeEnsemble
from riskframe.trees.histograms import BoostingSettings, RoundTrees
from riskframe.trees.parcels import Batches
from riskframe.trees.training_sets import BinnedSets, TrainingSets

_ROUNDS_PER_BUNDLE = 250
_BUNDLES_PER_MODEL = 1 << 12
# Number of rounds whose trees are buffered in memory between writes.
_ROUNDS_PER_WRITE = 25


class BoostingModel(TreeClassifier):
    """Boosted trees. Probabilities are the softmax of summed tree outputs; tree_no is the 0-based round."""

    def odds(self) -> list[str]:
        return softmax_odds(self.trees.width)

    def loss_by_round(
        self, df: DataFrame, keys: Sequence[str], label_col: str, is_test_sql: str
    ) -> DataFrame:
        """Compute train_loss and test_loss for each round_no from 0, in one pass over ``df``."""
        width = self.trees.width
        n_rounds = self.settings["n_rounds"]
        # Offset the output slots by round so that totals holds each round's contribution separately.
        branches_df = self.trees.branches.withColumn(
            "slot", F.expr(f"slot + {width} * (tree_no + 1)")
        )
        df = df.selectExpr(*keys, "features", label_col, f"int({is_test_sql}) AS side")
        df = df.repartition(get_parallelism(df.sparkSession), *keys)

        def sum_losses(batches: Batches) -> Batches:
            rounds = np.arange(n_rounds + 1, dtype=np.int32)
            for batch in batches:
                margins = (
                    to_matrix(batch["totals"])
                    .reshape(len(batch), -1, width)
                    .cumsum(axis=1)
                )
                label_margins = margins[
                    np.arange(len(batch)), :, np.asarray(batch[label_col])
                ]
                split_mask = np.eye(2)[np.asarray(batch["side"])]
                losses = (
                    np.logaddexp.reduce(margins, axis=2) - label_margins
                ).T @ split_mask
                sums = np.hstack([losses, np.tile(split_mask.sum(0), (len(rounds), 1))])
                yield pa.record_batch({"round_no": rounds, "sums": from_matrix(sums)})

        return (
            TreeEnsemble(branches_df, width * (n_rounds + 1))
            .with_totals(df, keys)
            .select("totals", label_col, "side")
            .mapInArrow(sum_losses, "round_no int, sums array<double>")
            .groupBy("round_no")
            .agg(
                F.expr("try_divide(sum(sums[0]), sum(sums[2])) AS train_loss"),
                F.expr("try_divide(sum(sums[1]), sum(sums[3])) AS test_loss"),
            )
        )


@dataclass(frozen=True)
class GradientBoosting(BoostingSettings):
    """Estimator that adds one regression tree per class per round, using gradient histograms."""

    model_type: ClassVar = BoostingModel

    @property
    def effort(self) -> float:
        """Estimated training time relative to other settings on the same data."""
        return self.n_rounds * (
            3 + self.max_depth / (1 + self.learning_rate * self.min_split_gain)
        )

    def _run(self, set_no: int, first_round: int = 0) -> BoostingRun:
        return BoostingRun(
            set_no, BoostingSettings(**asdict(self)), range(first_round, self.n_rounds)
        )

    def fit(self, training: TrainingSets) -> BoostingModel:
        """Fit a model on training set 0, whose targets are class indices."""
        branches_df = _boost_in_passes(training.binned(self.max_bins), [self._run(0)])
        return BoostingModel(TreeEnsemble(branches_df, self.n_classes), asdict(self))

    def fit_restartably(
        self,
        training: TrainingSets,
        checkpoint_dir: str,
        save_every: int = _ROUNDS_PER_WRITE,
    ) -> BoostingModel:
        """Like ``fit``, but checkpoint completed rounds under ``checkpoint_dir``.

        Rounds already saved for the same data and settings are reused, so an interrupted run
        resumes, and a completed run can be extended by increasing ``n_rounds``.
        """
        settings_hash = zlib.crc32(repr(replace(self, n_rounds=0)).encode())
        path = f"{checkpoint_dir}/{training.fingerprint}-{settings_hash:08x}"
        checkpoint = StoredTable(training.rows.sparkSession, path, schema=BRANCH_SCHEMA)
        n_completed = (
            checkpoint.read().selectExpr("coalesce(max(tree_no) + 1, 0)").first()[0]
        )
        sets = training.binned(self.max_bins)
        runs = [self._run(0, n_completed)]
        saved_trees = TreeEnsemble(checkpoint.read(), self.n_classes)
        state_df = (
            build_resumed_state(sets, saved_trees)
            if n_completed
            else build_initial_state(sets, runs)
        )
        for batch_df in _iter_round_batches(state_df, sets, runs, save_every):
            checkpoint.add(batch_df)
        branches_df = checkpoint.read().filter(f"tree_no < {self.n_rounds}")
        return BoostingModel(TreeEnsemble(branches_df, self.n_classes), asdict(self))

    @classmethod
    def fit_many(
        cls, training: TrainingSets, fit_specs: Sequence[tuple[int, Self]]
    ) -> BoostingModel:
        """Fit one model per (set_no, settings) pair of a search. All must share ``max_bins``."""
        sets = training.binned(fit_specs[0][1].max_bins)
        branches_df = _boost_in_passes(
            sets, [settings._run(set_no) for set_no, settings in fit_specs]
        )
        return BoostingModel(TreeEnsemble(branches_df, fit_specs[0][1].n_classes), {})


def _to_branch_table(model_trees: Iterable[tuple[int, RoundTrees]]) -> pa.Table:
    branches = []
    for model_id, trees in model_trees:
        bundle_id = model_id * _BUNDLES_PER_MODEL + trees.round_no // _ROUNDS_PER_BUNDLE
        for class_idx, shape in enumerate(trees.shapes()):
            branches.append(
                Branch(model_id, bundle_id, trees.round_no, class_idx, Path(), shape)
            )
    return branches_to_arrow(branches)


def _iter_round_batches(
    state_df: DataFrame,
    sets: BinnedSets,
    runs: Sequence[BoostingRun],
    rounds_per_batch: int,
) -> Iterator[DataFrame]:
    for rounds in batched(
        run_distributed_boosting(state_df, sets, runs), rounds_per_batch
    ):
        table = _to_branch_table(
            item for model_trees in rounds for item in model_trees.items()
        )
        yield state_df.sparkSession.createDataFrame(table, BRANCH_SCHEMA)


def _boost_in_passes(sets: BinnedSets, runs: Sequence[BoostingRun]) -> DataFrame:
    spark = sets.blocks.sparkSession
    batches = _iter_round_batches(
        build_initial_state(sets, runs), sets, runs, _ROUNDS_PER_WRITE
    )
    empty_df = spark.createDataFrame(branches_to_arrow([]), BRANCH_SCHEMA)
    return materialize_stage(
        spark, lambda: reduce(DataFrame.union, map(materialize, batches), empty_df)
    )

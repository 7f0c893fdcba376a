"""Fitted tree ensembles, stored as a DataFrame because unpruned trees scale with the data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.cluster import BROADCAST_BYTES, materialize, ensure_materialized
from riskframe.functions.vectors import from_matrix, to_matrix
from riskframe.operators.joins import compute_table_size
from riskframe.sources.folders import read_json, write_json
from riskframe.trees.branches import BRANCH_SCHEMA, LEAF, Path, TreeTraverser
from riskframe.trees.visits import sum_leaf_values_by_key

# The paths that route rows to bundles are broadcast in chunks of roughly this size.
_ROUTER_BYTES = 32 << 20
# An executor stores a broadcast table once, but each Python worker deserializes its own trees.
_COPIES_PER_EXECUTOR = 4


def _broadcast_branches(branches_df: DataFrame) -> Broadcast:
    """Collect and broadcast branches as ``TreeTraverser`` fields. Check their size first."""
    table = branches_df.toArrow().sort_by(
        [("model", "ascending"), ("tree_no", "ascending")]
    )
    return branches_df.sparkSession.sparkContext.broadcast(
        tuple(TreeTraverser.of(table))
    )


@dataclass(frozen=True)
class TreeEnsemble:
    """The trees of one or more models. Scoring produces ``width`` leaf value sums per row."""

    branches: DataFrame
    width: int

    def materialized(self) -> Self:
        return replace(self, branches=materialize(self.branches))

    def save(self, spark: SparkSession, path: str) -> None:
        self.branches.write.parquet(f"{path}/branches")
        write_json(spark, f"{path}/layout.json", {"width": self.width})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        branches_df = spark.read.schema(BRANCH_SCHEMA).parquet(f"{path}/branches")
        return cls(branches_df, **read_json(spark, f"{path}/layout.json"))

    @cached_property
    def shared_walker(self) -> Broadcast | None:
        """The broadcast trees, or None if one executor's copies exceed the broadcast threshold."""
        n_bytes = compute_table_size(self.branches).n_bytes * _COPIES_PER_EXECUTOR
        can_broadcast = n_bytes <= BROADCAST_BYTES.of(self.branches.sparkSession)
        return _broadcast_branches(self.branches) if can_broadcast else None

    def with_totals(
        self, df: DataFrame, key_cols: Sequence[str], model_col: Column | None = None
    ) -> DataFrame:
        """Add a ``totals`` column with the summed leaf values for each row's ``features``.

        ``key_cols`` uniquely identify a row. ``model_col`` selects each row's model; if omitted,
        all models apply. Small ensembles that apply to all rows are broadcast. Otherwise each row
        is shuffled once to every bundle it needs, regardless of the number of trees in the bundle.
        """
        if model_col is None and self.shared_walker is not None:
            return df.withColumn("totals", self._walk_in_place())
        return self._walk_by_bundle(ensure_materialized(df), key_cols, model_col)

    def gains(self) -> DataFrame:
        """Return the impurity decrease per branch and feature as (tree_no, feature, gain) rows."""
        return self.branches.selectExpr(
            "tree_no", "posexplode(gain) AS (feature, gain)"
        )

    def tested_features(self) -> DataFrame:
        """Return each split's feature. Upper-tree splits count once, in their leftmost branch."""
        n_upper_sql = "array_position(reverse(array_prepend(path_side, 1S)), 1S) - 1"
        sql = f"concat(feature, slice(reverse(path_feature), 1, int({n_upper_sql})))"
        return self.branches.selectExpr(f"explode({sql}) AS feature").filter(
            f"feature != {LEAF}"
        )

    def _walk_in_place(self) -> Column:
        trees_bc, width = self.shared_walker, self.width

        @F.arrow_udf("array<double>")
        def sum_leaf_values(features: pa.Array) -> pa.Array:
            return from_matrix(
                TreeTraverser(*trees_bc.value).totals(to_matrix(features), width)
            )

        return sum_leaf_values("features")

    @cached_property
    def _routers(self) -> list[Broadcast]:
        """Broadcast routing trees, with each branch replaced by a leaf storing ``bundle + 1``."""
        stubs = self.branches.selectExpr(
            "model",
            "bundle",
            "tree_no",
            "0 AS slot",
            *Path._fields,
            f"array({LEAF}S) AS feature",
            "array_repeat(0D, 0) AS threshold",
            "array(bundle + 1D) AS leaf_values",
        )
        # Deduplicate whole trees by bundle, since one is enough to route every row to it.
        whole_trees_df = stubs.filter("size(path_side) = 0").dropDuplicates(["bundle"])
        stubs = compute_table_size(
            stubs.filter("size(path_side) > 0").unionByName(whole_trees_df)
        )
        n_chunks = max(math.ceil(stubs.n_bytes / _ROUTER_BYTES), 1)
        return [
            _broadcast_branches(stubs.rows.filter(f"bundle % {n_chunks} = {i}"))
            for i in range(n_chunks)
        ]

    def _walk_by_bundle(
        self, df: DataFrame, key_cols: Sequence[str], model_col: Column | None
    ) -> DataFrame:
        width = self.width
        totals_df = sum_leaf_values_by_key(
            df, key_cols, model_col, self.branches, self._routers, width
        )
        return df.join(totals_df, list(key_cols), "left").withColumn(
            "totals", F.expr(f"coalesce(totals, array_repeat(0D, {width}))")
        )

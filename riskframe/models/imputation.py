"""Missing value imputation with unpruned decision trees trained on rows with a known target."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.cluster import TASK_ROWS, ensure_materialized
from riskframe.functions.features import valid_days_employed
from riskframe.functions.numbers import is_finite
from riskframe.functions.vectors import assemble
from riskframe.operators.encoding import OrdinalEncoder
from riskframe.schema import ATTRIBUTES, TEXT_ATTRIBUTES
from riskframe.sources.folders import read_json, write_json
from riskframe.trees.criteria import HighCardinalityGiniCriterion, SquaredErrorCriterion
from riskframe.trees.ensemble import TreeEnsemble
from riskframe.trees.growth import grow_trees
from riskframe.trees.rule import TreeParams
from riskframe.trees.training_sets import TrainingSets

MAX_BINS = 32_768


@dataclass(frozen=True)
class TreeImputer:
    """Imputer with one decision tree per target column, all using the same predictors.

    String targets use a classification tree. Numeric targets use a regression tree, which scales to
    thousands of distinct values. Both predict a value seen in training, never an average. Null and
    unseen predictor values sort below all known values, so every row gets a prediction. ``learned``
    records whether each target had any training rows; if it had none, the prediction is null.
    """

    dictionary: OrdinalEncoder
    trees: TreeEnsemble
    predictors: Sequence[str]
    learned: Mapping[str, bool]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        targets: Sequence[str],
        predictors: Sequence[str],
        encoder: OrdinalEncoder | None = None,
        max_bins: int = MAX_BINS,
    ) -> Self:
        """Fit one tree per target, optionally reusing a fitted ``encoder`` for the string columns.

        A predictor with more than ``max_bins`` distinct values is split only at that many quantiles.
        """
        string_cols = _get_string_columns(df, [*predictors, *targets])
        encoder = encoder or OrdinalEncoder.fit(df, string_cols)
        target_cols = [
            f"`_code_{name}`" if name in string_cols else f"`{name}`"
            for name in targets
        ]
        target_array = F.array(*target_cols).cast("array<double>")
        train_df = (
            _with_features(df, encoder, predictors, string_cols)
            .select("features", F.posexplode(target_array).alias("slot", "target"))
            .filter(is_finite(F.col("target")))
        )
        training = TrainingSets.of(train_df, "target", set_no="slot")
        tree_specs = []
        for slot, name in enumerate(targets):
            squared_error = SquaredErrorCriterion.for_total(
                training.magnitudes.get(slot, 0)
            )
            tree_specs.append(
                (
                    slot,
                    TreeParams(
                        (
                            HighCardinalityGiniCriterion()
                            if name in string_cols
                            else squared_error
                        ),
                        slot=slot,
                    ),
                )
            )
        trees = grow_trees(
            training, tree_specs, max_bins, TASK_ROWS.of(df.sparkSession)
        )
        learned = {name: slot in training.sizes for slot, name in enumerate(targets)}
        return cls(encoder, trees.materialized(), list(predictors), learned)

    def answer(self, df: DataFrame, key: str) -> DataFrame:
        """Add a ``tree_<target>`` prediction column for each target."""
        string_cols = _get_string_columns(df, self.predictors)
        dtypes = dict(df.dtypes)
        scored_df = self.trees.with_totals(
            _with_features(df, self.dictionary, self.predictors, string_cols), [key]
        )
        for slot, (target, is_fitted) in enumerate(self.learned.items()):
            prediction = F.when(F.lit(is_fitted), F.col("totals")[slot])
            if dtypes[target] == "string":
                scored_df = self.dictionary.decode(
                    scored_df, target, prediction, f"tree_{target}"
                )
            else:
                scored_df = scored_df.withColumn(
                    f"tree_{target}", prediction.cast(dtypes[target])
                )
        return scored_df.drop("features", "totals")

    def fill(self, df: DataFrame, key: str) -> DataFrame:
        """Add the prediction columns from ``answer`` and use them to fill null targets."""
        imputed_cols = {
            target: F.coalesce(target, f"tree_{target}") for target in self.learned
        }
        return self.answer(df, key).withColumns(imputed_cols)

    def save(self, spark: SparkSession, path: str) -> None:
        self.dictionary.save(spark, f"{path}/dictionary")
        self.trees.save(spark, f"{path}/trees")
        columns = {"predictors": self.predictors, "learned": self.learned}
        write_json(spark, f"{path}/columns.json", columns)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            OrdinalEncoder.load(spark, f"{path}/dictionary"),
            TreeEnsemble.load(spark, f"{path}/trees"),
            **read_json(spark, f"{path}/columns.json"),
        )


def _get_string_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    dtypes = dict(df.dtypes)
    return [name for name in columns if dtypes[name] == "string"]


def _with_features(
    df: DataFrame,
    encoder: OrdinalEncoder,
    predictors: Sequence[str],
    string_cols: Sequence[str],
) -> DataFrame:
    """Assemble the predictors into a feature vector, keeping any encoded non-predictor columns."""
    input_cols = [
        f"_code_{name}" if name in string_cols else name for name in predictors
    ]
    encoded_df = encoder.encode(df, string_cols, prefix="_code_")
    return encoded_df.select("*", assemble(input_cols, float("-inf"))).drop(
        *set(input_cols) - set(predictors)
    )


def attribute_predictors(target: str) -> list[str]:
    """Return all attributes except ``target`` and flag_mobil, which is constant."""
    return [name for name in ATTRIBUTES if name not in (target, "flag_mobil")]


@dataclass(frozen=True)
class AttributeImputer:
    """Imputes occupation_type, then days_employed, in raw applications.

    Order matters: the occupation tree still sees the placeholder value for unemployed
    applicants, and the employment tree sees the imputed occupation.
    """

    occupation: TreeImputer
    employment: TreeImputer

    @classmethod
    def fit(cls, applications_df: DataFrame, key: str) -> Self:
        encoder = OrdinalEncoder.fit(applications_df, TEXT_ATTRIBUTES)

        def fit_tree(df: DataFrame, target: str) -> TreeImputer:
            return TreeImputer.fit(df, [target], attribute_predictors(target), encoder)

        occupation_imputer = fit_tree(applications_df, "occupation_type")
        imputed_df = _nullify_placeholders(
            occupation_imputer.fill(applications_df, key)
        )
        return cls(occupation_imputer, fit_tree(imputed_df, "days_employed"))

    def fill(self, applications_df: DataFrame, key: str) -> DataFrame:
        imputed_df = _nullify_placeholders(self.occupation.fill(applications_df, key))
        # Materialize first: a single stage would use two Python workers per task, each holding both trees.
        return self.employment.fill(ensure_materialized(imputed_df), key)

    def save(self, spark: SparkSession, path: str) -> None:
        self.occupation.save(spark, f"{path}/occupation")
        self.employment.save(spark, f"{path}/employment")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            TreeImputer.load(spark, f"{path}/occupation"),
            TreeImputer.load(spark, f"{path}/employment"),
        )


def _nullify_placeholders(applications_df: DataFrame) -> DataFrame:
    return applications_df.withColumn(
        "days_employed", valid_days_employed(F.col("days_employed"))
    )

"""Preprocessing steps as ``pyspark.ml.Pipeline`` stages that can be combined with MLlib stages.

Settings are ``Param``s passed as keyword arguments, so they can be tuned with ``ParamGridBuilder``.
Both unfitted and fitted stages are saved and loaded with their pipeline.
"""

from typing import ClassVar

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from riskframe.functions import features
from riskframe.models.imputation import MAX_BINS, TreeImputer
from riskframe.operators.encoding import OrdinalEncoder
from riskframe.operators.outliers import Fences
from riskframe.sources.outputs import Saveable

_INT = TypeConverters.toInt
_TEXT = TypeConverters.toString
_NAMES = TypeConverters.toListString


def _make_param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    _defaults: ClassVar[dict] = {}

    def __init__(self, **settings):
        super().__init__()
        self._setDefault(**self._defaults)
        self._set(**settings)

    def _values(self, *names: str) -> list:
        return [self.getOrDefault(name) for name in names]


class _FittedWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.fitted.save(self.sparkSession, f"{path}/fitted")


class _FittedReader(DefaultParamsReader):
    def load(self, path: str) -> "FittedStage":
        stage = super().load(path)
        stage.fitted = stage.fitted_type.load(self.sparkSession, f"{path}/fitted")
        return stage


class FittedStage(_Stage, Model):
    """Base model that holds its estimator's params and stores the learned state in ``fitted``."""

    fitted_type: ClassVar[type[Saveable]]

    def __init__(self, fitted: Saveable | None = None):
        super().__init__()
        self.fitted = fitted

    def write(self) -> _FittedWriter:
        return _FittedWriter(self)

    @classmethod
    def read(cls) -> _FittedReader:
        return _FittedReader(cls)


class DeriveFeatures(_Stage, Transformer):
    """Adds age and experience_level, caps household counts, and removes the ``dropped`` columns."""

    max_children = _make_param("max_children", "cap on cnt_children", _INT)
    max_family_members = _make_param(
        "max_family_members", "cap on cnt_fam_members", _INT
    )
    age_column = _make_param(
        "age_column", "the day count that age is taken from", _TEXT
    )
    dropped = _make_param("dropped", "columns to leave out of the result", _NAMES)
    _defaults: ClassVar = {
        "max_children": features.MAX_CHILDREN,
        "max_family_members": features.MAX_FAMILY_MEMBERS,
        "age_column": features.AGE_COLUMN,
        "dropped": [],
    }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self._values("max_children", "max_family_members", "age_column")
        derived = dataset.withColumns(features.derived_features(*settings))
        return derived.drop(*self.getOrDefault("dropped"))


class _EncodeRanksParams(_Stage):
    columns = _make_param("columns", "columns to replace by their ranks", _NAMES)
    strict = _make_param(
        "strict", "whether an unseen value is an error", TypeConverters.toBoolean
    )
    _defaults: ClassVar = {"strict": False}


class EncodeRanksModel(_EncodeRanksParams, FittedStage):
    fitted_type = OrdinalEncoder

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encode = (
            self.fitted.encode_strictly
            if self.getOrDefault("strict")
            else self.fitted.encode
        )
        return encode(dataset)


class EncodeRanks(_EncodeRanksParams, Estimator):
    """Ordinal-encodes values by rank. Unseen values map to -1, or raise an error if ``strict``."""

    def _fit(self, dataset: DataFrame) -> EncodeRanksModel:
        fitted = OrdinalEncoder.fit(dataset, self.getOrDefault("columns"))
        return self._copyValues(EncodeRanksModel(fitted))


class _ImputerParams(_Stage):
    target = _make_param("target", "column whose nulls are filled", _TEXT)
    key = _make_param("key", "column that identifies a row", _TEXT)
    predictors = _make_param(
        "predictors", "columns to learn from; all others if empty", _NAMES
    )
    unused = _make_param("unused", "columns never to learn from", _NAMES)
    max_bins = _make_param(
        "max_bins", "most values of a predictor that are told apart", _INT
    )
    _defaults: ClassVar = {"predictors": [], "unused": [], "max_bins": MAX_BINS}


class ImputeWithTreeModel(_ImputerParams, FittedStage):
    fitted_type = TreeImputer

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.fill(dataset, self.getOrDefault("key"))


class ImputeWithTree(_ImputerParams, Estimator):
    """Imputes nulls in ``target`` with a decision tree trained on the non-null rows."""

    def _fit(self, dataset: DataFrame) -> ImputeWithTreeModel:
        target, key, included, excluded = self._values(
            "target", "key", "predictors", "unused"
        )
        predictors = [
            c for c in included or dataset.columns if c not in (target, key, *excluded)
        ]
        max_bins = self.getOrDefault("max_bins")
        fitted = TreeImputer.fit(dataset, [target], predictors, max_bins=max_bins)
        return self._copyValues(ImputeWithTreeModel(fitted))


class _FenceParams(_Stage):
    columns = _make_param("columns", "columns whose outliers are clipped", _NAMES)


class ClipToFencesModel(_FenceParams, FittedStage):
    fitted_type = Fences

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.clip(dataset)


class ClipToFences(_FenceParams, Estimator):
    """Clips outliers in ``columns`` to their Tukey (IQR) fences."""

    def _fit(self, dataset: DataFrame) -> ClipToFencesModel:
        fitted = Fences.fit(dataset, self.getOrDefault("columns"))
        return self._copyValues(ClipToFencesModel(fitted))

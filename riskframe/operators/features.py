"""Derive human-readable model features from applications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.features import derived_features
from riskframe.schema import FEATURES


def derive_features(
    applications: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_cols`` and the model features, without imputation or encoding."""
    return applications.withColumns(derived_features()).selectExpr(
        *passthrough_cols, *FEATURES
    )

"""Literal arrays and DataFrames, and class label encoding and decoding."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.schema import RISK_LEVEL_NAMES


def literal_array(values: Sequence, element_type: str = "string") -> Column:
    """Build an array literal from one JSON string, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_dataframe(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Build a small constant DataFrame. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_array(records, f"struct<{schema}>"))
    )


def class_code(level: Column, levels: Sequence[str] = RISK_LEVEL_NAMES) -> Column:
    """Encode ``level`` as its zero-based index in ``levels``. Null or unknown values fail the job."""
    code = F.array_position(literal_array(levels), level).cast("int") - 1
    error_message = F.concat(F.lit("unknown class: "), F.coalesce(level, F.lit("null")))
    return F.when(code >= 0, code).otherwise(F.raise_error(error_message))


def class_name(code: Column, levels: Sequence[str] = RISK_LEVEL_NAMES) -> Column:
    return F.get(literal_array(levels), code.cast("int"))

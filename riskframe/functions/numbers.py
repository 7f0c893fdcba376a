"""Numeric expressions for NaN and infinity handling, safe division and order-independent sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUANTIZATION_SCALE = float(1 << 20)


def is_finite(value: Column) -> Column:
    """Return false for NaN and +/-infinity, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    value = value.cast("double")
    return F.when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def stable_sum_parts(value: Column) -> tuple[Column, Column]:
    """Return two aggregates that add up to the sum of ``value``, regardless of row order.

    The first sums the values quantized to multiples of 2**-20, which add exactly as doubles. The
    second sums the residuals, whose rounding error stays far below the ninth decimal place.
    """
    value = F.coalesce(value, F.lit(0.0))
    quantized = F.rint(value * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
    return F.sum(quantized), F.sum(value - quantized)


def stable_sum(value: Column) -> Column:
    """Sum ``value`` independently of row order and partitioning, treating nulls as zero."""
    quantized_sum, residual_sum = stable_sum_parts(value)
    return quantized_sum + residual_sum

"""Helpers for reading corpus columns and joining per-row results back without name collisions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Return the top-level column ``name``, escaping any special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def clean_text_column(name: str) -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def row_key(id_column: str, *content: Column) -> Column:
    """Build a short, non-null join key from the row's id and a hash of ``content``."""
    return F.concat_ws(
        ":", column(id_column).cast("string"), F.hex(F.xxhash64(*content))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame,
    value: Column,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns derived from an expensive ``value`` expression, evaluating it only once."""
    value_col = unique_column_name(df, "_value")
    # The explode blocks predicate pushdown, which would re-evaluate the value for a later filter.
    value_df = df.withColumn(value_col, F.explode(F.array(value)))
    return value_df.withColumns(build_columns(F.col(value_col))).drop(value_col)


def join_results(
    df: DataFrame,
    key: Column,
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results_df`` and add columns built from each result struct (null if unmatched).

    ``results_df`` must have at most one row per ``key``. Only duplicate rows share a key, and Spark
    splits any resulting skewed partition as it does in a regular join.
    """
    key_col = unique_column_name(df, "_key")
    result_col = unique_column_name(df, "_found")
    result_struct = F.struct(*results_df.drop("key").columns)
    packed_df = results_df.select(
        F.col("key").alias(key_col), result_struct.alias(result_col)
    )
    joined_df = df.withColumn(key_col, key).join(packed_df, key_col, "left")
    return joined_df.withColumns(build_columns(F.col(result_col))).drop(
        key_col, result_col
    )

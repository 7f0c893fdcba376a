"""Running totals and ranks within groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.cluster import (
    TASK_ROWS,
    materialize,
    get_parallelism,
    ensure_materialized,
)
from riskframe.operators.joins import lookup_join

# Range partitions stream and can spill, so they may be this many times the in-memory group size.
_RANGE_FACTOR = 20


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` for each measure.

    ``order_by`` must have no ties within a group, and ``group_cols`` must not contain nulls.

    A plain window sends each group to one task, so it is used only when the table fits in one.
    Larger tables are range-partitioned; each partition is summed independently and then offset
    by the total of the preceding partitions.
    """
    df = ensure_materialized(df)
    n_rows = df.count()
    rows_per_task = TASK_ROWS.of(df.sparkSession)
    group_window = Window.partitionBy(*group_cols)
    if n_rows <= rows_per_task:
        running_window = group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return df.select(
            "*",
            *(
                F.sum(x).over(running_window).alias(f"running_{name}")
                for name, x in measures.items()
            ),
            *(
                F.sum(x).over(group_window).alias(f"total_{name}")
                for name, x in measures.items()
            ),
        )

    # Range boundaries are sampled, so materialize to ensure both reads see the same partitions.
    n_ranges = max(
        get_parallelism(df.sparkSession), n_rows // (_RANGE_FACTOR * rows_per_task)
    )
    partitioned = df.repartitionByRange(n_ranges, *group_cols, *order_by)
    ranges = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        ranges.groupBy(*group_cols, "_range")
        .agg(*(F.sum(x).alias(f"_{name}") for name, x in measures.items()))
        .select(
            *group_cols,
            "_range",
            *(
                F.sum(f"_{name}").over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ),
            *(
                F.sum(f"_{name}").over(group_window).alias(f"total_{name}")
                for name in measures
            ),
        )
    )
    range_window = Window.partitionBy(*group_cols, "_range").orderBy(*order_by)
    running_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
    with_offsets = lookup_join(ranges, offsets, [*group_cols, "_range"])
    return with_offsets.repartitionById(n_ranges, "_range").select(
        *df.columns,
        *(
            (F.zeroifnull(f"_before_{name}") + F.sum(x).over(running_window)).alias(
                f"running_{name}"
            )
            for name, x in measures.items()
        ),
        *(f"total_{name}" for name in measures),
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
    size_col: str,
) -> DataFrame:
    """Add each row's 0-based rank in its group as ``rank_col`` and the group size as ``size_col``."""
    totals = with_running_totals(df, group_cols, order_by, {"rows": F.lit(1)})
    return totals.select(
        *df.columns,
        (F.col("running_rows") - 1).alias(rank_col),
        F.col("total_rows").alias(size_col),
    )


def with_content_key(df: DataFrame, key: str) -> DataFrame:
    """Add a deterministic 0-based surrogate ``key``, ordered only by the row values."""
    counts = df.groupBy(*df.columns).agg(
        F.count("*").alias("_copies"), F.lit(0).alias("_all")
    )
    totals = with_running_totals(
        counts, ["_all"], df.columns, {"rows": F.col("_copies")}
    )
    # Number large groups of duplicates in chunks of bounded size.
    chunk_size = TASK_ROWS.of(df.sparkSession)
    chunk_starts = f"explode(sequence(running_rows - _copies, running_rows - 1, {chunk_size})) AS _first"
    row_numbers = F.expr(
        f"explode(sequence(_first, least(_first + {chunk_size}, running_rows) - 1))"
    )
    chunks = totals.selectExpr("*", chunk_starts).repartition("_first")
    return chunks.select(row_numbers.alias(key), *df.columns)

"""Spark SQL helpers for finding repeated lines per host and removing lines from text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.corpus import let, unique_column_name
from riskframe.operators.joins import lookup_join


def _explode_lines(pages: DataFrame, *keys: str) -> DataFrame:
    lines_df = pages.select(*keys, F.explode(F.array_distinct("lines")).alias("line"))
    return lines_df.filter("line IS NOT NULL")


def _count_pages_per_line(pages: DataFrame, min_pages: int) -> DataFrame:
    return (
        _explode_lines(pages, "host")
        .groupBy("host", "line")
        .agg(F.count("*").alias("line_pages"))
        .filter(F.col("line_pages") >= min_pages)
    )


def find_recurring_lines(pages: DataFrame, min_pages: int) -> DataFrame:
    """Return each page's sorted ``lines`` that appear on at least ``min_pages`` pages of its host.

    Pages are keyed by ``host`` and ``content``; those with no recurring lines are omitted. The
    number of recurring lines per host is unbounded, so they are joined as individual rows instead
    of one array per host, and pages sharing a common line are spread across multiple tasks.
    """
    recurring_df = _count_pages_per_line(pages, min_pages).select("host", "line")
    return (
        lookup_join(
            _explode_lines(pages, "host", "content"),
            recurring_df,
            ["host", "line"],
            "left_semi",
        )
        .groupBy("host", "content")
        .agg(F.sort_array(F.collect_list("line")).alias("lines"))
    )


def find_frequent_lines(
    pages: DataFrame, min_pages: int, max_ratio: float
) -> DataFrame:
    """Return a sorted array of frequent ``lines`` for each ``host``.

    A line is frequent if it appears on at least ``min_pages`` pages and on more than ``max_ratio``
    of the host's pages. ``pages`` must have a ``host`` column and a ``lines`` array of hashes, with
    nulls for lines to ignore.

    Partial aggregation prevents large hosts and common lines from becoming hot keys. Regardless of
    page count, a host's array has at most 1 / ``max_ratio`` times its average lines per page.
    """
    if max_ratio <= 0:
        raise ValueError("the share of pages must be positive")
    host_counts = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    line_counts = _count_pages_per_line(pages, min_pages)
    return (
        lookup_join(
            line_counts, host_counts.filter(F.col("host_pages") >= min_pages), ["host"]
        )
        .filter(F.col("line_pages") / F.col("host_pages") > max_ratio)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("line")).alias("lines"))
    )


def join_frequent_lines(
    df: DataFrame, host: Column, frequent_df: DataFrame, content: Column | None = None
) -> tuple[DataFrame, str]:
    """Left-join each host's frequent lines to ``df`` and return the result and new column name.

    The column is null for unmatched rows. ``frequent_df`` is broadcast if its measured size is
    small enough. Otherwise ``df`` is shuffled, with large hosts spread across multiple tasks. If
    ``content`` is given, it is added to the join key and ``frequent_df`` holds one array per page.
    """
    lines_column = unique_column_name(df, "_host_lines")
    join_keys = (
        {"host": host} if content is None else {"host": host, "content": content}
    )
    keyed_df = df.select(
        *(join_keys[key].alias(key) for key in join_keys), F.struct("*").alias("row")
    )
    joined_df = lookup_join(keyed_df, frequent_df, list(join_keys), "left")
    return joined_df.select("row.*", F.col("lines").alias(lines_column)), lines_column


def find_matching_positions(hashes: Column, sorted_hashes: Column) -> Column:
    """Return the positions in ``hashes`` of values found in ``sorted_hashes`` by binary search."""

    def contains(value: Column) -> Column:
        def search_step(index: Column, bit: Column) -> Column:
            next_index = index + F.pow(F.lit(2), bit).cast("int")
            return F.when(
                F.get(sorted_hashes, next_index) <= value, next_index
            ).otherwise(index)

        bits = F.sequence(F.floor(F.log2(F.size(sorted_hashes))), F.lit(0))
        return F.get(sorted_hashes, F.aggregate(bits, F.lit(0), search_step)) == value

    positions = F.array_compact(
        F.transform(hashes, lambda value, i: F.when(contains(value), i))
    )
    return F.when(sorted_hashes.isNotNull(), positions).otherwise(F.array())


def remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at the given zero-based ``positions`` from ``text``."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda i: F.get(lines, i)), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)

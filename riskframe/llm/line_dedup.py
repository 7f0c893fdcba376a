"""Line-level deduplication: remove boilerplate lines repeated across a host's pages."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.cluster import materialize
from riskframe.llm.corpus import column, clean_text_column, with_derived_columns
from riskframe.llm.lines import (
    join_frequent_lines,
    find_frequent_lines,
    find_matching_positions,
    remove_lines,
)
from riskframe.sources.folders import ScratchSpace


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(string.whitespace))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def drop_boilerplate(
    pages: DataFrame,
    max_ratio: float = 0.02,
    min_pages: int = 5,
    copies_count_once: bool = False,
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Drop lines that appear on more than ``max_ratio`` of their host's pages.

    Rewrites the text column and adds ``n_lines`` and ``removed_lines`` (zero-based positions).
    Lines are trimmed before comparison. Blank lines are kept, as are lines on fewer than
    ``min_pages`` pages, so that small sites do not lose all their content. With
    ``copies_count_once``, a host's pages are deduplicated by text before counting.

    Lines at exactly ``max_ratio`` are kept. A line is counted at most once per page, and duplicate
    rows count as separate pages by default. Rows with a null host are grouped as one host. Null
    text counts as an empty page and remains null; a page containing only boilerplate becomes empty.

    Runs in two passes, one to count line hashes and one to rewrite the text, without Python UDFs.
    """
    text = clean_text_column(text_column)
    host_hash = F.xxhash64(column(host_column))
    line_hashes = F.transform(F.split(text, "\n"), _line_hash)
    with ScratchSpace(pages.sparkSession) as scratch:
        content_hash = F.xxhash64(text).alias("content")
        hashed_df = scratch.store(
            pages.select(
                host_hash.alias("host"), content_hash, line_hashes.alias("lines")
            )
        )
        pages_to_count = hashed_df.distinct() if copies_count_once else hashed_df
        boilerplate_df = materialize(
            find_frequent_lines(pages_to_count, min_pages, max_ratio)
        )

    def build_output_columns(removed_positions: Column) -> dict[str, Column]:
        filtered_text = remove_lines(text, removed_positions)
        return {
            text_column: F.when(F.size(removed_positions) > 0, filtered_text).otherwise(
                column(text_column)
            ),
            "n_lines": F.size(F.split(text, "\n")),
            "removed_lines": removed_positions,
        }

    pages, lines_column = join_frequent_lines(pages, host_hash, boilerplate_df)
    return with_derived_columns(
        pages,
        find_matching_positions(line_hashes, F.col(lines_column)),
        build_output_columns,
    ).drop(lines_column)

"""Quality filtering: remove each host's frequent lines and reject short or repetitive documents."""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.cluster import materialize
from riskframe.llm.batches import (
    from_list_array,
    map_texts,
    row_indices,
    row_sums,
    to_list_array,
)
from riskframe.llm.corpus import column, clean_text_column, with_derived_columns
from riskframe.llm.lines import (
    join_frequent_lines,
    find_matching_positions,
    find_recurring_lines,
    remove_lines,
)
from riskframe.llm.words import (
    NOT_ALPHANUMERIC,
    WHITESPACE_TABLE,
    WordBatch,
    make_translation_table,
    hash_combine,
)
from riskframe.sources.folders import ScratchSpace

_SYMBOL = "[#*$%&|<>]"
# Normalize digits and punctuation so that variants of a templated line get the same hash.
_LINE_TRANSLATION_TABLE = make_translation_table(
    NOT_ALPHANUMERIC, string.digits, "0" * 10
)
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_PROFILE_SCHEMA = "lines array<long>, line_words array<long>, " + ", ".join(
    f"{m} long" for m in QUALITY_METRICS
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line removal and document filtering.

    A line is removed if it occurs in more than ``max_documents`` documents of a host, regardless
    of the host's size. A document is ``depleted`` if line removal leaves fewer than ``min_words``
    words or less than ``min_kept_share`` of its words. It is ``base_failed`` if the original text
    has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` percent of its words
    are covered by repeated n-grams of length ``repeat_window``.
    """

    max_documents: int = 10
    min_words: int = 20
    min_kept_share: float = 0.5
    repeat_window: int = 8
    max_repeat_percent: int = 30


def _count_duplicate_lines(
    lines: pa.Array, offsets: np.ndarray, has_word: np.ndarray
) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    text_indices = row_indices(offsets)
    line_keys = pd.Index(
        text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    )
    return row_sums(line_keys.duplicated() & has_word, offsets)


def _count_repeated_words(words: WordBatch, ngram_size: int) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts, hashes = words.ngrams(ngram_size)
    repeated_starts = starts[
        pd.Index(hash_combine(hashes, words.owners[starts])).duplicated(keep=False)
    ]
    covered = np.zeros(len(words), bool)
    for offset in range(ngram_size):
        covered[repeated_starts + offset] = True
    return row_sums(covered, words.bounds)


def _line_hashes(lines: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Hash the normalized lines of each text. Lines with no letter or digit map to null."""
    words = WordBatch(pc.utf8_lower(lines), _LINE_TRANSLATION_TABLE)
    return to_list_array(
        pa.array(words.text_hashes().view(np.int64), mask=words.counts == 0), offsets
    )


def _hash_lines(texts: pa.Array) -> pa.Array:
    return _line_hashes(*from_list_array(pc.split_pattern(texts, "\n")))


def _profile_texts(texts: pa.Array, repeat_window: int) -> pa.Array:
    """Compute each text's quality metrics, line hashes and per-line word counts."""
    lines, offsets = from_list_array(pc.split_pattern(texts, "\n"))
    line_words = WordBatch(lines, WHITESPACE_TABLE)
    words = line_words.regrouped(offsets)
    # Only ASCII whitespace separates words, so every UTF-8 continuation byte belongs to a word.
    continuation_bytes = (
        pc.binary_length(texts).to_numpy() - pc.utf8_length(texts).to_numpy()
    )
    fields = {
        "lines": _line_hashes(lines, offsets),
        "line_words": to_list_array(line_words.counts, offsets),
        "n_words": words.counts,
        "word_chars": row_sums(words.ends - words.starts, words.bounds)
        - continuation_bytes,
        "n_symbols": pc.count_substring_regex(texts, _SYMBOL).cast(pa.int64()),
        "n_dup_lines": _count_duplicate_lines(lines, offsets, line_words.counts > 0),
        "n_repeat_words": _count_repeated_words(words, repeat_window),
    }
    return pa.record_batch(fields).to_struct_array()


def _build_verdict_columns(
    profile: Column, removed_lines: Column, rules: QualityRules
) -> dict[str, Column]:
    n_words = profile.n_words
    zero = F.lit(0).cast("long")
    n_removed_words = F.aggregate(
        removed_lines, zero, lambda acc, i: acc + F.get(profile.line_words, i)
    )
    min_remaining = F.greatest(F.lit(rules.min_words), rules.min_kept_share * n_words)
    depleted = (n_removed_words > 0) & (n_words - n_removed_words < min_remaining)
    repetitive = 100 * profile.n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | repetitive
    return {
        **{name: profile[name] for name in QUALITY_METRICS},
        "base_failed": base_failed,
        "removed_lines": removed_lines,
        "n_removed_words": n_removed_words,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Compute quality metrics, remove each host's frequent lines and flag the documents to keep.

    Words are split on ASCII whitespace. Adds ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``, computed on the original text. Line
    removal adds ``removed_lines`` (zero-based indices), ``n_removed_words``, ``depleted`` and
    ``clean_text``. ``kept`` is true unless ``base_failed`` or ``depleted`` is true.

    Line matching ignores case, ASCII punctuation, spacing and digit values. Lines with no letter
    or digit are always kept, and values exactly at a threshold pass. Documents are counted by
    distinct content, so duplicate rows and exact copies count once; removing them is left to
    deduplication. Rows with a null host are grouped as one host. Null or empty text gets 0 for
    every metric and is rejected.
    """
    text = clean_text_column(text_column)
    host = F.xxhash64(column(host_column))
    with ScratchSpace(docs.sparkSession) as scratch:
        line_hashes = map_texts(text, _hash_lines, "array<long>").alias("lines")
        hashed_docs = docs.select(
            host.alias("host"), F.xxhash64(text).alias("content"), line_hashes
        )
        distinct_docs = scratch.store(hashed_docs.distinct())
        frequent_lines = materialize(
            find_recurring_lines(distinct_docs, rules.max_documents + 1)
        )
    docs, host_lines_column = join_frequent_lines(
        docs, host, frequent_lines, F.xxhash64(text)
    )

    def build_output_columns(profile: Column) -> dict[str, Column]:
        removed_lines = find_matching_positions(profile.lines, F.col(host_lines_column))
        clean_text = F.when(
            F.size(removed_lines) > 0, remove_lines(text, removed_lines)
        ).otherwise(text)
        return _build_verdict_columns(profile, removed_lines, rules) | {
            "clean_text": clean_text
        }

    profiles = map_texts(
        text,
        partial(_profile_texts, repeat_window=rules.repeat_window),
        _PROFILE_SCHEMA,
    )
    return with_derived_columns(docs, profiles, build_output_columns).drop(
        host_lines_column
    )

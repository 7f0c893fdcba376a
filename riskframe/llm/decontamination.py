"""Benchmark contamination detection using a prefix-filtered set similarity join.

A *passage* is a sequence of consecutive words from a benchmark item, or the whole item. A document
contains a passage if a window of the same length includes enough of its shingles. Documents are
split into overlapping *chunks* (the ``piece`` column) so that every window fits in a chunk, and
passages are joined to chunks on their shingle sets (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008):

1. Order shingles by corpus frequency, rarest first.
2. Prefix filter: a passage that requires k of its n shingles must share one of its n - k + 1 rarest
   with the chunk. Only that prefix is joined, so common phrases do not generate candidates.
3. The chunk must have at least k shingles in total (length filter), and at least k at or after the
   shared shingle in that order (positional filter).
4. Verify the windows of each remaining candidate pair word by word.

A Bloom filter drops chunks with no benchmark shingle before the shuffle. Its size is capped; a more
saturated filter only lets more chunks into the join.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.batches import map_slices, map_texts
from riskframe.llm.corpus import column, row_key, clean_text_column, join_results
from riskframe.llm.words import ALPHANUMERIC_LOWER_TABLE, WordBatch
from riskframe.operators.joins import SizedTable, lookup_join, materialize_with_size
from riskframe.sources.folders import ScratchSpace

_CHUNK_SCHEMA = "key string, start long, piece string, shingles array<long>"
_WINDOW_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "containment": pa.float64()}
)
_VERIFIED_SCHEMA = (
    "key string, passage string,"
    " windows array<struct<start: long, end: long, containment: double>>"
)


@dataclass(frozen=True)
class ContainmentRule:
    """Criteria for matching a benchmark item in a document.

    Every sequence of ``passage_words`` consecutive words in an item is a passage. If the item is
    shorter, or ``passage_words`` is None, the whole item is one passage. A window must contain at
    least ``min_percent`` of the passage's shingles, each ``shingle_words`` words long. If
    ``verbatim`` is set, it must also match the passage word for word.
    """

    passage_words: int | None = 10
    shingle_words: int = 5
    min_percent: int = 100
    verbatim: bool = True

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be 1 to 100")


@dataclass(frozen=True)
class _BloomFilter:
    """A blocked Bloom filter in which each hash sets three bits of one 64-bit cell."""

    cells: np.ndarray

    MAX_CELLS = 1 << 21
    SHIFTS = (46, 52, 58)

    @classmethod
    def of(cls, hashes: DataFrame, expected_items: int) -> Self:
        n_cells = min(cls.MAX_CELLS, 2 << expected_items.bit_length())
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {n}) & 63))" for n in cls.SHIFTS
        )
        by_cell = hashes.groupBy(F.col("hash").bitwiseAND(n_cells - 1).alias("cell"))
        cell_masks = by_cell.agg(F.bit_or(F.expr(mask_expr)).alias("bits")).toArrow()
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of hashes that pass the filter, including any false positives."""
        cells = self.cells[hashes & (len(self.cells) - 1)]
        hits = np.flatnonzero(cells)
        for shift in self.SHIFTS:
            hits = hits[(cells[hits] >> (hashes[hits] >> shift & 63)) & 1 == 1]
        return hits


def _extract_passages(batch: pa.RecordBatch, rule: ContainmentRule) -> dict:
    words = WordBatch(batch["text"], ALPHANUMERIC_LOWER_TABLE)
    width = min(rule.shingle_words, rule.passage_words or rule.shingle_words)
    ngram_starts, hashes = words.ngrams(width, keep_short=True)
    shingle_by_start = dict(zip(ngram_starts.tolist(), hashes.view(np.int64).tolist()))
    item_indices = []
    passages = []
    lengths = []
    shingles = []
    for item_index, (offset, n_words) in enumerate(
        zip(words.bounds.tolist(), words.counts.tolist())
    ):
        length = min(n_words, rule.passage_words or n_words)
        for passage_start in (
            range(offset, offset + n_words - length + 1) if n_words else ()
        ):
            item_indices.append(item_index)
            passages.append(words.phrase(passage_start, passage_start + length - 1))
            lengths.append(length)
            starts = range(passage_start, passage_start + max(length - width, 0) + 1)
            shingles.append(sorted({shingle_by_start[start] for start in starts}))
    return {
        "item_id": batch["item_id"].take(pa.array(item_indices, pa.int64())),
        "passage": pa.array(passages, pa.string()),
        "length": pa.array(lengths, pa.int64()),
        "shingles": pa.array(shingles, pa.list_(pa.int64())),
    }


def _scan(
    batch: pa.RecordBatch, known: _BloomFilter, widths: list[int], stride: int
) -> dict:
    """Return the text chunks that may contain a benchmark shingle.

    ``stride`` is the length of the longest passage. Each chunk covers the windows that start in its
    first ``stride`` words, and extends far enough to include them in full.
    """
    words = WordBatch(batch["text"], ALPHANUMERIC_LOWER_TABLE)
    offsets = words.bounds.tolist()
    chunk_size = 2 * stride - 1
    shingles = defaultdict(set)
    for width in widths:
        ngram_starts, hashes = words.ngrams(width)
        hits = known.find(hashes.view(np.int64))
        rows = np.searchsorted(words.bounds, ngram_starts[hits], "right") - 1
        positions = ngram_starts[hits] - words.bounds[rows]
        for row, position, shingle in np.c_[
            rows, positions, hashes[hits].view(np.int64)
        ].tolist():
            for start in (
                position - position % stride,
                position - position % stride - stride,
            ):
                if start >= 0 and position + width <= start + chunk_size:
                    shingles[row, start].add(shingle)
    chunks = [
        words.phrase(
            offsets[row] + start,
            min(offsets[row] + start + chunk_size, offsets[row + 1]) - 1,
        )
        for row, start in shingles
    ]
    rows, starts = np.array(list(shingles), np.int64).reshape(-1, 2).T
    return {
        "key": batch["key"].take(rows),
        "start": starts,
        "piece": pa.array(chunks, pa.string()),
        "shingles": pa.array(map(sorted, shingles.values()), pa.list_(pa.int64())),
    }


def _find_matching_windows(
    pair: dict, rule: ContainmentRule, stride: int
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(start, end, containment)`` for each window of a chunk that matches the passage.

    A document shorter than the passage is treated as a single window.
    """
    chunk = pair["piece"].split(" ")
    passage = pair["passage"].split(" ")
    start = pair["start"]
    width = min(rule.shingle_words, len(passage))
    passage_shingles = set(zip(*(passage[i:] for i in range(width))))
    chunk_shingles = list(zip(*(chunk[i:] for i in range(width))))
    for offset in range(min(stride, max(len(chunk) - len(passage) + 1, start == 0))):
        overlap = len(
            passage_shingles.intersection(
                chunk_shingles[offset : offset + len(passage) - width + 1]
            )
        )
        window = chunk[offset : offset + len(passage)]
        if overlap >= pair["needed"] and (window == passage or not rule.verbatim):
            yield start + offset, start + offset + len(window), overlap / len(
                passage_shingles
            )


def _verify_candidates(
    batch: pa.RecordBatch, rule: ContainmentRule, stride: int
) -> dict:
    windows = [
        list(_find_matching_windows(pair, rule, stride)) for pair in batch.to_pylist()
    ]
    windows = pa.array(windows, pa.list_(_WINDOW_TYPE))
    return {"key": batch["key"], "passage": batch["passage"], "windows": windows}


def _explode_shingles_by_rarity(
    shingle_sets: DataFrame, keys: list[str], shingle_counts: SizedTable
) -> DataFrame:
    """Explode each set into one row per shingle, adding the set's ``size`` and a frequency rank.

    The rank, ``onwards``, is the number of shingles at or after this one in rarest-first order.
    """
    exploded = shingle_sets.select(
        *keys, F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    frequency_window = Window.partitionBy(*keys).orderBy(
        F.desc_nulls_last("count"), "shingle"
    )
    with_counts = lookup_join(exploded, shingle_counts, ["shingle"], "left")
    return with_counts.withColumn("onwards", F.row_number().over(frequency_window))


def _find_candidate_pairs(
    chunks: DataFrame, passages: DataFrame, min_percent: int
) -> DataFrame:
    """Return the chunk-passage pairs that pass the prefix, length and positional filters."""
    corpus_shingles = chunks.select(F.explode("shingles").alias("shingle"))
    shingle_counts = materialize_with_size(corpus_shingles.groupBy("shingle").count())
    prefixes = (
        _explode_shingles_by_rarity(
            passages.select("passage", "shingles").distinct(),
            ["passage"],
            shingle_counts,
        )
        .withColumn("needed", F.ceil(F.col("size").cast("long") * min_percent / 100))
        .filter("onwards >= needed")
        .select("shingle", "passage", "needed")
    )
    return (
        lookup_join(
            _explode_shingles_by_rarity(chunks, ["key", "start"], shingle_counts),
            prefixes,
            ["shingle"],
        )
        .filter("size >= needed AND onwards >= needed")
        .select("key", "start", "passage", "needed")
        .distinct()
        .join(chunks.drop("shingles"), ["key", "start"])
    )


def _find_occurrences(
    texts: DataFrame, items: DataFrame, rule: ContainmentRule, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per matching text window, passage and benchmark item."""
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, passage string, length long, shingles array<long>"
    passages = scratch.store(
        map_slices(items, partial(_extract_passages, rule=rule), schema)
    )
    widths, stride, n_shingles = passages.select(
        F.collect_set(F.least("length", F.lit(rule.shingle_words))),
        F.coalesce(F.max("length"), F.lit(1)),
        F.coalesce(F.sum(F.size("shingles")), F.lit(0)),
    ).first()
    bloom_filter = _BloomFilter.of(
        passages.select(F.explode("shingles").alias("hash")), n_shingles
    )
    scan_batch = partial(_scan, known=bloom_filter, widths=widths, stride=stride)
    chunks = scratch.store(map_slices(texts, scan_batch, _CHUNK_SCHEMA).distinct())
    candidates = _find_candidate_pairs(chunks, passages, rule.min_percent)
    verified = map_slices(
        candidates,
        partial(_verify_candidates, rule=rule, stride=stride),
        _VERIFIED_SCHEMA,
        "piece",
    )
    passage_items = passages.select("passage", "item_id").distinct()
    windows = verified.select("key", "passage", F.inline("windows"))
    return lookup_join(windows, passage_items, ["passage"])


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(WordBatch(texts, ALPHANUMERIC_LOWER_TABLE).counts)


def _covered_length(spans: Column) -> Column:
    """Count the distinct positions covered by a sorted array of spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        total = acc.total + max_end - F.greatest(acc.reach, span.start)
        return F.struct(max_end.alias("reach"), total.alias("total"))

    return F.aggregate(
        spans, F.expr("struct(0L AS reach, 0L AS total)"), merge_span
    ).total


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Annotate each document with the locations of any ``benchmark`` passages it contains.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Adds the following columns:

    - ``n_words``: the document's word count.
    - ``hit_spans``: the matching windows as word offsets, end exclusive.
    - ``n_hit``: the number of words covered by those windows.
    - ``containment``: the highest containment among those windows.
    - ``item_ids``: the sorted IDs of the matching benchmark items.
    - ``contaminated``: whether any window matched.

    Null or empty texts have no words and are not contaminated, and items with no words never match.
    A passage shared by several items is attributed to each. Item IDs are deduplicated; items with a
    null ID still produce hits but are not listed. Duplicate documents get the same result.
    """
    text = clean_text_column(text_column)
    key = row_key(id_column, text)
    texts = docs.select(key.alias("key"), text.alias("text"))
    items = benchmark.select(
        column(item_id_column).alias("item_id"),
        clean_text_column(item_text_column).alias("text"),
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        windows = _find_occurrences(texts, items, rule, scratch)
        hits = windows.groupBy("key").agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.max("containment").alias("containment"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        results = materialize_with_size(hits).for_join()

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "n_words": map_texts(text, _count_words, "long"),
            "hit_spans": F.coalesce(result.spans, F.array()),
            "n_hit": F.coalesce(_covered_length(result.spans), F.lit(0)),
            "containment": F.coalesce(result.containment, F.lit(0.0)),
            "item_ids": F.coalesce(result.item_ids, F.array()),
            "contaminated": result.spans.isNotNull(),
        }

    return join_results(docs, key, results, build_output_columns)

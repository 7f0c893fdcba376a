"""Vectorized word tokenization and hashing for text batches, without a Python object per word."""

import copy
import string
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

from riskframe.llm.batches import (
    lengths_to_offsets,
    from_binary,
    row_indices,
    positions_in_row,
    row_sums,
    to_binary,
)

_SPACE = 0x20
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def make_translation_table(
    separators: str, letters: str = "", replacements: str = ""
) -> bytes:
    """Build a table mapping ASCII ``separators`` to spaces and ``letters`` to ``replacements``."""
    targets = " " * len(separators) + replacements
    return bytes.maketrans((separators + letters).encode(), targets.encode())


NOT_ALPHANUMERIC = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
# Split on ASCII whitespace, either preserving case or lowercasing A-Z.
WHITESPACE_TABLE = make_translation_table(string.whitespace)
WHITESPACE_LOWER_TABLE = make_translation_table(
    string.whitespace, string.ascii_uppercase, string.ascii_lowercase
)
# Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
ALPHANUMERIC_LOWER_TABLE = make_translation_table(
    NOT_ALPHANUMERIC, string.ascii_uppercase, string.ascii_lowercase
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_combine(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding small integer into a new hash."""
    return mix64(hashes + values.astype(np.uint64) * _GOLDEN_GAMMA)


class WordBatch:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Text ``i`` contains words ``bounds[i]`` to ``bounds[i + 1]``. Word ``j`` spans bytes
    ``starts[j]`` to ``ends[j]`` of ``raw``, the concatenated UTF-8 bytes of all texts.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self.raw, self.byte_bounds = from_binary(texts)
        self._folded = self.raw.tobytes().translate(translation_table) + b" " * 8
        in_word = np.frombuffer(self._folded, np.uint8, len(self.raw) + 1) != _SPACE
        prev_in_word = np.concatenate([[False], in_word[:-1]])
        is_boundary = in_word != prev_in_word
        is_boundary[self.byte_bounds] = True
        self.starts = np.flatnonzero(is_boundary & in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return row_indices(self.bounds)

    def regrouped(self, offsets: np.ndarray) -> Self:
        """Return a copy with texts ``offsets[i]`` to ``offsets[i + 1]`` merged into text ``i``."""
        merged = copy.copy(self)
        merged.bounds, merged.byte_bounds = (
            self.bounds[offsets],
            self.byte_bounds[offsets],
        )
        return merged

    def lanes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack up to the first eight normalized bytes of each byte range into a uint64."""
        windows = np.ndarray(len(self.raw) + 1, "<u8", self._folded, strides=(1,))
        return windows[starts] & BYTE_MASKS[np.minimum(ends - starts, 8)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, covering all of its normalized bytes."""
        lengths = self.ends - self.starts
        hashes = hash_combine(self.lanes(self.starts, self.ends), lengths)
        long_words = np.flatnonzero(lengths > 8)
        offsets = lengths_to_offsets((lengths[long_words] - 1) >> 3)
        word_idx = long_words[row_indices(offsets)]
        lane_idx = positions_in_row(offsets) + 1
        tail_lanes = self.lanes(
            self.starts[word_idx] + 8 * lane_idx, self.ends[word_idx]
        )
        hashes[long_words] += row_sums(
            hash_combine(mix64(tail_lanes), lane_idx), offsets
        )
        return hashes

    def text_hashes(self) -> np.ndarray:
        """Return an order-sensitive hash of the words in each text."""
        return row_sums(
            hash_combine(self.hashes, positions_in_row(self.bounds)), self.bounds
        )

    def ngrams(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of each n-gram of ``width`` words, in order.

        N-grams never span texts. With ``keep_short``, a text with at least one word but fewer than
        ``width`` counts as a single n-gram.
        """
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        remaining = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))
        short_starts = self.bounds[:-1][
            keep_short & (self.counts > 0) & (self.counts < width)
        ]
        rolling_hashes = self.hashes.copy()
        for step in range(1, width):
            finished_starts = short_starts[remaining[short_starts] <= step]
            finished_hashes = rolling_hashes[finished_starts]
            rolling_hashes *= _GOLDEN_GAMMA
            rolling_hashes += padded[step : step + len(self)]
            rolling_hashes[finished_starts] = finished_hashes
        remaining[short_starts] = width
        ngram_starts = np.flatnonzero(remaining >= width)
        return ngram_starts, mix64(rolling_hashes[ngram_starts])

    def ngram_sets(self, width: int) -> list[np.ndarray]:
        """Return each text's distinct n-grams, including short ones, as IDs below ``len(self)``.

        IDs are collision-free: two n-grams share an ID only if their words are equal.
        """
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.raw))
        words_and_gaps = to_binary(np.frombuffer(self._folded, np.uint8), offsets)
        encoded_words = words_and_gaps.take(
            np.arange(0, 2 * len(self), 2)
        ).dictionary_encode()
        word_ids = np.append(
            encoded_words.indices.to_numpy() + 1, np.zeros(width, np.int64)
        )
        remaining = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))
        ngram_ids = np.zeros(len(self), np.int64)
        for step in range(width):
            next_word_ids = np.where(
                remaining > step, word_ids[step : step + len(self)], 0
            )
            ngram_ids, _ = pd.factorize(ngram_ids * (len(self) + 1) + next_word_ids)
        n_ngrams = np.maximum(self.counts - width + 1, self.counts > 0)
        return [
            pd.unique(ngram_ids[start : start + n])
            for start, n in zip(self.bounds, n_ngrams)
        ]

    def phrase(self, first: int, last: int) -> str:
        """Join the normalized words from ``first`` to ``last``, inclusive, with single spaces."""
        return b" ".join(
            self._folded[self.starts[first] : self.ends[last]].split()
        ).decode()

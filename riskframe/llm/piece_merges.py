"""Vectorized byte-pair encoding (BPE) merges, applied in rounds over a flat symbol array."""

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd

from riskframe.llm.piece_model import NORMAL, PieceModel

# Each round applies one merge per word, so very long words (e.g. a run of dashes) would take
# quadratic time. Words above this length use an equivalent heap-based algorithm instead.
_MAX_ROUND_SYMBOLS = 256
_NO_RANK = 1 << 30


class MergeTable:
    """Lookup table from pairs of adjacent pieces to their merged piece and merge rank."""

    def __init__(self, model: PieceModel):
        vocab = {
            piece: i for i, piece in enumerate(model.pieces) if model.types[i] == NORMAL
        }
        self._base = base = len(model.pieces)
        merges = {
            vocab[piece[:split]] * base + vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._pairs = pd.Index(list(merges), np.int64)
        _, ranks = np.unique(-np.array(model.scores), return_inverse=True)
        # Both arrays end with a sentinel, so index -1 means "no merge".
        self._merged = np.array([*merges.values(), -1], np.int32)
        self._ranks = np.append(ranks, _NO_RANK)
        bigram_keys = {
            vocab[left] * base + vocab[right]
            for piece in vocab
            for left, right in pairwise(piece)
        }
        self._neighbours = pd.Index(sorted(bigram_keys), np.int64)

    def _keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._base + right

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(self._keys(left, right))]

    def apply(self, symbols: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Apply all possible merges within each word, as delimited by ``is_word_start``.

        Returns an array with each piece's id at the position of its first symbol and -1 elsewhere.
        """
        # Split at character bigrams that occur in no piece, since no merge can span them.
        is_boundary = (
            self._neighbours.get_indexer(self._keys(np.roll(symbols, 1), symbols)) < 0
        )
        is_word_start = is_word_start | is_boundary
        starts = np.flatnonzero(is_word_start)
        lengths = np.diff(starts, append=len(symbols))
        is_long = lengths > _MAX_ROUND_SYMBOLS
        pieces = np.empty(len(symbols), np.int32)
        for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
            pieces[start:end] = self._merge_by_heap(symbols[start:end].tolist())
        short_word_mask = np.repeat(~is_long, lengths)
        pieces[short_word_mask] = self._merge_in_rounds(
            symbols[short_word_mask], lengths[~is_long]
        )
        return pieces

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge each word's best-ranked pair in every round, choosing the leftmost on ties."""
        pieces = np.full(len(symbols), -1, np.int32)
        source_indices = np.arange(len(symbols), dtype=np.int32)
        merged_ids = self._look_up(symbols, np.roll(symbols, -1))
        while len(symbols):
            ends = np.cumsum(lengths)
            merged_ids[ends - 1] = -1
            sort_keys = self._ranks[merged_ids] << 32 | np.arange(len(symbols))
            best_keys = np.minimum.reduceat(sort_keys, ends - lengths)
            has_merge = best_keys >> 32 != _NO_RANK
            merge_indices = best_keys[has_merge] & 0xFFFFFFFF
            symbols[merge_indices] = merged_ids[merge_indices]

            is_active = np.repeat(has_merge, lengths)
            pieces[source_indices[~is_active]] = symbols[~is_active]
            is_active[merge_indices + 1] = False
            symbols = symbols[is_active]
            merged_ids = merged_ids[is_active]
            source_indices = source_indices[is_active]
            lengths = lengths[has_merge] - 1
            merge_indices += np.cumsum(lengths) + 1 - ends[has_merge]
            stale_indices = np.concatenate([merge_indices - 1, merge_indices])
            next_symbols = symbols.take(stale_indices + 1, mode="clip")
            merged_ids[stale_indices] = self._look_up(
                symbols[stale_indices], next_symbols
            )
        return pieces

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        n, heap = len(symbols), []
        prev_index = list(range(-1, n))
        next_index = list(range(1, n + 1))

        def push_candidate(left: int) -> None:
            if left >= 0 and next_index[left] < n:
                pair = symbols[left], symbols[next_index[left]]
                if (key := pair[0] * self._base + pair[1]) in self._pairs:
                    piece = int(self._merged[self._pairs.get_loc(key)])
                    heapq.heappush(heap, (int(self._ranks[piece]), left, piece, pair))

        for i in range(n):
            push_candidate(i)
        while heap:
            _, left, piece, pair = heapq.heappop(heap)
            right = next_index[left]
            if right < n and (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = piece, -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return symbols

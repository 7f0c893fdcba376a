"""SentencePiece BPE encoding and decoding of text columns, id for id as that library does it."""

import re
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import (
    SLICE_BYTES,
    split_by_size,
    from_binary,
    from_list_array,
    map_texts,
    to_binary,
    to_list_array,
)
from riskframe.llm.corpus import column, clean_text_column
from riskframe.llm.piece_merges import MergeTable
from riskframe.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)

# A word is merged once per slice, so larger slices save work.
_ENCODE_SLICE_BYTES = 2 << 20
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class _Encoder:
    def __init__(self, model: PieceModel):
        self._merges = MergeTable(model)
        self._adds_space = model.adds_space
        typed = list(enumerate(zip(model.pieces, model.types)))
        normal = {piece: i for i, (piece, kind) in typed if kind == NORMAL}
        letters = {ord(piece): i for piece, i in normal.items() if len(piece) == 1}
        self._letters = pd.Index(list(letters))
        self._letter_ids = np.array(list(letters.values()))
        by_value = {
            int(piece[1:-1], 16): i for i, (piece, kind) in typed if kind == BYTE
        }
        self._byte_ids = np.array([by_value[value] for value in range(256)], np.int32)
        self._spaces_begin_words = not any(
            " " in piece.lstrip(" ") for piece in model.pieces
        )

    def __call__(
        self, texts: pa.Array, before: list[int], after: list[int]
    ) -> pa.Array:
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        raw, bounds = from_binary(texts)
        if self._adds_space:
            filled = bounds[:-1][np.diff(bounds) > 0]
            raw = np.insert(raw, filled, ord(" "))
            bounds = bounds + np.searchsorted(filled, bounds)
        is_border = np.zeros(len(raw) + 1, bool)
        if self._spaces_begin_words:
            is_border[1:-1] = (raw[1:] == ord(" ")) & (raw[:-1] != ord(" "))
        is_border[bounds] = True
        borders = np.flatnonzero(is_border)

        words = to_binary(raw, borders).dictionary_encode()
        ids, by_word = from_list_array(
            self._encode_words(words.dictionary).take(words.indices)
        )
        ids = ids.to_numpy()
        bounds = by_word[np.searchsorted(borders, bounds)]
        marks = np.column_stack([bounds[:-1], bounds[1:]]).repeat(
            [len(before), len(after)], axis=1
        )
        ids = np.insert(ids, marks.ravel(), np.tile(before + after, len(texts)))
        return to_list_array(ids, bounds + marks.shape[1] * np.arange(len(bounds)))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """A word starts as its characters' pieces, or the bytes of a character that has none."""
        raw, bounds = from_binary(words)
        leads = raw & 0xC0 != 0x80
        code_points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), "<u4")
        letters = self._letters.get_indexer(code_points.astype(np.int64))[
            np.cumsum(leads) - 1
        ]
        places = np.flatnonzero(leads | (letters < 0))
        symbols = np.where(letters < 0, self._byte_ids[raw], self._letter_ids[letters])[
            places
        ]
        is_first = np.zeros(len(raw), bool)
        is_first[bounds[:-1]] = True
        pieces = self._merges.apply(symbols.astype(np.int32), is_first[places])
        return to_list_array(
            pieces[pieces >= 0], np.searchsorted(places[pieces >= 0], bounds)
        )


class _Decoder:
    def __init__(self, model: PieceModel):
        fixed = {CONTROL: b"", UNKNOWN: model.unknown_text.encode()}
        spellings = [
            (
                bytes.fromhex(piece[3:-1])
                if kind == BYTE
                else fixed.get(kind, piece.encode())
            )
            for piece, kind in zip(model.pieces, model.types)
        ]
        opening = [
            (
                spelling.removeprefix(b" ")
                if kind == NORMAL and model.adds_space
                else spelling
            )
            for spelling, kind in zip(spellings, model.types)
        ]
        # Each piece, then each as the first of a text, then a byte that is never valid UTF-8.
        self._spellings = pa.array([*spellings, *opening, b"\xff"], pa.binary())
        self._is_control = np.array(model.types) == CONTROL
        self._continues = np.array(
            [b"\x80" <= spelling < b"\xc0" for spelling in spellings]
        )

    def __call__(self, lists: pa.Array) -> pa.Array:
        ids, bounds = from_list_array(lists)
        ids = ids.fill_null(-1).to_numpy()
        size = len(self._is_control)
        if len(ids) and not 0 <= ids.min() <= ids.max() < size:
            raise ValueError(f"token ids must lie between 0 and {size - 1}")
        rows = ids.copy()
        is_control = self._is_control[ids]
        visible = np.append(np.flatnonzero(~is_control), len(ids))
        firsts = visible[np.searchsorted(visible, bounds[:-1])]
        rows[firsts[firsts < bounds[1:]]] += size
        # A character's bytes do not join up across a control id.
        resumed = np.flatnonzero(is_control[:-1]) + 1
        rows[resumed[self._continues[ids[resumed]]]] = 2 * size

        raw, by_piece = from_binary(self._spellings.take(rows))
        texts = to_binary(raw, by_piece[bounds])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [_ESCAPED_BYTE.sub("\ufffd", text) for text in escaped], pa.string()
            )


class PieceTokenizer:
    """Applies a BPE model with byte fallback. Rows are independent, and nothing is shuffled."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._encoder = _Encoder(model)
        self._decoder = _Decoder(model)

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Read a local ``.model`` file. Its tables travel with the tasks."""
        return cls(PieceModel.read(path))

    def encode(
        self,
        docs: DataFrame,
        add_begin: bool = False,
        add_end: bool = True,
        text_column: str = "text",
        ids_column: str = "token_ids",
    ) -> DataFrame:
        """Add the ids of each whole text. A null or empty one has only the marks asked for.

        Of pairs with equal scores the leftmost merges first. The spelling of a control piece in a
        text is ordinary text.
        """
        before = [self.model.begin_id] * add_begin
        after = [self.model.end_id] * add_end
        if any(mark >= len(self.model.pieces) for mark in before + after):
            raise ValueError("the model has no such begin or end mark")
        encode = partial(self._encoder, before=before, after=after)
        ids = map_texts(
            clean_text_column(text_column), encode, "array<int>", _ENCODE_SLICE_BYTES
        )
        return docs.withColumn(ids_column, ids)

    def decode(
        self,
        rows: DataFrame,
        ids_column: str = "token_ids",
        text_column: str = "decoded",
    ) -> DataFrame:
        """Add the text of each list of ids. A null or empty list is the empty text.

        Control ids vanish, and each byte that is not valid UTF-8 becomes U+FFFD. Decoding gives
        back what was encoded, but for U+2581, which becomes a space. An id that is null or outside
        the vocabulary is an error.
        """
        decoder = self._decoder

        @F.arrow_udf("string")
        def decode(lists: pa.Array) -> pa.Array:
            parts = split_by_size(
                pc.list_value_length(lists).fill_null(0).to_numpy(), SLICE_BYTES
            )
            return pa.concat_arrays([decoder(lists[part]) for part in parts])

        return rows.withColumn(
            text_column, decode(column(ids_column).cast("array<int>"))
        )

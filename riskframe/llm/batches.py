"""Arrow batch utilities for executors: slicing by size, and ragged arrays as flat numpy arrays.

A ragged array is stored as values and *offsets*: row ``i`` is ``values[offsets[i]:offsets[i+1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of text processed at a time, small enough for the intermediate arrays to fit in CPU cache.
SLICE_BYTES = 1 << 19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    nonempty_sums = np.add.reduceat(values, offsets[nonempty_rows])
    sums = np.zeros(len(offsets) - 1, nonempty_sums.dtype)
    sums[nonempty_rows] = nonempty_sums
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list column, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row into one binary value, which Spark transfers much faster than an array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_binary(
    strings: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (zero-copy) and offsets of a string or binary column without nulls."""
    strings = strings.cast(pa.large_binary())
    _, byte_offsets, data = strings.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(strings) + 1, 8 * strings.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def split_by_size(lengths: np.ndarray, size: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total length exceeds ``size`` by at most one row."""
    slice_ids = lengths_to_offsets(lengths)[:-1] // size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(lengths)]))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` that each hold about ``size`` bytes of ``column``."""
    for batch in batches:
        for row_slice in split_by_size(
            pc.binary_length(batch[column]).to_numpy(), size
        ):
            yield batch[row_slice]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches sent to Python, unless the session already sets it.

    Several copies of each batch are held off-heap, and allocators do not release that memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    column: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each Arrow slice of ``df`` and return the columns it produces."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, size):
            yield pa.record_batch(func(batch))

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``text`` in an Arrow UDF that returns ``return_type``."""

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        slices = split_by_size(pc.binary_length(texts).to_numpy(), size)
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices])

    limit_arrow_batch_size(SparkSession.active())
    return apply(text)

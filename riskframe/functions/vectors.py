"""Feature vectors: an ``array<double>`` column in Spark, and a matrix inside a task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def assemble(columns: Sequence[str], fill_value: float = -1.0) -> Column:
    """Assemble ``columns`` into a vector, replacing null, NaN and infinity with ``fill_value``."""
    element_exprs = (
        f"if(abs(double(`{name}`)) < double('Infinity'), double(`{name}`), double('{fill_value}'))"
        for name in columns
    )
    return F.expr(f"array({', '.join(element_exprs)})").alias("features")


def disassemble(columns: Sequence[str]) -> list[Column]:
    """Split the ``features`` vector into one named column per element."""
    return [
        F.expr(f"features[{index}] AS `{name}`") for index, name in enumerate(columns)
    ]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into lists of the given ``lengths``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def scatter_add(sums: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to ``sums`` in place at ``indices``, which may contain duplicates.

    A dtype that was pickled with a task is a copy of numpy's built-in one. ``np.add.at`` does not
    recognize it and takes a path about 30 times slower, so the views restore the built-in dtype.
    """
    np.add.at(sums.view(sums.dtype.type), indices, values.view(values.dtype.type))

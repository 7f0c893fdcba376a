"""Feature binning for trees. A *cell* is one bin of one feature, indexed across all features."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.cluster import stage
from riskframe.operators.ranking import with_running_totals


def between(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return thresholds between adjacent values: the midpoint, or ``lower`` if it rounds to ``upper``."""
    midpoint = lower / 2 + upper / 2
    return np.where(midpoint < upper, midpoint, lower)


def packed_type(n_words: int) -> np.dtype:
    """Return the dtype of a row whose bin indices are bit-packed into ``n_words`` 64-bit words."""
    return np.dtype([("words", "i8", (n_words,)), ("target", "f8"), ("copies", "i8")])


def _bit_field_layout(n_bins: np.ndarray) -> np.ndarray:
    """Return the word index, bit shift and mask of each feature's bin in a packed row."""
    fields, word, shift = [], 0, 0
    for n_bits in (int(n - 1).bit_length() for n in n_bins):
        if shift + n_bits > 63:
            word, shift = word + 1, 0
        fields.append((word, shift, (1 << n_bits) - 1))
        shift += n_bits
    return np.array(fields, np.int64).reshape(-1, 3).T


class Bins:
    """The bins of all features in flat arrays, built from each bin's minimum and maximum value."""

    def __init__(self, feature: np.ndarray, lowest: np.ndarray, highest: np.ndarray):
        self.feature = feature.astype(np.int64)
        self.lowest = lowest
        self.highest = highest
        self.n_cells = len(feature)
        self.first_cell = np.flatnonzero(np.diff(feature, prepend=-1))
        self.upper_edge = between(highest, np.roll(lowest, -1))
        self.upper_edge[self.first_cell - 1] = np.inf
        self.edges = [
            feature_edges[:-1]
            for feature_edges in np.split(self.upper_edge, self.first_cell[1:])
        ]
        self.word, self.shift, self.mask = _bit_field_layout(
            np.diff(self.first_cell, append=len(lowest))
        )
        self.n_words = int(self.word.max(initial=0)) + 1

    def cells_of(self, features: np.ndarray) -> np.ndarray:
        bin_indices = [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]
        return np.column_stack(bin_indices) + self.first_cell

    def packed(self, rows: np.ndarray, dtype: np.dtype | None = None) -> np.ndarray:
        """Bit-pack binned rows into a ``packed_type`` array, unless they are already packed."""
        if "words" in rows.dtype.names:
            return rows
        packed = np.zeros(len(rows), dtype or packed_type(self.n_words))
        # Adding 0.0 normalizes -0.0, so both zeros have the same bit pattern.
        packed["target"], packed["copies"] = rows["target"] + 0.0, rows["copies"]
        fields = zip(rows["cells"].T, self.first_cell, self.word, self.shift)
        for cells, offset, word, shift in fields:
            packed["words"][:, word] |= (cells - offset) << shift
        return packed

    def threshold(self, lower_cell: np.ndarray, upper_cell: np.ndarray) -> np.ndarray:
        """Return the split threshold midway between two bins of a feature."""
        return between(self.highest[lower_cell], self.lowest[upper_cell])


def fit_bins(
    df: DataFrame, set_ids: Sequence[int], n_features: int, max_bins: int
) -> dict[int, Bins]:
    """Fit bins per training set: one per distinct value, or ``max_bins`` exact quantiles if a feature has more."""
    key_cols = ["set_no", "feature"]
    value_counts_df = (
        df.selectExpr("set_no", "posexplode(features) AS (feature, value)", "copies")
        .groupBy(*key_cols, "value")
        .agg(F.sum("copies").alias("n"))
    )
    max_total_bins = len(set_ids) * n_features * max_bins
    bounds_table = (
        value_counts_df.selectExpr(*key_cols, "value AS low", "value AS high")
        .limit(max_total_bins + 1)
        .toArrow()
    )
    distinct_counts = bounds_table.group_by(key_cols).aggregate([("low", "count")])[
        "low_count"
    ]
    if max(distinct_counts.to_pylist(), default=0) > max_bins:
        quantile_expr = f"(running_n - n) * {max_bins} DIV total_n"
        bin_index = F.expr(
            f"if(total_values <= {max_bins}, running_values, {quantile_expr})"
        )
        sum_exprs = {"n": F.col("n"), "values": F.lit(1)}
        with stage(df.sparkSession):
            grouped_by_bin = with_running_totals(
                value_counts_df, key_cols, ["value"], sum_exprs
            ).groupBy(*key_cols, bin_index)
            bounds_table = grouped_by_bin.agg(
                F.min("value").alias("low"), F.max("value").alias("high")
            ).toArrow()
    bounds_table = bounds_table.sort_by(
        [(name, "ascending") for name in (*key_cols, "low")]
    )
    set_no, *bounds = (
        bounds_table[name].to_numpy() for name in (*key_cols, "low", "high")
    )
    return {
        set_id: Bins(*(values[set_no == set_id] for values in bounds))
        for set_id in set_ids
    }

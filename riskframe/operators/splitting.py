"""Train/test splits, cross-validation folds and class weights.

A row's assignment depends on its key and the seed, never on its features, row order or
partitioning. Keys must be unique and labels must be non-null.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.draws import SEED, random_bits, uniform
from riskframe.operators.ranking import with_rank

TEST_FRACTION = 0.2
N_FOLDS = 5
MAX_CLASSES = 1000


def class_sizes(df: DataFrame, label: str) -> dict:
    """Return the row count of each class, sorted by class label."""
    counts = df.groupBy(label).count().limit(MAX_CLASSES + 1).collect()
    if len(counts) > MAX_CLASSES:
        raise ValueError(
            f"{label} has over {MAX_CLASSES} values and cannot be a class label"
        )
    if any(name is None for name, _ in counts):
        raise ValueError(f"{label} is null in some rows")
    return dict(sorted(counts))


def map_class_values(values: Mapping, label: str) -> Column:
    """Map each row's class label to its integer in ``values``."""
    cases = (F.when(F.col(label) == name, value) for name, value in values.items())
    return F.coalesce(*cases, F.lit(None).cast("bigint"))


def allocate_test_sizes(sizes: Mapping, test_fraction: float) -> dict:
    """Allocate ceil(test_fraction * n) test rows to classes by the largest remainder method."""
    n_rows = sum(sizes.values())
    n_test = math.ceil(Fraction(str(test_fraction)) * n_rows)
    test_sizes = {name: size * n_test // n_rows for name, size in sizes.items()}
    by_remainder = sorted(sizes, key=lambda name: -(sizes[name] * n_test % n_rows))
    for name in by_remainder[: n_test - sum(test_sizes.values())]:
        test_sizes[name] += 1
    return test_sizes


def _rank_randomly_within_class(
    df: DataFrame, label: str, keys: Sequence[str], seed: int, salt: str
) -> tuple[DataFrame, dict]:
    """Return the rows with a random per-class rank in ``_place``, and the class sizes."""
    order_by = [random_bits(seed, salt, *keys), *keys]
    ranked_df = with_rank(df, [label], order_by, "_place", "_size").drop("_size")
    return ranked_df, class_sizes(ranked_df, label)


def stratified_split(
    df: DataFrame,
    label: str,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add is_test, true for exactly ceil(test_fraction * n) rows, preserving class proportions."""
    ranked_df, sizes = _rank_randomly_within_class(
        df.select(*{label, *keys}), label, keys, seed, "split"
    )
    test_size = map_class_values(allocate_test_sizes(sizes, test_fraction), label)
    # Only labels and keys are ranked. The sort key of each class's last test row is the cutoff.
    sort_key = F.struct(random_bits(seed, "split", *keys).alias("_draw"), *keys)
    cutoffs = ranked_df.filter(F.col("_place") == test_size - 1).select(
        label, sort_key.alias("_lot")
    )
    sort_key_type = cutoffs.schema["_lot"].dataType.toNullable()
    cases = (
        F.when(
            F.col(label) == name,
            sort_key <= F.struct(*map(F.lit, cutoff)).cast(sort_key_type),
        )
        for name, cutoff in cutoffs.collect()
    )
    return df.withColumn("is_test", F.coalesce(*cases, F.lit(False)))


def random_split(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add is_test, true for exactly ceil(test_fraction * n) rows."""
    single_class_df = df.withColumn("_class", F.lit(0))
    return stratified_split(single_class_df, "_class", keys, test_fraction, seed).drop(
        "_class"
    )


def hash_split(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add is_test by hashing each row's key. Needs no shuffle and is stable as the table grows."""
    return df.withColumn(
        "is_test", uniform(seed, "stable split", *keys) < test_fraction
    )


def stratified_folds(
    df: DataFrame,
    label: str,
    keys: Sequence[str],
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add fold_no. Fold sizes differ by at most one, overall and within each class.

    Rows are assigned round-robin, with each class continuing where the previous one ended.
    """
    ranked_df, sizes = _rank_randomly_within_class(df, label, keys, seed, "folds")
    class_offset = map_class_values(
        dict(zip(sizes, accumulate(sizes.values(), initial=0))), label
    )
    fold_no = ((class_offset + F.col("_place")) % n_folds).cast("int")
    return ranked_df.withColumn("fold_no", fold_no).drop("_place")


def expand_training_folds(df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Build each fold's training set by replicating every row for each fold_no except its own."""
    training_folds = F.expr(f"array_remove(sequence(0, {n_folds - 1}), fold_no)")
    return df.withColumn("fold_no", F.explode(training_folds))


def with_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Add class_size and a balanced class weight, inversely proportional to class frequency."""
    sizes = class_sizes(df, label)
    weight = F.lit(sum(sizes.values())) / (len(sizes) * F.col("class_size"))
    return df.withColumn("class_size", map_class_values(sizes, label)).withColumn(
        "weight", weight
    )

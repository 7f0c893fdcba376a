"""Tests for splits and folds: exact sizes, unbiased sampling, order and partition invariance."""

import math

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.operators import splitting
from tests.support import settings


@given(st.lists(st.integers(1, 10**13), min_size=1, max_size=6))
def test_allocates_test_rows_in_proportion_to_class_size(sizes):
    test_sizes = splitting.allocate_test_sizes(dict(enumerate(sizes)), 0.2)
    n_test = -(-sum(sizes) // 5)
    assert sum(test_sizes.values()) == n_test
    for label, size in enumerate(sizes):
        assert abs(test_sizes[label] * sum(sizes) - size * n_test) < sum(sizes)


def test_stratified_split_preserves_class_proportions(spark):
    df = spark.range(100).selectExpr("id", "int(id >= 50) + int(id >= 80) AS label")
    test_df = splitting.stratified_split(df, "label", ["id"]).where("is_test")
    assert splitting.class_sizes(test_df, "label") == {0: 10, 1: 6, 2: 4}


def test_hash_split_is_stable_when_rows_are_added(spark):
    small_split, large_split = (
        splitting.hash_split(spark.range(n), ["id"]).collect() for n in (50, 500)
    )
    assert small_split == large_split[:50]


@pytest.mark.parametrize(
    ("label", "problem"), [("id", "cannot be a class"), ("nullif(id % 2, 0)", "null")]
)
def test_class_sizes_rejects_invalid_label_column(spark, label, problem):
    with pytest.raises(ValueError, match=problem):
        splitting.class_sizes(
            spark.range(2000).selectExpr(f"{label} AS label"), "label"
        )

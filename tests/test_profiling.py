"""Tests for counting duplicate keys."""

import pytest

from riskframe.operators.profiling import count_duplicates
from tests.support import settings, sum_shuffle_metric


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_duplicate_count_is_exact_for_negative_extreme_and_null_keys(spark, kind):
    values = [0, -1, 63, 64, -64, -65, 2**63 - 1, -(2**63), None]
    records = [(key, value) for key in (1, 1, 2, None, None) for value in values]
    df = spark.createDataFrame(records, "id int, month bigint")
    counts_df = count_duplicates(
        df.selectExpr("id", f"{kind}(month) AS month"), ["id", "month"]
    )
    assert counts_df.first() == ("month", "repeated", 8, 45)


def test_months_are_aggregated_per_account_before_shuffle(spark):
    df = spark.range(0, 6000, 1, 2).selectExpr(
        "id DIV 60 AS id", "int(id % 60) AS month"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        counts_df = count_duplicates(df, ["id", "month"])
        assert sum_shuffle_metric(counts_df, "shuffleRecordsWritten") < 200
    assert counts_df.collect() == [("month", "repeated", 0, 6000)]

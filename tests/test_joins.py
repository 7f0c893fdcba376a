"""Tests for joins against lookup tables that are too large to broadcast."""

import pytest

from riskframe.cluster import BROADCAST_BYTES, TASK_ROWS
from riskframe.operators.joins import lookup_join, materialize_with_size
from tests.support import assert_same_rows, settings


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_lookup_is_not_broadcast_when_spark_underestimates_size(spark):
    # Spark estimates this table at a single row.
    exploded_df = spark.range(1).selectExpr("explode(sequence(id, 4999)) AS id")
    with settings(spark, {BROADCAST_BYTES.setting: 100_000}):
        lookup = materialize_with_size(
            exploded_df.selectExpr("id", "array_repeat(id, 20) AS found")
        )
        df = spark.range(6000)
        assert "Broadcast" not in get_executed_plan(lookup_join(df, lookup, ["id"]))
        assert "Broadcast" not in get_executed_plan(df.join(lookup.for_join(), "id"))


def test_large_lookup_join_avoids_sort(spark):
    conf = {BROADCAST_BYTES.setting: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    with settings(spark, conf):
        unmatched_df = lookup_join(
            spark.range(6000), spark.range(10, 6000), ["id"], "left_anti"
        )
        assert "Sort" not in get_executed_plan(unmatched_df)
    assert sorted(row.id for row in unmatched_df.collect()) == list(range(10))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hash_collisions_with_hot_key_preserve_matches(spark, monkeypatch, how):
    monkeypatch.setattr("riskframe.operators.joins._KEY_SLOTS", 16)
    key_expr = "int(CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END) AS key"
    df = spark.range(400).selectExpr(key_expr, "id")
    lookup = spark.range(300).selectExpr("nullif(id DIV 2, 0) AS key", "id AS value")
    with settings(spark, {BROADCAST_BYTES.setting: 0, TASK_ROWS.setting: 40}):
        assert_same_rows(
            lookup_join(df, lookup, ["key"], how), df.join(lookup, "key", how)
        )

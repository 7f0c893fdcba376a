"""Tests for stored tables, the shared checkpoint directory, job reruns and partial failures."""

from dataclasses import replace
from functools import partial
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from riskframe.cluster import run_concurrently, get_checkpoint_dir
from riskframe.operators.resampling import rebalance_and_split
from riskframe.plans import labelling, labelling_sql
from riskframe.sources import outputs
from riskframe.sources.outputs import StoredTable
from riskframe.sources.tables import read_samples
from tests.support import assert_matches_sql, read_rows, write_tables


def make_key_value_df(spark, *rows):
    return spark.sql(f"FROM VALUES {', '.join(map(str, rows))} AS pairs(key, value)")


def content(table):
    """Return the table's sorted rows, read without specifying its key columns."""
    return sorted(replace(table, keys=()).read().collect())


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "_MAX_CHANGE_SETS", 2)
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, (1, 0), (1, 0), (2, 0), (2, 0)))
    table.add(make_key_value_df(spark, (1, 1), (3, 1)))
    table.add(make_key_value_df(spark, (3, 2)))
    assert content(table) == [(1, 1), (2, 0), (2, 0), (3, 2)]
    table.add(make_key_value_df(spark, (1, 3)))
    assert content(table) == [(1, 3), (2, 0), (2, 0), (3, 2)]
    assert len(list(tmp_path.glob("*-snapshot"))) == 2


def test_batch_writes_are_idempotent(spark, tmp_path):
    append_table = StoredTable(spark, f"{tmp_path}/appended")
    aggregate_table = StoredTable(spark, f"{tmp_path}/summed", ["key"])
    for batch_id in (0, 0, 1, 1):
        batch_df = spark.sql("SELECT 1 AS key, 5L AS value")
        append_table.add(batch_df, batch_id)
        aggregate_table.accumulate(batch_df, batch_id)
    assert content(append_table) == [(1, 5), (1, 5)]
    assert content(aggregate_table) == [(1, 10)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, (1, 0)))
    fail_one_task_expr = "if(id < 7, 9, raise_error('lost')) AS value"
    failing_df = spark.range(8).selectExpr("int(id) AS key", fail_one_task_expr)
    for write in (table.add, table.replace):
        with pytest.raises((PySparkException, Py4JJavaError)):
            write(failing_df)
        assert content(table) == [(1, 0)]
    table.add(make_key_value_df(spark, (2, 0)))
    assert content(table) == [(1, 0), (2, 0)]


def test_missing_table_reads_empty_with_schema_and_raises_without(spark, tmp_path):
    assert content(StoredTable(spark, str(tmp_path), schema="key int")) == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_resampling_stage_uses_at_most_eight_checkpoints_and_cleans_them_up(
    spark, medium_dir, tmp_path, monkeypatch
):
    samples_df = read_samples(spark, medium_dir)
    checkpoints = []
    original_checkpoint = type(samples_df).checkpoint

    def record_checkpoint(df, **kwargs):
        checkpoints.append(original_checkpoint(df, **kwargs))
        return checkpoints[-1]

    monkeypatch.setattr(type(samples_df), "checkpoint", record_checkpoint)
    dirs_before = set(
        Path(get_checkpoint_dir(spark).removeprefix("file:")).rglob("rdd-*")
    )
    build = partial(rebalance_and_split, samples_df, "sample_id", "risk_level")
    assert (
        outputs.Output(spark, str(tmp_path)).table_once("balanced", build).count()
        > 4000
    )
    assert 0 < len(checkpoints) <= 8
    assert (
        set(Path(get_checkpoint_dir(spark).removeprefix("file:")).rglob("rdd-*"))
        == dirs_before
    )


def test_concurrent_jobs_do_not_share_local_properties(spark):
    barrier = Barrier(2)

    def set_and_get_property(value):
        spark.sparkContext.setLocalProperty("riskframe.test", value)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("riskframe.test")

    assert run_concurrently(
        spark, (partial(set_and_get_property, value) for value in "ab")
    ) == ["a", "b"]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (labelling.merge_history_updates, labelling_sql.MERGED_HISTORY),
        (labelling.refresh_risk_levels, labelling_sql.REFRESHED_RISK_LEVELS),
    ],
    ids=["history", "risk levels"],
)
def test_handles_out_of_order_and_duplicate_update_batches(
    spark, awkward_dir, tmp_path, job, sql
):
    history, updates = (
        read_rows(awkward_dir, t) for t in ("credit_history", "history_updates")
    )
    updates.sort(key=lambda update: update["reported_at"])
    for batch_index, batch in enumerate([updates[60:], updates[:60], updates[:60]]):
        data_dir = write_tables(
            tmp_path / str(batch_index), credit_history=history, history_updates=batch
        )
        result_df = job(spark, data_dir, f"{tmp_path}/out")
    assert_matches_sql(result_df, sql, awkward_dir)
    quarantined_df = StoredTable(spark, f"{tmp_path}/out/unusable_updates").read()
    invalid_ids = {
        u["update_id"] for u in updates if None in (u["id"], u["months_balance"])
    }
    assert sorted(row.update_id for row in quarantined_df.collect()) == sorted(
        invalid_ids
    )

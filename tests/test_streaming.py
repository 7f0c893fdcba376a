"""Streams give the batch result however their rows arrive, and wherever they are stopped."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskframe.plans import labelling
from riskframe.streaming import history, results_sql, runner, scoring
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    write_tables,
)


def write_batch(data_dir, table, lot_no, rows):
    folder = data_dir / f"{table}.parquet"
    folder.mkdir(exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), folder / f"lot{lot_no}.parquet")


def split_into_batches(data_dir, table):
    rows = read_rows(data_dir, table)
    random.Random(2).shuffle(rows)
    return rows[::2], rows[1::2]


def crash_before_commit(run, monkeypatch):
    """Let the stream write its batch, and stop it before it has recorded that it did."""

    def consume_then_fail(
        stream, handle, *arguments, consume=runner.consume, **options
    ):
        def handle_then_fail(batch, batch_id):
            handle(batch, batch_id)
            raise InterruptedError

        consume(stream, handle_then_fail, *arguments, **options)

    with monkeypatch.context() as patch:
        for module in (runner, history, scoring):
            patch.setattr(module, "consume", consume_then_fail)
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            run()


def run_in_two_batches(run, source_dir, streamed, data_dir, monkeypatch):
    for lot_no in range(2):
        for table in streamed:
            write_batch(
                data_dir, table, lot_no, split_into_batches(source_dir, table)[lot_no]
            )
        if lot_no == 1:
            crash_before_commit(run, monkeypatch)
        result = run()
    return result


STREAM_CASES = {
    history.stream_risk_levels: (["credit_history"], results_sql.ACCOUNT_LEVELS),
    history.stream_history_updates: (["history_updates"], results_sql.LATEST_UPDATES),
    history.stream_label_applicants: (
        ["applications", "credit_history"],
        results_sql.APPLICANT_LABELS,
    ),
    scoring.stream_request_checks: (
        ["scoring_requests"],
        results_sql.DAILY_REQUEST_CHECKS,
    ),
    scoring.stream_model_metrics: (["prediction_log"], results_sql.DAILY_MODEL_METRICS),
}


@pytest.mark.parametrize("job", STREAM_CASES, ids=lambda job: job.__name__)
def test_late_rows_and_a_crash_do_not_change_the_result(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    streamed, sql = STREAM_CASES[job]
    if "applications" not in streamed:
        write_tables(tmp_path, applications=read_rows(awkward_dir, "applications"))

    def run():
        return job(spark, str(tmp_path), f"{tmp_path}/out")

    result = run_in_two_batches(run, awkward_dir, streamed, tmp_path, monkeypatch)
    assert_matches_sql(result, sql, awkward_dir)


def test_a_batch_rewrites_only_the_buckets_that_it_touches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        history, "stream_table", partial(history.stream_table, files_per_batch=1)
    )
    write_batch(
        tmp_path, "applications", 0, [{"row_id": n, "id": n % 20} for n in range(40)]
    )
    write_batch(
        tmp_path, "credit_history", 0, [(account, 0, "1") for account in range(19)]
    )
    history.stream_label_applicants(
        spark, str(tmp_path), f"{tmp_path}/out", n_buckets=4
    )
    for lot_no in range(1, 25):
        write_batch(
            tmp_path, "credit_history", lot_no, [(lot_no % 20, -lot_no // 9, "5")]
        )
    labels = history.stream_label_applicants(spark, str(tmp_path), f"{tmp_path}/out")
    in_batch = labelling.labeled_applicants(spark, str(tmp_path))
    assert_same_rows(labels, in_batch.select(labels.columns))
    versions = sorted(tmp_path.glob("out/labels/v*"))
    assert [len(list(version.glob("rows/bucket=*"))) for version in versions] == [4] + [
        1
    ] * 24
    assert len(list(tmp_path.glob("out/applications/v*"))) == 1

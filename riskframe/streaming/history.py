"""Streaming jobs for repayment history and the labels derived from it.

These streams have no watermark because late data must never be dropped. Each job takes an
``output`` directory and a trigger ``interval`` (see ``consume``), and returns its table's final
state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.cluster import run_concurrently
from riskframe.functions.numbers import stable_sum_parts
from riskframe.functions.risk import DEFAULT_RULE, round_score
from riskframe.operators.corrections import (
    ACCOUNT_MONTH_KEY,
    get_invalid_updates,
    get_latest_updates,
)
from riskframe.operators.joins import lookup_join, compute_table_size
from riskframe.operators.labels import score_accounts
from riskframe.schema import HISTORY_SCHEMA, to_ddl
from riskframe.sources.buckets import BucketedTable
from riskframe.sources.csv_files import number_lines, parse_lines, scan_text
from riskframe.sources.outputs import Output
from riskframe.sources.tables import stream_table
from riskframe.streaming.runner import consume, start_upsert_stream

_RECEIPT_SCHEMA = """file_id string, header_ok boolean, n_accepted bigint, n_rejected bigint,
    first_month int, last_month int"""
_LABEL_SCHEMA = "row_id bigint, id bigint, risk_score double, risk_level string"


def watch_history_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest each history CSV that lands in ``folder`` exactly once and return a receipt per file.

    Accepted rows are appended to one table and rejected lines to another.
    """
    out = Output(spark, output, "history_files")
    history = out.table("history", schema=to_ddl(HISTORY_SCHEMA))
    receipts = out.table("receipts", schema=_RECEIPT_SCHEMA)
    month_aggs = {
        "first_month": "min(months_balance)",
        "last_month": "max(months_balance)",
    }

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(number_lines(batch_df), HISTORY_SCHEMA)
        write_tasks = (
            lambda: history.add(parsed.accepted, batch_id),
            lambda: out.table("rejected_lines").add(parsed.rejected, batch_id),
        )
        run_concurrently(spark, write_tasks)
        receipts.add(parsed.receipts(**month_aggs), batch_id)

    consume(scan_text(spark.readStream, folder), ingest_batch, out, interval)
    return receipts.read()


def stream_risk_levels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each account's risk score and level as history rows arrive."""
    scores = score_accounts(stream_table(spark, data_dir, "credit_history"))
    out = Output(spark, output, "risk_levels")
    return start_upsert_stream(scores, out, "risk_levels", ["id"], interval).read()


def stream_history_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest correction per account and month, handling late and duplicate updates.

    Updates with a missing account or month are quarantined in a separate table.
    """
    out = Output(spark, output, "history_updates")
    updates = stream_table(spark, data_dir, "history_updates")
    latest_updates = get_latest_updates(updates.dropDuplicates(["update_id"]))
    quarantine_table = out.table("unusable_updates", ["update_id"])

    def quarantine_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.add(batch_df.distinct(), batch_id)

    stream_tasks = (
        lambda: start_upsert_stream(
            latest_updates, out, "latest_updates", [*ACCOUNT_MONTH_KEY], interval
        ),
        lambda: consume(
            get_invalid_updates(updates),
            quarantine_batch,
            out.part("set_aside"),
            interval,
        ),
    )
    return run_concurrently(spark, stream_tasks)[0].read()


def stream_label_applicants(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    n_buckets: int = 32,
) -> DataFrame:
    """Incrementally update labels as applications and history arrive, in either order.

    Spark cannot join a stream to an updating aggregate, so the two streams are unioned and each
    micro-batch updates the stored applications and per-account sums. These tables and the labels
    are hashed by account into ``n_buckets`` buckets; a batch reads and rewrites only affected ones.
    """
    out = Output(spark, output, "labels")
    schemas = {
        "applications": "row_id bigint, id bigint",
        "account_sums": "id bigint, coarse double, fine double",
        "labels": _LABEL_SCHEMA,
    }
    applications, account_sums, labels = (
        BucketedTable.create(spark, out.path(name), schema, "id", n_buckets)
        for name, schema in schemas.items()
    )
    coarse_sum, fine_sum = stable_sum_parts(F.col("month_score"))

    def update_labels(batch_df: DataFrame, batch_id: int) -> None:
        new_applications = batch_df.filter("row_id IS NOT NULL").select("row_id", "id")
        month_scores = batch_df.filter("row_id IS NULL")

        def append_applications() -> set[int]:
            buckets = applications.buckets_of(new_applications)
            applications.rewrite(
                buckets, applications.read(buckets).union(new_applications), batch_id
            )
            return buckets

        def update_account_sums() -> set[int]:
            buckets = account_sums.buckets_of(month_scores)
            partial_sums = account_sums.read(buckets).union(
                month_scores.groupBy("id").agg(coarse_sum, fine_sum)
            )
            account_sums.rewrite(
                buckets, partial_sums.groupBy("id").sum("coarse", "fine"), batch_id
            )
            return buckets

        affected_buckets = set.union(
            *run_concurrently(spark, (append_applications, update_account_sums))
        )
        score = round_score(F.expr("coarse + fine"))
        scores = account_sums.read(affected_buckets).select(
            "id", score.alias("risk_score")
        )
        scored_df = lookup_join(
            applications.read(affected_buckets), compute_table_size(scores), ["id"]
        )
        level = DEFAULT_RULE.level(F.col("risk_score"))
        labels.rewrite(
            affected_buckets,
            scored_df.select("row_id", "id", "risk_score", level),
            batch_id,
        )

    history = stream_table(spark, data_dir, "credit_history")
    combined_stream = history.select(
        "id", DEFAULT_RULE.month_score().alias("month_score")
    ).unionByName(
        stream_table(spark, data_dir, "applications").select("id", "row_id"),
        allowMissingColumns=True,
    )
    consume(combined_stream.filter("id IS NOT NULL"), update_labels, out, interval)
    return labels.read()

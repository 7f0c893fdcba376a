"""Helpers for running streaming queries that write to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from riskframe.cluster import stage
from riskframe.sources.outputs import Output, StoredTable


def consume(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], object],
    out: Output,
    interval: str | None = None,
    mode: str = "append",
) -> None:
    """Run a streaming query that passes each micro-batch and its batch ID to ``handle``.

    Without an ``interval``, this returns once all available data is processed. With one, such as
    "1 minute", it runs until stopped. Progress is checkpointed in ``out``, so the next call resumes
    from there. The last batch may be replayed on restart, so ``handle`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with stage(out.spark):
            handle(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", out.path("checkpoint"))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def start_upsert_stream(
    aggregated_df: DataFrame,
    out: Output,
    name: str,
    keys: list[str],
    interval: str | None = None,
) -> StoredTable:
    """Upsert the rows of a streaming aggregate into a table whenever they change."""
    table = out.table(name, keys, aggregated_df.schema.toNullable().toDDL())
    consume(
        aggregated_df,
        lambda batch_df, _: table.add(batch_df),
        out,
        interval,
        mode="update",
    )
    return table

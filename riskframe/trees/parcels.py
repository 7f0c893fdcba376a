"""Shuffle NumPy records by group, packed into a few large binary values instead of many small rows.

A *message* holds the serialized records from one sender for one group, such as one block's partial
histogram for one node.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.cluster import freeze_worker_gc

MESSAGE_SCHEMA = "group bigint, sender bigint, records binary"

# Maximum number of messages that a task combines per group.
FAN_IN = 64
_BATCH_BYTES = 2 << 20
_COMBINE_THRESHOLD_RECORDS = 200_000

Batches = Iterator[pa.RecordBatch]
# Parallel arrays of (group IDs, records), sorted by group ID.
GroupedRecords = tuple[np.ndarray, np.ndarray]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def pack_messages(
    groups: np.ndarray, records: np.ndarray, sender: int = 0
) -> pa.RecordBatch:
    starts = find_run_starts(groups)
    offsets = np.append(starts, len(groups)) * records.itemsize
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(records.view("u1")),
    ]
    payloads = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    columns = [groups[starts].astype(np.int64), np.full(len(starts), sender), payloads]
    return pa.record_batch(columns, ["group", "sender", "records"])


def pack_message_batches(messages: Iterable[tuple[int, int, np.ndarray]]) -> Batches:
    """Serialize (group, sender, records) tuples into Arrow batches of bounded size."""
    pending, n_bytes = [], 0

    def build_batch() -> pa.RecordBatch:
        groups, senders, records = zip(*pending)
        columns = [
            *np.array([groups, senders], np.int64),
            pa.array(records, pa.binary()),
        ]
        return pa.record_batch(columns, ["group", "sender", "records"])

    for group, sender, records in messages:
        pending.append((group, sender, records.tobytes()))
        n_bytes += records.nbytes
        if n_bytes >= _BATCH_BYTES:
            yield build_batch()
            pending, n_bytes = [], 0
    if pending:
        yield build_batch()


def unpack_messages(
    messages: pa.RecordBatch | pa.Table, dtype: np.dtype
) -> GroupedRecords:
    payloads = messages["records"].to_pylist()
    lengths = np.fromiter(map(len, payloads), np.int64) // dtype.itemsize
    return np.repeat(messages["group"].to_numpy(), lengths), np.frombuffer(
        b"".join(payloads), dtype
    )


def iter_messages(
    batches: Batches, dtype: np.dtype
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (group, sender, records) for each message."""
    freeze_worker_gc()
    for batch in batches:
        for group, sender, records in zip(*batch.columns):
            yield group.as_py(), sender.as_py(), np.frombuffer(
                records.as_buffer(), dtype
            )


def shuffle_messages(
    messages: DataFrame, n_partitions: int, partition_id: Column
) -> DataFrame:
    """Repartition messages by ``partition_id`` and sort each partition by group and sender."""
    partitioned = messages.repartitionById(n_partitions, partition_id.cast("int"))
    return partitioned.sortWithinPartitions("group", "sender")


def concat_records(parts: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(part.view("u1") for part in parts), dtype)


def combine_by_group(
    batches: Batches, dtype: np.dtype, combine_fn: Callable[..., GroupedRecords]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Like ``iter_messages``, but yield one partially aggregated message per group.

    Buffered records are combined whenever they exceed a threshold, so a task holds about twice a
    group's distinct records, regardless of the number of senders.
    """
    for group, group_messages in groupby(iter_messages(batches, dtype), itemgetter(0)):
        parts, n_combined, n_pending = [], 0, 0
        for _, sender, records in group_messages:
            parts.append(records)
            n_pending += len(records)
            if n_pending > max(n_combined, _COMBINE_THRESHOLD_RECORDS):
                parts = [concat_records(parts, dtype)]
                parts = [combine_fn(np.full(len(parts[0]), group), parts[0])[1]]
                n_combined, n_pending = len(parts[0]), 0
        yield group, sender, concat_records(parts, dtype)


def iter_group_batches(
    batches: Iterable[pa.RecordBatch],
    dtype: np.dtype,
    batch_size: int,
    combine_fn: Callable[..., GroupedRecords] | None = None,
) -> Iterator[GroupedRecords]:
    """Yield shuffled records in batches, without splitting a group across batches.

    A batch ends at the first group boundary once it has ``batch_size`` records. If ``combine_fn``
    is given, large groups are partially aggregated.
    """
    groups, parts, n_records = [], [], 0

    def build_batch() -> GroupedRecords:
        return np.repeat(groups, list(map(len, parts))), concat_records(parts, dtype)

    messages = (
        combine_by_group(batches, dtype, combine_fn)
        if combine_fn
        else iter_messages(batches, dtype)
    )
    for group, _, records in messages:
        if n_records >= batch_size and group != groups[-1]:
            yield build_batch()
            groups, parts, n_records = [], [], 0
        groups.append(group)
        parts.append(records)
        n_records += len(records)
    if groups:
        yield build_batch()


def tree_reduce_messages(
    messages: DataFrame,
    n_senders: int,
    dtype: np.dtype,
    combine_fn: Callable[..., GroupedRecords],
    to_one: bool = False,
) -> DataFrame:
    """Tree-reduce each group to at most ``FAN_IN`` messages, or to one if ``to_one`` is set."""

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table(
            pack_messages(
                *combine_fn(*unpack_messages(table.sort_by("sender"), dtype)),
                key[1].as_py(),
            )
        )

    while n_senders > (1 if to_one else FAN_IN):
        n_senders = math.ceil(n_senders / FAN_IN)
        bucketed = messages.withColumn("relay", F.col("sender") % n_senders)
        messages = bucketed.groupBy("group", "relay").applyInArrow(
            merge, MESSAGE_SCHEMA
        )
    return messages

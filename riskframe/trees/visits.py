"""Score rows against trees too large to broadcast by shuffling the rows to bundles of subtrees.

Rows are hash-partitioned into batches (the ``lot`` columns). A batch sends each bundle one request
with the rows routed to it and receives one response with their leaf value sums. A task builds its
bundle once and streams any number of requests through it, so tree replication does not increase
when the data and the trees grow together.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.cluster import TASK_ROWS, freeze_worker_gc, task_slots
from riskframe.functions.vectors import from_matrix, to_matrix
from riskframe.operators.splitting import map_class_values
from riskframe.trees.branches import TreeTraverser
from riskframe.trees.parcels import (
    MESSAGE_SCHEMA,
    Batches,
    iter_messages,
    pack_message_batches,
    find_run_starts,
)

# `host` identifies a bundle replica. `layout` has a NumPy type code for each column of the rows
# serialized in `visitors`.
_REQUEST_SCHEMA = "host int, lot bigint, layout string, visitors binary"
# Limits the (row, tree) pairs routed per batch, and therefore the size of its responses.
_PAIRS_PER_BATCH = 2_000_000
# Requests shrink as the number of bundles grows, so buffer this many rows per traversal.
_ROWS_PER_TRAVERSAL = 30_000

# A batch ID, and the indices and features of the batch's rows that are routed to one bundle.
_Request = tuple[int, np.ndarray]


def sum_leaf_values_by_key(
    df: DataFrame,
    keys: Sequence[str],
    model: Column | None,
    branches: DataFrame,
    routers: Sequence[Broadcast],
    width: int,
) -> DataFrame:
    """Return ``keys`` and leaf value ``totals`` for each row's ``model``, or for all trees if None.

    ``routers`` are the broadcast fields of traversers whose leaves hold a bundle ID plus one.
    """
    spark, keys = df.sparkSession, list(keys)
    bundles, n_trees = _get_bundles_and_max_trees(routers, model is not None)
    max_batch_rows = min(
        TASK_ROWS.of(spark), math.ceil(_PAIRS_PER_BATCH / max(n_trees, 1))
    )
    df = df.select(
        *keys, "features", (F.lit(-1) if model is None else model).alias("_model")
    )
    batch_id, n_batches = _assign_batches(df, keys, max_batch_rows)
    n_tasks = max(task_slots(spark), n_batches // 4)
    # Replicate bundles only when there are fewer bundles than tasks.
    n_replicas = math.ceil(n_tasks / max(len(bundles), 1))
    response_dtype = np.dtype([("place", "i4"), ("totals", "f8", (width,))])

    def sum_responses(batch: pa.Table, responses: pa.Table) -> pa.Table:
        totals = np.zeros((len(batch), width))
        for _, _, sums in iter_messages(responses.to_batches(), response_dtype):
            totals[sums["place"]] += sums["totals"]
        return (
            _sort_by_keys(batch, keys)
            .select(keys)
            .append_column("part", from_matrix(totals))
        )

    batched = df.select(batch_id.cast("int").alias("_lot"), "*")
    batched = batched.repartitionById(n_tasks, "_lot").groupBy("_lot")

    def route_rows(router: Broadcast) -> DataFrame:
        def route_batch(batch: pa.Table) -> pa.Table:
            return _build_requests(
                _sort_by_keys(batch, keys),
                TreeTraverser(*router.value),
                bundles,
                n_replicas,
            )

        return batched.applyInArrow(route_batch, _REQUEST_SCHEMA)

    replica_ids = np.arange(len(bundles) * n_replicas, dtype=np.int32)
    replicas = spark.createDataFrame(
        pa.table({"bundle": bundles.repeat(n_replicas), "host": replica_ids})
    )
    replica_inputs = F.broadcast(replicas).join(branches.drop("gain"), "bundle")
    for router in routers:
        replica_inputs = replica_inputs.unionByName(
            route_rows(router), allowMissingColumns=True
        )
    responses = (
        replica_inputs.repartitionById(
            max(1, min(len(replica_ids), 4 * n_tasks)), "host"
        )
        .sortWithinPartitions("host", F.asc_nulls_first("lot"))
        .mapInArrow(
            lambda batches: pack_message_batches(
                _process_requests(batches, response_dtype)
            ),
            MESSAGE_SCHEMA,
        )
    )
    schema = df.selectExpr(*keys, "array(0D) AS part").schema.toNullable()
    sum_exprs = ", ".join(f"sum(part[{slot}])" for slot in range(width))
    return (
        df.select(batch_id, *keys)
        .repartition(n_tasks, "_lot")
        .groupBy("_lot")
        .cogroup(responses.repartition(n_tasks, "group").groupBy("group"))
        .applyInArrow(sum_responses, schema)
        .groupBy(*keys)
        .agg(F.expr(f"array({sum_exprs}) AS totals"))
    )


def _assign_batches(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[Column, int]:
    """Return the batch ID column and the number of batches.

    Each batch belongs to one model, so it sends requests only to that model's bundles.
    """
    sizes = dict(sorted(df.groupBy("_model").count().collect()))
    batch_size = min(
        max_rows, math.ceil(sum(sizes.values()) / task_slots(df.sparkSession))
    )
    n_batches = {model: math.ceil(size / batch_size) for model, size in sizes.items()}
    offsets = dict(zip(n_batches, accumulate(n_batches.values(), initial=0)))
    batch_id = map_class_values(offsets, "_model") + F.pmod(
        F.xxhash64(*keys), map_class_values(n_batches, "_model")
    )
    return batch_id.alias("_lot"), sum(n_batches.values())


def _get_bundles_and_max_trees(
    routers: Sequence[Broadcast], by_model: bool
) -> tuple[np.ndarray, int]:
    """Return the sorted bundle IDs and the maximum number of trees that a row is routed through."""
    bundles, tree_keys = [], []
    for traverser in (TreeTraverser(*router.value) for router in routers):
        bundles.append(
            traverser.leaf_values[traverser.leaf_values > 0].astype(np.int32) - 1
        )
        tree_keys.append(traverser.model.astype(np.int64) << 32 | traverser.tree_no)
    model_ids = np.unique(np.concatenate(tree_keys)) >> 32
    max_trees = (
        np.unique(model_ids, return_counts=True)[1].max(initial=0)
        if by_model
        else len(model_ids)
    )
    return np.unique(np.concatenate(bundles)), int(max_trees)


def _sort_by_keys(batch: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Sort a batch by ``keys`` so that requests and responses can identify rows by index."""
    return batch.sort_by([(key, "ascending") for key in keys])


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest supported dtype that represents every value exactly."""
    with np.errstate(invalid="ignore", over="ignore"):
        for dtype in (np.int8, np.int16, np.float32):
            if ((downcast := values.astype(dtype)) == values).all():
                return downcast
    return values


def _record_dtype(layout: str) -> np.dtype:
    return np.dtype(",".join(layout))


def _build_requests(
    batch: pa.Table, router: TreeTraverser, bundles: np.ndarray, n_replicas: int
) -> pa.Table:
    """Build one request per destination bundle, holding the indices and features of its rows."""
    matrix = to_matrix(batch["features"])
    model_ids = batch["_model"].to_numpy()
    pairs = [np.zeros(0, np.int64)]
    for model_id in np.unique(model_ids):
        model_rows = np.flatnonzero(model_ids == model_id)
        trees = np.flatnonzero((router.model == model_id) | (model_id < 0))
        for row_idx, _, values in router.reach(matrix[model_rows], trees):
            pairs.append(
                values[:, 0].astype(np.int64) - 1 << 32 | model_rows.take(row_idx)
            )
    pairs = np.concatenate(pairs)
    pairs.sort()
    # Deduplicate (bundle, row) pairs: several trees may route a row to the same bundle, which must
    # score it only once.
    pairs = pairs[pairs.searchsorted(0) :]
    pairs = pairs[find_run_starts(pairs)]

    columns = list(map(_downcast_lossless, (np.arange(len(batch)), *matrix.T)))
    layout = "".join(column.dtype.char for column in columns)
    records = np.asarray(np.rec.fromarrays(columns, _record_dtype(layout)))
    starts = find_run_starts(pairs >> 32)
    batch_id = batch["_lot"][0].as_py()
    # View records as raw bytes so that they are copied whole instead of field by field.
    records = records.view(f"V{records.itemsize}")
    payloads = [
        records.take(indices).tobytes()
        for indices in np.split(pairs & 0xFFFFFFFF, starts)[1:]
    ]
    replica_ids = (
        bundles.searchsorted(pairs[starts] >> 32) * n_replicas + batch_id % n_replicas
    )
    return pa.table(
        {
            "host": replica_ids.astype(np.int32),
            "lot": np.full(len(replica_ids), batch_id),
            "layout": pa.repeat(layout, len(replica_ids)),
            "visitors": pa.array(payloads, pa.binary()),
        }
    )


def _process_requests(
    replica_inputs: Batches, response_dtype: np.dtype
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (batch ID, replica ID, leaf value sums) for each request.

    A replica's branches must precede its requests in the input.
    """
    freeze_worker_gc()
    chunks = (
        batch[start:end]
        for batch in replica_inputs
        for start, end in pairwise(
            [*find_run_starts(batch["host"].to_numpy()), len(batch)]
        )
    )
    for replica_id, replica_chunks in groupby(
        chunks, lambda chunk: chunk["host"][0].as_py()
    ):
        branches, traverser = [], None
        for requests in _batch_requests(replica_chunks, branches):
            traverser = traverser or TreeTraverser.of(pa.Table.from_batches(branches))
            for (batch_id, _), sums in zip(
                requests, _score_requests(traverser, requests, response_dtype)
            ):
                yield batch_id, replica_id, sums


def _batch_requests(
    chunks: Iterable[pa.RecordBatch], branches: list
) -> Iterator[list[_Request]]:
    """Yield a replica's requests, one list per traversal, and append its branches to ``branches``."""
    pending, n_rows = [], 0
    for chunk in chunks:
        if n_branches := chunk["lot"].null_count:
            branches.append(chunk[:n_branches])
        requests = chunk[n_branches:]
        for batch_id, layout, payload in zip(
            requests["lot"], requests["layout"], requests["visitors"]
        ):
            records = np.frombuffer(payload.as_buffer(), _record_dtype(layout.as_py()))
            pending.append((batch_id.as_py(), records))
            n_rows += len(records)
            if n_rows >= _ROWS_PER_TRAVERSAL:
                yield pending
                pending, n_rows = [], 0
    if pending:
        yield pending


def _score_requests(
    traverser: TreeTraverser, requests: list[_Request], response_dtype: np.dtype
) -> list[np.ndarray]:
    """Return the per-row leaf value sums for each request."""
    bounds = list(accumulate((len(records) for _, records in requests), initial=0))
    sums = np.empty(bounds[-1], response_dtype)
    features = np.empty((len(sums), len(requests[0][1].dtype) - 1))
    for (_, records), (start, end) in zip(requests, pairwise(bounds)):
        sums["place"][start:end], *columns = (
            records[name] for name in records.dtype.names
        )
        features[start:end] = np.array(columns, float).T
    sums["totals"] = traverser.totals(features, *response_dtype["totals"].shape)
    return np.split(sums, bounds[1:-1])

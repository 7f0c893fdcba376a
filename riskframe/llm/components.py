"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.cluster import TASK_ROWS
from riskframe.operators.joins import lookup_join
from riskframe.sources.folders import ScratchSpace

# Number of edges a task buffers before contracting them.
_EDGES_PER_CHUNK = 1_000_000
_ROOTS_SCHEMA = "id long, root long"


def _roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to the smallest node in its component, using union-find."""
    endpoints = np.stack([edges["low"].to_numpy(), edges["high"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(0), endpoints.min(0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return pa.record_batch({"id": nodes, "root": nodes[parent]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= _EDGES_PER_CHUNK:
            yield _roots(pa.Table.from_batches(chunk))
            chunk = []
    if chunk:
        yield _roots(pa.Table.from_batches(chunk))


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``id`` in ``edges`` with its ``component``, the smallest id reachable from it.

    ``edges`` must be materialized and have ``low`` and ``high`` columns. Each task contracts one
    range partition, which spreads a high-degree node's edges across tasks and collapses a chain of
    consecutive ids in one pass. A node then has at most one root per chunk. Its roots belong to the
    same component, so they form the edges of the next iteration. Once few enough edges remain, a
    single task merges them.
    """
    contracted = edges.repartitionByRange("low", "high").mapInArrow(
        _contract_edges, _ROOTS_SCHEMA
    )
    window = Window.partitionBy("id").orderBy("root")
    local_roots = scratch.store(
        contracted.withColumns(
            {
                "component": F.first("root").over(window),
                "is_first": F.row_number().over(window) == 1,
            }
        )
    )
    labels = local_roots.filter("is_first").select("id", "component")
    root_edges = local_roots.filter("root != component").selectExpr(
        "component AS low", "root AS high"
    )
    n_root_edges = root_edges.count()
    if n_root_edges == 0:
        return labels
    if n_root_edges < min(TASK_ROWS.of(edges.sparkSession), _EDGES_PER_CHUNK):
        merged = root_edges.repartition(1).mapInArrow(_contract_edges, _ROOTS_SCHEMA)
    else:
        merged = connected_components(root_edges, scratch)
    relabelled = lookup_join(
        labels, merged.toDF("component", "merged"), ["component"], "left"
    )
    return scratch.store(
        relabelled.selectExpr("id", "coalesce(merged, component) AS component")
    )

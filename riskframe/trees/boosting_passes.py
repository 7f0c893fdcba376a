"""Distributed gradient boosting that trains multiple models at once.

For each level of a round's trees, every task aggregates its block's gradients into histograms, and
each node is split using its merged histogram. All models advance in the same pass. Deep trees do
this only for large nodes; a final pass grows the branches below the small ones.
Each round's margins are derived from the previous round's and cached. They are checkpointed to
shared storage every few rounds, so losing an executor recomputes at most that many rounds of its
blocks.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing
from itertools import count, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.cluster import (
    BROADCAST_BYTES,
    ENSEMBLE_ROWS,
    materialize,
    get_parallelism,
    freeze_worker_gc,
    task_slots,
)
from riskframe.functions.literals import literal_dataframe
from riskframe.functions.vectors import scatter_add, from_matrix, to_matrix
from riskframe.sources.folders import RollingCheckpoint
from riskframe.trees.boosted_branches import (
    grow_deferred_branches,
    gradient_row_dtype,
    iter_deferred_node_rows,
)
from riskframe.trees.crown import MIN_LEVELS
from riskframe.trees.ensemble import TreeEnsemble
from riskframe.trees.histograms import (
    BRANCH_NODE_DTYPE,
    ROWS_PER_PART,
    Block,
    BoostingSettings,
    RoundTrees,
    RoutingTable,
    Splits,
)
from riskframe.trees.parcels import (
    MESSAGE_SCHEMA,
    Batches,
    GroupedRecords,
    shuffle_messages,
    iter_messages,
    pack_messages,
    pack_message_batches,
    find_run_starts,
    tree_reduce_messages,
    unpack_messages,
    iter_group_batches,
)
from riskframe.trees.training_sets import BinnedSets

ROUNDS_PER_CHECKPOINT = 10

# One block with the margins of a group of models. Null margins mean all zeros.
_STATE_SCHEMA = (
    "models array<int>, sender bigint, records binary, margins array<binary>"
)
# Keep model groups small enough to balance across tasks, and cap models x block rows per group.
_MODELS_PER_GROUP = 5
_ROWS_PER_GROUP = 600_000
_BIN_SUM_DTYPE = np.dtype([("cell", "i8"), ("sum", "c16")])
_SPLIT_DTYPE = np.dtype(
    [*zip(Splits._fields, ("i8", "i8", "f8", "c16", "c16")), ("n_rows", "f8")]
)
# Limits the histogram bins that a task holds in memory at once.
_BINS_PER_STEP = 1 << 20
# Trees up to this depth have too few nodes to justify shuffling their rows.
_SHALLOW_DEPTH = 6
# A node is small if it has at most this fraction of its training set's rows, or this many rows.
_SMALL_SHARE, _SMALL_ROWS = 1 / 4, 2_000


class BoostingRun(NamedTuple):
    """The remaining boosting rounds of one model on one training set."""

    set_no: int
    settings: BoostingSettings
    rounds: range


def build_initial_state(sets: BinnedSets, runs: Sequence[BoostingRun]) -> DataFrame:
    """Replicate each block for every model group that trains on it, partitioned evenly across tasks."""
    spark = sets.blocks.sparkSession
    columns = "sender", "records", "cast(NULL AS array<binary>) AS margins"
    if len(runs) == 1:
        blocks_df = sets.blocks.filter(f"group = {runs[0].set_no}")
        return blocks_df.selectExpr("array(0) AS models", *columns)
    model_groups = list(_iter_model_groups(sets, runs))
    n_slots = task_slots(spark)
    # Every pass waits for its last task, so size the task count to run in full waves.
    n_tasks = min(
        len(model_groups), math.ceil(sum(sets.n_blocks.values()) / n_slots) * n_slots
    )
    assignments = [
        model_group | {"task": i * n_tasks // len(model_groups)}
        for i, model_group in enumerate(model_groups)
    ]
    assignments_df = literal_dataframe(
        spark, assignments, "group bigint, sender bigint, models array<int>, task int"
    )
    state = sets.blocks.join(F.broadcast(assignments_df), ["group", "sender"])
    state = state.repartitionById(max(n_tasks, 1), "task")
    return materialize(state.selectExpr("models", *columns))


def _iter_model_groups(sets: BinnedSets, runs: Sequence[BoostingRun]) -> Iterator[dict]:
    """Yield the training set, block and model indices of each model group."""
    for set_no, n_blocks in sets.n_blocks.items():
        models = [model for model, run in enumerate(runs) if run.set_no == set_no]
        group_size = min(
            _MODELS_PER_GROUP, max(1, _ROWS_PER_GROUP * n_blocks // sets.sizes[set_no])
        )
        n_groups = math.ceil(len(models) / group_size)
        for block_index, group_index in product(range(n_blocks), range(n_groups)):
            yield {
                "group": set_no,
                "sender": block_index,
                "models": models[group_index::n_groups],
            }


def build_resumed_state(sets: BinnedSets, base_ensemble: TreeEnsemble) -> DataFrame:
    """Return the blocks of training set 0 with margins initialized from ``base_ensemble``."""
    row_dtype = sets.row_type
    bin_values = sets.bins[0].highest

    def unpack_rows(batches: Batches) -> Batches:
        for _, sender, rows in iter_messages(batches, row_dtype):
            columns = [np.full(len(rows), sender), np.arange(len(rows))]
            columns.append(from_matrix(bin_values[rows["cells"]]))
            yield pa.record_batch(columns, ["sender", "place", "features"])

    def pack_margins(rows: pa.Table) -> pa.Table:
        margins = to_matrix(rows.sort_by("place")["totals"]).T.tobytes()
        return pa.table({"sender": rows["sender"][:1], "margins": [margins]})

    blocks_df = sets.blocks.filter("group = 0")
    rows_df = blocks_df.mapInArrow(
        unpack_rows, "sender bigint, place bigint, features array<double>"
    )
    grouped_by_block = (
        base_ensemble.with_totals(rows_df, ["sender", "place"])
        .drop("features")
        .groupBy("sender")
    )
    margins_df = grouped_by_block.applyInArrow(
        pack_margins, "sender bigint, margins binary"
    )
    state = blocks_df.join(margins_df, "sender").selectExpr(
        "array(0) AS models", "sender", "records", "array(margins) AS margins"
    )
    return state.repartitionById(sets.n_blocks[0], F.col("sender").cast("int"))


def run_distributed_boosting(
    state: DataFrame, sets: BinnedSets, runs: Sequence[BoostingRun]
) -> Iterator[dict[int, RoundTrees]]:
    """Yield each round's new trees for every model that is still training."""
    with closing(
        RollingCheckpoint(state.sparkSession)
    ) as checkpoint, ExitStack() as cache_cleanup:
        for step in count():
            growing = {
                model: RoundTrees(run.settings, sets.bins[run.set_no], run.rounds[step])
                for model, run in enumerate(runs)
                if step < len(run.rounds) and run.set_no in sets.bins
            }
            if not growing:
                return
            if step and step % ROUNDS_PER_CHECKPOINT == 0:
                state = checkpoint.store(state)
            # Unpersist the previous round's state only after this round's cache is built from it.
            with cache_cleanup.pop_all():
                cache_cleanup.callback(state.persist().unpersist)
                parent_histograms = {}
                while unfinished := {
                    m: trees for m, trees in growing.items() if trees.is_open
                }:
                    _split_level(state, sets, unfinished, parent_histograms)
                if deferred := {
                    m: trees for m, trees in growing.items() if trees.is_put_off.any()
                }:
                    _grow_deferred_nodes(state, sets, deferred)
            state = _update_margins(state, sets.row_type, growing)
            yield growing


def _class_counts_by_model(growing: dict[int, RoundTrees]) -> dict[int, int]:
    return {model: trees.settings.n_classes for model, trees in growing.items()}


def _iter_blocks(
    batches: Batches, kind: np.dtype, widths: dict[int, int]
) -> Iterator[tuple[pa.RecordBatch, dict[int, Block]]]:
    """Yield each state row that has a model in ``widths``, with a ``Block`` for each such model."""
    for row in (
        batch[index : index + 1] for batch in batches for index in range(len(batch))
    ):
        models, margins = row["models"][0].as_py(), row["margins"][0]
        if margin_indices := {
            model: index for index, model in enumerate(models) if model in widths
        }:
            records = np.frombuffer(row["records"][0].as_buffer(), kind)
            base_block = Block.of(records, np.zeros(0))
            blocks = {}
            for model, index in margin_indices.items():
                shape = widths[model], len(records)
                margin_buffer = (
                    margins[index].as_buffer() if margins.is_valid else np.zeros(shape)
                )
                blocks[model] = base_block._replace(
                    margins=np.frombuffer(margin_buffer).reshape(shape)
                )
            yield row, blocks


def _compute_bin_sums(
    block: Block, trees: RoundTrees, lighter_only: bool
) -> Iterator[GroupedRecords]:
    """Yield a block's gradient sums per open node and non-empty bin of the tree's usable features.

    For deep trees, an extra trailing bin holds the node's row count.
    """
    target_nodes = trees.nodes_to_count(lighter_only)
    n_cells = trees.bins.n_cells + 1
    batch_size = max(1, _BINS_PER_STEP // n_cells)
    sample_weights = block.drawn(trees.settings, trees.salt)
    for batch_start in range(0, len(target_nodes), batch_size):
        nodes = target_nodes[batch_start : batch_start + batch_size]
        histograms = np.zeros((len(nodes), n_cells), complex)
        for node, row_indices in trees.rows_at(nodes, block.cells, sample_weights > 0):
            class_index = trees.tree[node]
            histogram = histograms[nodes.searchsorted(node)]
            if trees.settings.max_depth > _SHALLOW_DEPTH:
                histogram[-1] = len(row_indices) * 1j
            for start in range(0, len(row_indices), ROWS_PER_PART):
                chunk = row_indices[start : start + ROWS_PER_PART]
                gradients = block.gradients(chunk, class_index, sample_weights)
                for feature in trees.features[class_index]:
                    np.add.at(
                        histogram,
                        block.cells[feature].take(chunk, mode="clip"),
                        gradients,
                    )
        nonempty_bins = np.flatnonzero(histograms.imag > 0)
        node_indices = nonempty_bins // n_cells
        sums = np.empty(len(nonempty_bins), _BIN_SUM_DTYPE)
        sums["cell"], sums["sum"] = (
            nonempty_bins - node_indices * n_cells,
            histograms.take(nonempty_bins),
        )
        yield target_nodes.take(batch_start + node_indices), sums


def _merge_bin_sums(groups: np.ndarray, sums: np.ndarray) -> GroupedRecords:
    """Merge one group's partial sums into a single sum per bin."""
    cells, inverse = np.unique(sums["cell"], return_inverse=True)
    merged = np.rec.fromarrays([cells, np.zeros(len(cells))], _BIN_SUM_DTYPE)
    scatter_add(merged["sum"], inverse, sums["sum"])
    return groups[: len(cells)], merged


def _build_histograms(
    node_indices: np.ndarray, sums: np.ndarray, n_nodes: int, n_cells: int
) -> np.ndarray:
    """Accumulate sparse bin sums into dense histograms for the nodes at ``node_indices``."""
    histograms = np.zeros((n_nodes, n_cells), complex)
    scatter_add(histograms.ravel(), node_indices * n_cells + sums["cell"], sums["sum"])
    return histograms


def _select_best_splits(batches: Batches, growing: dict[int, RoundTrees]) -> Batches:
    """Aggregate each node's bin sums and yield its best split."""
    batch_size = _BINS_PER_STEP // 64
    for group_keys, sums in iter_group_batches(batches, _BIN_SUM_DTYPE, batch_size):
        model_boundaries = find_run_starts(group_keys >> 32)[1:]
        for model_keys, model_sums in zip(
            np.split(group_keys, model_boundaries), np.split(sums, model_boundaries)
        ):
            starts = find_run_starts(model_keys)
            node_indices = np.arange(len(starts)).repeat(
                np.diff(starts, append=len(model_keys))
            )
            model = model_keys[0] >> 32
            nodes = model_keys[starts] & 0xFFFFFFFF
            trees = growing[model]
            histograms = _build_histograms(
                node_indices, model_sums, len(nodes), trees.bins.n_cells + 1
            )
            splits = trees.best_splits(nodes, histograms[:, :-1])
            n_rows = histograms[nodes.searchsorted(splits.node), -1].imag
            yield pack_messages(
                model << 32 | splits.node,
                np.rec.fromarrays([*splits, n_rows], _SPLIT_DTYPE),
            )


def _build_bin_sum_messages(
    state: DataFrame,
    kind: np.dtype,
    growing: dict[int, RoundTrees],
    lighter_only: set[int],
) -> DataFrame:
    """Return every block's bin sums as messages keyed by (model, node)."""

    def sum_gradients(batches: Batches) -> Batches:
        freeze_worker_gc()
        for row, blocks in _iter_blocks(batches, kind, _class_counts_by_model(growing)):
            for model, block in blocks.items():
                for nodes, sums in _compute_bin_sums(
                    block, growing[model], model in lighter_only
                ):
                    yield pack_messages(
                        model << 32 | nodes, sums, row["sender"][0].as_py()
                    )

    return state.mapInArrow(sum_gradients, MESSAGE_SCHEMA)


def _split_level(
    state: DataFrame,
    sets: BinnedSets,
    growing: dict[int, RoundTrees],
    parents: dict[int, np.ndarray],
) -> None:
    """Split one level in a single pass, keeping its histograms in ``parents`` if they are small.

    The next pass then aggregates only the lighter child of each split and derives its sibling by
    histogram subtraction. Histogram size depends on the settings, not on the row count.
    """
    n_senders = max(sets.n_blocks.values())
    max_bytes = BROADCAST_BYTES.of(state.sparkSession)
    small_node_threshold = _small_node_threshold(sets)
    n_cells = sum(
        len(trees.open_nodes) * trees.bins.n_cells for trees in growing.values()
    )
    if n_cells * _BIN_SUM_DTYPE.itemsize > max_bytes:
        parents.clear()
        _split_wide_level(state, sets, growing, small_node_threshold)
        return
    bin_sums_df = _build_bin_sum_messages(state, sets.row_type, growing, set(parents))
    n_aggregated_cells = sum(
        len(trees.nodes_to_count(model in parents)) * trees.bins.n_cells
        for model, trees in growing.items()
    )
    if n_senders * n_aggregated_cells * _BIN_SUM_DTYPE.itemsize > max_bytes:
        bin_sums_df = tree_reduce_messages(
            bin_sums_df, n_senders, _BIN_SUM_DTYPE, _merge_bin_sums, to_one=True
        )
    messages = bin_sums_df.toArrow().sort_by(
        [("group", "ascending"), ("sender", "ascending")]
    )
    group_keys, sums = unpack_messages(messages, _BIN_SUM_DTYPE)
    for model, trees in growing.items():
        level_nodes = trees.open_nodes
        model_slice = slice(*group_keys.searchsorted([model << 32, model + 1 << 32]))
        node_indices = (group_keys[model_slice] & 0xFFFFFFFF) - level_nodes[0]
        histograms = _build_histograms(
            node_indices, sums[model_slice], len(level_nodes), trees.bins.n_cells + 1
        )
        parents[model] = trees.split_level(histograms, parents.get(model))
        _defer_small_nodes(
            trees, level_nodes, histograms[:, -1].imag, small_node_threshold
        )


def _split_wide_level(
    state: DataFrame,
    sets: BinnedSets,
    growing: dict[int, RoundTrees],
    small_node_threshold: float,
) -> None:
    """Split a level too wide to collect to the driver in one pass, selecting splits on the executors."""
    n_senders = max(sets.n_blocks.values())
    n_tasks = get_parallelism(state.sparkSession)
    reduced_df = tree_reduce_messages(
        _build_bin_sum_messages(state, sets.row_type, growing, set()),
        n_senders,
        _BIN_SUM_DTYPE,
        _merge_bin_sums,
    )
    shuffled_df = shuffle_messages(
        reduced_df, n_tasks, F.pmod(F.hash("group"), F.lit(n_tasks))
    )
    splits_df = shuffled_df.mapInArrow(
        lambda batches: _select_best_splits(batches, growing), MESSAGE_SCHEMA
    )
    group_keys, splits = unpack_messages(
        splits_df.toArrow().sort_by("group"), _SPLIT_DTYPE
    )
    for model, trees in growing.items():
        model_splits = splits[group_keys >> 32 == model]
        trees.split(Splits(*(model_splits[name] for name in Splits._fields)))
        _defer_small_nodes(
            trees, model_splits["node"], model_splits["n_rows"], small_node_threshold
        )


def _small_node_threshold(sets: BinnedSets) -> float:
    """Return the maximum row count of a node whose child branches are each grown by one task."""
    threshold = max(min(sets.sizes.values()) * _SMALL_SHARE, _SMALL_ROWS)
    return min(threshold, ENSEMBLE_ROWS.of(sets.blocks.sparkSession))


def _defer_small_nodes(
    trees: RoundTrees, nodes: np.ndarray, n_rows: np.ndarray, max_rows: float
) -> None:
    if trees.settings.max_depth > _SHALLOW_DEPTH and trees.depth >= MIN_LEVELS:
        trees.put_off_children(nodes[n_rows <= max_rows])


def _grow_deferred_nodes(
    state: DataFrame, sets: BinnedSets, trees_by_model: dict[int, RoundTrees]
) -> None:
    """Grow all levels below the deferred nodes in one pass. Siblings never share a task."""
    row_dtype = sets.row_type
    gradient_dtype = gradient_row_dtype(sets)

    def iter_row_messages(batches: Batches) -> Iterator[tuple[int, int, np.ndarray]]:
        freeze_worker_gc()
        for row, blocks in _iter_blocks(
            batches, row_dtype, _class_counts_by_model(trees_by_model)
        ):
            sender = row["sender"][0].as_py()
            for model, block in blocks.items():
                for node, rows in iter_deferred_node_rows(
                    block, trees_by_model[model], gradient_dtype
                ):
                    yield model << 32 | node, sender, rows

    messages_df = state.mapInArrow(
        lambda batches: pack_message_batches(iter_row_messages(batches)), MESSAGE_SCHEMA
    )
    n_tasks = max(task_slots(state.sparkSession), *sets.n_blocks.values())
    shuffled_df = shuffle_messages(
        messages_df, n_tasks, F.expr(f"(group + shiftright(group, 32)) % {n_tasks}")
    )
    branches_df = shuffled_df.mapInArrow(
        lambda batches: grow_deferred_branches(batches, trees_by_model, gradient_dtype),
        MESSAGE_SCHEMA,
    )
    models, nodes = unpack_messages(
        branches_df.toArrow().sort_by("group"), BRANCH_NODE_DTYPE
    )
    for model, trees in trees_by_model.items():
        trees.graft(nodes[slice(*models.searchsorted([model, model + 1]))])


def _update_margins(
    state: DataFrame, kind: np.dtype, trees_by_model: dict[int, RoundTrees]
) -> DataFrame:
    # Broadcast the trees; in the closure they would ship with every task until the next checkpoint.
    routes = {model: tuple(trees.routes()) for model, trees in trees_by_model.items()}
    broadcast_routes = state.sparkSession.sparkContext.broadcast(routes)
    class_counts = _class_counts_by_model(trees_by_model)

    def update_partition(batches: Batches) -> Batches:
        for row, blocks in _iter_blocks(batches, kind, class_counts):
            margins = [
                RoutingTable(*broadcast_routes.value[model])
                .new_margins(block)
                .tobytes()
                for model, block in blocks.items()
            ]
            columns = [
                pa.array([list(blocks)], pa.list_(pa.int32())),
                *row.columns[1:3],
            ]
            yield pa.record_batch([*columns, pa.array([margins])], row.schema.names)

    return state.mapInArrow(update_partition, _STATE_SCHEMA)

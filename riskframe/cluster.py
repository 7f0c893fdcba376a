"""Cluster utilities: session setup, checkpointing, size limits and concurrent job submission."""

import gc
import operator
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Above the number of objects Python freezes on its own, below the number a worker's modules hold.
_GC_FREEZE_THRESHOLD = 10_000

_stage_checkpoints: ContextVar[list[DataFrame]] = ContextVar("stage_checkpoints")


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a table or model that is broadcast to the executors.
BROADCAST_BYTES = ConfigurableLimit("spark.riskframe.broadcastBytes", 64 << 20)
# Maximum rows of a single group per task; larger groups are split.
TASK_ROWS = ConfigurableLimit("spark.riskframe.taskRows", 100_000)
# The same limit for ensemble training, counted in distinct rows (about 60 MB of features).
ENSEMBLE_ROWS = ConfigurableLimit("spark.riskframe.ensembleRows", 500_000)


def get_session(app_name: str = "riskframe") -> SparkSession:
    """Get or create a session with the recommended config. Jobs also run on any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskframe-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss.

    Inside a ``stage`` block, the checkpoint is deleted on exit unless ``lasting`` is true.
    """
    get_checkpoint_dir(rows.sparkSession)
    checkpoint = rows.checkpoint(eager=True)
    if not lasting:
        _stage_checkpoints.get([]).append(checkpoint)
    return checkpoint


def ensure_materialized(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless it is just a deterministic projection or filter of a checkpoint."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    is_checkpointed = plan.nodeName() == "LogicalRDD" and plan.rdd().isCheckpointed()
    return rows if is_checkpointed else materialize(rows)


@contextmanager
def stage(spark: SparkSession) -> Iterator[None]:
    """Delete the checkpoints created in the block on exit. The block must save its own results."""
    checkpoints = []
    token = _stage_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _stage_checkpoints.reset(token)
        for checkpoint in checkpoints:
            checkpoint_dir = (
                checkpoint._jdf.logicalPlan().rdd().getCheckpointFile().get()
            )
            path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_stage(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate checkpoints."""
    with stage(spark):
        result_df = materialize(build(), lasting=True)
    _stage_checkpoints.get([]).append(result_df)
    return result_df


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for a CPU-bound stage, regardless of data size."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), task_slots(spark))


def freeze_worker_gc() -> None:
    """Exclude loaded modules from garbage collection, once per Python worker. Runs on executors.

    PySpark runs a full collection after every task. Traversing the pandas and pyarrow objects takes
    about 50 ms, several times longer than the actual work in a short task.
    """
    if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], width: int = 6
) -> list[T]:
    """Run independent Spark jobs on up to ``width`` threads and return their results in order.

    If a job fails, those that have not started yet are cancelled.
    """
    # Each job needs its own copy of the caller's job group and other local properties. These include
    # the SQL execution id, so threads sharing one copy would clear each other's id.
    targets = [
        inheritable_thread_target(spark)(partial(copy_context().run, job))
        for job in jobs
    ]
    with ThreadPoolExecutor(width) as pool:
        return list(pool.map(operator.call, targets))

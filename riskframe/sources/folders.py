"""Directory utilities for any file system that Spark can write to.

Results are never overwritten. Each write goes to a new numbered subdirectory, a *version*, which
is committed once its ``_SUCCESS`` marker exists. An interrupted write leaves a version without the
marker, so readers continue to use the previous committed version.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskframe.cluster import materialize, get_checkpoint_dir

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_PATTERN = re.compile(r"v(\d{8})-.+")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to a fully qualified URI using Spark's Hadoop configuration."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small metadata dict, such as model parameters, to a new JSON file."""
    _write_text(spark, path, json.dumps(content))


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def new_temp_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/riskframe/{name}-{uuid.uuid4().hex}"


def _list_version_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        filter(
            _VERSION_PATTERN.fullmatch, (entry.getPath().getName() for entry in entries)
        )
    )


def list_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the paths of the committed versions in ``folder``, newest first."""
    for name in reversed(_list_version_names(spark, folder)):
        if exists(spark, f"{folder}/{name}/{_SUCCESS_MARKER}"):
            yield f"{folder}/{name}"


def publish_version(
    spark: SparkSession, folder: str, label: str, write_fn: Callable[[str], None]
) -> str:
    """Write the next version of ``folder`` with ``write_fn``, commit it and return its path.

    Concurrent writers are not supported.
    """
    version_names = _list_version_names(spark, folder)
    next_version = (
        int(_VERSION_PATTERN.fullmatch(version_names[-1])[1]) + 1
        if version_names
        else 1
    )
    path = f"{folder}/v{next_version:08d}-{label}"
    write_fn(path)
    if not exists(spark, f"{path}/{_SUCCESS_MARKER}"):
        _write_text(spark, f"{path}/{_SUCCESS_MARKER}", "")
    return path


class ScratchSpace:
    """A temporary directory for one step's intermediate tables, deleted when the context exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_temp_path(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet. It survives executor loss and is readable until exit."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint the step's result, via Parquet so the planner has accurate size statistics."""
        return materialize(self.store(df))


class RollingCheckpoint:
    """Truncates the lineage of iterative state, keeping only the latest copy on shared storage."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint the next state. The previously returned DataFrame becomes unreadable."""
        path = new_temp_path(self._spark, "state")
        df.write.parquet(path)
        self.close()
        self._path = path
        return self._spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Delete the directory written by the last ``store`` call."""
        if self._path:
            fs, hadoop_path = _get_fs_and_path(self._spark, self._path)
            fs.delete(hadoop_path, True)
            self._path = None

"""Versioned storage for the tables and models that jobs produce."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol, Self, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.cluster import stage
from riskframe.operators.joins import lookup_join
from riskframe.sources.folders import (
    exists,
    new_temp_path,
    publish_version,
    read_json,
    list_versions,
    write_json,
)

_SNAPSHOT = "snapshot"
_KEYS_FILE = "keys.json"
_MAX_CHANGE_SETS = 20


class StaleOutputError(ValueError):
    """Raised when a stage's existing output was built from different inputs or settings."""


def fingerprint(*tables: DataFrame) -> str:
    """Return a content fingerprint of ``tables``, independent of row order and file layout."""

    def compute_checksum(rows: DataFrame) -> tuple:
        row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns))
        return tuple(
            rows.select(F.count("*"), F.sum(row_hash.cast("decimal(20, 0)"))).first()
        )

    return repr([compute_checksum(rows) for rows in tables])


def _source_fingerprint(source: str) -> str:
    """Hash ``source`` into a version label prefix. An empty ``source`` gives an empty prefix."""
    return source and hashlib.sha256(source.encode()).hexdigest()[:16] + "-"


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with atomic overwrite, append and upsert.

    Reads merge the latest snapshot with subsequent change sets, so small changes need only small
    writes. With ``keys``, a changed row replaces all earlier rows with the same key; otherwise
    changes are appended. The keys are persisted, so only writers need to specify them.
    ``schema`` allows the table to be read before its first write.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str] = ()
    schema: str | None = None

    def exists(self) -> bool:
        return any(list_versions(self.spark, self.folder))

    def read(self) -> DataFrame:
        snapshot, change_sets = self._current()
        keys = self.keys or self._stored_keys()
        if not (keys and change_sets):
            return self._scan(snapshot + change_sets)
        changes_df = self._scan(change_sets)
        if len(change_sets) > 1:
            # File paths sort by version number.
            latest_row = F.max_by(F.struct("*"), "_metadata.file_path").alias("newest")
            changes_df = changes_df.groupBy(*keys).agg(latest_row).select("newest.*")
        if not snapshot:
            return changes_df
        unchanged_df = lookup_join(
            self._scan(snapshot), changes_df.select(*keys), keys, "left_anti"
        )
        return changes_df.unionByName(unchanged_df)

    def replace(self, rows: DataFrame, source: str = "") -> DataFrame:
        """Overwrite the table with ``rows``, record their ``source`` and return the stored rows."""
        return self._write(rows, _source_fingerprint(source) + _SNAPSHOT)

    def add(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append or upsert ``rows`` (one per key) and return them as read back from storage.

        A stream may replay its last batch on restart, so the write is skipped if ``batch_id``
        matches the last committed batch.
        """
        label = "changes" if batch_id is None else f"batch{batch_id}"
        latest_path = next(list_versions(self.spark, self.folder), "")
        if batch_id is not None and latest_path.endswith(f"-{label}"):
            return self._scan([latest_path])
        if self.keys and len(self._current()[1]) >= _MAX_CHANGE_SETS:
            self.replace(self.read())
        return self._write(rows, label)

    def accumulate(self, amounts: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch's amounts to the running totals per key and return the updated totals."""
        if self.exists():
            existing_df = lookup_join(
                self.read(), amounts.select(*self.keys), self.keys, "left_semi"
            )
            sum_exprs = (
                F.sum(name).alias(name)
                for name in amounts.columns
                if name not in self.keys
            )
            amounts = (
                amounts.unionByName(existing_df).groupBy(*self.keys).agg(*sum_exprs)
            )
        return self.add(amounts, batch_id)

    def _current(self) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and later change sets, newest first."""
        change_sets = []
        for path in list_versions(self.spark, self.folder):
            if path.endswith(f"-{_SNAPSHOT}"):
                return [path], change_sets
            change_sets.append(path)
        return [], change_sets

    def _stored_keys(self) -> list[str]:
        path = f"{self.folder}/{_KEYS_FILE}"
        return read_json(self.spark, path)["keys"] if exists(self.spark, path) else []

    def _write(self, rows: DataFrame, label: str) -> DataFrame:
        if self.keys and not exists(self.spark, f"{self.folder}/{_KEYS_FILE}"):
            write_json(
                self.spark, f"{self.folder}/{_KEYS_FILE}", {"keys": list(self.keys)}
            )
        path = publish_version(self.spark, self.folder, label, rows.write.parquet)
        return self.spark.read.schema(self.schema or rows.schema).parquet(path)

    def _scan(self, paths: list[str]) -> DataFrame:
        if self.schema:
            return self.spark.read.schema(self.schema).parquet(*paths)
        if not paths:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        return self.spark.read.parquet(*paths)


class Saveable(Protocol):
    def save(self, spark: SparkSession, path: str) -> None: ...

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self: ...


Model = TypeVar("Model", bound=Saveable)


class Output:
    """A job's output directory, with one subdirectory per table or model.

    If ``folder`` is None, a unique path named after ``job`` is used under the checkpoint directory.
    Pass the same ``folder`` again to replace its results or to resume a restartable job.
    """

    def __init__(self, spark: SparkSession, folder: str | None, job: str = "job"):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else new_temp_path(spark, job)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def part(self, name: str) -> "Output":
        return Output(self.spark, self.path(name))

    def table(
        self, name: str, keys: Sequence[str] = (), schema: str | None = None
    ) -> StoredTable:
        return StoredTable(self.spark, self.path(name), keys, schema)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return its stored rows."""
        return self.table(name).replace(rows)

    def save(self, name: str, model: Model, source: str = "") -> Model:
        """Save a new version of a model and return it reloaded from storage."""
        label = _source_fingerprint(source) + "model"
        write_fn = partial(model.save, self.spark)
        path = publish_version(self.spark, self.path(name), label, write_fn)
        return model.load(self.spark, path)

    def load(self, name: str, kind: type[Model]) -> Model:
        path = next(list_versions(self.spark, self.path(name)), None)
        if path is None:
            raise FileNotFoundError(f"no model has been saved to {self.path(name)}")
        return kind.load(self.spark, path)

    def table_once(
        self, name: str, build_fn: Callable[[], DataFrame], source: str = ""
    ) -> DataFrame:
        """Run a restartable stage: build and write the table, or reuse a previous run's output.

        ``source`` identifies the stage's dependencies other than earlier stages in this directory.
        Raises ``StaleOutputError`` if the existing output was built from a different ``source``.
        """
        if self._is_finished(name, source):
            return self.table(name).read()
        with stage(self.spark):
            return self.table(name).replace(build_fn(), source)

    def model_once(
        self,
        name: str,
        kind: type[Model],
        fit_fn: Callable[[], Model],
        source: str = "",
    ) -> Model:
        """Like ``table_once``, but for a stage that fits and saves a model."""
        if self._is_finished(name, source):
            return self.load(name, kind)
        with stage(self.spark):
            return self.save(name, fit_fn(), source)

    def _is_finished(self, name: str, source: str) -> bool:
        latest_path = next(list_versions(self.spark, self.path(name)), None)
        if (
            latest_path
            and _source_fingerprint(source) not in latest_path.rpartition("/")[2]
        ):
            raise StaleOutputError(
                f"{self.path(name)} was made from other inputs or settings; name a new folder"
            )
        return latest_path is not None

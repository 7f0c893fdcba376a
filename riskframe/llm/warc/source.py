"""The ``warc`` data source.

Column names are WARC header names in snake case: ``warc_type`` holds ``WARC-Type``. Any header can
be read by adding it to the schema as a string or a long. Five columns do not map to headers:
``file`` and ``offset`` locate a record, ``http_head`` and ``payload`` hold its raw content block,
and ``http_body`` is the dechunked, decompressed payload. ``http_body`` is null if decoding fails or
the decompressed size would exceed ``maxBodyBytes`` (64 MiB by default).

Header predicates are evaluated before a record's block is read, and blocks are only loaded if the
schema includes a block column. Paths are opened with ``pyarrow.fs``.

Prefer ``read_warc`` to ``spark.read.format("warc")``. Spark 4.1 reuses the predicates of an earlier
query when a DataFrame from a Python source is filtered in several ways; ``read_warc`` prevents this.
"""

import io
import operator
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from riskframe.llm.warc.http_bodies import decode_body
from riskframe.llm.warc.records import (
    RecordReader,
    WarcError,
    encode_record,
    find_record_start,
    split_http,
)

HEADER_SCHEMA = (
    "file string, offset long, warc_type string, warc_record_id string, warc_date string,"
    " warc_target_uri string, warc_payload_digest string, warc_refers_to string,"
    " content_type string, content_length long"
)
FULL_SCHEMA = HEADER_SCHEMA + ", http_head string, payload binary"

_BLOCK_COLUMNS = ("http_head", "payload", "http_body")
_DERIVED_COLUMNS = ("file", "offset", "content_length", *_BLOCK_COLUMNS)
_REQUIRED_COLUMNS = ("warc_type", "warc_record_id", "warc_date")
_ACRONYMS = ("warc", "id", "uri", "ip")
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 5_000
_MIN_PARTITION_BYTES = 8 << 10
_FILTER_OPERATORS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def _compile_predicate(condition: api.Filter) -> Callable[[dict], bool | None] | None:
    """Compile ``condition`` into a header predicate that follows SQL's three-valued logic.

    Return None if the filter cannot be pushed down.
    """
    if isinstance(condition, api.Not):
        inner = _compile_predicate(condition.child)
        return inner and (
            lambda row: None if (result := inner(row)) is None else not result
        )
    name, *nested = condition.attribute
    if nested or name in _BLOCK_COLUMNS:
        return None
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return lambda row: (row[name] is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return lambda row: row[name] == condition.value
    op = _FILTER_OPERATORS.get(type(condition))
    return op and (
        lambda row: None if row[name] is None else op(row[name], condition.value)
    )


def _sidecar_path(path: str, suffix: str) -> str:
    """Return the path of a hidden sidecar file for an archive."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/.{name}.{suffix}"


@dataclass
class _WarcPartition(api.InputPartition):
    """The ``(path, start, end)`` byte ranges assigned to one task."""

    ranges: list[tuple[str, int, int]]


class WarcReader(api.DataSourceReader):
    """Reads a single file, or all ``.warc`` and ``.warc.gz`` files under a folder.

    Files are combined or split into partitions of about ``partitionBytes`` based on size alone, so
    planning opens no files. Each task aligns its ranges to the record offsets in the writer's
    sidecar index. A file with no index is read in full by its first task, unless ``searchRecords``
    is true. In that case each task scans for its first record and verifies the next task's start
    offset. If that offset falls inside a nested archive, the read fails to avoid duplicate records.

    A corrupt file fails the read, unless ``ignoreCorruptFiles`` is true, in which case the rest of
    the range is skipped.
    """

    def __init__(self, schema: StructType, options: dict):
        self._schema = schema
        self._uri = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self._min_partitions = int(options.get("minPartitions", 1))
        self._ignore_damage = (
            options.get("ignoreCorruptFiles", "false").lower() == "true"
        )
        self._searches = options.get("searchRecords", "false").lower() == "true"
        self._max_body_bytes = int(options.get("maxBodyBytes", 64 << 20))
        self._predicates = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        predicates = [_compile_predicate(condition) for condition in filters]
        self._predicates = [predicate for predicate in predicates if predicate]
        return [
            condition for condition, pushed in zip(filters, predicates) if not pushed
        ]

    def partitions(self) -> list[_WarcPartition]:
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        archives = [filesystem.get_file_info(root)]
        if not archives[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            archives = [
                f
                for f in entries
                if f.is_file and f.path.endswith((".warc", ".warc.gz"))
            ]
        total_bytes = sum(archive.size for archive in archives)
        bytes_per_partition = total_bytes // self._min_partitions + 1
        target_bytes = max(
            min(self._partition_bytes, bytes_per_partition), _MIN_PARTITION_BYTES
        )
        partitions = [_WarcPartition([])]
        remaining_bytes = target_bytes
        for archive in sorted(archives, key=lambda archive: archive.path):
            for start in range(0, archive.size, target_bytes):
                if remaining_bytes <= 0:
                    partitions.append(_WarcPartition([]))
                    remaining_bytes = target_bytes
                end = min(start + target_bytes, archive.size)
                remaining_bytes -= end - start
                partitions[-1].ranges.append((archive.path, start, end))
        return partitions

    def read(self, partition: _WarcPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = fs.FileSystem.from_uri(self._uri)
        schema = to_arrow_schema(self._schema)
        rows = []
        n_bytes = 0
        for row in chain.from_iterable(
            self._rows(filesystem, *split) for split in partition.ranges
        ):
            rows.append(row)
            n_bytes += sum(len(row.get(name) or b"") for name in _BLOCK_COLUMNS)
            if n_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(
        self, filesystem: fs.FileSystem, path: str, start: int, end: int
    ) -> Iterator[dict]:
        needs_block = any(name in _BLOCK_COLUMNS for name in self._schema.names)
        fields = [
            (
                field.name,
                field.name.lower().replace("_", "-"),
                field.dataType == LongType(),
            )
            for field in self._schema
            if field.name not in _BLOCK_COLUMNS
        ]
        with io.BufferedReader(filesystem.open_input_file(path), 1 << 18) as file:
            size = file.raw.size()
            start, end = self._record_borders(filesystem, path, file, start, end)
            if start >= end:
                return
            try:
                reader = RecordReader(file, start)
                for offset, headers in chain(reader, [(size, {})]):
                    if offset > end:
                        raise ValueError(
                            f"{path} was split inside a record, at byte {end}"
                        )
                    if offset == end:
                        return
                    row = {
                        name: _cast_header_value(headers.get(key), is_long)
                        for name, key, is_long in fields
                    }
                    row.update(file=path, offset=offset)
                    if all(predicate(row) for predicate in self._predicates):
                        yield row | self._block(headers, reader) if needs_block else row
            except (WarcError, zlib.error) as error:
                if not self._ignore_damage:
                    raise WarcError(f"{path}: {error}") from error

    def _record_borders(
        self,
        filesystem: fs.FileSystem,
        path: str,
        file: io.BufferedReader,
        start: int,
        end: int,
    ) -> tuple[int, int]:
        """Align a byte range to record boundaries, consistently with the adjacent ranges."""
        size = file.raw.size()
        index_path = _sidecar_path(path, "offsets")
        if (start, end) == (0, size):
            return start, end
        if filesystem.get_file_info(index_path).is_file:
            with filesystem.open_input_stream(index_path) as index_file:
                offsets = [0, *map(int, index_file.read().split())]
            offsets = [*offsets[: bisect_left(offsets, size)], size]
            return (
                offsets[bisect_left(offsets, start)],
                offsets[bisect_left(offsets, end)],
            )
        if not self._searches:
            return (size if start else 0), size
        aligned_start = start and find_record_start(file, start, end)
        return aligned_start, (
            find_record_start(file, end, size) if aligned_start < end else end
        )

    def _block(self, headers: dict[str, str], reader: RecordReader) -> dict:
        head, payload = split_http(headers, reader.read_block())
        block = {"http_head": head, "payload": payload}
        if "http_body" in self._schema.names:
            block["http_body"] = decode_body(head, payload, self._max_body_bytes)
        return block


def _cast_header_value(value: str | None, is_long: bool) -> str | int | None:
    if value is None or not is_long:
        return value
    return int(value) if value.removeprefix("-").isdecimal() else None


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Appends ``.warc.gz`` files of about ``fileBytes`` each to a folder, at gzip ``level``.

    Tasks write uniquely named hidden files, and the commit renames only those from successful
    attempts, so task retries do not create duplicates. Each file gets a sidecar index with one
    record offset per ``splitBytes``. Null headers are omitted.
    """

    def __init__(self, schema: StructType, options: dict):
        if missing := [name for name in _REQUIRED_COLUMNS if name not in schema.names]:
            raise ValueError(f"WARC records need the columns {', '.join(missing)}")
        self._uri = options["path"]
        self._file_bytes = int(options.get("fileBytes", 1 << 30))
        self._split_bytes = int(options.get("splitBytes", 1 << 20))
        self._level = int(options.get("level", 3))
        self._headers = {
            name: "-".join(
                w.upper() if w in _ACRONYMS else w.title() for w in name.split("_")
            )
            for name in schema.names
            if name not in _DERIVED_COLUMNS
        }

    def _encode(self, row: dict) -> bytes:
        headers = {
            key: row[name]
            for name, key in self._headers.items()
            if row[name] is not None
        }
        head = (
            b""
            if row.get("http_head") is None
            else row["http_head"].encode() + b"\r\n\r\n"
        )
        return encode_record(headers, head + (row.get("payload") or b""), self._level)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, folder = fs.FileSystem.from_uri(self._uri)
        chunks = (
            batch[i : i + 256] for batch in iterator for i in range(0, len(batch), 256)
        )
        members = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        paths = []
        for first_member in members:
            filesystem.create_dir(folder)
            paths.append(f"{folder}/part-{uuid.uuid4().hex}.warc.gz")
            self._fill(filesystem, paths[-1], chain([first_member], members))
        return _WarcCommitMessage(paths)

    def _fill(
        self, filesystem: fs.FileSystem, path: str, members: Iterator[bytes]
    ) -> None:
        """Write gzip members to one file until it reaches ``fileBytes``, then write its index."""
        offsets, size = [0], 0
        with filesystem.open_output_stream(
            _sidecar_path(path, "partial"), buffer_size=1 << 20
        ) as file:
            for member in members:
                if size - offsets[-1] >= self._split_bytes:
                    offsets.append(size)
                size += file.write(member)
                if size >= self._file_bytes:
                    break
        with filesystem.open_output_stream(
            _sidecar_path(path, "offsets")
        ) as index_file:
            index_file.write("".join(f"{offset}\n" for offset in offsets[1:]).encode())

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, folder = fs.FileSystem.from_uri(self._uri)
        filesystem.create_dir(folder)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(_sidecar_path(path, "partial"), path)


class WarcDataSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return FULL_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or name a new folder"
            )
        return WarcWriter(schema, self.options)

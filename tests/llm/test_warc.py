"""Test WARC round trips, third-party files, partitioning, predicate pushdown and corrupt input."""

import base64
import gzip
import hashlib
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from riskframe.llm.warc.archive import (
    archive_pages,
    read_archived_pages,
    read_warc,
    write_warc,
)
from riskframe.llm.warc.records import WarcError, encode_record
from riskframe.llm.warc.source import WarcDataSource, WarcReader, WarcWriter
from tests.llm.support import make_df, collect_sorted, make_text

RECORDS = [
    {
        "warc_type": ["response", "request", "metadata"][n % 3],
        "warc_record_id": f"<urn:test:{n}>",
        "warc_date": "2020-01-01T00:00:00Z",
        "serial_no": n if n % 5 else None,
        "payload": make_text(40 * n, n).encode(),
    }
    for n in range(60)
]
HEADER_SCHEMA = StructType().add("warc_type", "string").add("warc_record_id", "string")
HEADER_SCHEMA = HEADER_SCHEMA.add("warc_date", "string").add("serial_no", "long")
FULL_SCHEMA = StructType([*HEADER_SCHEMA]).add("payload", "binary")


def write(output_dir, **options):
    writer = WarcWriter(FULL_SCHEMA, {"path": str(output_dir), **options})
    commit_messages = [
        writer.write(iter([pa.RecordBatch.from_pylist(RECORDS)])) for _ in range(2)
    ]
    writer.commit(commit_messages[1:])
    return sorted(output_dir.glob("*.warc.gz"))


def read(path, schema=FULL_SCHEMA, filters=(), **options):
    reader = WarcReader(schema, {"path": str(path), **options})
    assert list(reader.pushFilters(list(filters))) == []
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


def test_reads_only_committed_attempts_for_any_partition_size(tmp_path):
    assert len(write(tmp_path, fileBytes=150_000, splitBytes=10_000)) == 3
    for partition_bytes, min_partitions, max_partitions in (
        (1, 25, 60),
        (50_000, 6, 8),
        (10**9, 1, 1),
    ):
        options = {"path": str(tmp_path), "partitionBytes": partition_bytes}
        assert (
            min_partitions
            <= len(WarcReader(HEADER_SCHEMA, options).partitions())
            <= max_partitions
        )
        assert sorted(read(**options), key=lambda row: len(row["payload"])) == RECORDS


@pytest.mark.parametrize("packing", ["plain", "one member", "member per record"])
def test_reads_third_party_files(tmp_path, packing):
    uncompressed = gzip.decompress(write(tmp_path / "ours")[0].read_bytes())
    assert uncompressed.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:test:0>\r\n"
    )
    uncompressed = uncompressed.replace(b"WARC-Date: ", b"warc-date:\r\n\t")
    members = (
        gzip.compress(b"WARC/1.0" + rest)
        for rest in uncompressed.split(b"WARC/1.1")[1:]
    )
    file_bytes = {"plain": uncompressed, "one member": gzip.compress(uncompressed)}.get(
        packing
    ) or b"".join(members)
    (tmp_path / "theirs.warc").write_bytes(file_bytes)
    assert read(tmp_path / "theirs.warc") == RECORDS
    request_filters = [api.EqualTo(("warc_type",), "request")]
    assert read(tmp_path / "theirs.warc", filters=request_filters) == RECORDS[1::3]
    for search_records in ("false", "true"):
        assert (
            read(
                tmp_path / "theirs.warc", partitionBytes=1, searchRecords=search_records
            )
            == RECORDS
        )


def test_search_records_splits_file_across_partitions(tmp_path):
    (tmp_path / "theirs.warc.gz").write_bytes(write(tmp_path / "ours")[0].read_bytes())
    options = {
        "path": f"{tmp_path}/theirs.warc.gz",
        "minPartitions": 5,
        "searchRecords": "true",
    }
    reader = WarcReader(HEADER_SCHEMA, options)
    counts = [
        sum(map(len, reader.read(partition))) for partition in reader.partitions()
    ]
    assert len(counts) == 5 and min(counts) > 0 and sum(counts) == len(RECORDS)


def test_archive_nested_in_payload_is_not_parsed_as_records(tmp_path):
    inner_archive = write(tmp_path / "inner")[0].read_bytes()
    (path := tmp_path / "outer.warc.gz").write_bytes(
        encode_record({}, inner_archive, level=0)
    )
    assert [row["payload"] for row in read(path, minPartitions=4)] == [inner_archive]
    with pytest.raises(ValueError, match="split inside a record"):
        read(path, minPartitions=4, searchRecords="true", ignoreCorruptFiles="true")


def test_decodes_http_bodies_unless_corrupt_or_too_large(spark, tmp_path):
    page = make_text(100, "page").encode()
    gzipped = gzip.compress(page)
    chunked = b"9;note\r\n%b\r\n%X\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:9],
        len(gzipped) - 9,
        gzipped[9:],
    )
    # Some payloads are deliberately truncated to simulate corruption.
    cases = [
        ("Content-Encoding: identity", page, page),
        ("Content-Encoding: GZIP\r\nTransfer-Encoding: chunked", chunked, page),
        ("transfer-encoding: gzip, chunked", chunked, page),
        ("Content-Encoding: deflate", zlib.compress(page), page),
        ("Content-Encoding: deflate", zlib.compress(page, wbits=-15), page),
        ("Content-Encoding: gzip", b"", b""),
        ("Content-Encoding: gzip", gzipped[:-20], None),
        ("Transfer-Encoding: chunked", chunked[:-20], None),
        ("Content-Encoding: gzip", gzip.compress(bytes(10**6)), None),
        ("Content-Encoding: br", page, None),
    ]
    base_record = RECORDS[0] | {"content_type": "application/http; msgtype=response"}
    records = [
        base_record
        | {
            "serial_no": n,
            "http_head": f"HTTP/1.1 200 OK\r\n{headers}",
            "payload": payload,
        }
        for n, (headers, payload, _) in enumerate(cases)
    ]
    write_warc(spark.createDataFrame(pa.Table.from_pylist(records)), str(tmp_path))
    bodies_df = read_warc(
        spark, str(tmp_path), "serial_no long, http_body binary", maxBodyBytes=5000
    )
    assert collect_sorted(bodies_df, "http_body") == [body for *_, body in cases]


def test_skips_decompressing_pruned_payloads_and_reports_corruption(tmp_path):
    (path,) = write(tmp_path)
    original_bytes = path.read_bytes()
    # Deliberately corrupt the end of the last record, which is a metadata record.
    path.write_bytes(original_bytes[:-2000] + bytes(2000))
    assert read(path, filters=[api.In(("warc_type",), ("response",))]) == RECORDS[::3]
    assert len(read(path, HEADER_SCHEMA)) == 60
    with pytest.raises(WarcError, match=path.name):
        read(path)
    path.write_bytes(original_bytes[:-2000])
    with pytest.raises(WarcError, match="ends inside"):
        read(path, HEADER_SCHEMA)
    assert read(path, ignoreCorruptFiles="true") == RECORDS[:-1]


def test_predicate_pushdown_preserves_semantics_and_does_not_leak_across_queries(
    spark, tmp_path
):
    write(tmp_path)
    condition = "warc_type LIKE 're%' AND NOT serial_no <=> 7 AND warc_record_id NOT IN ('a', 'b')"
    records_df = read_warc(spark, str(tmp_path), FULL_SCHEMA.toDDL(), where=condition)
    expected_df = spark.createDataFrame(pa.Table.from_pylist(RECORDS)).filter(condition)
    for extra_condition in ("serial_no < 20 AND length(payload) > 900", "true"):
        assert (
            records_df.filter(extra_condition).collect()
            == expected_df.filter(extra_condition).collect()
        )
    plan = records_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        "warc_type" in line for line in plan.splitlines() if " Filter " in line
    )


def test_negated_predicate_excludes_records_with_missing_header(tmp_path):
    write(tmp_path)
    rows = read(tmp_path, filters=[api.Not(api.GreaterThan(("serial_no",), 6))])
    assert [row["serial_no"] for row in rows] == [1, 2, 3, 4, 6]


def test_writer_rejects_overwrite_mode():
    with pytest.raises(ValueError, match="never overwritten"):
        WarcDataSource({"path": "anywhere"}).writer(FULL_SCHEMA, overwrite=True)


def test_archiving_handles_small_payloads_ties_null_ids_and_extra_columns(
    spark, tmp_path
):
    rows = [
        (1, "u", "tiny"),
        (2, "u", "tiny"),
        (None, None, "larger"),
        *[(5, "v", "larger")] * 2,
    ]
    pages = make_df(spark, "pages", rows).selectExpr(
        "*", "0 AS payload", "0 AS content", "0 AS page"
    )
    archive_dir = str(tmp_path / "with space é")
    archive_pages(pages, archive_dir, min_revisit_bytes=5)
    digests = (hashlib.sha1(payload).digest() for payload in (b"tiny", b"larger"))
    tiny_digest, larger_digest = (
        base64.b32encode(digest).decode() for digest in digests
    )
    assert read_archived_pages(spark, archive_dir).orderBy("page_id").collect() == [
        (None, 6, larger_digest, "revisit", 5),
        (1, 4, tiny_digest, "response", None),
        (2, 4, tiny_digest, "response", None),
        *[(5, 6, larger_digest, "response", None)] * 2,
    ]

"""Write web pages to WARC archives with payload deduplication, and read the archives back."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.cluster import materialize, task_slots
from riskframe.llm.corpus import column, let, clean_text_column
from riskframe.llm.warc.source import FULL_SCHEMA, WarcDataSource
from riskframe.operators.joins import lookup_join
from riskframe.sources.folders import qualify_path

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` data source with the session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = FULL_SCHEMA,
    where: Column | str = "true",
    **options,
) -> DataFrame:
    """Read the records under ``path`` that match ``where``, pushing down header predicates.

    See ``riskframe.llm.warc.source`` for the columns and options.
    """
    register_warc(spark)
    reader = spark.read.format("warc").option("minPartitions", task_slots(spark))
    records = reader.load(qualify_path(spark, path), schema=schema, **options).filter(
        where
    )
    # Spark 4.1 keeps one set of pushed predicates per loaded Python source, and applies it to every
    # use of that DataFrame. A non-deterministic filter blocks later pushdown, keeping the set fixed.
    return records.filter(F.spark_partition_id() >= 0)


def write_warc(records: DataFrame, folder: str, **options) -> None:
    """Append ``records`` to ``folder`` as new WARC files."""
    spark = records.sparkSession
    register_warc(spark)
    records.write.save(
        qualify_path(spark, folder), format="warc", mode="append", **options
    )


def payload_digest(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest used by web archives."""

    def hex_to_base32hex(digest: Column) -> Column:
        # Each group of 10 hex digits converts to 8 base-32 digits.
        parts = (
            F.conv(F.substring(digest, start, 10), 16, 32) for start in range(1, 40, 10)
        )
        return F.concat(*(F.lpad(part, 8, "0") for part in parts))

    digits = let(F.sha1(payload), hex_to_base32hex)
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_ALPHABET)


def _record_id(page: Column, content_hash: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's ID without a lookup."""
    name_hash = F.md5(F.concat(F.to_json(page), F.hex(content_hash)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    **options,
) -> None:
    """Write one WARC record per row of ``pages`` to ``folder``. Page IDs must be integers.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID is written as a response, and the others as revisits that reference it. Rows tied for that ID
    are all responses, and null IDs sort first. Null HTML becomes an empty payload, and a null URL
    becomes ``about:blank``. An empty DataFrame produces an empty folder.
    """
    url = F.coalesce(
        F.make_valid_utf8(column(url_column).cast("string")), F.lit("about:blank")
    )
    hashed_pages = pages.select(
        F.struct(column(id_column).cast("long").alias("id"), url.alias("url")).alias(
            "page"
        ),
        clean_text_column(html_column).cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    page = F.col("page")
    original = F.col("original")
    content_hash = F.col("content")
    is_revisit = original.isNotNull() & ~page.id.eqNullSafe(original.id)
    date = F.lit(
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    records = lookup_join(hashed_pages, originals, ["content"], "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("warc_type"),
        _record_id(page, content_hash).alias("warc_record_id"),
        date.alias("warc_date"),
        page.url.alias("warc_target_uri"),
        page.id.alias("page_id"),
        F.concat(F.lit("sha1:"), payload_digest(F.col("payload"))).alias(
            "warc_payload_digest"
        ),
        F.when(is_revisit, _REVISIT_PROFILE).alias("warc_profile"),
        F.when(is_revisit, _record_id(original, content_hash)).alias("warc_refers_to"),
        F.when(is_revisit, original.url).alias("warc_refers_to_target_uri"),
        F.when(is_revisit, date).alias("warc_refers_to_date"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit(_HTTP_HEAD), F.length("payload")).alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, folder, **options)


def read_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each page that ``archive_pages`` wrote to ``folder``.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to`` (the original page ID, for revisits). Sizes and digests are computed from the
    stored bytes. A revisit inherits them from its response, or gets nulls if that record is missing.
    """
    base_schema = "warc_type string, page_id long"
    response_schema = f"{base_schema}, warc_record_id string, payload binary"
    responses = materialize(
        read_warc(spark, folder, response_schema, "warc_type = 'response'").select(
            "page_id",
            F.length("payload").cast("long").alias("payload_bytes"),
            payload_digest(F.col("payload")).alias("payload_digest"),
            F.col("warc_type").alias("record_type"),
            "warc_record_id",
        )
    )
    response_lookup = responses.drop("record_type").withColumnsRenamed(
        {"warc_record_id": "warc_refers_to", "page_id": "refers_to"}
    )
    revisits = (
        read_warc(
            spark,
            folder,
            f"{base_schema}, warc_refers_to string",
            "warc_type = 'revisit'",
        )
        .join(response_lookup.distinct(), "warc_refers_to", "left")
        .select("page_id", "payload_bytes", "payload_digest", "warc_type", "refers_to")
    )
    null_page_id = F.lit(None).cast("long")
    return (
        responses.drop("warc_record_id")
        .withColumn("refers_to", null_page_id)
        .union(revisits)
    )

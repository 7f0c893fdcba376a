"""Report queries, one per operator, that run over the full tables in a data directory.

``documents`` has doc_id, text, lang, source and n_chars, with ``source`` as the host. ``benchmark``
has item_id and text, ``labels`` has doc_id and toxic, and ``pages`` has page_id, url and html.
Long results such as token lists are reported as digests, so that two runs are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontamination import mark_contamination
from riskframe.llm.language_model import LanguageModelTrainer
from riskframe.llm.licenses import find_licenses
from riskframe.llm.line_dedup import drop_boilerplate
from riskframe.llm.near_duplicates import group_near_duplicates
from riskframe.llm.pii import PII_KINDS, find_personal_data
from riskframe.llm.quality import QUALITY_METRICS, apply_quality_rules
from riskframe.llm.tokenizer import PieceTokenizer
from riskframe.llm.toxicity import ToxicityTrainer
from riskframe.llm.warc.archive import archive_pages, read_archived_pages
from riskframe.operators.joins import lookup_join
from riskframe.sources.folders import new_temp_path

TOKENIZER_FILE = "piece_bpe_32k.model"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_tokenizer(tokenizer_dir: str | None = None) -> PieceTokenizer:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return PieceTokenizer.from_file(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def _is_held_out(n_folds: int) -> Column:
    """Flag about one in ``n_folds`` documents as held out, by ID hash. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the unobfuscated ones."""

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    def count_plain_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    plain_spans = F.filter("pii_spans", lambda span: ~span.disguised)
    return find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
        (F.size("pii_spans") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication keeps it."""
    groups = group_near_duplicates(read_corpus(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, filter flags and removed line and word counts."""
    return apply_quality_rules(read_corpus(spark, data_dir)).select(
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
        "depleted",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, their spans and how many words differ from the references."""
    notices = F.col("license_notices")
    spans = F.transform(notices, lambda n: F.concat_ws(":", n.license, n.start, n.end))
    differences = F.flatten(F.concat(notices.missing_words, notices.added_words))
    return find_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        F.size(notices).cast("long").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct(notices.license)), ",").alias(
            "licenses"
        ),
        F.array_join(spans, ",").alias("spans"),
        F.array_max(notices.gain).alias("best_gain"),
        F.size(differences).cast("long").alias("n_differences"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return mark_contamination(read_corpus(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive in a new directory and read them back."""
    archive_dir = output or new_temp_path(spark, "warc")
    archive_pages(read_corpus(spark, data_dir, "pages"), archive_dir)
    return read_archived_pages(spark, archive_dir)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text with host boilerplate removed, and the removed line count."""
    return drop_boilerplate(read_corpus(spark, data_dir)).select(
        "doc_id",
        "source",
        F.col("n_lines").cast("long"),
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "text",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a model fitted on an 80% training split."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", _is_held_out(5))
    model = LanguageModelTrainer().fit(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split and report each document's toxicity score and toxic sentences."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    labels = (
        read_corpus(spark, data_dir, "labels")
        .filter(~_is_held_out(3))
        .select("doc_id", "toxic")
    )
    model = ToxicityTrainer().fit(lookup_join(docs, labels.distinct(), ["doc_id"]))
    spans = F.transform(
        "toxic_sentences", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return model.score(docs).select(
        "doc_id",
        _is_held_out(3).alias("held_out"),
        F.col("toxicity").alias("score"),
        F.col("is_toxic").cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("sentences"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token IDs and decoded text."""
    tokenizer = load_tokenizer(tokenizer_dir)
    token_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokenizer.decode(tokenizer.encode(read_corpus(spark, data_dir))).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

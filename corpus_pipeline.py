"""Training corpus pipeline: filter, clean, deduplicate, decontaminate and tokenize documents.

Each stage takes a session, the previous stage's output and the data directory. All but the last
return ``DOCUMENT_COLUMNS``; other columns are dropped. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontamination import mark_contamination
from riskframe.llm.line_dedup import drop_boilerplate
from riskframe.llm.near_duplicates import drop_near_duplicates
from riskframe.llm.quality import apply_quality_rules
from riskframe.llm.queries import load_tokenizer, read_corpus
from riskframe.sources.outputs import Output, fingerprint

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_COLUMNS``, recomputing ``n_chars`` for rows that had lines removed."""
    n_chars = F.when(F.size("removed_lines") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, and strip each host's frequent lines.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    passed_df = apply_quality_rules(docs).filter("kept")
    return _recompute_n_chars(passed_df.withColumn("text", F.col("clean_text")))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each site's boilerplate lines. All rows are kept, and null texts stay null.

    Exact duplicates count as one page, so a heavily duplicated document is not stripped as
    boilerplate before it reaches deduplication.
    """
    return _recompute_n_chars(drop_boilerplate(docs, copies_count_once=True))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one copy of each duplicate row.

    Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap with the benchmark. Null and empty texts are kept."""
    flagged_df = mark_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    return flagged_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token ids decode back to the original text.

    A null or empty text is encoded as just the EOS token.
    """
    tokenizer = load_tokenizer()
    return tokenizer.decode(tokenizer.encode(docs)).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Return a fingerprint of the documents, the benchmark and the tokenizer model."""
    data_fingerprint = fingerprint(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "benchmark")
    )
    return data_fingerprint + repr(load_tokenizer().model)


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is written as Parquet to its own subdirectory of ``output`` (by default a new
    directory under the checkpoint directory) and read back by the next. Rerunning with the same
    ``output`` resumes after the last completed stage, or raises ``StaleOutputError`` if the inputs
    have changed.
    """
    output_store = Output(spark, output, "corpus")
    input_fingerprint = _input_fingerprint(spark, sf_dir) if output else ""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = output_store.table_once(
            name, partial(stage, spark, docs, sf_dir), input_fingerprint
        )
    return docs

"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.vectors import assemble
from riskframe.operators.labels import with_true_class
from riskframe.schema import FEATURES, TABLE_SCHEMAS, to_ddl
from riskframe.sources.folders import exists


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(
    df: DataFrame, table: str, expected_schema: Mapping[str, str]
) -> DataFrame:
    """Select the required columns, or raise ``SchemaError`` listing any missing or mistyped."""
    actual_schema = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = [
        (
            f"{name} is {actual_schema[name]}, not {dtype}"
            if name in actual_schema
            else f"{name} is absent"
        )
        for name, dtype in expected_schema.items()
        if actual_schema.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.selectExpr(*expected_schema)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, validate its schema and select only the declared columns."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{table}.parquet"), table, TABLE_SCHEMAS[table]
    )


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    return exists(spark, f"{data_dir}/{table}.parquet")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate scoring requests. Rows sharing a ``request_id`` are exact duplicates."""
    return read_table(spark, data_dir, "scoring_requests").distinct()


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training samples as sample_id, risk_level, a feature vector and true_class."""
    samples = read_table(spark, data_dir, "training_samples")
    return with_true_class(
        samples.select("sample_id", "risk_level", assemble(FEATURES))
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that picks up new files."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")

"""Structured Streaming jobs for scoring requests and logged predictions.

Late data is never dropped, so none of these streams has a watermark. Each job takes an ``output``
directory and an ``interval`` (see ``consume``), and returns the final state of its table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.cluster import run_concurrently, materialize
from riskframe.functions.features import experience_level
from riskframe.models.forest import RandomForest
from riskframe.models.scoring import RiskScorer
from riskframe.operators import metrics
from riskframe.operators.encoding import OrdinalEncoder
from riskframe.operators.outliers import Fences
from riskframe.plans.labelling import labeled_applicants
from riskframe.schema import CATEGORICALS
from riskframe.sources.outputs import Output
from riskframe.sources.tables import read_table, stream_table
from riskframe.streaming.runner import consume, start_upsert_stream

_DECISION_SCHEMA = """request_id bigint, submitted_at timestamp, accepted boolean,
    predicted_level string, p_high double, p_medium double, p_none double"""
_CHECK_SCHEMA = """request_day date, n_requests bigint, n_unseen bigint, n_no_occupation bigint,
    n_no_experience bigint, n_income_outliers bigint"""


def _utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def _stream_deduplicated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "scoring_requests").dropDuplicates(
        ["request_id"]
    )


def stream_score_applicants(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score the request stream and write one decision per request.

    Uses the scorer saved in ``output``, fitting and saving one first if none exists.
    """
    job_output = Output(spark, output, "decisions")
    scorer = job_output.model_once(
        "scorer",
        RiskScorer,
        lambda: RiskScorer.fit(
            labeled_applicants(spark, data_dir), "row_id", RandomForest()
        ),
    )
    decisions_table = job_output.table("streamed_decisions", schema=_DECISION_SCHEMA)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        decisions_df = scorer.decide(
            materialize(batch_df), "request_id", ["submitted_at"]
        )
        decisions_table.add(decisions_df, batch_id)

    consume(
        _stream_deduplicated_requests(spark, data_dir),
        score_batch,
        job_output,
        interval,
    )
    return decisions_table.read()


def stream_request_checks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count daily requests that would be rejected, need imputation or have an income outlier.

    Category vocabularies and outlier fences are fitted once on the applications and saved for reuse.
    """
    job_output = Output(spark, output, "request_checks")
    income_col = "amt_income_total"
    applications_df = read_table(spark, data_dir, "applications")

    def fit_encoder() -> OrdinalEncoder:
        return job_output.model_once(
            "categories",
            OrdinalEncoder,
            lambda: OrdinalEncoder.fit(applications_df, CATEGORICALS),
        )

    def fit_fences() -> Fences:
        return job_output.model_once(
            "fences", Fences, lambda: Fences.fit(applications_df, [income_col])
        )

    encoder, fences = run_concurrently(spark, (fit_encoder, fit_fences))
    daily_table = job_output.table("daily_checks", ["request_day"], _CHECK_SCHEMA)

    def update_daily_counts(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = encoder.flag_unseen(
            materialize(batch_df), CATEGORICALS, "is_unseen"
        )
        counts_df = flagged_df.groupBy(
            _utc_day("submitted_at").alias("request_day")
        ).agg(
            F.count("*").alias("n_requests"),
            F.count_if("is_unseen").alias("n_unseen"),
            F.count_if(F.isnull("occupation_type")).alias("n_no_occupation"),
            F.count_if(experience_level(F.col("days_employed")).isNull()).alias(
                "n_no_experience"
            ),
            F.count(fences.passed_fence(income_col)).alias("n_income_outliers"),
        )
        daily_table.accumulate(counts_df, batch_id)

    consume(
        _stream_deduplicated_requests(spark, data_dir),
        update_daily_counts,
        job_output,
        interval,
    )
    return daily_table.read()


def stream_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each model's daily accuracy and weighted F1 as predictions are logged."""
    key_cols = ["model_name", "log_day"]
    max_class = metrics.N_CLASSES - 1
    predictions_df = (
        stream_table(spark, data_dir, "prediction_log")
        .filter(F.col("true_class").between(0, max_class))
        .filter(F.col("predicted_class").between(0, max_class))
        .withColumn("log_day", _utc_day("logged_at"))
    )
    job_output = Output(spark, output, "model_metrics")
    daily_metrics_df = metrics.summarize_metrics(
        metrics.compute_confusion_stats(predictions_df, key_cols)
    )
    return start_upsert_stream(
        daily_metrics_df, job_output, "daily_metrics", key_cols, interval
    ).read()

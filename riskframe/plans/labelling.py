"""Jobs that derive risk labels from repayment history and update both incrementally."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import corrections, labels
from riskframe.operators.features import derive_features
from riskframe.schema import FEATURES, TEXT_ATTRIBUTES
from riskframe.sources.outputs import Output
from riskframe.sources.tables import read_table


def monthly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reported month's score contribution, weighted by recency and status."""
    return labels.add_month_weights(read_table(spark, data_dir, "credit_history"))


def risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's recency-weighted score and assign one of three risk levels."""
    return labels.score_accounts(read_table(spark, data_dir, "credit_history")).drop(
        "n_rows"
    )


def labeled_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application that has a credit history to its account's risk score and level."""
    return labels.label_applications(
        read_table(spark, data_dir, "applications"),
        read_table(spark, data_dir, "credit_history"),
    )


def labeled_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the modelling table with each applicant's unencoded features and risk level."""
    features = derive_features(
        labeled_applicants(spark, data_dir), ["row_id", "risk_level"]
    )
    labeled_df = features.selectExpr("row_id", *FEATURES, "risk_level")
    return Output(spark, output, "labeled_features").write(
        "labeled_features", labeled_df
    )


def risk_levels_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risk levels overall and per category to show the class imbalance."""
    return labels.count_levels_by(labeled_applicants(spark, data_dir), TEXT_ATTRIBUTES)


def backfill_risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each account's point-in-time risk score and level for every reported month."""
    return labels.score_as_of_each_month(read_table(spark, data_dir, "credit_history"))


def compare_weight_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many accounts would change risk level under alternative status weights."""
    return labels.compare_status_weight_schemes(
        read_table(spark, data_dir, "credit_history"),
        read_table(spark, data_dir, "weight_schemes"),
    )


def merge_history_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected statuses into the history table and return it.

    The first run in an ``output`` directory writes the full history; later runs write only changes.
    """
    out = Output(spark, output, "merged_history")
    history_table = out.table(
        "history", corrections.ACCOUNT_MONTH_KEY, corrections.CORRECTED_SCHEMA
    )
    if not history_table.exists():
        corrections.init_history_table(
            history_table, read_table(spark, data_dir, "credit_history")
        )
    corrections.merge_updates(history_table, _read_updates(data_dir, out))
    return history_table.read().drop("reported_at")


def refresh_risk_levels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the risk table, rescoring only the accounts affected by updates.

    old_level is an account's level before any update. The first run in an ``output`` directory
    scores the full history. Corrections are persisted there, so each run only needs its new
    updates, and replaying updates is idempotent.
    """
    out = Output(spark, output, "risk_levels")
    history = read_table(spark, data_dir, "credit_history")
    risk_table = out.table("risk_levels", ["id"])
    score_cols = ("risk_score", "risk_level")
    if not risk_table.exists():
        initial_scores = labels.score_accounts(history).selectExpr(
            "id", "risk_level AS old_level", *score_cols
        )
        risk_table.replace(initial_scores.selectExpr("*", "false AS touched"))

    corrections_table = out.table(
        "corrections", corrections.ACCOUNT_MONTH_KEY, corrections.CORRECTED_SCHEMA
    )
    affected_ids = corrections.merge_updates(
        corrections_table, _read_updates(data_dir, out)
    ).select("id")
    updated_scores = corrections.rescore_accounts(
        affected_ids.distinct(), history, corrections_table.read()
    )
    changes = updated_scores.join(
        risk_table.read().select("id", "old_level"), "id", "left"
    )
    risk_table.add(
        changes.selectExpr("id", "old_level", *score_cols, "true AS touched")
    )
    return risk_table.read()


def _read_updates(data_dir: str, out: Output) -> DataFrame:
    """Return all updates, also writing those missing an account or month to a separate table."""
    updates = read_table(out.spark, data_dir, "history_updates")
    invalid_updates = corrections.get_invalid_updates(updates).distinct()
    out.table("unusable_updates", ["update_id"]).add(invalid_updates)
    return updates

"""Apply late-arriving and corrected monthly statuses to the stored history and labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.risk import DEFAULT_RULE, RiskRule
from riskframe.operators.joins import lookup_join, materialize_with_size
from riskframe.operators.labels import score_accounts
from riskframe.schema import HISTORY_SCHEMA, to_ddl
from riskframe.sources.outputs import StoredTable

ACCOUNT_MONTH_KEY = ("id", "months_balance")
CORRECTED_SCHEMA = f"{to_ddl(HISTORY_SCHEMA)}, update_id bigint, reported_at timestamp"

_HAS_KEY = "id IS NOT NULL AND months_balance IS NOT NULL"


def get_invalid_updates(updates_df: DataFrame) -> DataFrame:
    """Return the updates that cannot be applied because id or months_balance is null."""
    return updates_df.filter(f"NOT ({_HAS_KEY})")


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update and the update count (n_updates) for each account month.

    Ties are broken by highest update_id. ``updates_df`` may be a streaming DataFrame.
    """
    latest = F.max(F.struct("reported_at", "update_id", "status")).alias("latest")
    return (
        updates_df.filter(_HAS_KEY)
        .groupBy(*ACCOUNT_MONTH_KEY)
        .agg(latest, F.count("*").alias("n_updates"))
        .selectExpr(
            *ACCOUNT_MONTH_KEY,
            "latest.status",
            "latest.update_id",
            "latest.reported_at",
            "n_updates",
        )
    )


def init_history_table(table: StoredTable, history_df: DataFrame) -> None:
    """Initialize a history table, keyed by ``ACCOUNT_MONTH_KEY``, as the target for upserts."""
    table.replace(
        history_df.selectExpr(
            "*", "bigint(NULL) AS update_id", "timestamp(NULL) AS reported_at"
        )
    )


def merge_updates(table: StoredTable, updates_df: DataFrame) -> DataFrame:
    """Upsert a batch of updates into the history table and return the upserted rows.

    Corrected rows keep their update_id and reported_at and are deduplicated together with incoming
    updates, so the merge is idempotent and batches can be applied in any order.
    """
    corrections_df = table.read().filter("update_id IS NOT NULL")
    matched_df = corrections_df.join(
        updates_df.select(*ACCOUNT_MONTH_KEY).distinct(), [*ACCOUNT_MONTH_KEY], "semi"
    )
    return table.add(
        get_latest_updates(updates_df.unionByName(matched_df)).drop("n_updates")
    )


def rescore_accounts(
    ids_df: DataFrame,
    history_df: DataFrame,
    corrections_df: DataFrame,
    rule: RiskRule = DEFAULT_RULE,
) -> DataFrame:
    """Rescore only the accounts in ``ids_df``, with ``corrections_df`` overriding reported months."""
    account_ids = materialize_with_size(ids_df)
    reported_df, corrections_df = (
        lookup_join(df.select(*HISTORY_SCHEMA), account_ids, ["id"], "left_semi")
        for df in (history_df, corrections_df)
    )
    unchanged_df = lookup_join(
        reported_df,
        corrections_df.select(*ACCOUNT_MONTH_KEY),
        ACCOUNT_MONTH_KEY,
        "left_anti",
    )
    return score_accounts(unchanged_df.unionByName(corrections_df), rule)

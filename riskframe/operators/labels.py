"""Derive risk labels from repayment history.

The history may be heavily skewed towards one account. Every operator here aggregates per account
first, so Spark's partial aggregation reduces the skew before the first shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.cluster import TASK_ROWS, materialize, get_parallelism
from riskframe.functions.literals import literal_array, class_code
from riskframe.functions.numbers import is_finite, stable_sum
from riskframe.functions.risk import DEFAULT_RULE, RiskRule, round_score, month_weight
from riskframe.operators.joins import lookup_join, materialize_small_with_size
from riskframe.operators.ranking import with_rank
from riskframe.schema import RISK_LEVEL_NAMES

_WEIGHTED_MONTHS = (
    "collect_list(if(weight != 0, struct(as_of_month AS month, weight), NULL))"
)
_PAST_SCORE_SQL = """aggregate(past, 0D,
    (sum, m) -> if(m.month > as_of_month, sum, sum + m.weight / (1D + as_of_month - m.month)))"""


def add_month_weights(history: DataFrame, rule: RiskRule = DEFAULT_RULE) -> DataFrame:
    """Add each row's month_weight, status_weight and their product month_score."""
    return history.withColumns(
        {
            "month_weight": month_weight(F.col("months_balance")),
            "status_weight": rule.status_weight(F.col("status")),
            "month_score": rule.month_score(),
        }
    )


def score_accounts(history: DataFrame, rule: RiskRule = DEFAULT_RULE) -> DataFrame:
    """Return id, n_rows, risk_score and risk_level per account. ``history`` may be a stream."""
    return (
        history.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.count("*").alias("n_rows"), rule.score().alias("risk_score"))
        .withColumn("risk_level", rule.level(F.col("risk_score")))
    )


def label_applications(
    applications: DataFrame, history: DataFrame, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Return applications that have a history, with their account's risk_score and risk_level."""
    scores = score_accounts(history, rule).select("id", "risk_score")
    labelled = lookup_join(applications, scores, ["id"])
    return labelled.selectExpr(*applications.columns, "risk_score").withColumn(
        "risk_level", rule.level(F.col("risk_score"))
    )


def with_true_class(df: DataFrame) -> DataFrame:
    """Add true_class, the class code of each row's risk_level."""
    return df.withColumn("true_class", class_code(df["risk_level"]))


def filter_with_history(applications: DataFrame, history: DataFrame) -> DataFrame:
    """Return applications that have a history, without the cost of scoring it."""
    return lookup_join(
        applications, history.select("id").distinct(), ["id"], "left_semi"
    )


def score_as_of_each_month(
    history: DataFrame, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Compute each account's point-in-time risk score and level for every reported month.

    Recency weights depend on the as-of month, so each score needs all earlier months and cannot
    be a running sum. Rows are first aggregated per month. The cost is quadratic in the number of
    months, so histories too long for one task are split into chunks and scored in parallel.
    """
    months = materialize(
        history.dropna(subset=["id", "months_balance"])
        .groupBy("id", F.col("months_balance").alias("as_of_month"))
        .agg(F.sum(rule.status_weight(F.col("status"))).cast("double").alias("weight"))
    )
    chunk_size = math.isqrt(TASK_ROWS.of(history.sparkSession))
    skewed_ids = materialize_small_with_size(
        months.groupBy("id").count().filter(f"count > {chunk_size}").select("id")
    )
    if skewed_ids.n_rows == 0:
        totals = _totals_by_window(months)
    else:
        totals = _totals_by_window(
            lookup_join(months, skewed_ids, ["id"], "left_anti")
        ).unionByName(
            _totals_by_chunk(
                lookup_join(months, skewed_ids, ["id"], "left_semi"), chunk_size
            )
        )
    previous_level = F.when(
        F.col("previous").isNotNull(), rule.level(round_score(F.col("previous")))
    )
    return totals.select(
        "id",
        "as_of_month",
        round_score(F.col("total")).alias("risk_score"),
        rule.level(round_score(F.col("total"))).alias("risk_level"),
        previous_level.alias("previous_level"),
    )


def _totals_by_window(months: DataFrame) -> DataFrame:
    """Compute the recency-weighted ``total`` and its lag, ``previous``, per id and as_of_month."""
    account_window = Window.partitionBy("id").orderBy("as_of_month")
    running_window = account_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        months.withColumn("past", F.expr(_WEIGHTED_MONTHS).over(running_window))
        .selectExpr("id", "as_of_month", f"{_PAST_SCORE_SQL} AS total")
        .withColumn("previous", F.lag("total").over(account_window))
    )


def _totals_by_chunk(months: DataFrame, chunk_size: int) -> DataFrame:
    """Like ``_totals_by_window``, but join each month to its own chunk and all earlier chunks."""
    ranked = with_rank(months, ["id"], ["as_of_month"], "place", "n_months")
    chunk_id = F.expr(f"place DIV {chunk_size}")
    weighted_months = F.expr(_WEIGHTED_MONTHS).alias("past")
    chunks = ranked.groupBy("id", chunk_id.alias("stretch")).agg(weighted_months)
    month_chunk_pairs = ranked.withColumn(
        "stretch", F.explode(F.sequence(F.lit(0), chunk_id))
    )
    partitioned = month_chunk_pairs.repartition(
        get_parallelism(months.sparkSession), "id", "stretch"
    )
    totals = materialize(
        partitioned.join(chunks, ["id", "stretch"])
        .groupBy("id", "place", "as_of_month")
        .agg(stable_sum(F.expr(_PAST_SCORE_SQL)).alias("total"))
    )
    previous_totals = totals.selectExpr("id", "place + 1 AS place", "total AS previous")
    return totals.join(previous_totals, ["id", "place"], "left").drop("place")


def compare_status_weight_schemes(
    history: DataFrame, schemes: DataFrame, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Count accounts by their risk level under ``rule`` and under each status weight scheme.

    Scores are linear in the weights, so the history is read once and reduced to a recency sum
    per account and status. Only those sums are joined to the schemes.
    """
    recency = materialize(
        history.filter("id IS NOT NULL")
        .groupBy("id", "status")
        .agg(stable_sum(month_weight(F.col("months_balance"))).alias("recency"))
    )

    def compute_levels(
        df: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        score = round_score(stable_sum(F.col("recency") * F.col("weight"))).alias(
            "score"
        )
        return (
            df.groupBy(*keys)
            .agg(score)
            .select(*keys, rule.level(F.col("score")).alias(output_col))
        )

    rule_weighted = recency.withColumn("weight", rule.status_weight(F.col("status")))
    scheme_weighted = lookup_join(
        recency, schemes.filter(is_finite(F.col("weight"))), ["status"]
    )
    default_levels = compute_levels(rule_weighted, ["id"], "default_level")
    group_cols = ["scheme_name", "default_level", "scheme_level"]
    matched = compute_levels(
        scheme_weighted, ["id", "scheme_name"], "scheme_level"
    ).join(default_levels, "id")

    crosstab = (
        schemes.select("scheme_name")
        .distinct()
        .withColumn("default_level", F.explode(literal_array(RISK_LEVEL_NAMES)))
        .withColumn("scheme_level", F.explode(literal_array(RISK_LEVEL_NAMES)))
        .join(
            matched.groupBy(*group_cols).agg(F.count("*").alias("n_matched")),
            group_cols,
            "left",
        )
        .join(default_levels.groupBy("default_level").count(), "default_level", "left")
        .fillna(0)
    )
    # Accounts with no status matching a scheme score 0 under that scheme.
    level_window = Window.partitionBy("scheme_name", "default_level")
    n_unmatched = F.col("count") - F.sum("n_matched").over(level_window)
    zero_score_count = F.when(
        F.col("scheme_level") == rule.level(F.lit(0.0)), n_unmatched
    ).otherwise(0)
    return crosstab.select(
        *group_cols, (F.col("n_matched") + zero_score_count).alias("n_ids")
    )


def count_levels_by(labelled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per risk level for each value of each string column, and overall."""
    stack_args = ", ".join(f"'{name}', `{name}`" for name in columns)
    categories = labelled.selectExpr(
        f"stack({len(columns) + 1}, 'all', 'all', {stack_args}) AS (column_name, category)",
        "risk_level",
    )
    overall_placeholder = labelled.sparkSession.sql("SELECT 'all', 'all', string(NULL)")
    counts = (
        F.count_if(F.col("risk_level") == level).alias(name)
        for level, name in zip(RISK_LEVEL_NAMES, ("n_high", "n_medium", "n_none"))
    )
    return (
        categories.union(overall_placeholder)
        .groupBy("column_name", "category")
        .agg(*counts)
    )

"""Data quality counts that show what downstream steps would silently drop, impute or handle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from riskframe.functions.features import DAYS_PER_YEAR

_DAYS_MISSING_CASES = (
    "WHEN days_employed IS NULL THEN 'null' WHEN days_employed > 0 THEN 'positive'"
)

# For each imputed column, SQL that returns why the value is missing, or null if it is present.
MISSING_REASONS = {
    "occupation_type": "CASE WHEN occupation_type IS NULL THEN 'null' END",
    "days_employed": f"CASE {_DAYS_MISSING_CASES} END",
    "experience_level": (
        f"CASE {_DAYS_MISSING_CASES} WHEN days_employed > -{DAYS_PER_YEAR} THEN 'under_one_year' END"
    ),
}


def missing_condition(df: DataFrame, column: str) -> str:
    """Build a SQL predicate that is true where the column is null or NaN."""
    may_be_nan = dict(df.dtypes)[column] in ("float", "double")
    return f"`{column}` IS NULL" + (f" OR isnan(`{column}`)" if may_be_nan else "")


def count_failures(df: DataFrame, checks: Mapping[tuple[str, str], str]) -> DataFrame:
    """Count rows matching the SQL failure condition of each (column, check name) in one pass."""
    results = ", ".join(
        f"struct('{column}' AS column_name, '{name}' AS check_name, count_if({condition}) AS bad_rows)"
        for (column, name), condition in checks.items()
    )
    counts = df.selectExpr(f"array({results}) AS results", "count(*) AS total_rows")
    return counts.selectExpr("inline(results)", "total_rows")


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows after the first for each fully non-null key, in the ``count_failures`` schema.

    If the last key is an integer, 64 consecutive values share a group and are tracked in a bitmap.
    An account's months then need one or two groups instead of one per month.
    """
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    *leading_keys, last_key = keys
    bucket, bitmask = F.col(last_key), F.lit(1)
    if isinstance(df.select(last_key).schema[0].dataType, IntegralType):
        bucket = F.shiftright(last_key, 6)
        bitmask = F.expr(f"shiftleft(1L, int(`{last_key}` & 63))")
    return (
        df.groupBy(*leading_keys, bucket.alias(last_key))
        .agg(F.count("*").alias("n"), F.bit_count(F.bit_or(bitmask)).alias("n_keys"))
        .selectExpr(
            f"'{last_key}' AS column_name",
            "'repeated' AS check_name",
            f"coalesce(sum(n - n_keys) FILTER (WHERE {keys_not_null}), 0) AS bad_rows",
            "coalesce(sum(n), 0) AS total_rows",
        )
    )


def key_coverage(applications: DataFrame, history: DataFrame) -> DataFrame:
    """Count ids and rows by whether the id is in both tables, in only one, or null."""
    counts_by_id = (
        applications.selectExpr("id", "1 AS application", "0 AS month")
        .union(history.selectExpr("id", "0", "1"))
        .groupBy("id")
        .agg(
            F.sum("application").alias("application_rows"),
            F.sum("month").alias("history_rows"),
        )
    )
    side_sql = """CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN history_rows = 0 THEN 'applications_only'
        WHEN application_rows = 0 THEN 'history_only'
        ELSE 'both'
    END AS side"""
    zero_counts = applications.sparkSession.sql(
        "SELECT explode(array('both', 'applications_only', 'history_only', 'null_id')), 0, 0L, 0L"
    )
    count_cols = ("n_ids", "application_rows", "history_rows")
    return (
        counts_by_id.selectExpr(
            side_sql, "int(id IS NOT NULL) AS n_ids", "application_rows", "history_rows"
        )
        .union(zero_counts)
        .groupBy("side")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def split_by_missingness(
    applications: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Unpivot the imputed columns and split the rows into missing (with a reason) and observed."""
    stack_args = ", ".join(
        f"'{target}', {reason}" for target, reason in MISSING_REASONS.items()
    )
    unpivoted = applications.selectExpr(
        key, f"stack({len(MISSING_REASONS)}, {stack_args}) AS (target_column, reason)"
    )
    return unpivoted.filter("reason IS NOT NULL"), unpivoted.filter(
        "reason IS NULL"
    ).drop("reason")


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return n_values and a HyperLogLog estimate of n_distinct (standard error 0.8%) per column."""

    def build_summary_sql(name: str) -> str:
        hash_sql = (
            f"CASE WHEN NOT ({missing_condition(df, name)}) THEN xxhash64(`{name}`) END"
        )
        return f"""struct('{name}' AS column_name, count({hash_sql}) AS n_values,
            hll_sketch_estimate(hll_sketch_agg({hash_sql}, 14)) AS n_distinct)"""

    summaries = df.selectExpr(
        f"array({', '.join(map(build_summary_sql, columns))}) AS summaries"
    )
    return summaries.selectExpr("inline(summaries)")

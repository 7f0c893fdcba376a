"""DuckDB reference SQL for testing the outlier jobs, written independently of the operators."""

from riskframe.schema import FEATURES, NUMERIC_ATTRIBUTES

_MEASUREMENT_ATTRIBUTES = (
    "cnt_children",
    "amt_income_total",
    "days_birth",
    "days_employed",
    "cnt_fam_members",
)

ATTRIBUTE_VALUES = " UNION ALL ".join(
    f"""SELECT row_id, '{name}' AS column_name,
    CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS x FROM applications"""
    for name in NUMERIC_ATTRIBUTES
)

_FEATURE_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, unnest(['all', risk_level]) AS risk_level,
    {name}::DOUBLE AS x FROM training_samples""" for name in FEATURES
)


def _fences_cte(values_sql: str, group_keys: str = "column_name") -> str:
    return f"""WITH cells AS ({values_sql}),
    fences AS (
        SELECT {group_keys}, count(x) AS n_values, quantile_cont(x, 0.25) AS q1,
            quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
            q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
        FROM cells GROUP BY {group_keys})"""


def _box_stats_sql(values_sql: str, group_keys: str) -> str:
    return f"""{_fences_cte(values_sql, group_keys)}
    SELECT fences.*,
        min(x) FILTER (x BETWEEN low_fence AND high_fence) AS low_whisker,
        max(x) FILTER (x BETWEEN low_fence AND high_fence) AS high_whisker,
        count(*) FILTER (x < low_fence) AS n_low, count(*) FILTER (x > high_fence) AS n_high
    FROM fences JOIN cells USING ({group_keys}) GROUP BY ALL"""


BOX_STATS = _box_stats_sql(
    f"{ATTRIBUTE_VALUES} UNION ALL SELECT NULL, unnest({list(NUMERIC_ATTRIBUTES)}), NULL",
    "column_name",
)

FEATURE_BOX_STATS = _box_stats_sql(_FEATURE_VALUES, "column_name, risk_level")

OUTLIER_VALUES = f"""{_fences_cte(ATTRIBUTE_VALUES)}
SELECT row_id, column_name, x AS outlier_value, if(x < low_fence, 'low', 'high') AS side,
    if(x < low_fence, low_fence, high_fence) AS fence
FROM cells JOIN fences USING (column_name) WHERE x < low_fence OR x > high_fence
"""

_VALID_VALUES = f"""
SELECT row_id, column_name, if(column_name = 'days_employed' AND x > 0, NULL, x) AS x
FROM ({ATTRIBUTE_VALUES}) WHERE column_name IN {_MEASUREMENT_ATTRIBUTES}
"""

CAPPED_ATTRIBUTES = f"""{_fences_cte(_VALID_VALUES)},
clipped AS (
    SELECT *, CASE WHEN x < low_fence THEN low_fence WHEN x > high_fence THEN high_fence
        ELSE x END AS y
    FROM cells JOIN fences USING (column_name))
SELECT row_id, {", ".join(f"max(y) FILTER (column_name = '{c}') AS {c}" for c in _MEASUREMENT_ATTRIBUTES)},
    (count(*) FILTER (x <> y))::INTEGER AS n_capped
FROM clipped GROUP BY row_id
"""

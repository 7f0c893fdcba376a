"""DuckDB reference SQL for testing the feature jobs, written independently of the operators."""

from collections.abc import Sequence

from riskframe.plans.labelling_sql import DERIVED_FEATURES
from riskframe.schema import CATEGORICALS, FEATURES, TEXT_ATTRIBUTES


def _vocabulary_sql(table: str, column: str) -> str:
    return f"""SELECT {column} AS category, row_number() OVER (ORDER BY {column}) - 1 AS code,
        count(*) AS n_rows FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""


def ordinal_encode_sql(
    input_query: str, key: str, fit_query: str, columns: Sequence[str]
) -> str:
    """Build a query that encodes ``input_query`` using vocabularies fitted on ``fit_query``."""
    code_exprs = (
        f"CASE WHEN given.{name} IS NOT NULL THEN coalesce(v{i}.code, -1) END AS {name}"
        for i, name in enumerate(columns)
    )
    joins = (
        f"LEFT JOIN ({_vocabulary_sql('known', name)}) v{i} ON v{i}.category = given.{name}"
        for i, name in enumerate(columns)
    )
    return f"""WITH known AS ({fit_query}), given AS ({input_query})
        SELECT {key}, {", ".join(code_exprs)} FROM given {" ".join(joins)}"""


ENGINEERED_FEATURES = f"SELECT row_id, {DERIVED_FEATURES} FROM applications"

CATEGORY_VOCABULARIES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, * FROM ({_vocabulary_sql('applications', name)})"
    for name in TEXT_ATTRIBUTES
)

LABEL_CODES = ordinal_encode_sql(
    "FROM applications", "row_id", "FROM applications", CATEGORICALS
)

ORDINAL_CODES = ordinal_encode_sql(
    ENGINEERED_FEATURES, "row_id", ENGINEERED_FEATURES, FEATURES
)

REQUEST_CODES = ordinal_encode_sql(
    f"SELECT DISTINCT request_id, {DERIVED_FEATURES} FROM scoring_requests",
    "request_id",
    ENGINEERED_FEATURES,
    FEATURES,
)

UNSEEN_CATEGORIES = " UNION ".join(
    f"""SELECT request_id, '{name}' AS column_name, {name} AS category
    FROM scoring_requests ANTI JOIN applications USING ({name}) WHERE {name} IS NOT NULL"""
    for name in CATEGORICALS
)

TARGET_CODES = f"""
WITH levels AS ({_vocabulary_sql("training_samples", "risk_level")})
SELECT case_id, model_name, true_class, predicted_class,
    truth.category AS true_level, guess.category AS predicted_level
FROM prediction_log
LEFT JOIN levels truth ON truth.code = true_class
LEFT JOIN levels guess ON guess.code = predicted_class
"""

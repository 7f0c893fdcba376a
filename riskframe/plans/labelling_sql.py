"""DuckDB reference SQL for testing the labelling jobs, written independently of the operators."""

LEVEL_NAMES = "(VALUES ('High Risk'), ('Medium Risk'), ('No Risk'))"

STATUS_WEIGHT = """CASE WHEN status IN ('0', 'C') THEN 0 WHEN status IN ('1', 'X') THEN 1
    WHEN status = '2' THEN 2 WHEN status = '3' THEN 3 WHEN status = '5' THEN 5 END"""

RISK_LEVEL = """CASE WHEN risk_score <= 1.5 THEN 'No Risk'
    WHEN risk_score <= 3.5 THEN 'Medium Risk' ELSE 'High Risk' END"""

DERIVED_FEATURES = """code_gender, flag_own_car, flag_own_realty,
    CASE WHEN cnt_children > 5 THEN 5 ELSE cnt_children END AS cnt_children,
    CASE WHEN NOT isnan(amt_income_total) THEN amt_income_total END AS amt_income_total,
    name_income_type, name_education_type, name_family_status, name_housing_type,
    flag_work_phone, flag_email, occupation_type,
    CASE WHEN isnan(cnt_fam_members) THEN NULL
        WHEN cnt_fam_members > 6 THEN 6 ELSE cnt_fam_members END AS cnt_fam_members,
    floor(-days_birth::DOUBLE / 365)::INTEGER AS age,
    CASE WHEN days_employed <= -21 * 365 THEN 'Very High Experience'
        WHEN days_employed <= -11 * 365 THEN 'High Experience'
        WHEN days_employed <= -6 * 365 THEN 'Medium Experience'
        WHEN days_employed <= -365 THEN 'Low Experience' END AS experience_level"""


def account_scores_sql(
    history_table: str, weight_expr: str = STATUS_WEIGHT, group_keys: str = "id"
) -> str:
    """Build a query for each account's n_rows, risk_score and risk_level from ``history_table``."""
    score_expr = (
        f"coalesce(fsum(({weight_expr}) / nullif(1 - months_balance::DOUBLE, 0)), 0)"
    )
    return f"""SELECT *, {RISK_LEVEL} AS risk_level FROM (
        SELECT {group_keys}, count(*) AS n_rows, round({score_expr}, 9) AS risk_score
        FROM {history_table} WHERE id IS NOT NULL GROUP BY {group_keys})"""


MONTHLY_RISK = f"""
SELECT *, month_weight * status_weight AS month_score FROM (
    SELECT id, months_balance, status, 1 / nullif(1 - months_balance::DOUBLE, 0) AS month_weight,
        {STATUS_WEIGHT} AS status_weight
    FROM credit_history)
"""

RISK_LEVELS = (
    f"SELECT id, risk_score, risk_level FROM ({account_scores_sql('credit_history')})"
)

LABELED_APPLICANTS = f"""
SELECT applications.*, risk_score, risk_level FROM applications JOIN ({RISK_LEVELS}) USING (id)
"""

LABELED_FEATURES = (
    f"SELECT row_id, {DERIVED_FEATURES}, risk_level FROM ({LABELED_APPLICANTS})"
)

RISK_LEVELS_BY_FEATURE = f"""
WITH labelled AS ({LABELED_APPLICANTS}),
categories AS (
    SELECT column_name, category, risk_level
    FROM labelled UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        code_gender, flag_own_car, flag_own_realty, name_income_type, name_education_type,
        name_family_status, name_housing_type, occupation_type))
    UNION ALL SELECT 'all', 'all', risk_level FROM labelled
    UNION ALL SELECT 'all', 'all', NULL)
SELECT column_name, category,
    count(*) FILTER (risk_level = 'High Risk') AS n_high,
    count(*) FILTER (risk_level = 'Medium Risk') AS n_medium,
    count(*) FILTER (risk_level = 'No Risk') AS n_none
FROM categories GROUP BY ALL
"""

BACKFILL_RISK_LEVELS = f"""
WITH scores AS (
    SELECT cutoff.id, as_of_month, round(coalesce(
        fsum({STATUS_WEIGHT} / (1 + as_of_month::DOUBLE - months_balance)), 0), 9) AS risk_score
    FROM (SELECT DISTINCT id, months_balance AS as_of_month FROM credit_history) cutoff
    JOIN credit_history past ON past.id = cutoff.id AND months_balance <= as_of_month
    GROUP BY ALL)
SELECT *, lag(risk_level) OVER (PARTITION BY id ORDER BY as_of_month) AS previous_level
FROM (SELECT *, {RISK_LEVEL} AS risk_level FROM scores)
"""

COMPARE_WEIGHT_SCHEMES = f"""
WITH schemes AS (SELECT DISTINCT scheme_name FROM weight_schemes),
weighted AS (
    SELECT * FROM (SELECT * FROM credit_history, schemes)
    LEFT JOIN (SELECT * FROM weight_schemes WHERE isfinite(weight)) USING (scheme_name, status)),
moves AS (
    SELECT scheme_name, id, usual.risk_level AS default_level, other.risk_level AS scheme_level
    FROM ({RISK_LEVELS}) usual
    JOIN ({account_scores_sql("weighted", "weight", "id, scheme_name")}) other USING (id))
SELECT scheme_name, default_level, scheme_level, count(id) AS n_ids
FROM (SELECT * FROM schemes, {LEVEL_NAMES} a(default_level), {LEVEL_NAMES} b(scheme_level))
LEFT JOIN moves USING (scheme_name, default_level, scheme_level)
GROUP BY ALL
"""

DEDUPLICATED_UPDATES = """
SELECT id, months_balance, status, update_id, reported_at,
    count(*) OVER (PARTITION BY id, months_balance) AS n_updates
FROM (SELECT DISTINCT * FROM history_updates)
WHERE id IS NOT NULL AND months_balance IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, months_balance ORDER BY reported_at DESC, update_id DESC) = 1
"""

MERGED_HISTORY = f"""
SELECT id, months_balance, status, update_id FROM ({DEDUPLICATED_UPDATES})
UNION ALL
SELECT id, months_balance, status, NULL
FROM credit_history ANTI JOIN ({DEDUPLICATED_UPDATES}) USING (id, months_balance)
"""

REFRESHED_RISK_LEVELS = f"""
WITH merged AS ({MERGED_HISTORY})
SELECT id, earlier.risk_level AS old_level, later.risk_score, later.risk_level,
    id IN (SELECT id FROM merged WHERE update_id IS NOT NULL) AS touched
FROM ({account_scores_sql("merged")}) later LEFT JOIN ({RISK_LEVELS}) earlier USING (id)
"""

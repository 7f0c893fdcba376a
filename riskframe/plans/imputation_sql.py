"""DuckDB reference SQL for testing ``missing_rows``, written independently of the operators."""

MISSING_ROWS = """
SELECT row_id, 'occupation_type' AS target_column, 'null' AS reason
FROM applications WHERE occupation_type IS NULL
UNION ALL
SELECT row_id, unnest(['days_employed', 'experience_level']),
    if(days_employed IS NULL, 'null', 'positive')
FROM applications WHERE days_employed IS NULL OR days_employed > 0
UNION ALL
SELECT row_id, 'experience_level', 'under_one_year'
FROM applications WHERE days_employed BETWEEN -364 AND 0
"""

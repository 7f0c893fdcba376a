"""DuckDB reference SQL for testing the streaming jobs against batch results on the full tables."""

from riskframe.plans.evaluation_sql import summary_metrics_sql
from riskframe.plans.features_sql import UNSEEN_CATEGORIES
from riskframe.plans.labelling_sql import (
    LABELED_APPLICANTS,
    DEDUPLICATED_UPDATES,
    account_scores_sql,
)
from riskframe.plans.outliers_sql import BOX_STATS

ACCOUNT_LEVELS = account_scores_sql("credit_history")

LATEST_UPDATES = DEDUPLICATED_UPDATES

APPLICANT_LABELS = (
    f"SELECT row_id, id, risk_score, risk_level FROM ({LABELED_APPLICANTS})"
)

DAILY_MODEL_METRICS = summary_metrics_sql(
    "model_name, log_day",
    derived="make_timestamp(epoch_us(logged_at))::DATE AS log_day",
)

DAILY_REQUEST_CHECKS = f"""
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS request_day, count(*) AS n_requests,
    count(*) FILTER (request_id IN (SELECT request_id FROM ({UNSEEN_CATEGORIES}))) AS n_unseen,
    count(*) FILTER (occupation_type IS NULL) AS n_no_occupation,
    count(*) FILTER (days_employed IS NULL OR days_employed > -365) AS n_no_experience,
    count(*) FILTER (isfinite(amt_income_total)
        AND amt_income_total NOT BETWEEN low_fence AND high_fence) AS n_income_outliers
FROM (SELECT DISTINCT * FROM scoring_requests)
LEFT JOIN (FROM ({BOX_STATS}) WHERE column_name = 'amt_income_total') ON true
GROUP BY request_day
"""

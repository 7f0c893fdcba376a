"""DuckDB reference SQL for testing the evaluation jobs, written independently of the operators."""

_VALID_PREDICTIONS = "(FROM prediction_log WHERE true_class IN (0, 1, 2) AND predicted_class IN (0, 1, 2))"

_SCORED_PREDICTIONS = """(FROM prediction_log
    WHERE true_class IN (0, 1, 2) AND isfinite(p0) AND isfinite(p1) AND isfinite(p2))"""

_MODELS = (
    "(SELECT model_name, min(logged_at) AS first_used FROM prediction_log GROUP BY ALL)"
)

_ONE_VS_REST = f"""(
    SELECT model_name, class_code, [p0, p1, p2][class_code + 1] AS score,
        true_class = class_code AS positive
    FROM {_SCORED_PREDICTIONS}, (VALUES (0), (1), (2)) classes(class_code))"""


def _class_counts_sql(group_keys: str, source: str = _VALID_PREDICTIONS) -> str:
    return f"""(
    SELECT {group_keys}, code, count(*) FILTER (true_class = code) AS support,
        count(*) FILTER (predicted_class = code) AS n_predicted,
        count(*) FILTER (true_class = code AND predicted_class = code) AS hits,
        2 * hits / (support + n_predicted) AS f1
    FROM {source}, (VALUES (0), (1), (2)) classes(code)
    WHERE code IN (true_class, predicted_class) GROUP BY {group_keys}, code)"""


def summary_metrics_sql(group_keys: str, derived: str = "") -> str:
    """Build a query for n_rows, accuracy and weighted_f1, grouped by ``group_keys``.

    The keys may refer to computed columns defined in ``derived``.
    """
    return f"""
    SELECT {group_keys}, sum(support)::BIGINT AS n_rows, sum(hits) / n_rows AS accuracy,
        sum(f1 * support) / n_rows AS weighted_f1
    FROM {_class_counts_sql(group_keys, f"(SELECT *, {derived} FROM {_VALID_PREDICTIONS})")} GROUP BY {group_keys}"""


CONFUSION_MATRIX = f"""
WITH classes AS {_class_counts_sql("model_name")}
SELECT model_name, true_class, predicted_class, count(case_id) AS n_rows
FROM (SELECT model_name, code AS true_class FROM classes)
JOIN (SELECT model_name, code AS predicted_class FROM classes) USING (model_name)
LEFT JOIN prediction_log USING (model_name, true_class, predicted_class)
GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT *, coalesce(hits / nullif(n_predicted, 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r
    FROM {_class_counts_sql("model_name")})
SELECT model_name, code::VARCHAR AS row_label, p AS "precision", r AS recall, f1, support
FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
"""

ROC_CURVE = f"""
WITH points AS (
    SELECT DISTINCT model_name, class_code, dense_rank() OVER so_far AS point_no,
        score AS threshold,
        sum(1 - positive::INTEGER) OVER so_far / sum(1 - positive::INTEGER) OVER curve AS fpr,
        sum(positive::INTEGER) OVER so_far / sum(positive::INTEGER) OVER curve AS tpr
    FROM {_ONE_VS_REST}
    WINDOW curve AS (PARTITION BY model_name, class_code),
        so_far AS (PARTITION BY model_name, class_code ORDER BY score DESC)
    QUALIFY count(DISTINCT positive) OVER curve = 2)
FROM points UNION ALL SELECT model_name, class_code, 0, NULL, 0, 0 FROM points WHERE point_no = 1
"""

# Compute AUC with the Mann-Whitney rank-sum formula instead of integrating the ROC curve.
CLASS_AUC = f"""
SELECT model_name, class_code, count(*) FILTER (positive) AS n_positive,
    count(*) FILTER (NOT positive) AS n_negative,
    (sum(mean_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank FROM {_ONE_VS_REST}
    WINDOW rising AS (PARTITION BY model_name, class_code ORDER BY score))
GROUP BY model_name, class_code
"""

_MODEL_SCORES = f"""{_MODELS}
LEFT JOIN ({summary_metrics_sql("model_name")}) USING (model_name)
LEFT JOIN (
    SELECT model_name, sum(n_positive)::BIGINT AS n_scored, avg(auc) AS macro_auc,
        sum(auc * n_positive) / sum(n_positive) FILTER (auc IS NOT NULL) AS weighted_auc
    FROM ({CLASS_AUC}) GROUP BY model_name) USING (model_name)"""

MODEL_EVALUATION = f"""
SELECT model_name, coalesce(n_rows, 0) AS n_rows, accuracy, coalesce(n_scored, 0) AS n_scored,
    weighted_auc, macro_auc
FROM {_MODEL_SCORES}
"""

MODEL_COMPARISON = f"""
SELECT model_name, row_number() OVER (ORDER BY first_used, model_name)::INTEGER AS model_no,
    weighted_f1, weighted_auc AS roc_auc
FROM {_MODEL_SCORES}
"""

MULTICLASS_LOG_LOSS = f"""
SELECT model_name, count(p) AS n_rows,
    avg(-ln(least(greatest(p, 1e-16), 1))) FILTER (p IS NOT NULL) AS log_loss,
    count(*) FILTER (p < 1e-16) AS n_floored
FROM {_MODELS}
LEFT JOIN (SELECT model_name, [p0, p1, p2][true_class + 1] AS p FROM {_SCORED_PREDICTIONS}) USING (model_name)
GROUP BY model_name
"""

CANDIDATE_RANKING = f"""
SELECT model_name, count(*) AS n_folds, avg(weighted_f1) AS mean_f1, min(weighted_f1) AS min_f1,
    max(weighted_f1) AS max_f1,
    row_number() OVER (ORDER BY round(mean_f1, 9) DESC, model_name)::INTEGER AS candidate_rank
FROM ({summary_metrics_sql("model_name, fold_no")}) WHERE fold_no IS NOT NULL GROUP BY model_name
"""

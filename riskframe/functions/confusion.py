"""Classification metrics as expressions over a confusion matrix column.

The matrix is a single aggregate, so all metrics are computed in one pass, in batch or streaming.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def confusion_matrix(n_classes: int) -> Column:
    """Aggregate rows into a matrix of counts indexed by ``true_class``, then ``predicted_class``."""

    def build_row_sql(label: int) -> str:
        cells = (
            f"count_if(true_class = {label} AND predicted_class = {c})" for c in classes
        )
        return f"array({', '.join(cells)})"

    classes = range(n_classes)
    return F.expr(f"array({', '.join(map(build_row_sql, classes))})")


def per_class_metrics(matrix_column: str) -> Column:
    """Return one struct per class: class_code, support, n_predicted, hits, precision, recall, f1."""
    counts_sql = f"""transform({matrix_column}, (cells, code) -> named_struct(
        'support', aggregate(cells, 0L, (total, n) -> total + n),
        'n_predicted', aggregate({matrix_column}, 0L, (total, other) -> total + other[code]),
        'hits', cells[code]))"""
    return F.expr(f"""transform({counts_sql}, (c, code) -> named_struct(
            'class_code', code,
            'support', c.support,
            'n_predicted', c.n_predicted,
            'hits', c.hits,
            'precision', coalesce(try_divide(c.hits, c.n_predicted), 0D),
            'recall', coalesce(try_divide(c.hits, c.support), 0D),
            'f1', coalesce(try_divide(2 * c.hits, c.support + c.n_predicted), 0D)))""")


def n_rows(metrics_column: str) -> Column:
    return F.expr(f"aggregate({metrics_column}, 0L, (total, c) -> total + c.support)")


def accuracy(metrics_column: str) -> Column:
    """Return the fraction of correct predictions, or null if there are no rows."""
    n_correct = F.expr(f"aggregate({metrics_column}, 0L, (total, c) -> total + c.hits)")
    return F.try_divide(n_correct, n_rows(metrics_column))


def weighted_average(metrics_column: str, metric: str) -> Column:
    """Return the support-weighted average of a per-class metric, or null if there are no rows."""
    sum_sql = (
        f"aggregate({metrics_column}, 0D, (total, c) -> total + c.support * c.{metric})"
    )
    return F.try_divide(F.expr(sum_sql), n_rows(metrics_column))


def macro_average(metrics_column: str, metric: str) -> Column:
    total = F.expr(f"aggregate({metrics_column}, 0D, (total, c) -> total + c.{metric})")
    return F.try_divide(total, F.size(metrics_column))

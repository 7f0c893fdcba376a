"""Classification metrics for prediction tables.

A prediction table has true_class, predicted_class and one probability per class: p0, p1, ...
``group_cols`` lists the non-null columns that identify a model (or fold, or day). Rows with unknown
classes are ignored, and probability-based metrics use only rows where all probabilities are finite.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions import confusion
from riskframe.functions.numbers import is_finite
from riskframe.operators.ranking import with_running_totals
from riskframe.schema import RISK_LEVEL_NAMES

N_CLASSES = len(RISK_LEVEL_NAMES)
MIN_PROBABILITY = 1e-16

_METRIC_NAMES = ("precision", "recall", "f1")


def compute_confusion_stats(
    predictions: DataFrame, group_cols: Sequence[str], n_classes: int = N_CLASSES
) -> DataFrame:
    """Compute the confusion ``matrix`` and per-class metrics (``classes``), one row per group.

    Functions that take ``confusion_stats`` only reshape these rows. ``predictions`` may be a stream.
    """
    matrices = predictions.groupBy(*group_cols).agg(
        confusion.confusion_matrix(n_classes).alias("matrix")
    )
    return matrices.withColumn("classes", confusion.per_class_metrics("matrix"))


def _get_group_columns(confusion_stats: DataFrame) -> list[str]:
    return [
        name for name in confusion_stats.columns if name not in ("matrix", "classes")
    ]


def _filter_observed_classes(confusion_stats: DataFrame) -> DataFrame:
    observed_classes = F.expr("filter(classes, c -> c.support + c.n_predicted > 0)")
    return confusion_stats.withColumn("classes", observed_classes).filter(
        "size(classes) > 0"
    )


def summarize_metrics(confusion_stats: DataFrame) -> DataFrame:
    """Return n_rows, accuracy and weighted_f1 per group."""
    return confusion_stats.select(
        *_get_group_columns(confusion_stats),
        confusion.n_rows("classes").alias("n_rows"),
        confusion.accuracy("classes").alias("accuracy"),
        confusion.weighted_average("classes", "f1").alias("weighted_f1"),
    )


def confusion_cells(confusion_stats: DataFrame, all_classes: bool = False) -> DataFrame:
    """Return one row per pair of observed classes (or ``all_classes``), including zero counts."""
    selected_stats = (
        confusion_stats if all_classes else _filter_observed_classes(confusion_stats)
    )
    return (
        selected_stats.withColumn("true_class", F.explode("classes.class_code"))
        .withColumn("predicted_class", F.explode("classes.class_code"))
        .withColumn("n_rows", F.expr("matrix[true_class][predicted_class]"))
        .drop("matrix", "classes")
    )


def class_report(confusion_stats: DataFrame) -> DataFrame:
    """Report precision, recall, f1 and support per class, plus accuracy, macro and weighted rows."""

    def build_summary_row(label: str, metric_values: Sequence[Column]) -> Column:
        return F.struct(
            F.lit(label).alias("row_label"),
            *(
                value.cast("double").alias(name)
                for name, value in zip(_METRIC_NAMES, metric_values)
            ),
            confusion.n_rows("classes").alias("support"),
        )

    class_rows = F.expr(
        """transform(classes, c -> named_struct('row_label', string(c.class_code),
            'precision', c.precision, 'recall', c.recall, 'f1', c.f1, 'support', c.support))"""
    )
    summary_rows = F.array(
        build_summary_row(
            "accuracy", [F.lit(None), F.lit(None), confusion.accuracy("classes")]
        ),
        build_summary_row(
            "macro avg", [confusion.macro_average("classes", m) for m in _METRIC_NAMES]
        ),
        build_summary_row(
            "weighted avg",
            [confusion.weighted_average("classes", m) for m in _METRIC_NAMES],
        ),
    )
    return _filter_observed_classes(confusion_stats).select(
        *_get_group_columns(confusion_stats),
        F.inline(F.concat(class_rows, summary_rows)),
    )


def _probability_array(n_classes: int) -> Column:
    return F.array(*(f"p{code}" for code in range(n_classes)))


def _is_scored(n_classes: int) -> Column:
    condition = F.col("true_class").between(0, n_classes - 1)
    for code in range(n_classes):
        condition &= is_finite(F.col(f"p{code}"))
    return condition


def log_loss(
    predictions: DataFrame, group_cols: Sequence[str], n_classes: int = N_CLASSES
) -> DataFrame:
    """Return n_rows, mean log_loss and the number of floored probabilities per group."""
    true_class_prob = F.when(
        _is_scored(n_classes), F.get(_probability_array(n_classes), "true_class")
    )
    p = F.col("p_true")
    clipped = F.when(p < MIN_PROBABILITY, MIN_PROBABILITY).when(p > 1, 1.0).otherwise(p)
    return (
        predictions.withColumn("p_true", true_class_prob)
        .groupBy(*group_cols)
        .agg(
            F.count(p).alias("n_rows"),
            F.avg(-F.log(clipped)).alias("log_loss"),
            F.count_if(p < MIN_PROBABILITY).alias("n_floored"),
        )
    )


def _explode_one_vs_rest(
    predictions: DataFrame, group_cols: Sequence[str], n_classes: int
) -> DataFrame:
    """Return one row per prediction and class, with class_code, score and is_positive."""
    scores = F.posexplode(_probability_array(n_classes)).alias("class_code", "score")
    return (
        predictions.filter(_is_scored(n_classes))
        .select(*group_cols, "true_class", scores)
        .withColumn("is_positive", F.expr("true_class = class_code"))
    )


def compute_threshold_counts(
    predictions: DataFrame, group_cols: Sequence[str], n_classes: int = N_CLASSES
) -> DataFrame:
    """Count positives and negatives per group, class and distinct score, with running totals.

    Totals accumulate in descending score order. ROC points and AUCs are derived from this table.
    """
    curve_keys = [*group_cols, "class_code"]
    counts = (
        _explode_one_vs_rest(predictions, group_cols, n_classes)
        .groupBy(*curve_keys, "score")
        .agg(
            F.expr("count_if(is_positive) AS positives"),
            F.expr("count_if(NOT is_positive) AS negatives"),
        )
    )
    measures = {
        "positives": F.col("positives"),
        "negatives": F.col("negatives"),
        "points": F.lit(1),
    }
    return with_running_totals(counts, curve_keys, [F.desc("score")], measures)


def approx_threshold_counts(
    predictions: DataFrame,
    group_cols: Sequence[str],
    n_classes: int = N_CLASSES,
    n_quantiles: int = 1000,
) -> DataFrame:
    """Approximate ``compute_threshold_counts`` in one pass, without sorting the predictions.

    A curve's positive and negative scores are each approximated by ``n_quantiles`` evenly spaced
    quantiles. The error is at most 0.6/``n_quantiles`` for each distribution and twice that for
    the AUC, however the scores are distributed. The totals are exact.
    """
    curve_keys = [*group_cols, "class_code"]
    percentages = ", ".join(f"{(i + 0.5) / n_quantiles}D" for i in range(n_quantiles))
    quantiles_sql = f"percentile_approx(score, array({percentages}), {10 * n_quantiles}) AS quantiles"
    curve_window = Window.partitionBy(*curve_keys)
    running_window = curve_window.orderBy(F.desc("score"))
    weighted_counts = (
        _explode_one_vs_rest(predictions, group_cols, n_classes)
        .groupBy(*curve_keys, "is_positive")
        .agg(F.count("*").alias("n"), F.expr(quantiles_sql))
        .withColumn("score", F.explode("quantiles"))
        .groupBy(*curve_keys, "score")
        .agg(
            F.expr("sum(if(is_positive, n, 0)) AS positives"),
            F.expr("sum(if(is_positive, 0, n)) AS negatives"),
        )
    )
    columns = {}
    for outcome in ("positives", "negatives"):
        columns[outcome] = F.col(outcome) / n_quantiles
        columns[f"running_{outcome}"] = (
            F.sum(outcome).over(running_window) / n_quantiles
        )
        columns[f"total_{outcome}"] = F.round(
            F.sum(outcome).over(curve_window) / n_quantiles
        ).cast("bigint")
    return weighted_counts.withColumns(columns)


def _with_roc_rates(threshold_counts: DataFrame) -> DataFrame:
    return threshold_counts.filter(
        "total_positives > 0 AND total_negatives > 0"
    ).selectExpr(
        "*",
        "running_negatives / total_negatives AS fpr",
        "running_positives / total_positives AS tpr",
    )


def roc_points(threshold_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the origin and one point per threshold for each ROC curve that has both outcomes."""
    origin = "struct(0L AS point_no, double(NULL) AS threshold, 0D AS fpr, 0D AS tpr)"
    point = "struct(running_points AS point_no, score AS threshold, fpr, tpr)"
    points = f"inline(if(running_points = 1, array({origin}, {point}), array({point})))"
    return _with_roc_rates(threshold_counts).selectExpr(
        *group_cols, "class_code", points
    )


def downsample_roc(
    threshold_counts: DataFrame, group_cols: Sequence[str], n_steps: int = 100
) -> DataFrame:
    """Downsample each ROC curve to the maximum tpr at evenly spaced fpr values."""
    curve_keys = [*group_cols, "class_code"]
    fpr_bin = F.ceil(F.col("fpr") * n_steps).cast("int").alias("step_no")
    running_max_tpr = (
        "array_max(transform(reached, r -> if(r.step_no <= step_no, r.tpr, 0D))) AS tpr"
    )
    return (
        _with_roc_rates(threshold_counts)
        .groupBy(*curve_keys, fpr_bin)
        .agg(F.max("tpr").alias("tpr"))
        .groupBy(*curve_keys)
        .agg(F.collect_list(F.struct("step_no", "tpr")).alias("reached"))
        .selectExpr("*", f"explode(sequence(0, {n_steps})) AS step_no")
        .selectExpr(
            *curve_keys, "step_no", f"step_no / {n_steps}D AS fpr", running_max_tpr
        )
    )


def auc_by_class(threshold_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute AUC per class as the fraction of concordant positive-negative pairs; ties count half."""
    concordant_pairs = "sum(negatives * (running_positives - positives / 2))"
    return (
        threshold_counts.groupBy(*group_cols, "class_code")
        .agg(
            F.max("total_positives").alias("n_positive"),
            F.max("total_negatives").alias("n_negative"),
            F.expr(f"{concordant_pairs} AS pairs_won"),
        )
        .withColumn("n_pairs", F.expr("double(n_positive) * n_negative"))
        .withColumn("auc", F.expr("try_divide(least(pairs_won, n_pairs), n_pairs)"))
        .drop("pairs_won", "n_pairs")
    )


def multiclass_auc(threshold_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return n_scored, weighted_auc and macro_auc per group, averaging over classes with an AUC."""
    support = "sum(n_positive) FILTER (WHERE auc IS NOT NULL)"
    return (
        auc_by_class(threshold_counts, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("n_positive").alias("n_scored"),
            F.expr(f"sum(auc * n_positive) / {support} AS weighted_auc"),
            F.avg("auc").alias("macro_auc"),
        )
    )

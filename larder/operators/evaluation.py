"""Evaluation metrics for binary classifiers, over rows of `label`, `prediction` and `probability`.

Each metric is computed for all models in `by` at once, from counts and without binning scores.
Rows with a null label are excluded from metrics that require one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.labels import model_grade, quality_gate
from larder.functions.ratios import percent
from larder.operators.profiling import aggregate_to_rows, sum_or_zero
from larder.operators.ranking import with_running_total

BY_VERSION = ("model_version",)
CLASS_METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")
# Label and prediction of each cell of the confusion matrix.
CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_negatives": (0, 0),
}
SCORE_BINS = 10
# A model has decayed when its latest week exceeds either threshold relative to its first week.
MAX_STABILITY_INDEX = 0.1
MAX_BRIER_GROWTH = 1.05

_SECONDS_PER_DAY = 86_400
_EPOCH_WEEKDAY = 3


def class_balance(examples: DataFrame, by: str = "split") -> DataFrame:
    """Compute each label's row count and percentage per value of `by`, and overall as 'all'."""
    label_counts = examples.groupBy(by, "label").count()
    counts = (
        label_counts.withColumn(by, F.explode(F.array(by, F.lit("all"))))
        .groupBy(by, "label")
        .agg(F.sum("count").alias("row_count"))
    )
    group_rows = F.sum("row_count").over(Window.partitionBy(by))
    return counts.withColumns(
        {f"{by}_rows": group_rows, "label_pct": percent("row_count", group_rows)}
    )


def confusion_counts(scores: DataFrame, by: Sequence[str] = BY_VERSION) -> DataFrame:
    """Count the rows in each of the four `CONFUSION_CELLS`, with their total as `labelled_rows`."""
    count_exprs = [
        F.count_if(
            (F.col("label") == label) & (F.col("prediction") == prediction)
        ).alias(name)
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return (
        _filter_labelled(scores)
        .groupBy(*by)
        .agg(F.count("*").alias("labelled_rows"), *count_exprs)
    )


def compute_prediction_metrics(
    scores: DataFrame, by: Sequence[str] = BY_VERSION
) -> DataFrame:
    """Compute confusion counts, `CLASS_METRICS`, `auc`, `grade` and `gate` from 0/1 predictions."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in CONFUSION_CELLS)
    positives, negatives = tp + fn, tn + fp

    def weighted_average(positive_metric: Column, negative_metric: Column) -> Column:
        total = positives * F.zeroifnull(positive_metric) + negatives * F.zeroifnull(
            negative_metric
        )
        return F.try_divide(total, "labelled_rows")

    accuracy = F.try_divide(tp + tn, "labelled_rows")
    errors = fp + fn
    # With only two distinct scores, ROC AUC is the mean of the per-class recalls.
    auc = F.try_divide(tp * negatives + tn * positives, 2 * positives * negatives)
    return confusion_counts(scores, by).withColumns(
        {
            "accuracy": accuracy,
            "weighted_precision": weighted_average(
                F.try_divide(tp, tp + fp),
                F.try_divide(tn, tn + fn),
            ),
            "weighted_recall": accuracy,
            "weighted_f1": weighted_average(
                F.try_divide(2 * tp, 2 * tp + errors),
                F.try_divide(2 * tn, 2 * tn + errors),
            ),
            "auc": auc,
            "grade": model_grade(auc),
            "gate": quality_gate(accuracy),
        }
    )


def roc_auc(
    scores: DataFrame,
    score_col: str = "probability",
    by: Sequence[str] = BY_VERSION,
    weight_col: str | None = None,
) -> DataFrame:
    """Compute the exact ROC AUC as `auc_<score_col>`, with `positives` and `negatives` counts.

    Tied scores count as half a concordant pair. `weight_col` names a column of sample weights.
    """
    sample_weight = F.col(weight_col) if weight_col else F.lit(1)
    per_score = (
        _filter_labelled(scores)
        .groupBy(*by, score_col)
        .agg(
            sum_or_zero(F.when(F.col("label") == 1, sample_weight)).alias("positives"),
            sum_or_zero(F.when(F.col("label") == 0, sample_weight)).alias("negatives"),
        )
    )
    ranked = with_running_total(
        per_score, F.col("negatives"), "negatives_so_far", [score_col], by
    )
    concordant = F.sum(
        F.col("positives") * (F.col("negatives_so_far") - F.col("negatives") / 2)
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return ranked.groupBy(*by).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.try_divide(concordant, total_pairs).alias(f"auc_{score_col}"),
    )


def build_confusion_matrix(
    scores: DataFrame, by: Sequence[str] = BY_VERSION
) -> DataFrame:
    """Return one row per model and true label, with counts and percentages per predicted class."""
    cell = {position: F.col(name) for name, position in CONFUSION_CELLS.items()}
    rows = [
        F.struct(
            F.lit(label).alias("label"),
            cell[label, 0].alias("predicted_0"),
            cell[label, 1].alias("predicted_1"),
            (cell[label, 0] + cell[label, 1]).alias("label_rows"),
            percent(cell[label, 0], "labelled_rows").alias("predicted_0_pct"),
            percent(cell[label, 1], "labelled_rows").alias("predicted_1_pct"),
            percent(cell[label, 0] + cell[label, 1], "labelled_rows").alias(
                "label_pct"
            ),
        )
        for label in (0, 1)
    ]
    return confusion_counts(scores, by).select(*by, F.inline(F.array(*rows)))


def compare_versions(metrics: DataFrame, old: str, new: str) -> DataFrame:
    """Compare two model versions from `compute_prediction_metrics`, with one row per metric."""

    def metric_value(metric: str, version: str) -> Column:
        return F.max(F.when(F.col("model_version") == version, F.col(metric)))

    rows = [
        F.struct(
            F.lit(metric).alias("metric"),
            metric_value(metric, old).alias(f"{old}_value"),
            metric_value(metric, new).alias(f"{new}_value"),
            (metric_value(metric, new) - metric_value(metric, old)).alias("difference"),
        )
        for metric in ("auc", *CLASS_METRICS)
    ]
    return aggregate_to_rows(metrics, rows)


def sweep_thresholds(scores: DataFrame, by: Sequence[str] = BY_VERSION) -> DataFrame:
    """Compute confusion counts, precision and recall for each threshold from 0% to 100%.

    Rows are pre-aggregated by the highest threshold they exceed, so the sweep processes at most
    204 rows per model.
    """
    nearest = F.rint(F.col("probability") * 100).cast("int")
    max_threshold = F.when(F.col("probability") > nearest / 100, nearest).otherwise(
        nearest - 1
    )
    counts = (
        _filter_labelled(scores)
        .groupBy(*by, "label", max_threshold.alias("highest"))
        .count()
    )
    prediction = (F.col("threshold_pct") <= F.col("highest")).cast("int")
    count_exprs = [
        sum_or_zero(
            F.when((F.col("label") == label) & (prediction == pred), F.col("count"))
        ).alias(c)
        for c, (label, pred) in CONFUSION_CELLS.items()
    ]
    tp = F.col("true_positives")
    return (
        counts.withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .groupBy(*by, "threshold_pct")
        .agg(*count_exprs)
        .withColumns(
            {
                "positive_precision": F.try_divide(tp, tp + F.col("false_positives")),
                "positive_recall": F.try_divide(tp, tp + F.col("false_negatives")),
            }
        )
    )


def compute_calibration_curve(
    scores: DataFrame, by: Sequence[str] = BY_VERSION
) -> DataFrame:
    """Compute the mean predicted probability and observed positive rate in ten equal-width bins."""
    return (
        _filter_labelled(scores)
        .groupBy(*by, _score_bin().alias("score_bin"))
        .agg(
            F.count("*").alias("labelled_rows"),
            F.avg("probability").alias("avg_probability"),
            F.avg("label").alias("positive_rate"),
        )
    )


def compute_weekly_drift(
    scores: DataFrame, by: Sequence[str] = BY_VERSION
) -> DataFrame:
    """Compute the Brier score and population stability index (PSI) per UTC week of `scored_at`.

    The PSI baseline is each model's first week.
    """
    epoch_day = F.floor(F.unix_seconds("scored_at") / _SECONDS_PER_DAY).cast("int")
    monday = F.date_from_unix_date(
        epoch_day - F.pmod(epoch_day + _EPOCH_WEEKDAY, F.lit(7))
    )
    score_bin = _score_bin()
    # Laplace (add-one) smoothing keeps the logarithm finite for empty bins.
    bin_proportions = [
        (F.count_if(score_bin == index) + 1) / (F.count("*") + SCORE_BINS)
        for index in range(SCORE_BINS)
    ]
    weekly_stats = scores.groupBy(*by, monday.alias("week_start")).agg(
        F.count("*").alias("scored_rows"),
        F.avg("probability").alias("avg_probability"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier_score"),
        F.array(*bin_proportions).alias("shares"),
    )
    baseline = F.first("shares").over(Window.partitionBy(*by).orderBy("week_start"))
    psi_terms = F.zip_with("shares", "first_shares", lambda p, q: (p - q) * F.ln(p / q))
    return (
        weekly_stats.withColumn("first_shares", baseline)
        .withColumn(
            "stability_index",
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x),
        )
        .drop("shares", "first_shares")
    )


def detect_model_decay(scores: DataFrame, by: Sequence[str] = BY_VERSION) -> DataFrame:
    """Flag `decayed` models by comparing their first and latest weeks in `compute_weekly_drift`."""
    labelled_week = F.when(F.isnotnull("brier_score"), F.col("week_start"))
    trend = (
        compute_weekly_drift(scores, by)
        .groupBy(*by)
        .agg(
            F.max_by("stability_index", "week_start").alias("stability_index"),
            F.min_by("brier_score", labelled_week).alias("first_brier"),
            F.max_by("brier_score", labelled_week).alias("latest_brier"),
        )
    )
    has_drifted = F.col("stability_index") > MAX_STABILITY_INDEX
    has_degraded = F.col("latest_brier") > F.col("first_brier") * MAX_BRIER_GROWTH
    return trend.withColumn(
        "decayed", F.coalesce(has_drifted | has_degraded, F.lit(False))
    )


def _score_bin() -> Column:
    return F.least(
        F.floor(F.col("probability") * SCORE_BINS), F.lit(SCORE_BINS - 1)
    ).cast("int")


def _filter_labelled(scores: DataFrame) -> DataFrame:
    return scores.filter(F.isnotnull("label"))

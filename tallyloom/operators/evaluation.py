"""Confusion matrices and evaluation metrics for model predictions.

Every operator starts with a map-side partial aggregation per group. Window functions and zero-filling
run on the aggregated results, so the input can safely be skewed towards one model or run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.scores import argmax_class, cross_entropy, safe_divide
from tallyloom.functions.sql_text import literal_list
from tallyloom.operators.totals import Measure

METRICS = ("loss", "accuracy", "precision", "recall")

# For micro-averaged precision and recall, a class counts as predicted if its probability exceeds this.
CLASS_THRESHOLD = 0.5

_LOSS_SCALE = 1e17


def _outcome_measure(name: str, actual: int, predicted: int) -> Measure:
    return Measure(
        name, {name: f"IF(actual = {actual} AND predicted = {predicted}, 1L, 0L)"}, name
    )


# Mergeable measures over the 0/1 columns ``actual`` and ``predicted``.
BINARY_OUTCOMES = (
    _outcome_measure("true_positives", actual=1, predicted=1),
    _outcome_measure("false_positives", actual=0, predicted=1),
    _outcome_measure("false_negatives", actual=1, predicted=0),
    _outcome_measure("true_negatives", actual=0, predicted=0),
    Measure(
        "recall",
        {},
        "coalesce(try_divide(true_positives, true_positives + false_negatives), 0D)",
    ),
)


def confusion_matrix(
    df: DataFrame,
    actual: str,
    predicted: str,
    classes: Sequence[int | str] = (0, 1),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``row_count`` of every (actual, predicted) class pair per group, including zero counts."""
    counts_df = df.groupBy(*by, actual, predicted).agg(F.count("*").alias("row_count"))
    return fill_missing_cells(counts_df, actual, predicted, classes, by)


def held_out_confusion(
    predictions_df: DataFrame, classes: Sequence[int | str] = (0, 1)
) -> DataFrame:
    """Return the sorted confusion matrix of ``label`` and ``predicted`` for the 'test' split."""
    test_df = predictions_df.where("split_name = 'test'").selectExpr(
        "label AS actual", "predicted"
    )
    return confusion_matrix(test_df, "actual", "predicted", classes).orderBy(
        "actual", "predicted"
    )


def fill_missing_cells(
    counts_df: DataFrame,
    actual: str,
    predicted: str,
    classes: Sequence[int | str],
    by: Sequence[str],
) -> DataFrame:
    """Zero-fill missing confusion matrix cells. Expects at most one row per group and class pair."""
    classes_sql = f"array({literal_list(classes)})"
    zero_cell_sql = f"struct(one AS {actual}, other AS {predicted}, 0L AS row_count)"
    zero_matrix_sql = f"flatten(transform({classes_sql}, one -> transform({classes_sql}, other -> {zero_cell_sql})))"
    return (
        counts_df.groupBy(*by)
        .agg(F.collect_list(F.struct(actual, predicted, "row_count")).alias("counted"))
        .selectExpr(*by, f"inline(concat(counted, {zero_matrix_sql}))")
        .groupBy(*by, actual, predicted)
        .agg(F.sum("row_count").alias("row_count"))
    )


def recall(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the recall of class 1, or 0 if there are no actual positives."""
    return safe_divide(
        F.count_if((actual == 1) & (predicted == 1)), F.count_if(actual == 1)
    )


def accuracy(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return safe_divide(F.count_if(actual == predicted), F.count("*"))


def mean_cross_entropy(true_class_probability: Column) -> Column:
    """Aggregate the mean loss in fixed-point arithmetic, so identical epochs tie regardless of row order."""
    scaled_loss = (
        (cross_entropy(true_class_probability) * _LOSS_SCALE)
        .cast("bigint")
        .cast("decimal(28, 0)")
    )
    return F.avg(scaled_loss).cast("double") / _LOSS_SCALE


def binary_metrics(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute recall, accuracy and cross-entropy per group from ``actual``, ``predicted`` and ``probability``."""
    actual = F.col("actual")
    predicted = F.col("predicted")
    return df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        recall(actual, predicted).alias("recall"),
        accuracy(actual, predicted).alias("accuracy"),
        mean_cross_entropy(
            F.expr("IF(actual = 1, probability, 1 - probability)")
        ).alias("cross_entropy"),
    )


def threshold_tradeoff(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision and recall per group for ``probability >= threshold``, in threshold steps of 1%.

    Each row is counted once, in the bin of the highest threshold it meets; totals are cumulative sums of the bins.
    """
    # Scaling by 100 can introduce floating-point error, so confirm the bin by comparing against the threshold.
    nearest_pct_sql = "int(rint(least(greatest(probability, 0), 1) * 100))"
    bin_sql = f"IF(probability >= {nearest_pct_sql} / 100D, {nearest_pct_sql}, {nearest_pct_sql} - 1)"

    def sum_bins(count_field: str) -> str:
        return f"aggregate(bins, 0L, (total, bin) -> total + IF(bin.reached >= threshold_pct, bin.{count_field}, 0))"

    return (
        df.groupBy(*by, F.expr(f"{bin_sql} AS reached"))
        .agg(
            F.expr("count_if(actual = 1) AS positives"),
            F.expr("count_if(actual = 0) AS negatives"),
        )
        .groupBy(*by)
        .agg(
            F.expr("collect_list(struct(reached, positives, negatives)) AS bins"),
            F.expr("sum(positives) AS sought"),
        )
        .selectExpr("*", "explode(sequence(0, 100)) AS threshold_pct")
        .selectExpr(
            "*",
            f"{sum_bins('positives')} AS true_positives",
            f"{sum_bins('negatives')} AS false_positives",
        )
        .withColumns(
            {
                "recall_rate": safe_divide("true_positives", "sought"),
                "precision_rate": safe_divide(
                    "true_positives", F.expr("true_positives + false_positives")
                ),
            }
        )
        .drop("bins", "sought")
    )


def class_metrics(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and the four ``METRICS`` per group from ``probabilities`` and ``actual_class``.

    Accuracy uses the argmax class. Precision and recall are micro-averaged over all (row, class) pairs,
    so a correct argmax prediction is a false negative unless its probability exceeds ``CLASS_THRESHOLD``.
    """
    actual = F.col("actual_class")
    true_class_probability = F.get("probabilities", actual)
    true_positives = F.count_if(true_class_probability > CLASS_THRESHOLD)
    predicted_positives = F.sum(
        F.array_size(F.filter("probabilities", lambda prob: prob > CLASS_THRESHOLD))
    )
    return df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        mean_cross_entropy(true_class_probability).alias("loss"),
        accuracy(actual, argmax_class("probabilities")).alias("accuracy"),
        safe_divide(true_positives, predicted_positives).alias("precision"),
        safe_divide(true_positives, F.count("*")).alias("recall"),
    )


def evaluate_splits(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`class_metrics` for each ``split_name``."""
    return class_metrics(df, [*by, "split_name"])


def unpivot_metrics(metrics_df: DataFrame) -> DataFrame:
    """Unpivot the four metric columns into ``metric`` and ``metric_value`` rows."""
    id_columns = [name for name in metrics_df.columns if name not in METRICS]
    return metrics_df.unpivot(id_columns, list(METRICS), "metric", "metric_value")


def filter_last_epoch(
    summary_df: DataFrame, epoch_col: str, by: Sequence[str]
) -> DataFrame:
    """Filter pre-aggregated rows to the last epoch of each group."""
    last_epoch = F.max(epoch_col).over(Window.partitionBy(*by))
    return (
        summary_df.withColumn("_is_last", F.col(epoch_col) == last_epoch)
        .where("_is_last")
        .drop("_is_last")
    )


def mark_best_epochs(
    metrics_df: DataFrame, epoch_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_best`` to the output of :func:`unpivot_metrics`, flagging the best 'val' row per group and
    metric: the lowest value for loss, the highest for other metrics. Ties go to the earliest epoch.
    """
    sort_key = F.expr("IF(metric = 'loss', metric_value, -metric_value)")
    window = Window.partitionBy(*by, "split_name", "metric").orderBy(
        sort_key, epoch_col
    )
    return metrics_df.withColumn(
        "is_best", (F.col("split_name") == "val") & (F.row_number().over(window) == 1)
    )

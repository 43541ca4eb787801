import math

import pytest

from tallyloom.operators import evaluation
from tallyloom.sources.tables import create_small_dataframe
from tests.support import INFINITY, collect_sorted_rows


def test_confusion_matrix_includes_zero_count_cells(spark):
    df = create_small_dataframe(
        spark, [("a", "a"), ("a", "a"), ("b", "a")], "actual string, predicted string"
    )
    assert collect_sorted_rows(
        evaluation.confusion_matrix(df, "actual", "predicted", ["a", "b"])
    ) == [
        ("a", "a", 2),
        ("a", "b", 0),
        ("b", "a", 1),
        ("b", "b", 0),
    ]
    zero_matrix_df = evaluation.confusion_matrix(
        df.where("false"), "actual", "predicted", ["a", "b"]
    )
    assert [count for *_, count in collect_sorted_rows(zero_matrix_df)] == [0] * 4


def test_correct_low_confidence_prediction_counts_for_accuracy_but_not_precision_or_recall(
    spark,
):
    predictions = [
        ("unsure", 0, [0.4, 0.3, 0.2, 0.1]),
        ("mixed", 1, [0.0, 1.0]),
        ("mixed", 0, [0.0, 1.0]),
    ]
    df = create_small_dataframe(
        spark,
        predictions,
        "split_name string, actual_class int, probabilities array<double>",
    )
    assert collect_sorted_rows(evaluation.evaluate_splits(df)) == [
        (
            "mixed",
            2,
            pytest.approx(-(math.log(1e-7) + math.log(1 - 1e-7)) / 2),
            0.5,
            0.5,
            0.5,
        ),
        ("unsure", 1, pytest.approx(-math.log(0.4)), 1.0, 0.0, 0.0),
    ]


def test_tradeoff_is_exact_at_threshold_boundaries(spark):
    thresholds = [pct / 100 for pct in range(101)]
    probabilities = [
        *thresholds,
        *(math.nextafter(p, -1) for p in thresholds),
        1.5,
        INFINITY,
        -INFINITY,
    ]
    df = create_small_dataframe(
        spark,
        [("m", 1, p) for p in probabilities],
        "model string, actual int, probability double",
    )
    positive_counts = [
        row[2]
        for row in collect_sorted_rows(evaluation.threshold_tradeoff(df, ["model"]))
    ]
    assert positive_counts == [
        sum(p >= threshold for p in probabilities) for threshold in thresholds
    ]


def test_identical_epochs_tie_exactly_and_earliest_is_selected(spark):
    df = spark.range(5000).selectExpr(
        "explode(array(3, 1, 2)) AS epoch_no",
        "'val' AS split_name",
        "0 AS actual_class",
        "array(abs(sin(id)), 1 - abs(sin(id))) AS probabilities",
    )
    metrics_df = evaluation.unpivot_metrics(
        evaluation.evaluate_splits(df.repartition(7), ["epoch_no"])
    )
    best_epochs_df = evaluation.mark_best_epochs(metrics_df, "epoch_no").where(
        "is_best"
    )
    assert collect_sorted_rows(best_epochs_df.select("metric", "epoch_no")) == sorted(
        (metric, 1) for metric in evaluation.METRICS
    )


def test_selects_best_validation_epoch_per_metric(spark):
    epoch_metrics = [
        (1, "val", 0.9, 0.5, 0.7, 0.1),
        (2, "val", 0.3, 0.5, 0.6, 0.2),
        (2, "train", 0.1, 0.9, 0.9, 0.9),
    ]
    schema = "epoch_no int, split_name string, loss double, accuracy double, precision double, recall double"
    marked_df = evaluation.mark_best_epochs(
        evaluation.unpivot_metrics(
            create_small_dataframe(spark, epoch_metrics, schema)
        ),
        "epoch_no",
    )
    assert collect_sorted_rows(
        marked_df.where("is_best").select("metric", "epoch_no", "split_name")
    ) == [
        ("accuracy", 1, "val"),
        ("loss", 2, "val"),
        ("precision", 1, "val"),
        ("recall", 2, "val"),
    ]

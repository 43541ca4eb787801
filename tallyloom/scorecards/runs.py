"""Scorecards for four-class training runs, computed from the ``epoch_scores`` log in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.scores import argmax_class, is_finite_vector
from tallyloom.operators import evaluation
from tallyloom.sources.tables import Table

EPOCH_SCORES = Table(
    "epoch_scores",
    {
        "run_id": "bigint",
        "epoch_no": "int",
        "split_name": "string",
        "sample_no": "int",
        "truth": "array<double>",
        "probabilities": "array<double>",
    },
)

CLASS_COUNT = 4


def decode_classes(scores_df: DataFrame, class_count: int = CLASS_COUNT) -> DataFrame:
    """Keep rows with one finite value per class in both arrays, and add ``actual_class`` and ``predicted_class``."""
    valid_df = scores_df.where(
        is_finite_vector("truth", class_count)
        & is_finite_vector("probabilities", class_count)
    )
    return valid_df.withColumns(
        {
            "actual_class": argmax_class("truth"),
            "predicted_class": argmax_class("probabilities"),
        }
    )


def decoded_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual class, predicted class and predicted-class probability for every valid row."""
    decoded_df = decode_classes(EPOCH_SCORES.read(spark, data_dir))
    return decoded_df.withColumn("confidence", F.array_max("probabilities")).drop(
        "truth", "probabilities"
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test-set confusion matrix at the last epoch that has test scores."""
    test_df = decode_classes(
        EPOCH_SCORES.read(spark, data_dir).where("split_name = 'test'")
    )
    class_cols = ("actual_class", "predicted_class")
    counts_df = test_df.groupBy("run_id", "epoch_no", *class_cols).agg(
        F.count("*").alias("row_count")
    )
    last_epoch_df = evaluation.filter_last_epoch(counts_df, "epoch_no", ["run_id"])
    return evaluation.fill_missing_cells(
        last_epoch_df, *class_cols, range(CLASS_COUNT), ["run_id"]
    )


def final_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss, accuracy, and micro-averaged precision and recall per split for each run's last epoch."""
    decoded_df = decode_classes(EPOCH_SCORES.read(spark, data_dir))
    metrics_df = evaluation.class_metrics(
        decoded_df, ["run_id", "split_name", "epoch_no"]
    )
    last_epoch_df = evaluation.filter_last_epoch(metrics_df, "epoch_no", ["run_id"])
    return last_epoch_df.withColumnsRenamed(
        {"precision": "micro_precision", "recall": "micro_recall"}
    )


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss, accuracy, precision and recall per run and epoch on the train and validation splits."""
    decoded_df = decode_classes(
        EPOCH_SCORES.read(spark, data_dir).where("split_name IN ('train', 'val')")
    )
    return evaluation.unpivot_metrics(
        evaluation.evaluate_splits(decoded_df, ["run_id", "epoch_no"]).drop("row_count")
    )


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best value of each validation metric per run, and the earliest epoch that reached it."""
    validation_df = learning_curves(spark, data_dir).where("split_name = 'val'")
    best_df = evaluation.mark_best_epochs(validation_df, "epoch_no", ["run_id"]).where(
        "is_best"
    )
    return best_df.selectExpr(
        "run_id", "metric", "epoch_no AS best_epoch_no", "metric_value AS best_value"
    )

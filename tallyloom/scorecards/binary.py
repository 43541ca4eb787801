"""Scorecards for deployed binary classifiers, computed from the ``binary_scores`` log in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.booking.model import predict_booking
from tallyloom.operators import evaluation
from tallyloom.operators.sketches import approx_recall_thresholds
from tallyloom.operators.totals import Totals
from tallyloom.readmission.model import flag_readmission
from tallyloom.sources.tables import Table
from tallyloom.streaming.running_totals import RunningTotals

BINARY_SCORES = Table(
    "binary_scores",
    {
        "score_id": "bigint",
        "model_name": "string",
        "model_version": "int",
        "scored_at": "timestamp_ntz",
        "actual": "int",
        "probability": "double",
    },
)

MODEL = ("model_name", "model_version")
RECALL_TARGETS_PCT = (50, 80, 90, 95)
DAILY_OUTCOMES = Totals([*MODEL, "score_date"], evaluation.BINARY_OUTCOMES)


def with_predictions(scores: DataFrame) -> DataFrame:
    """Add ``predicted``, using the readmission threshold for that model and the booking threshold for all others."""
    probability = F.col("probability")
    prediction = F.when(
        F.col("model_name") == "readmission", flag_readmission(probability)
    )
    return scores.withColumn(
        "predicted", prediction.otherwise(predict_booking(probability))
    )


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Filter to scores with a 0/1 label and a non-null, non-NaN probability, and add ``predicted``."""
    return with_predictions(
        scores.where(
            "actual IN (0, 1) AND probability IS NOT NULL AND NOT isnan(probability)"
        )
    )


def decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted label for every logged score, or null if its probability is missing."""
    return with_predictions(BINARY_SCORES.read(spark, data_dir)).select(
        "score_id", "model_name", "predicted"
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model, including zero-count cells."""
    return evaluation.confusion_matrix(
        filter_valid_scores(BINARY_SCORES.read(spark, data_dir)),
        "actual",
        "predicted",
        by=MODEL,
    )


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall, accuracy and cross-entropy for each model."""
    return evaluation.binary_metrics(
        filter_valid_scores(BINARY_SCORES.read(spark, data_dir)), MODEL
    )


def threshold_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall curve over thresholds from 0 to 100 percent."""
    return evaluation.threshold_tradeoff(
        filter_valid_scores(BINARY_SCORES.read(spark, data_dir)), MODEL
    )


def recall_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the thresholds at which each model reaches the recall targets, within a small rank error."""
    positives_df = filter_valid_scores(BINARY_SCORES.read(spark, data_dir)).where(
        "actual = 1"
    )
    return approx_recall_thresholds(positives_df, MODEL, RECALL_TARGETS_PCT)


def follow_daily_confusion(
    scores: DataFrame, store_uri: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume streaming confusion counts per model and day. Late scores count toward their event date."""
    dated_df = filter_valid_scores(scores).withColumn(
        "score_date", F.to_date("scored_at")
    )
    store = RunningTotals(scores.sparkSession, store_uri, DAILY_OUTCOMES.keys)
    return store.follow(DAILY_OUTCOMES.compute(dated_df), interval)


def current_daily_confusion(spark: SparkSession, store_uri: str) -> DataFrame:
    """Read the current daily confusion counts and recall for each model."""
    return RunningTotals(spark, store_uri, DAILY_OUTCOMES.keys).read()

"""Structured Streaming queries that update value frequencies and score incoming searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyloom.booking.model import BookingModel
from tallyloom.booking.searches import FEATURE_COLUMNS
from tallyloom.operators.frequencies import value_counts, with_shares
from tallyloom.streaming.appended_table import AppendOnlyTable
from tallyloom.streaming.running_totals import RunningTotals

_FREQUENCY_KEYS = ("column_name", "value")


def follow_frequencies(
    searches: DataFrame, store_uri: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a streaming query that maintains running counts of high-cardinality codes."""
    store = RunningTotals(searches.sparkSession, store_uri, _FREQUENCY_KEYS)
    return store.follow(value_counts(searches, FEATURE_COLUMNS.codes), interval)


def current_frequencies(spark: SparkSession, store_uri: str) -> DataFrame:
    """Return the current frequency lookup table.

    Only counts are stored, because each micro-batch changes every relative frequency.
    """
    return with_shares(
        RunningTotals(spark, store_uri, _FREQUENCY_KEYS).read()
    ).withColumnRenamed("value", "code")


def follow_scores(
    searches: DataFrame, model_uri: str, store_uri: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a streaming query that scores each search exactly once with a saved model."""
    spark = searches.sparkSession
    return AppendOnlyTable(spark, store_uri).follow(
        BookingModel.load(spark, model_uri).score(searches), interval
    )


def read_scores(spark: SparkSession, store_uri: str) -> DataFrame:
    """Read all scores written by the scoring stream so far."""
    return AppendOnlyTable(spark, store_uri).read()

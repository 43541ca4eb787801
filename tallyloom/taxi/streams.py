"""Incrementally update a trip report from a stream of trip files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyloom.streaming.running_totals import RunningTotals
from tallyloom.taxi.reports import Report
from tallyloom.taxi.trips import with_pickup_hour


def start_report_stream(
    trips_df: DataFrame, report: Report, store_uri: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a streaming trip report. The state store keeps exact sums, so revenue is floored only once."""
    store = RunningTotals(trips_df.sparkSession, store_uri, report.totals.keys)
    return store.follow(report.totals.compute(with_pickup_hour(trips_df)), interval)


def read_current_report(
    spark: SparkSession, report: Report, store_uri: str
) -> DataFrame:
    """Read the report as of the latest stored micro-batch."""
    return RunningTotals(spark, store_uri, report.totals.keys).read()

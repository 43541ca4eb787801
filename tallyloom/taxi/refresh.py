"""Incrementally refresh the stored day-hour report as monthly files arrive or are redelivered.

Each stored row holds its totals and the unrounded partial sums contributed by each month.
An upsert reads only one month's file and the stored report, replaces that month's contributions and
publishes the result as a new version. Upserts are idempotent, even after an interrupted run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources.versions import VersionStore
from tallyloom.taxi.reports import DAY_HOUR
from tallyloom.taxi.trips import FILE_PATTERN, load_trips, with_pickup_hour


def deliver_month(
    spark: SparkSession,
    data_source: str,
    store_uri: str,
    month: int,
    pattern: str = FILE_PATTERN,
) -> None:
    """Upsert one month's file into the report at ``store_uri``, replacing that month's previous contributions."""
    store = VersionStore(spark, store_uri)
    trips_df = with_pickup_hour(load_trips(spark, data_source, pattern, [month]))
    contributions_df = DAY_HOUR.totals.sums(trips_df, F.lit(month).alias("file_month"))
    if store.latest() is not None:
        existing_df = store.read(_build_report(contributions_df).schema).selectExpr(
            *DAY_HOUR.totals.keys, "inline(contributions)"
        )
        contributions_df = contributions_df.unionByName(
            existing_df.where(F.col("file_month") != month)
        )
    store.publish(_build_report(contributions_df))


def stored_report(spark: SparkSession, store_uri: str) -> DataFrame:
    """Read the current report. ``file_count`` is the number of source files contributing to each hour."""
    return VersionStore(spark, store_uri).read().drop("contributions")


def _build_report(contributions_df: DataFrame) -> DataFrame:
    merged_df = DAY_HOUR.totals.merge(
        contributions_df,
        F.count("*").cast("int").alias("file_count"),
        F.collect_list(F.struct("file_month", *DAY_HOUR.totals.terms)).alias(
            "contributions"
        ),
    )
    return DAY_HOUR.totals.finish(merged_df)

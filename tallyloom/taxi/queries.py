"""Queries over the ``taxi_trips`` table in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.cleaning import count_missing_values
from tallyloom.taxi import reports
from tallyloom.taxi.trips import TRIPS, query_trips


def route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue, distance and passengers per route, sorted by descending revenue."""
    return reports.ROUTES.sort(
        reports.ROUTES.totals.compute(TRIPS.read(spark, data_dir))
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 routes by revenue."""
    return reports.top_routes(TRIPS.read(spark, data_dir))


def revenue_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the total of each of the eight charge columns."""
    return reports.REVENUE_COMPONENTS.totals.compute(TRIPS.read(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed revenue against the itemized charges, by vendor and payment type."""
    return reports.reconcile_revenue(TRIPS.read(spark, data_dir))


def first_vendor_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips for vendor 1 using Spark SQL."""
    query = "SELECT count(*) AS vendor1_count FROM taxi_trip WHERE vendorid = 1"
    return query_trips(TRIPS.read(spark, data_dir), query)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values per monthly file and column. The report sums skip these values."""
    return count_missing_values(TRIPS.read(spark, data_dir), by=["file_month"])

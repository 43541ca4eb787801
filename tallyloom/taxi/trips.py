"""Trip table schema and loader for the monthly files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.dates import date_and_hour
from tallyloom.sources.monthly import scan_monthly_parquet
from tallyloom.sources.tables import Table

# The upstream naming convention for a year's trip files, and the view name that SQL users depend on.
FILE_PATTERN = "yellow_tripdata_2023-{month:02}.parquet"
ALL_MONTHS = range(1, 13)
SQL_VIEW = "taxi_trip"

CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "airport_fee",
)

TRIP_COLUMNS = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    **dict.fromkeys(CHARGES, "double"),
    "total_amount": "double",
}

TRIPS = Table("taxi_trips", {"file_month": "int", **TRIP_COLUMNS})


def load_trips(
    spark: SparkSession,
    data_source: str,
    pattern: str = FILE_PATTERN,
    months: Sequence[int] = ALL_MONTHS,
    month_column: str | None = None,
) -> DataFrame:
    """Load the monthly files into one typed DataFrame, handling drift in column case, order and numeric types."""
    return scan_monthly_parquet(
        spark, data_source, pattern, months, TRIP_COLUMNS, month_column
    )


def with_pickup_hour(trips_df: DataFrame) -> DataFrame:
    """Add ``pickup_date`` and ``pickup_hour`` in local wall-clock time."""
    date, hour = date_and_hour("tpep_pickup_datetime")
    return trips_df.withColumns({"pickup_date": date, "pickup_hour": hour})


def register_sql_view(trips_df: DataFrame) -> None:
    """Register the trips as the temporary view ``taxi_trip``."""
    trips_df.createOrReplaceTempView(SQL_VIEW)


def query_trips(trips_df: DataFrame, query: str) -> DataFrame:
    """Run an ad hoc SQL query against the ``taxi_trip`` view."""
    register_sql_view(trips_df)
    return trips_df.sparkSession.sql(query)

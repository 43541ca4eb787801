"""Schema, CSV ingestion, cleaning and feature definitions for hotel searches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import day_of_year, leading_date
from tallyloom.functions.missing import DEFAULT_MISSING_TOKENS, is_complete
from tallyloom.functions.scores import binarize_label
from tallyloom.operators.cleaning import drop_columns, drop_incomplete_rows
from tallyloom.operators.features import FeatureColumns
from tallyloom.sources.csv_exports import (
    LINE_COLUMNS,
    CsvLayout,
    ParsedLines,
    scan_csv_null_tokens,
)
from tallyloom.sources.tables import Table

KEY = "row_id"
OUTCOME = "is_booking"

MAX_MISSING_FRACTION = 0.9

SEARCHES = Table(
    "hotel_searches",
    {
        KEY: "bigint",
        "date_time": "string",
        "site_name": "int",
        "posa_continent": "int",
        "user_location_country": "int",
        "user_location_region": "int",
        "user_location_city": "int",
        "orig_destination_distance": "double",
        "user_id": "bigint",
        "is_mobile": "int",
        "is_package": "int",
        "channel": "int",
        "srch_ci": "string",
        "srch_co": "string",
        "srch_adults_cnt": "int",
        "srch_children_cnt": "int",
        "srch_rm_cnt": "int",
        "srch_destination_id": "int",
        "srch_destination_type_id": "int",
        OUTCOME: "int",
        "cnt": "int",
        "hotel_continent": "int",
        "hotel_country": "int",
        "hotel_market": "int",
        "hotel_cluster": "int",
    },
)
SEARCH_LINES = Table("search_csv_lines", LINE_COLUMNS)
SEARCH_CSV = CsvLayout(
    SEARCHES.columns,
    DEFAULT_MISSING_TOKENS,
    header_aliases={"": KEY, "unnamed: 0": KEY},
)

# Maps each date column to its day-of-year feature.
DAY_FEATURES = {
    "date_time": "date_of_year",
    "srch_ci": "check_in",
    "srch_co": "check_out",
}

# Columns of the cleaned searches, grouped by feature type.
FEATURE_COLUMNS = FeatureColumns(
    numbers=(
        "orig_destination_distance",
        "is_mobile",
        "is_package",
        "srch_adults_cnt",
        "srch_children_cnt",
        "srch_rm_cnt",
        "cnt",
        *DAY_FEATURES.values(),
    ),
    categories=(
        "site_name",
        "posa_continent",
        "user_location_country",
        "channel",
        "srch_destination_type_id",
        "hotel_continent",
    ),
    codes=(
        "user_location_region",
        "user_location_city",
        "srch_destination_id",
        "hotel_country",
        "hotel_market",
        "hotel_cluster",
    ),
    share_suffix="_encoded",
)

# The booking network's 40 input features, in order, selected by a previous feature elimination run.
SELECTED_FEATURES = (
    "orig_destination_distance",
    "is_mobile",
    "is_package",
    "srch_adults_cnt",
    "srch_children_cnt",
    "srch_rm_cnt",
    "cnt",
    "date_of_year",
    "check_in",
    "check_out",
    "site_name_2",
    "site_name_8",
    "site_name_11",
    "site_name_34",
    "posa_continent_1",
    "posa_continent_3",
    "user_location_country_66",
    "user_location_country_205",
    "channel_0",
    "channel_1",
    "channel_2",
    "channel_3",
    "channel_4",
    "channel_5",
    "channel_9",
    "srch_destination_type_id_1",
    "srch_destination_type_id_3",
    "srch_destination_type_id_4",
    "srch_destination_type_id_5",
    "srch_destination_type_id_6",
    "hotel_continent_2",
    "hotel_continent_3",
    "hotel_continent_4",
    "hotel_continent_6",
    "user_location_region_encoded",
    "user_location_city_encoded",
    "srch_destination_id_encoded",
    "hotel_country_encoded",
    "hotel_market_encoded",
    "hotel_cluster_encoded",
)


def read_searches(
    spark: SparkSession, path: str, multi_line: bool = False
) -> ParsedLines:
    """Read a search export from CSV files whose first header field is blank."""
    return scan_csv_null_tokens(spark, path, SEARCH_CSV, multi_line)


def with_days_of_year(searches: DataFrame) -> DataFrame:
    """Add day-of-year features for the three date columns. Unparseable dates yield null."""
    return searches.withColumns(
        {feature: day_of_year(column) for column, feature in DAY_FEATURES.items()}
    )


def clean_searches(searches: DataFrame) -> DataFrame:
    """Drop rows with missing values or malformed dates, convert dates to day of year and remove ``user_id``."""
    return drop_columns(
        drop_incomplete_rows(with_days_of_year(searches)), [*DAY_FEATURES, "user_id"]
    )


def labelled_searches(searches: DataFrame) -> DataFrame:
    """Apply :func:`clean_searches` and add ``label``: 1 for a booking, otherwise 0."""
    return clean_searches(searches).withColumn(
        "label", binarize_label(F.col(OUTCOME), 1)
    )


def malformed_dates(searches: DataFrame) -> DataFrame:
    """Return the key and date columns of searches with a non-null but unparseable date."""
    malformed_conditions = [
        F.isnotnull(column) & leading_date(column).isNull() for column in DAY_FEATURES
    ]
    return searches.where(F.greatest(*malformed_conditions)).select(KEY, *DAY_FEATURES)


def mark_scorable(searches: DataFrame) -> DataFrame:
    """Add day-of-year features and an ``is_scored`` flag for rows with no missing values, ignoring the outcome."""
    features_df = with_days_of_year(searches)
    required_columns = [
        name for name in (*SEARCHES.columns, *DAY_FEATURES.values()) if name != OUTCOME
    ]
    return features_df.withColumn(
        "is_scored", is_complete(features_df, required_columns)
    )


def split_at_date(searches: DataFrame, split_date: date) -> tuple[DataFrame, DataFrame]:
    """Split searches into those before ``split_date`` and those on or after it."""
    is_before_split = leading_date("date_time") < F.lit(split_date.isoformat()).cast(
        "date"
    )
    return searches.where(is_before_split), searches.where(~is_before_split)

"""Preprocessing and model analysis queries over the ``hotel_searches`` table in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.booking import searches
from tallyloom.booking.encoders import SearchEncoders
from tallyloom.booking.model import TEST_FRACTION, BookingModel, train_booking_network
from tallyloom.booking.searches import (
    FEATURE_COLUMNS,
    KEY,
    OUTCOME,
    SEARCH_CSV,
    SEARCH_LINES,
    SEARCHES,
    SELECTED_FEATURES,
)
from tallyloom.functions.missing import DEFAULT_MISSING_TOKENS
from tallyloom.models import forest as forests
from tallyloom.models.elimination import recursive_feature_elimination
from tallyloom.models.examples import Examples
from tallyloom.models.studies import ForestStudy
from tallyloom.operators import cleaning, frequencies, sampling
from tallyloom.operators.features import FeatureEncoder
from tallyloom.operators.indicators import OneHotEncoding
from tallyloom.operators.sketches import CountMinEncoding, approx_cardinalities
from tallyloom.plans.scratch import scratch_path
from tallyloom.sources.csv_exports import (
    ParsedLines,
    data_lines,
    infer_types,
    parse_lines,
)
from tallyloom.sources.outputs import quarantine_rows

# Temporal split: searches on or after this date form the "later" set and are excluded from fitting.
SPLIT_DATE = date(2024, 7, 1)

HIGH_CARDINALITY_COLUMNS = ("user_location_city", "srch_destination_id")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per column and flag columns that are more than 90% missing."""
    return cleaning.missing_profile(
        SEARCHES.read(spark, data_dir),
        DEFAULT_MISSING_TOKENS,
        searches.MAX_MISSING_FRACTION,
    )


def clean_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete searches with dates converted to day of year, quarantining rows with malformed dates."""
    quarantine_rows(malformed_dates(spark, data_dir), "malformed_dates")
    return searches.clean_searches(SEARCHES.read(spark, data_dir))


def malformed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return searches with unparseable dates, which are dropped during cleaning."""
    return searches.malformed_dates(SEARCHES.read(spark, data_dir))


def export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column of the export in ``search_csv_lines``."""
    return infer_types(
        data_lines(SEARCH_LINES.read(spark, data_dir)),
        list(SEARCHES.columns),
        DEFAULT_MISSING_TOKENS,
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of ``search_csv_lines`` that fail to load, with their source file and rejection reason."""
    return _parse_search_export(spark, data_dir).rejected


def code_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each code column to guide the choice of encoding."""
    columns = ["user_id", *FEATURE_COLUMNS.categories, *FEATURE_COLUMNS.codes]
    return approx_cardinalities(SEARCHES.read(spark, data_dir), columns)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of the search count and relative frequency of each high-cardinality code."""
    lookup_df = frequencies.value_frequencies(
        SEARCHES.read(spark, data_dir), FEATURE_COLUMNS.codes
    )
    return lookup_df.withColumnRenamed("value", "code")


def sketched_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the relative frequency of each search's city and destination using fixed-size Count-Min sketches."""
    df = SEARCHES.read(spark, data_dir).select(KEY, *HIGH_CARDINALITY_COLUMNS)
    encoder = CountMinEncoding.fit(df, HIGH_CARDINALITY_COLUMNS)
    return encoder.transform(df, FEATURE_COLUMNS.share_suffix).drop(
        *HIGH_CARDINALITY_COLUMNS
    )


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's one-hot indicators and the names of the active ones."""
    df = SEARCHES.read(spark, data_dir)
    encoder = OneHotEncoding.fit(df, FEATURE_COLUMNS.categories)
    active_names = F.array_join(encoder.hot_names(), ",")
    return df.select(
        KEY, encoder.indicators().alias("indicators"), active_names.alias("hot_names")
    )


def selected_features(
    spark: SparkSession, data_dir: str, features: Sequence[str] = SELECTED_FEATURES
) -> DataFrame:
    """Return the network's input features and the label for each cleaned search."""
    labelled_df = _read_labelled_searches(spark, data_dir)
    encoder = FeatureEncoder.fit_selected(labelled_df, FEATURE_COLUMNS, features)
    return encoder.to_columns(labelled_df, [KEY, "label"]).select(
        KEY, *features, "label"
    )


def later_searches_encoded(
    spark: SparkSession, data_dir: str, encoders_uri: str | None = None
) -> DataFrame:
    """Fit encoders on searches before ``SPLIT_DATE``, save and reload them, then encode the later searches."""
    train_df, holdout_df = searches.split_at_date(
        SEARCHES.read(spark, data_dir), SPLIT_DATE
    )
    encoders_uri = encoders_uri or scratch_path(spark, "search-encoders")
    SearchEncoders.fit(searches.clean_searches(train_df)).save(spark, encoders_uri)
    return SearchEncoders.load(spark, encoders_uri).transform(
        searches.clean_searches(holdout_df)
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights so that bookings and non-bookings contribute equally to training."""
    return frequencies.balanced_class_weights(
        SEARCHES.read(spark, data_dir).select(KEY, OUTCOME), OUTCOME
    )


def train_test_split(
    spark: SparkSession, data_dir: str, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Randomly assign searches to train and test splits of exact size."""
    return sampling.train_test_split(
        SEARCHES.read(spark, data_dir).select(KEY, OUTCOME), KEY, test_fraction
    )


def top_features(
    spark: SparkSession, data_dir: str, study_config: ForestStudy = ForestStudy()
) -> DataFrame:
    """Return the 20 most important features of a random forest fitted on half of a class-balanced sample."""
    train_examples = _balanced_training_examples(spark, data_dir)
    forest = forests.fit_random_forest(train_examples, study_config.forest)
    return forests.top_features(
        forests.feature_importances(spark, forest, train_examples.encoder.names)
    )


def feature_elimination(
    spark: SparkSession, data_dir: str, study_config: ForestStudy = ForestStudy()
) -> DataFrame:
    """Run recursive feature elimination on half of a class-balanced sample and report which features are selected."""
    rfe_result = recursive_feature_elimination(
        _balanced_training_examples(spark, data_dir),
        study_config.elimination,
        study_config.fits_at_once,
    )
    return rfe_result.report(spark).drop("feature_position")


def training_history(
    spark: SparkSession, data_dir: str, model_uri: str | None = None
) -> DataFrame:
    """Train the model and return per-epoch loss and recall.

    The model is saved to ``model_uri``, which defaults to a scratch directory.
    """
    training_result = train_booking_network(
        _read_labelled_searches(spark, data_dir), TEST_FRACTION
    )
    training_result.model.save(spark, model_uri or scratch_path(spark, "booking-model"))
    return training_result.progress()


def export_scores(
    spark: SparkSession, data_dir: str, model_uri: str | None = None
) -> DataFrame:
    """Train on all cleaned searches, save and reload the model, then score the later export in ``search_csv_lines``."""
    model_uri = model_uri or scratch_path(spark, "booking-model")
    train_booking_network(_read_labelled_searches(spark, data_dir)).model.save(
        spark, model_uri
    )
    export_df = _parse_search_export(spark, data_dir).set_rejected_aside()
    return BookingModel.load(spark, model_uri).score(export_df, [KEY, OUTCOME])


def _read_labelled_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches.labelled_searches(SEARCHES.read(spark, data_dir))


def _balanced_training_examples(spark: SparkSession, data_dir: str) -> Examples:
    return (
        Examples.encode(_read_labelled_searches(spark, data_dir), KEY, FEATURE_COLUMNS)
        .with_balanced_halves()
        .training
    )


def _parse_search_export(spark: SparkSession, data_dir: str) -> ParsedLines:
    return parse_lines(data_lines(SEARCH_LINES.read(spark, data_dir)), SEARCH_CSV)

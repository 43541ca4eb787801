"""Batch jobs to train the booking model on a raw search export and score new exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.booking import searches
from tallyloom.booking.model import (
    TEST_FRACTION,
    TRAINING,
    BookingModel,
    train_on_encoded,
)
from tallyloom.booking.searches import FEATURE_COLUMNS, KEY, SELECTED_FEATURES
from tallyloom.functions.missing import DEFAULT_MISSING_TOKENS
from tallyloom.models.examples import Examples
from tallyloom.models.forest import feature_importances, fit_random_forest, top_features
from tallyloom.models.studies import ForestStudy
from tallyloom.models.training import TrainingSettings
from tallyloom.operators.cleaning import missing_profile
from tallyloom.operators.evaluation import held_out_confusion
from tallyloom.plans.concurrency import run_concurrently
from tallyloom.plans.scratch import scratch_scope
from tallyloom.sources import storage
from tallyloom.sources.outputs import write_csv_reports, write_table


def train_booking_model(
    spark: SparkSession,
    data_source: str,
    output_uri: str,
    study_config: ForestStudy = ForestStudy(),
    features: Sequence[str] = SELECTED_FEATURES,
    settings: TrainingSettings = TRAINING,
    multi_line: bool = False,
) -> DataFrame:
    """Train the network on ``features`` and return its predictions for all cleaned searches.

    A random forest concurrently ranks all candidate features, to show whether the selection still suits
    the data. The model is saved to ``<output_uri>/model``, alongside one CSV directory per report. Mostly
    missing columns are reported, not dropped. ``multi_line`` allows line breaks in quoted fields.
    """
    with scratch_scope(spark):
        export_df = (
            searches.read_searches(spark, data_source, multi_line)
            .stored()
            .set_rejected_aside(output_uri)
        )
        examples = Examples.encode(
            searches.labelled_searches(export_df), KEY, FEATURE_COLUMNS
        )
        encoder = examples.encoder.select_named(
            examples.rows, FEATURE_COLUMNS, features
        )
        training_result, forest_reports = run_concurrently(
            spark,
            lambda: train_on_encoded(examples.rows, encoder, TEST_FRACTION, settings),
            lambda: _analyze_features(examples.with_balanced_halves(), study_config),
        )
        training_result.model.save(spark, storage.join(output_uri, "model"))
        predictions_df = write_table(
            training_result.predictions(), output_uri, "predictions"
        )
        reports = {
            "missing_profile": missing_profile(
                export_df, DEFAULT_MISSING_TOKENS, searches.MAX_MISSING_FRACTION
            ),
            "malformed_dates": searches.malformed_dates(export_df),
            **forest_reports,
            "test_confusion": held_out_confusion(predictions_df),
        }
        write_csv_reports(reports, output_uri)
    return predictions_df


def score_search_export(
    spark: SparkSession,
    data_source: str,
    output_uri: str,
    model_uri: str,
    multi_line: bool = False,
) -> DataFrame:
    """Score an export with a saved model, write ``scores`` and ``rejected_lines``, and return the scores."""
    model = BookingModel.load(spark, model_uri)
    export_df = searches.read_searches(
        spark, data_source, multi_line
    ).set_rejected_aside(output_uri)
    return write_table(model.score(export_df), output_uri, "scores")


def _analyze_features(
    examples: Examples, study_config: ForestStudy
) -> dict[str, DataFrame]:
    forest = fit_random_forest(examples.training, study_config.forest)
    return {
        "forest_confusion": held_out_confusion(forest.predict(examples.vectors())),
        "top_features": top_features(
            feature_importances(
                examples.rows.sparkSession, forest, examples.encoder.names
            )
        ),
    }

"""Jobs that train a readmission random forest on a raw encounter export and score new exports."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.models.elimination import (
    EliminationResult,
    recursive_feature_elimination,
)
from tallyloom.models.examples import Examples
from tallyloom.models.forest import (
    Forest,
    feature_importances,
    fit_random_forest,
    top_features,
    fit_weighted_random_forest,
)
from tallyloom.models.studies import ForestStudy
from tallyloom.models.tuning import grid_search
from tallyloom.operators.evaluation import held_out_confusion
from tallyloom.operators.sampling import undersample
from tallyloom.plans.concurrency import run_concurrently
from tallyloom.plans.scratch import materialize, scratch_scope
from tallyloom.readmission.encounters import (
    KEY,
    CleanEncounters,
    clean_encounters,
    read_encounters,
)
from tallyloom.readmission.model import (
    ReadmissionModel,
    encode_encounters,
    flag_readmission,
)
from tallyloom.sources import storage
from tallyloom.sources.outputs import write_csv_reports, write_table
from tallyloom.sources.tables import create_small_dataframe

TEST_SHARE = 0.5


def train_readmission_model(
    spark: SparkSession,
    data_source: str,
    output_uri: str,
    config: ForestStudy = ForestStudy(),
    features: Sequence[str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Select features, tune and fit a class-weighted forest, and return its predictions for all clean encounters.

    Half of the encounters are held out as a test set and excluded from feature selection, tuning and
    forest fitting. Pass ``features``, e.g. from an earlier run, to skip the expensive feature selection.
    The model is saved to ``<output_uri>/model``, alongside the predictions and one CSV directory per report.
    ``multi_line`` allows line breaks in quoted fields.
    """
    with scratch_scope(spark):
        encounters_df = (
            read_encounters(spark, data_source, multi_line)
            .stored()
            .set_rejected_aside(output_uri)
        )
        return _train_and_report(
            clean_encounters(encounters_df), output_uri, config, features
        )


def score_encounter_export(
    spark: SparkSession,
    data_source: str,
    output_uri: str,
    model_uri: str,
    multi_line: bool = False,
) -> DataFrame:
    """Score an export with a saved model, write ``scores`` and ``rejected_lines``, and return the scores."""
    model = ReadmissionModel.load(spark, model_uri)
    encounters_df = read_encounters(spark, data_source, multi_line).set_rejected_aside(
        output_uri
    )
    return write_table(model.score(encounters_df), output_uri, "scores")


def _train_and_report(
    cleaned: CleanEncounters,
    output_uri: str,
    config: ForestStudy,
    features: Sequence[str] | None,
) -> DataFrame:
    spark = cleaned.rows.sparkSession
    examples = encode_encounters(cleaned).with_test_split(TEST_SHARE)

    reports = {
        "removed_columns": create_small_dataframe(
            spark, zip(cleaned.removed_columns), "column_name string"
        )
    }
    if features:
        return _tune_and_fit(
            examples.select_features(examples.encoder.positions(features)),
            output_uri,
            config,
            reports,
        )

    balanced_examples = _balanced_sample(examples)
    baseline_forest, rfe_result = run_concurrently(
        spark,
        lambda: fit_random_forest(balanced_examples.training, config.forest),
        lambda: recursive_feature_elimination(
            balanced_examples.training, config.elimination, config.fits_at_once
        ),
    )
    predictions_df, _ = run_concurrently(
        spark,
        lambda: _tune_and_fit(
            examples.select_features(rfe_result.selected), output_uri, config, reports
        ),
        lambda: write_csv_reports(
            _selection_reports(balanced_examples, baseline_forest, rfe_result, config),
            output_uri,
        ),
    )
    return predictions_df


def _tune_and_fit(
    examples: Examples,
    output_uri: str,
    config: ForestStudy,
    reports: dict[str, DataFrame],
) -> DataFrame:
    """Tune, fit and save the best forest, then write its predictions, evaluation reports and the given ``reports``."""
    spark = examples.rows.sparkSession
    search_result = grid_search(
        examples.training, config.grid, fits_at_once=config.fits_at_once
    )
    forest = fit_weighted_random_forest(
        examples.training, replace(search_result.best, trees=config.forest.trees)
    )
    scored_df = forest.score(examples.vectors()).withColumn(
        "predicted", flag_readmission(F.col("probability"))
    )
    predictions_df, _ = run_concurrently(
        spark,
        lambda: write_table(scored_df, output_uri, "predictions"),
        lambda: ReadmissionModel(examples.encoder, forest).save(
            spark, storage.join(output_uri, "model")
        ),
    )
    evaluation_reports = {
        "grid_search": search_result.report(spark),
        "test_confusion": held_out_confusion(predictions_df),
    }
    write_csv_reports(reports | evaluation_reports, output_uri)
    return predictions_df


def _selection_reports(
    balanced_examples: Examples,
    baseline_forest: Forest,
    rfe_result: EliminationResult,
    config: ForestStudy,
) -> dict[str, DataFrame]:
    """Report the features selected on the balanced sample and the forest's performance before and after selection."""
    spark = balanced_examples.rows.sparkSession
    reduced_examples = balanced_examples.select_features(rfe_result.selected)
    refitted_forest = fit_random_forest(reduced_examples.training, config.forest)
    return {
        "first_forest_confusion": held_out_confusion(
            baseline_forest.predict(balanced_examples.vectors())
        ),
        "top_features": top_features(
            feature_importances(spark, baseline_forest, balanced_examples.encoder.names)
        ),
        "feature_selection": rfe_result.report(spark),
        "selected_forest_confusion": held_out_confusion(
            refitted_forest.predict(reduced_examples.vectors())
        ),
    }


def _balanced_sample(examples: Examples) -> Examples:
    """Undersample to the same number of encounters per split and label, giving a 50/50 train/test split."""
    stratified_df = examples.rows.withColumn(
        "cell", F.concat_ws(":", "split_name", "label")
    )
    return examples.with_rows(
        materialize(undersample(stratified_df, KEY, "cell").drop("cell"), "balanced")
    )

"""Preprocessing queries and model experiments on the ``hospital_encounters`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.models import forest as forests
from tallyloom.models.elimination import recursive_feature_elimination
from tallyloom.models.examples import Examples
from tallyloom.models.studies import ForestStudy
from tallyloom.models.tuning import grid_search
from tallyloom.operators import cleaning, indicators, sampling
from tallyloom.operators.evaluation import held_out_confusion
from tallyloom.operators.features import FeatureEncoder
from tallyloom.operators.frequencies import balanced_class_weights, frequency_encode
from tallyloom.plans.scratch import scratch_path
from tallyloom.readmission import encounters
from tallyloom.readmission.encounters import (
    ENCOUNTER_CSV,
    ENCOUNTER_LINES,
    ENCOUNTERS,
    FEATURE_COLUMNS,
    KEY,
)
from tallyloom.readmission.job import TEST_SHARE
from tallyloom.readmission.model import (
    ReadmissionModel,
    encode_encounters,
    flag_readmission,
)
from tallyloom.readmission.one_hot import unpivot_active_indicators, store_one_hot
from tallyloom.sources.csv_exports import ParsedLines, data_lines, parse_lines

TRIAL_SAMPLE_SIZE = 5_000


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per column and flag columns that are more than 50% missing."""
    encounters_df = ENCOUNTERS.read(spark, data_dir)
    return cleaning.missing_profile(
        encounters_df, encounters.SPARSE_TOKENS, encounters.MAX_MISSING_SHARE
    )


def clean_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, labeled encounters. Dropped columns are filled with nulls to keep the schema stable."""
    cleaned = encounters.clean_encounters(ENCOUNTERS.read(spark, data_dir))
    select_exprs = [
        (
            f"CAST(NULL AS {sql_type}) AS {name}"
            if name in cleaned.removed_columns
            else name
        )
        for name, sql_type in ENCOUNTERS.columns.items()
        if name not in ("patient_nbr", "readmitted")
    ]
    return cleaned.rows.selectExpr(*select_exprs, "label")


def diagnosis_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode the three diagnosis codes of each encounter."""
    diagnoses_df = encounters.with_missing_as_null(
        ENCOUNTERS.read(spark, data_dir).select(KEY, *FEATURE_COLUMNS.codes)
    )
    return frequency_encode(
        diagnoses_df, FEATURE_COLUMNS.codes, FEATURE_COLUMNS.share_suffix
    )


def indicator_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered one-hot vocabulary of the categorical columns, with a row count per indicator."""
    encounters_df = encounters.with_missing_as_null(ENCOUNTERS.read(spark, data_dir))
    return indicators.indicator_vocabulary(encounters_df, FEATURE_COLUMNS.categories)


def stored_indicators(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Write the one-hot encoded encounters (to a scratch path by default) and return the active indicators."""
    output_uri = output_uri or scratch_path(spark, "one-hot")
    return unpivot_active_indicators(
        *store_one_hot(ENCOUNTERS.read(spark, data_dir), output_uri)
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the feature matrix used to train the random forests."""
    cleaned = encounters.clean_encounters(ENCOUNTERS.read(spark, data_dir))
    encoder = FeatureEncoder.fit(
        cleaned.rows, FEATURE_COLUMNS.without(cleaned.removed_columns)
    )
    entries_df = encoder.nonzero_entries(cleaned.rows, [KEY, "label"])
    return entries_df.select(
        KEY, "feature_position", "feature_name", "feature_value", "label"
    )


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the encounters selected by class-balanced undersampling."""
    return sampling.mark_undersample(_labels(spark, data_dir), KEY, "label")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each encounter to one of five stratified cross-validation folds."""
    return sampling.stratified_folds(_labels(spark, data_dir), KEY, "label")


def trial_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample exactly 5,000 encounters for a trial run."""
    encounters_df = ENCOUNTERS.read(spark, data_dir).select(
        KEY, "patient_nbr", "readmitted"
    )
    return sampling.sample_n(encounters_df, KEY, TRIAL_SAMPLE_SIZE)


def balanced_forest(
    spark: SparkSession, data_dir: str, config: ForestStudy = ForestStudy()
) -> DataFrame:
    """Score all cleaned encounters with a random forest trained on half of a class-balanced sample."""
    examples = _load_examples(spark, data_dir).with_balanced_halves()
    predictions_df = forests.fit_random_forest(
        examples.training, config.forest
    ).predict(examples.vectors())
    held_out_confusion(predictions_df).show()
    return predictions_df


def weighted_forest(
    spark: SparkSession, data_dir: str, config: ForestStudy = ForestStudy()
) -> DataFrame:
    """Classify all cleaned encounters with a class-weighted random forest trained on a random 50% split."""
    examples = _load_examples(spark, data_dir).with_test_split(TEST_SHARE)
    train_df = balanced_class_weights(examples.training.rows, "label")
    forest = forests.fit_random_forest(examples.with_rows(train_df), config.forest)
    combined_df = train_df.unionByName(examples.held_out.rows, allowMissingColumns=True)
    scored_df = forest.score(examples.with_rows(combined_df).vectors())
    return scored_df.withColumn("predicted", flag_readmission(F.col("probability")))


def feature_importances(
    spark: SparkSession, data_dir: str, config: ForestStudy = ForestStudy()
) -> DataFrame:
    """Return the feature importances of a random forest trained on half of a class-balanced sample."""
    train_set = _load_examples(spark, data_dir).with_balanced_halves().training
    return forests.feature_importances(
        spark,
        forests.fit_random_forest(train_set, config.forest),
        train_set.encoder.names,
    )


def top_features(
    spark: SparkSession, data_dir: str, config: ForestStudy = ForestStudy()
) -> DataFrame:
    """Return the top 20 features, ranked by :func:`feature_importances`."""
    return forests.top_features(feature_importances(spark, data_dir, config))


def feature_elimination(
    spark: SparkSession, data_dir: str, config: ForestStudy = ForestStudy()
) -> DataFrame:
    """Report which features recursive feature elimination selects on half of a class-balanced sample."""
    train_set = _load_examples(spark, data_dir).with_balanced_halves().training
    return recursive_feature_elimination(
        train_set, config.elimination, config.fits_at_once
    ).report(spark)


def tuned_settings(
    spark: SparkSession,
    data_dir: str,
    config: ForestStudy = ForestStudy(),
    model_uri: str | None = None,
) -> DataFrame:
    """Run a grid search and report five-fold cross-validated recall for each hyperparameter combination.

    The best model is refitted on all cleaned encounters and saved to ``model_uri`` (a scratch path by default).
    """
    examples = _load_examples(spark, data_dir)
    search = grid_search(examples, config.grid, fits_at_once=config.fits_at_once)
    model = ReadmissionModel(
        examples.encoder, forests.fit_weighted_random_forest(examples, search.best)
    )
    model.save(spark, model_uri or scratch_path(spark, "readmission-model"))
    return search.report(spark)


def export_scores(
    spark: SparkSession, data_dir: str, config: ForestStudy = ForestStudy()
) -> DataFrame:
    """Score the newer export in ``encounter_csv_lines`` with a random forest trained on all cleaned encounters."""
    examples = _load_examples(spark, data_dir)
    model = ReadmissionModel(
        examples.encoder, forests.fit_weighted_random_forest(examples, config.forest)
    )
    export_df = _load_scoring_export(spark, data_dir).set_rejected_aside()
    return model.score(export_df.select("*", encounters.label()), [KEY, "label"])


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines in ``encounter_csv_lines`` with their file name and rejection reason."""
    return _load_scoring_export(spark, data_dir).rejected


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ENCOUNTERS.read(spark, data_dir).select(KEY, encounters.label())


def _load_examples(spark: SparkSession, data_dir: str) -> Examples:
    return encode_encounters(
        encounters.clean_encounters(ENCOUNTERS.read(spark, data_dir))
    )


def _load_scoring_export(spark: SparkSession, data_dir: str) -> ParsedLines:
    return parse_lines(data_lines(ENCOUNTER_LINES.read(spark, data_dir)), ENCOUNTER_CSV)

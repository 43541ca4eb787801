import pandas as pd
import pytest

from tallyloom.models.elimination import EliminationSettings
from tallyloom.models.forest import ForestSettings
from tallyloom.models.studies import ForestStudy
from tallyloom.models.tuning import build_settings_grid
from tallyloom.operators.indicators import one_hot_encode
from tallyloom.readmission import queries, sql
from tallyloom.readmission.encounters import CATEGORICAL_COLUMNS, ENCOUNTERS
from tallyloom.readmission.job import score_encounter_export, train_readmission_model
from tallyloom.readmission.model import ReadmissionModel
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    read_report,
    read_table,
    compute_roc_auc,
    run_sql,
    write_table,
)

SMALL_FOREST_STUDY = ForestStudy(
    forest=ForestSettings(trees=20, max_depth=5),
    elimination=EliminationSettings(
        ForestSettings(trees=20, max_depth=3), drop_share=0.95, fine_from=0, folds=2
    ),
    grid=build_settings_grid(
        ForestSettings(trees=5),
        max_depths=(2, 4),
        min_split_rows=(5, 10),
        min_leaf_rows=(1,),
    ),
)

TABLE_QUERIES = {
    queries.missing_profile: sql.MISSING_PROFILE,
    queries.clean_encounters: sql.CLEAN_ENCOUNTERS,
    queries.diagnosis_frequencies: sql.DIAGNOSIS_FREQUENCIES,
    queries.indicator_vocabulary: sql.INDICATOR_VOCABULARY,
    queries.feature_matrix: sql.FEATURE_MATRIX,
}
QUERIES = TABLE_QUERIES | {queries.rejected_lines: sql.REJECTED_LINES}


def make_encounter(encounter_id, **overrides):
    """Build a synthetic encounter record with optional column overrides."""
    defaults = {
        name: "x" if sql_type == "string" else 1
        for name, sql_type in ENCOUNTERS.columns.items()
    }
    return defaults | {"encounter_id": encounter_id} | overrides


EDGE_CASES = {
    "no encounters": [],
    "odd values": [
        make_encounter(
            1,
            readmitted="<30",
            race="",
            diag_1="012",
            admission_type_id=11,
            glyburide="metformin_x",
        ),
        make_encounter(
            2,
            readmitted="",
            race="X",
            diag_1="12",
            admission_type_id=2,
            num_procedures=0,
        ),
        make_encounter(3, race="it's `x`.", diag_1="12", a1cresult="None"),
        make_encounter(4, weight="?"),
        make_encounter(5, readmitted=None),
    ],
    "sparse features and outcome": [
        make_encounter(1, readmitted="<30"),
        make_encounter(
            2,
            readmitted="?",
            num_procedures=None,
            race="?",
            diag_1="",
            diag_2="",
            diag_3="",
        ),
        make_encounter(
            3,
            readmitted=None,
            num_procedures=None,
            race=None,
            diag_1="?",
            diag_2="",
            diag_3="",
        ),
    ],
}


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), QUERIES[query], data_dir)


@pytest.mark.parametrize("case", EDGE_CASES)
@pytest.mark.parametrize("query", TABLE_QUERIES)
def test_query_matches_sql_on_edge_cases(spark, tmp_path, query, case):
    input_dir = write_table(tmp_path, ENCOUNTERS, EDGE_CASES[case])
    assert_matches_sql(query(spark, input_dir), QUERIES[query], input_dir)


def test_samples_cover_all_encounters(spark, tiny_dir):
    encounters = read_table(tiny_dir, "hospital_encounters")
    positive_count = (encounters.readmitted == "<30").sum()
    undersampled = queries.undersample(spark, tiny_dir).toPandas()
    folds = queries.stratified_folds(spark, tiny_dir).toPandas()
    sample = queries.trial_sample(spark, tiny_dir).toPandas()
    for result in (undersampled, folds, sample):
        assert sorted(result.encounter_id) == sorted(encounters.encounter_id)
    assert undersampled[undersampled.is_kept].label.value_counts().to_dict() == {
        0: positive_count,
        1: positive_count,
    }
    assert set(folds[folds.label == 1].fold_no.value_counts()) <= {
        positive_count // 5,
        positive_count // 5 + 1,
    }


def test_trial_sample_selects_5000_rows_in_one_pass(spark, data_root):
    sample_df = queries.trial_sample(spark, str(data_root / "sf0.1"))
    assert "TakeOrderedAndProject" in get_physical_plan(
        sample_df
    ) and "Exchange" not in get_physical_plan(sample_df)
    sample = sample_df.toPandas()
    all_ids = read_table(data_root / "sf0.1", "hospital_encounters").encounter_id
    assert sorted(sample.draw_no) == list(
        range(1, 5001)
    ) and sample.encounter_id.nunique() == 5000 < len(all_ids)
    assert (sample.encounter_id < all_ids.median()).mean() == pytest.approx(
        0.5, abs=0.03
    )


def test_one_hot_encoding_creates_unique_column_per_category_on_large_table(
    spark, data_root
):
    encoded_df = one_hot_encode(
        ENCOUNTERS.read(spark, str(data_root / "sf0.1")), CATEGORICAL_COLUMNS
    )
    category_count = (
        read_table(data_root / "sf0.1", "hospital_encounters")[
            list(CATEGORICAL_COLUMNS)
        ]
        .nunique()
        .sum()
    )
    assert (
        len({name.lower() for name in encoded_df.columns})
        == len(encoded_df.first())
        == 15 + category_count
    )


@pytest.mark.parametrize("case", ["no encounters", "odd values", "supplied"])
def test_stored_indicators_match_sql_and_can_be_selected_by_name(
    spark, tiny_dir, tmp_path, case
):
    input_dir = (
        write_table(tmp_path, ENCOUNTERS, EDGE_CASES[case])
        if case in EDGE_CASES
        else tiny_dir
    )
    indicators_df = queries.stored_indicators(spark, input_dir, str(tmp_path / "out"))
    assert_matches_sql(
        indicators_df.drop("stored_name"), sql.ACTIVE_INDICATORS, input_dir
    )
    wide_table = pd.read_parquet(tmp_path / "out/encounters").set_index("encounter_id")
    assert all(
        wide_table.at[row.encounter_id, row.stored_name] == 1
        for row in indicators_df.collect()
    )


@pytest.fixture(scope="module")
def clean(small_dir):
    return (
        run_sql(sql.CLEAN_ENCOUNTERS, small_dir).to_pandas().set_index("encounter_id")
    )


def assert_prediction_quality(predictions, clean_encounters):
    assert (
        predictions.set_index("encounter_id").label.to_dict()
        == clean_encounters.label.to_dict()
    )
    assert (
        len(predictions) == len(clean_encounters)
        and predictions.probability.between(0, 1).all()
    )
    held_out = predictions[predictions.split_name == "test"]
    assert compute_roc_auc(held_out.label, held_out.probability) > 0.7


def test_balanced_forest(spark, small_dir, clean):
    predictions = queries.balanced_forest(spark, small_dir).toPandas()
    assert_prediction_quality(predictions, clean)
    assert (
        predictions.split_name.value_counts()[["train", "test"]].tolist()
        == [clean.label.sum()] * 2
    )
    assert (predictions.predicted == (predictions.probability > 0.5)).all()


def test_weighted_forest(spark, small_dir, clean):
    predictions = queries.weighted_forest(spark, small_dir).toPandas()
    assert_prediction_quality(predictions, clean)
    assert (predictions.class_weight.isna() == (predictions.split_name == "test")).all()
    assert predictions.groupby("label").class_weight.sum().tolist() == pytest.approx(
        [len(clean) // 2 / 2] * 2
    )
    assert (predictions.predicted == (predictions.probability >= 0.4)).all()


def test_number_inpatient_is_a_top_feature_and_retained_by_elimination(
    spark, small_dir
):
    importances = queries.feature_importances(spark, small_dir).toPandas()
    selection = queries.feature_elimination(spark, small_dir).toPandas()
    assert importances.importance.sum() == pytest.approx(1)
    assert (
        "number_inpatient" in importances.nlargest(3, "importance").feature_name.values
    )
    assert selection.feature_name.tolist() == importances.feature_name.tolist()
    assert "number_inpatient" in selection[selection.is_selected].feature_name.values
    assert (selection[selection.is_selected].cv_recall > 0.55).all()


def test_top_features_are_ranked(spark, tiny_dir):
    top_features = queries.top_features(spark, tiny_dir, SMALL_FOREST_STUDY).toPandas()
    assert (
        top_features.feature_rank.tolist() == list(range(1, 21))
        and top_features.importance.is_monotonic_decreasing
    )


def test_default_grid_search_evaluates_27_combinations_with_varying_recall(
    spark, small_dir
):
    report = queries.tuned_settings(spark, small_dir).toPandas()
    assert (
        len(report.drop_duplicates(["max_depth", "min_split_rows", "min_leaf_rows"]))
        == len(report)
        == 27
    )
    assert (
        report.is_best.sum() == 1
        and report[report.is_best].mean_recall.item() == report.mean_recall.max() > 0.15
    )
    assert report.mean_recall.nunique() > 9


def test_tuning_saves_the_refitted_best_forest(spark, tiny_dir, tmp_path):
    report_df = queries.tuned_settings(
        spark, tiny_dir, SMALL_FOREST_STUDY, str(tmp_path)
    )
    (best_settings,) = report_df.where("is_best").collect()
    model = ReadmissionModel.load(spark, str(tmp_path))
    assert model.forest.model.getOrDefault("maxDepth") == best_settings.max_depth

    new_encounters = [
        make_encounter(1),
        make_encounter(2, weight="?", readmitted=None),
        make_encounter(3, race="?"),
        make_encounter(4, diag_1=None),
    ]
    encounters_df = ENCOUNTERS.read(
        spark, write_table(tmp_path, ENCOUNTERS, new_encounters)
    )
    complete_row, features_only_row, *incomplete_rows = sorted(
        model.score(encounters_df).collect()
    )
    assert complete_row.is_scored and complete_row[1:] == features_only_row[1:]
    assert [row[1:] for row in incomplete_rows] == [(False, None, None)] * 2


def test_new_export_is_scored(spark, small_dir):
    scores = queries.export_scores(spark, small_dir).toPandas()
    lines = read_table(small_dir, "encounter_csv_lines").query(
        "line_no > 1 and line_text != ''"
    )
    assert len(scores) == len(lines) - len(run_sql(sql.REJECTED_LINES, small_dir))
    assert (scores.probability.notna() == scores.is_scored).all()
    scored = scores[scores.is_scored]
    assert compute_roc_auc(scored.label, scored.probability) > 0.7


def test_job_trains_and_scores_published_export_end_to_end(
    spark, small_dir, clean, tmp_path
):
    """The published export's column names and order differ from the table schema."""
    export = read_table(small_dir, "hospital_encounters").convert_dtypes().iloc[:, ::-1]
    column_mapping = {
        "a1cresult": "A1Cresult",
        "glyburide_metformin": "glyburide-metformin",
        "med_change": "change",
    }
    input_path = tmp_path / "encounters.csv"
    output_dir = tmp_path / "out"
    input_path.write_text(
        export.rename(columns=column_mapping).to_csv(index=False, na_rep="?")
        + "a made-up bad line\n"
    )

    predictions = train_readmission_model(
        spark, str(input_path), str(output_dir), SMALL_FOREST_STUDY
    ).toPandas()
    assert_prediction_quality(predictions, clean)
    held_out = predictions[predictions.split_name == "test"]
    assert len(held_out) == (len(clean) + 1) // 2
    confusion_counts = read_report(output_dir / "test_confusion").row_count
    assert (
        confusion_counts.tolist()
        == pd.crosstab(held_out.label, held_out.predicted).to_numpy().ravel().tolist()
    )
    for name in ("first_forest_confusion", "selected_forest_confusion"):
        assert (
            read_report(output_dir / name).groupby("actual").row_count.sum().nunique()
            == 1
        )
    assert read_report(output_dir / "removed_columns").column_name.tolist() == [
        "weight"
    ]
    assert read_report(output_dir / "rejected_lines").line_text.tolist() == [
        "a made-up bad line"
    ]
    assert read_report(output_dir / "top_features").feature_rank.tolist() == list(
        range(1, 21)
    )
    assert read_report(output_dir / "grid_search").is_best.sum() == 1
    assert read_report(output_dir / "feature_selection").is_selected.any()

    scores = score_encounter_export(
        spark, str(input_path), str(tmp_path / "scored"), str(output_dir / "model")
    ).toPandas()
    merged = predictions.merge(scores, on="encounter_id")
    assert (
        len(scores) == len(export)
        and (merged.probability_x == merged.probability_y).all()
    )


def test_job_uses_preselected_features_and_reads_multiline_csv(
    spark, tiny_dir, tmp_path
):
    input_path = tmp_path / "encounters.csv"
    feature_names = ["number_inpatient", "gender_Female", "diag_1_freq"]
    export = read_table(tiny_dir, "hospital_encounters").convert_dtypes()
    export.replace({"examide": {"No": "two\nlines"}}).to_csv(
        input_path, index=False, na_rep="?"
    )
    predictions_df = train_readmission_model(
        spark,
        str(input_path),
        str(tmp_path),
        SMALL_FOREST_STUDY,
        feature_names,
        multi_line=True,
    )
    assert predictions_df.count() == len(run_sql(sql.CLEAN_ENCOUNTERS, tiny_dir))
    assert (
        ReadmissionModel.load(spark, str(tmp_path / "model")).encoder.names
        == feature_names
    )
    assert not (tmp_path / "feature_selection").exists()

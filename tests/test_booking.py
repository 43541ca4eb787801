import math

import pytest
from pyspark.sql import functions as F

from tallyloom.booking import queries, sql, streams
from tallyloom.booking.job import score_search_export, train_booking_model
from tallyloom.booking.model import BookingModel
from tallyloom.booking.searches import SEARCHES
from tallyloom.plans import lookup
from tests.support import (
    NAN,
    assert_matches_sql,
    get_physical_plan,
    read_report,
    read_table,
    compute_roc_auc,
    collect_sorted_rows,
    run_sql,
    write_table,
)

TABLE_QUERIES = {
    queries.missing_profile: sql.MISSING_PROFILE,
    queries.clean_searches: sql.CLEAN_SEARCHES,
    queries.malformed_dates: sql.MALFORMED_DATES,
    queries.value_frequencies: sql.VALUE_FREQUENCIES,
    queries.one_hot_encoding: sql.ONE_HOT_ENCODING,
    queries.selected_features: sql.SELECTED_FEATURE_VALUES,
    queries.later_searches_encoded: sql.LATER_SEARCHES_ENCODED,
    queries.class_weights: sql.CLASS_WEIGHTS,
}
QUERIES = TABLE_QUERIES | {
    queries.export_types: sql.EXPORT_TYPES,
    queries.rejected_lines: sql.REJECTED_LINES,
}


def search(row_id, **overrides):
    """Build a synthetic search record from default values and ``overrides``."""
    defaults = {
        name: "2024-12-31" if sql_type == "string" else 1
        for name, sql_type in SEARCHES.columns.items()
    }
    return defaults | {"row_id": row_id} | overrides


EDGE_CASES = {
    "no searches": [],
    "only later searches": [search(1), search(2, is_booking=2)],
    "odd values": [
        search(
            1,
            date_time="2024-06-30 23:59:59",
            site_name=11,
            orig_destination_distance=1.0,
        ),
        search(
            2,
            date_time="2023-01-01T",
            site_name=2,
            orig_destination_distance=3.0,
            is_booking=0,
        ),
        search(
            3,
            date_time="2024-07-01 00:00:00",
            site_name=8,
            hotel_market=-5,
            srch_co="2025-01-01",
        ),
        search(4, orig_destination_distance=NAN),
        search(5, user_id=None, channel=None),
        search(6, srch_ci="2023-02-29", is_booking=None),
        search(7, srch_co="NA"),
    ],
}


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_sql_and_stays_in_the_jvm(spark, data_dir, query):
    result_df = query(spark, data_dir)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "InArrow", "NestedLoop", "Cartesian", "Window")
    )
    assert_matches_sql(result_df, QUERIES[query], data_dir)


@pytest.mark.parametrize("case", EDGE_CASES)
@pytest.mark.parametrize("query", TABLE_QUERIES)
def test_query_matches_sql_on_edge_cases(spark, tmp_path, query, case):
    input_dir = write_table(tmp_path, SEARCHES, EDGE_CASES[case])
    assert_matches_sql(query(spark, input_dir), QUERIES[query], input_dir)


def test_cardinality_and_frequency_estimates_are_within_tolerance(spark, data_dir):
    searches = read_table(data_dir, "hotel_searches").set_index("row_id")
    cardinalities = collect_sorted_rows(queries.code_cardinalities(spark, data_dir))
    assert len(cardinalities) == 13
    for name, count, estimate in cardinalities:
        assert (count, estimate) == (
            searches[name].count(),
            pytest.approx(searches[name].nunique(), rel=0.05),
        )
    estimates = (
        queries.sketched_frequencies(spark, data_dir)
        .toPandas()
        .set_index("row_id")
        .loc[searches.index]
    )
    for name in queries.HIGH_CARDINALITY_COLUMNS:
        frequencies = searches[name].map(searches[name].value_counts(normalize=True))
        assert estimates[f"{name}_encoded"].tolist() == pytest.approx(
            frequencies.tolist(), abs=0.001, nan_ok=True
        )


def test_split_holds_out_30_percent_of_searches(spark, data_dir):
    split = queries.train_test_split(spark, data_dir).toPandas()
    assert len(split) == len(read_table(data_dir, "hotel_searches"))
    assert (split.split_name == "test").sum() == math.ceil(3 * len(split) / 10)


def test_session_event_count_is_a_top_feature(spark, small_dir):
    top_features = queries.top_features(spark, small_dir).toPandas()
    assert (
        top_features.feature_rank.tolist() == list(range(1, 21))
        and top_features.importance.is_monotonic_decreasing
    )
    assert "cnt" in top_features.feature_name[:3].values


def test_feature_elimination_selects_session_event_count(spark, small_dir):
    selected = (
        queries.feature_elimination(spark, small_dir).where("is_selected").toPandas()
    )
    assert "cnt" in selected.feature_name.values and (selected.cv_recall > 0.6).all()
    assert (selected.set_size == len(selected)).all()


def test_network_improves_over_forty_epochs(spark, small_dir, tmp_path):
    history = (
        queries.training_history(spark, small_dir, str(tmp_path))
        .toPandas()
        .sort_values("round_no")
    )
    clean_row_count = len(run_sql(sql.CLEAN_SEARCHES, small_dir))
    assert history.round_no.tolist() == list(range(1, 41))
    assert (
        history.train_rows == clean_row_count - math.ceil(3 * clean_row_count / 10)
    ).all()
    assert (
        history.loss.iloc[-1] < min(history.loss.iloc[0], 0.6)
        and history.recall.iloc[-1] > 0.6
    )
    assert BookingModel.load(spark, str(tmp_path)).network.widths == [
        40,
        32,
        128,
        64,
        2,
    ]


def test_scores_new_export(spark, small_dir):
    scores = queries.export_scores(spark, small_dir).toPandas()
    lines = read_table(small_dir, "search_csv_lines").query(
        "line_no > 1 and line_text != ''"
    )
    assert len(scores) == len(lines) - len(run_sql(sql.REJECTED_LINES, small_dir))
    assert (scores.probability.notna() == scores.is_scored).all()
    scored = scores[scores.is_scored]
    assert compute_roc_auc(scored.is_booking, scored.probability) > 0.68


@pytest.fixture(scope="module")
def job_folder(spark, small_dir, tmp_path_factory):
    job_dir = tmp_path_factory.mktemp("booking")
    export = (
        read_table(small_dir, "hotel_searches")
        .convert_dtypes()
        .rename(columns={"row_id": ""})
    )
    export.to_csv(job_dir / "searches.csv", index=False, na_rep="#N/A")
    train_booking_model(
        spark, str(job_dir / "searches.csv"), str(job_dir), multi_line=True
    )
    return job_dir


def test_job_trains_model_and_writes_reports(spark, small_dir, job_folder):
    predictions = spark.read.parquet(str(job_folder / "predictions")).toPandas()
    held_out = predictions[predictions.split_name == "test"]
    assert sorted(predictions.row_id) == sorted(
        run_sql(sql.CLEAN_SEARCHES, small_dir)["row_id"].to_pylist()
    )
    assert compute_roc_auc(held_out.label, held_out.probability) > 0.7
    assert (predictions.predicted == (predictions.probability > 0.5)).all()
    assert read_report(job_folder / "test_confusion").row_count.sum() == math.ceil(
        3 * len(predictions) / 10
    )
    expected_row_counts = {
        "missing_profile": 25,
        "forest_confusion": 4,
        "top_features": 20,
        "rejected_lines": 0,
    }
    assert {
        name: len(read_report(job_folder / name)) for name in expected_row_counts
    } == expected_row_counts
    assert len(read_report(job_folder / "malformed_dates")) > 0


def test_saved_model_reproduces_training_job_probabilities(spark, job_folder, tmp_path):
    scores_df = score_search_export(
        spark,
        str(job_folder / "searches.csv"),
        str(tmp_path),
        str(job_folder / "model"),
    )
    predictions_df = spark.read.parquet(str(job_folder / "predictions")).select(
        "row_id", "probability"
    )
    assert collect_sorted_rows(
        scores_df.join(predictions_df, "row_id", "semi").select(predictions_df.columns)
    ) == collect_sorted_rows(predictions_df)


@pytest.mark.parametrize("broadcast_rows", [100_000, 300])
def test_streaming_scores_match_batch_scores_after_restart(
    spark, tiny_dir, job_folder, tmp_path, monkeypatch, broadcast_rows
):
    model_uri = str(job_folder / "model")
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "store")
    searches_df = SEARCHES.read(spark, tiny_dir)
    unlabelled_df = searches_df.withColumn("is_booking", F.lit(None))
    expected = collect_sorted_rows(
        BookingModel.load(spark, model_uri).score(unlabelled_df)
    )

    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", broadcast_rows)
    for predicate in ("row_id % 2 = 0", "row_id % 2 = 1"):
        searches_df.where(predicate).write.mode("append").parquet(input_dir)
        streams.follow_scores(
            SEARCHES.read_stream(spark, input_dir), model_uri, output_dir
        ).awaitTermination()
    assert collect_sorted_rows(streams.read_scores(spark, output_dir)) == expected

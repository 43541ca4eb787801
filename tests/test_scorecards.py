import pytest

from tallyloom.scorecards import binary, runs, sql
from tests.support import (
    INFINITY,
    NAN,
    assert_matches_sql,
    read_table,
    collect_sorted_rows,
    write_table,
)

QUERIES = {
    binary.decisions: sql.PREDICTIONS,
    binary.confusion_matrices: sql.BINARY_CONFUSION_MATRICES,
    binary.model_metrics: sql.BINARY_MODEL_METRICS,
    binary.threshold_tradeoffs: sql.THRESHOLD_TRADEOFFS,
    runs.decoded_classes: sql.DECODED_CLASSES,
    runs.confusion_matrices: sql.RUN_CONFUSION_MATRICES,
    runs.final_metrics: sql.FINAL_METRICS,
    runs.learning_curves: sql.LEARNING_CURVES,
    runs.best_epochs: sql.BEST_EPOCHS,
}

FIRST_CLASS_PROBABILITIES = [1.0, 0.0, 0.0, 0.0]


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    logs_dir = tmp_path_factory.mktemp("logs")
    score_rows = [
        ("readmission", 1, 0.4),
        ("readmission", 2, 0.9),
        ("Readmission", 1, 0.4),
        ("booking", 0, 0.5),
        ("booking", 0, 1.0),
        ("booking", 0, -0.2),
        ("booking", None, 0.7),
        ("wild", 1, INFINITY),
        ("unusable", 1, NAN),
        ("unusable", 1, None),
    ]
    epoch_rows = [
        (1, 1, "test", FIRST_CLASS_PROBABILITIES, [0.1, 0.4, 0.4, 0.1]),
        (1, 2, "val", FIRST_CLASS_PROBABILITIES, [0.5, 0.5, 0.0, 0.0]),
        (1, 2, "Val", [0.0] * 4, [0.6, 0.6, 0.0, 0.0]),
        (1, 3, "val", FIRST_CLASS_PROBABILITIES, [NAN, 0.5, 0.0, 0.0]),
        (1, 3, "test", FIRST_CLASS_PROBABILITIES, [1.0, 0.0, 0.0]),
        (2, 1, "val", [1.0, None, 0.0, 0.0], FIRST_CLASS_PROBABILITIES),
        (2, 1, "val", None, FIRST_CLASS_PROBABILITIES),
    ]
    score_columns = ("score_id", "model_version", "model_name", "actual", "probability")
    epoch_columns = (
        "sample_no",
        "run_id",
        "epoch_no",
        "split_name",
        "truth",
        "probabilities",
    )
    write_table(
        logs_dir,
        binary.BINARY_SCORES,
        [
            dict(zip(score_columns, (score_id, 1, *row)))
            for score_id, row in enumerate(score_rows)
        ],
    )
    return write_table(
        logs_dir,
        runs.EPOCH_SCORES,
        [dict(zip(epoch_columns, (0, *row))) for row in epoch_rows * 2],
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), QUERIES[query], data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_sql_on_edge_cases(spark, edge_dir, query):
    assert_matches_sql(query(spark, edge_dir), QUERIES[query], edge_dir)


def test_thresholds_achieve_target_recall(spark, data_dir):
    scores = read_table(data_dir, "binary_scores").dropna(subset="probability")
    positives_by_model = (
        scores[scores.actual == 1].groupby(list(binary.MODEL)).probability
    )
    rows = collect_sorted_rows(binary.recall_thresholds(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (*model_key, recall_pct)
        for model_key, _ in positives_by_model
        for recall_pct in (50, 80, 90, 95)
    ]
    for name, version, recall_pct, positive_count, threshold in rows:
        positive_scores = positives_by_model.get_group((name, version))
        assert (
            positive_count == len(positive_scores)
            and threshold in positive_scores.values
        )
        assert (positive_scores >= threshold).mean() >= recall_pct / 100 - 0.01
        assert (positive_scores > threshold).mean() <= recall_pct / 100 + 0.01

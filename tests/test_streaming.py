from pathlib import Path

import pytest

from tallyloom.booking import queries as booking
from tallyloom.booking import streams as booking_streams
from tallyloom.booking.searches import SEARCHES
from tallyloom.scorecards import binary
from tallyloom.sources.tables import create_small_dataframe
from tallyloom.streaming import running_totals
from tallyloom.streaming.running_totals import RunningTotals
from tallyloom.taxi import streams as taxi_streams
from tallyloom.taxi.reports import DAY_HOUR, REVENUE_COMPONENTS, ROUTES
from tallyloom.taxi.trips import TRIPS, with_pickup_hour
from tests.support import assert_same_rows, collect_sorted_rows


def run_stream_with_failure(spark, data_dir, table, start_stream, work_dir):
    """Stream the table in three micro-batches, simulating a failure between the second's write and its commit."""
    input_path = str(work_dir / "inbox")
    store_path = str(work_dir / "store")
    source_df = table.read(spark, data_dir)
    initial_df, incremental_df = source_df.randomSplit([2.0, 1.0], seed=1)
    initial_df.repartition(2).write.parquet(input_path)
    start_stream(
        table.read_stream(spark, input_path, files_per_batch=1), store_path
    ).awaitTermination()
    for commit_file in Path(store_path, "checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    incremental_df.coalesce(1).write.mode("append").parquet(input_path)
    query = start_stream(
        table.read_stream(spark, input_path, files_per_batch=1), store_path
    )
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [1, 2]
    return store_path


@pytest.mark.parametrize(
    "report", [DAY_HOUR, ROUTES, REVENUE_COMPONENTS], ids=lambda report: report.name
)
def test_streaming_trip_report_matches_batch(spark, tiny_dir, tmp_path, report):
    def start_stream(trips_df, store_path):
        return taxi_streams.start_report_stream(trips_df, report, store_path)

    store_path = run_stream_with_failure(spark, tiny_dir, TRIPS, start_stream, tmp_path)
    batch_df = report.totals.compute(with_pickup_hour(TRIPS.read(spark, tiny_dir)))
    assert_same_rows(
        taxi_streams.read_current_report(spark, report, store_path).toArrow(),
        batch_df.toArrow(),
    )


def test_streaming_frequencies_match_batch(spark, tiny_dir, tmp_path):
    store_path = run_stream_with_failure(
        spark, tiny_dir, SEARCHES, booking_streams.follow_frequencies, tmp_path
    )
    streamed_df = booking_streams.current_frequencies(spark, store_path)
    assert_same_rows(
        streamed_df.toArrow(), booking.value_frequencies(spark, tiny_dir).toArrow()
    )


def test_daily_confusion_matrices_sum_to_overall_counts(spark, tiny_dir, tmp_path):
    store_path = run_stream_with_failure(
        spark, tiny_dir, binary.BINARY_SCORES, binary.follow_daily_confusion, tmp_path
    )
    daily_pdf = binary.current_daily_confusion(spark, store_path).toPandas()
    count_columns = [
        "true_negatives",
        "false_positives",
        "false_negatives",
        "true_positives",
    ]
    overall_counts = [
        count
        for *_, count in collect_sorted_rows(binary.confusion_matrices(spark, tiny_dir))
    ]
    assert (
        daily_pdf.groupby(list(binary.MODEL))[count_columns]
        .sum()
        .to_numpy()
        .ravel()
        .tolist()
        == overall_counts
    )
    assert (
        daily_pdf.recall
        == daily_pdf.eval("true_positives / (true_positives + false_negatives)").fillna(
            0
        )
    ).all()


def test_snapshots_limit_files_scanned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(running_totals, "BATCHES_PER_SNAPSHOT", 2)
    totals = RunningTotals(spark, str(tmp_path), ["key"])
    expected = {}
    for batch in [{"a": 1, None: 1}, {"a": 5}, {"b": 2}, {"a": 3}, {None: 4}]:
        totals.store(
            create_small_dataframe(
                spark, batch.items(), "key string, total int"
            ).coalesce(1)
        )
        expected |= batch
        assert dict(totals.read().collect()) == expected
        assert len(totals.read().inputFiles()) <= 2


def test_only_snapshots_from_current_run_expire(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(running_totals, "BATCHES_PER_SNAPSHOT", 1)
    for num_batches in (1, 4):
        totals = RunningTotals(spark, str(tmp_path), ["key"])
        for total in range(num_batches):
            totals.store(
                create_small_dataframe(
                    spark, [(num_batches, total)], "key int, total int"
                )
            )
    assert collect_sorted_rows(totals.read()) == [(1, 0), (4, 3)]
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "version=1",
        "version=4",
        "version=5",
    ]

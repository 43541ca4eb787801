from unittest.mock import patch

import pytest

from tallyloom.cli import JOBS, parse_arguments
from tallyloom.taxi.reports import VENDOR
from tallyloom.taxi.streams import read_current_report
from tallyloom.taxi.trips import TRIPS
from tests.support import read_report, read_table


def run(spark, job, data_source, output, *options):
    arguments = parse_arguments(
        [job, "--data_source", str(data_source), "--output_uri", str(output), *options]
    )
    arguments.run(spark, arguments)


@pytest.mark.parametrize("job", JOBS)
def test_job_help_lists_data_source_option(job, capsys):
    with pytest.raises(SystemExit):
        parse_arguments([job, "--help"])
    assert "--data_source" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "target"),
    [
        ("taxi-refresh", "deliver_month"),
        ("encounters-load", "load_export"),
        ("readmission-train", "readmission_job.train_readmission_model"),
        ("readmission-score", "readmission_job.score_encounter_export"),
        ("searches-load", "load_export"),
        ("searches-stream-frequencies", "booking_streams.follow_frequencies"),
        ("booking-train", "booking_job.train_booking_model"),
        ("booking-score", "booking_job.score_search_export"),
        ("booking-stream", "booking_streams.follow_scores"),
        ("scans-split", "scan_job.split_image_tree"),
        ("scans-train", "scan_job.train_scan_classifier"),
        ("scans-score", "scan_job.classify_image_tree"),
        ("scans-stream", "scan_streams.follow_class_folders"),
        ("scores-stream", "follow_daily_confusion"),
    ],
)
def test_command_dispatches_to_job(spark, tiny_dir, tmp_path, job, target):
    filters_path = f"{tiny_dir}/backbone_filters.parquet"
    required_options = {"model_uri": "model", "backbone": filters_path}
    options = [
        f"--{name}={value}"
        for name, value in required_options.items()
        if name in JOBS[job][1]
    ]
    with patch(f"tallyloom.cli.{target}", autospec=True) as mock_job:
        run(spark, job, tmp_path, "out", *options)
    assert "out" in mock_job.call_args.args


def test_taxi_jobs_report_consistent_trip_counts(spark, tiny_dir, tmp_path):
    trips = TRIPS.read(spark, tiny_dir)
    trips.write.partitionBy("file_month").parquet(str(tmp_path / "months"))
    trips.write.parquet(str(tmp_path / "inbox"))
    pattern = ("--pattern", "file_month={month}")
    run(
        spark,
        "taxi-reports",
        tmp_path / "months",
        tmp_path,
        *pattern,
        "--reports",
        "vendor",
    )
    run(spark, "taxi-check", tmp_path / "months", tmp_path, *pattern)
    run(
        spark,
        "taxi-sql",
        tmp_path / "months",
        tmp_path,
        *pattern,
        "--sql",
        "SELECT count(*) AS n FROM taxi_trip",
    )
    run(
        spark,
        "taxi-stream",
        tmp_path / "inbox",
        tmp_path / "store",
        "--report",
        "vendor",
    )
    streaming_report = read_current_report(
        spark, VENDOR, str(tmp_path / "store")
    ).toPandas()
    assert read_report(tmp_path / "df_vendor").TripCount.sum() == trips.count()
    assert read_report(tmp_path / "control_totals").trip_count.sum() == trips.count()
    assert (
        read_report(tmp_path / "answer").n.sum()
        == streaming_report.trip_count.sum()
        == trips.count()
    )


def test_frames_downscale_reduces_width_and_preserves_columns(
    spark, tiny_dir, tmp_path
):
    run(spark, "frames-downscale", f"{tiny_dir}/game_frames.parquet", tmp_path)
    frames = read_table(tiny_dir, "game_frames")
    resized = spark.read.parquet(str(tmp_path / "frames")).toPandas()
    assert (
        list(resized.columns) == list(frames.columns)
        and resized.width.max() == frames.width.max() // 5
    )


@pytest.mark.parametrize(
    ("job", "table", "output"),
    [
        ("frames-transitions", "game_frames", "transitions"),
        ("encounters-one-hot", "hospital_encounters", "indicators"),
    ],
)
def test_rerun_overwrites_output_table(spark, tiny_dir, tmp_path, job, table, output):
    row_counts = set()
    for _ in range(2):
        run(spark, job, f"{tiny_dir}/{table}.parquet", tmp_path)
        row_counts.add(spark.read.parquet(str(tmp_path / output)).count())
    assert len(row_counts) == 1 and 0 not in row_counts

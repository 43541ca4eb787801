"""Run a job: ``python -m tallyloom <job> --data_source <in> --output_uri <out>``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from tallyloom.booking import job as booking_job
from tallyloom.booking import streams as booking_streams
from tallyloom.booking.searches import SEARCH_CSV, SEARCHES, SELECTED_FEATURES
from tallyloom.frames.transitions import DOWNSCALE_FACTOR, store_transitions
from tallyloom.models.backbones import OnnxBackbone
from tallyloom.models.studies import ForestStudy
from tallyloom.operators.cleaning import count_missing_values
from tallyloom.operators.images import Backbone, downscale_frames
from tallyloom.readmission import job as readmission_job
from tallyloom.readmission.encounters import ENCOUNTER_CSV
from tallyloom.readmission.one_hot import store_one_hot
from tallyloom.scans import job as scan_job
from tallyloom.scans import streams as scan_streams
from tallyloom.scans.filters import backbone_from_filters
from tallyloom.scorecards.binary import BINARY_SCORES, follow_daily_confusion
from tallyloom.session import SESSION_SETTINGS
from tallyloom.sources import storage
from tallyloom.sources.csv_exports import load_export
from tallyloom.sources.monthly import MonthlyFileError
from tallyloom.sources.outputs import write_csv_report, write_csv_reports, write_table
from tallyloom.taxi import streams as taxi_streams
from tallyloom.taxi.refresh import deliver_month
from tallyloom.taxi.report_job import run_reports
from tallyloom.taxi.reports import REPORTS, control_totals, reconcile_revenue
from tallyloom.taxi.trips import (
    ALL_MONTHS,
    FILE_PATTERN,
    TRIPS,
    query_trips,
    load_trips,
)

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], None]

OPTIONS = {
    "data_source": {"required": True, "help": "file or folder to read"},
    "output_uri": {"required": True, "help": "folder to write under"},
    "reports": {
        "nargs": "+",
        "choices": REPORTS,
        "default": list(REPORTS),
        "help": "default: all",
    },
    "report": {"required": True, "choices": REPORTS},
    "pattern": {
        "default": FILE_PATTERN,
        "help": "name of a month's file (default: %(default)s)",
    },
    "months": {
        "nargs": "+",
        "type": int,
        "default": list(ALL_MONTHS),
        "help": "default: 1 to 12",
    },
    "sql": {"required": True, "help": "a query over the view taxi_trip"},
    "trees": {
        "type": int,
        "help": "trees in every forest (default: 50, with 20 to select features and 5 to tune)",
    },
    "fits_at_once": {
        "type": int,
        "default": ForestStudy.fits_at_once,
        "help": "forests that are fitted side by side",
    },
    "multi_line": {
        "action": "store_true",
        "help": "allow line breaks in quoted fields; each file is then one task",
    },
    "overwrite": {
        "action": "store_true",
        "help": "draw the split anew even if one is stored",
    },
    "brightness_draws": {
        "type": int,
        "default": 1,
        "help": "random shifts per scan; 7 give each epoch a new one",
    },
    "inventory": {
        "help": "a Parquet table of file_path values, used instead of listing very large folders"
    },
    "features": {
        "nargs": "+",
        "help": "train on these features, such as those that an earlier run selected",
    },
    "model_uri": {
        "required": True,
        "help": "the folder 'model' that a training job wrote",
    },
    "backbone": {
        "required": True,
        "help": "a Parquet table of convolution filters, or an .onnx file",
    },
    "interval": {
        "help": "keep running, with a batch every so often ('1 minute'); default: catch up and end"
    },
}

JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def job(*options: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand named after it, with ``options`` in addition to the input and output paths."""

    def register(function: Job) -> Job:
        JOBS[function.__name__.replace("_", "-")] = (
            function,
            ("data_source", "output_uri", *options),
        )
        return function

    return register


@job("reports", "pattern", "months")
def taxi_reports(spark: SparkSession, args: Arguments) -> None:
    """Write trip and revenue reports from monthly trip files."""
    run_reports(
        spark,
        args.data_source,
        args.output_uri,
        args.reports,
        args.pattern,
        args.months,
    )


@job("pattern", "months")
def taxi_check(spark: SparkSession, args: Arguments) -> None:
    """Write control totals, missing values and a revenue reconciliation for monthly trip files."""
    trips = load_trips(
        spark, args.data_source, args.pattern, args.months, month_column="file_month"
    )
    checks = {
        "control_totals": control_totals(trips),
        "missing_profile": count_missing_values(trips, by=["file_month"]),
        "reconciliation": reconcile_revenue(trips),
    }
    write_csv_reports(checks, args.output_uri)


@job("sql", "pattern", "months")
def taxi_sql(spark: SparkSession, args: Arguments) -> None:
    """Answer a SQL question about monthly trip files."""
    trips = load_trips(spark, args.data_source, args.pattern, args.months)
    write_csv_report(query_trips(trips, args.sql), args.output_uri, "answer").show()


@job("pattern", "months")
def taxi_refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge newly delivered months into the stored day-hour report."""
    for month in args.months:
        deliver_month(spark, args.data_source, args.output_uri, month, args.pattern)


@job("report", "interval")
def taxi_stream(spark: SparkSession, args: Arguments) -> None:
    """Keep one report current from arriving Parquet trip files."""
    trips = TRIPS.read_stream(spark, args.data_source)
    taxi_streams.start_report_stream(
        trips, REPORTS[args.report], args.output_uri, args.interval
    ).awaitTermination()


@job("multi_line")
def encounters_load(spark: SparkSession, args: Arguments) -> None:
    """Load encounter CSV files into a typed table."""
    load_export(
        spark, args.data_source, args.output_uri, ENCOUNTER_CSV, args.multi_line
    )


@job()
def encounters_one_hot(spark: SparkSession, args: Arguments) -> None:
    """Store a Parquet table of encounters with a named indicator column per category value."""
    store_one_hot(spark.read.parquet(args.data_source), args.output_uri)


@job("trees", "fits_at_once", "features", "multi_line")
def readmission_train(spark: SparkSession, args: Arguments) -> None:
    """Select features for, tune and fit the readmission forest on encounter CSV files."""
    options = _build_forest_study(args), args.features, args.multi_line
    readmission_job.train_readmission_model(
        spark, args.data_source, args.output_uri, *options
    )


@job("model_uri", "multi_line")
def readmission_score(spark: SparkSession, args: Arguments) -> None:
    """Flag likely readmissions in encounter CSV files."""
    readmission_job.score_encounter_export(
        spark, args.data_source, args.output_uri, args.model_uri, args.multi_line
    )


@job("multi_line")
def searches_load(spark: SparkSession, args: Arguments) -> None:
    """Load search CSV files into a typed table."""
    load_export(spark, args.data_source, args.output_uri, SEARCH_CSV, args.multi_line)


@job("interval")
def searches_stream_frequencies(spark: SparkSession, args: Arguments) -> None:
    """Keep the frequency lookup current from arriving Parquet search files."""
    searches = SEARCHES.read_stream(spark, args.data_source)
    booking_streams.follow_frequencies(
        searches, args.output_uri, args.interval
    ).awaitTermination()


@job("trees", "fits_at_once", "features", "multi_line")
def booking_train(spark: SparkSession, args: Arguments) -> None:
    """Train the booking network on search CSV files."""
    options = _build_forest_study(args), args.features or SELECTED_FEATURES
    booking_job.train_booking_model(
        spark, args.data_source, args.output_uri, *options, multi_line=args.multi_line
    )


@job("model_uri", "multi_line")
def booking_score(spark: SparkSession, args: Arguments) -> None:
    """Score search CSV files."""
    booking_job.score_search_export(
        spark, args.data_source, args.output_uri, args.model_uri, args.multi_line
    )


@job("model_uri", "interval")
def booking_stream(spark: SparkSession, args: Arguments) -> None:
    """Score arriving Parquet search files, each search once."""
    searches = SEARCHES.read_stream(spark, args.data_source)
    booking_streams.follow_scores(
        searches, args.model_uri, args.output_uri, args.interval
    ).awaitTermination()


@job("overwrite", "inventory")
def scans_split(spark: SparkSession, args: Arguments) -> None:
    """Store a folder of class folders as train_val and test sets."""
    inventory = args.inventory and spark.read.parquet(args.inventory)
    scan_job.split_image_tree(
        spark, args.data_source, args.output_uri, args.overwrite, inventory
    )


@job("backbone", "overwrite", "inventory", "brightness_draws")
def scans_train(spark: SparkSession, args: Arguments) -> None:
    """Train and evaluate a classifier on a frozen backbone."""
    backbone = _load_backbone(spark, args.backbone)
    inventory = args.inventory and spark.read.parquet(args.inventory)
    scan_job.train_scan_classifier(
        spark,
        args.data_source,
        args.output_uri,
        backbone,
        args.overwrite,
        inventory,
        args.brightness_draws,
    )


@job("backbone", "model_uri")
def scans_score(spark: SparkSession, args: Arguments) -> None:
    """Classify every file in a folder tree."""
    backbone = _load_backbone(spark, args.backbone)
    scan_job.classify_image_tree(
        spark, args.data_source, args.output_uri, backbone, args.model_uri
    )


@job("backbone", "interval")
def scans_stream(spark: SparkSession, args: Arguments) -> None:
    """Embed scans as they land in the class folders."""
    backbone = _load_backbone(spark, args.backbone)
    stream = scan_streams.follow_class_folders(
        spark, args.data_source, backbone, args.output_uri, args.interval
    )
    stream.awaitTermination()


@job()
def frames_downscale(spark: SparkSession, args: Arguments) -> None:
    """Shrink a Parquet table of game frames."""
    write_table(
        downscale_frames(spark.read.parquet(args.data_source), DOWNSCALE_FACTOR),
        args.output_uri,
        "frames",
    )


@job()
def frames_transitions(spark: SparkSession, args: Arguments) -> None:
    """Store the replay table of a Parquet table of game frames."""
    store_transitions(spark.read.parquet(args.data_source), args.output_uri)


@job("interval")
def scores_stream(spark: SparkSession, args: Arguments) -> None:
    """Track daily confusion counts from arriving Parquet score logs."""
    scores = BINARY_SCORES.read_stream(spark, args.data_source)
    follow_daily_confusion(scores, args.output_uri, args.interval).awaitTermination()


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    """Parse the command-line arguments and set ``run`` to the selected job's function."""
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Run a reporting or model job on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (function, options) in JOBS.items():
        command = commands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        command.set_defaults(run=function)
        for option in options:
            command.add_argument(f"--{option}", **OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line in its own Spark session."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    with SparkSession.builder.appName(f"tallyloom {args.job}").config(
        map=SESSION_SETTINGS
    ).getOrCreate() as spark:
        try:
            args.run(spark, args)
        except MonthlyFileError as error:
            raise SystemExit(str(error)) from error


def _build_forest_study(args: Arguments) -> ForestStudy:
    config = ForestStudy().with_trees(args.trees) if args.trees else ForestStudy()
    return replace(config, fits_at_once=args.fits_at_once)


def _load_backbone(spark: SparkSession, path: str) -> Backbone:
    if path.endswith(".onnx"):
        return OnnxBackbone(storage.read_bytes(spark, path))
    return backbone_from_filters(spark.read.parquet(path))

"""Batch job that generates CSV reports from a year of monthly trip files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.totals import Totals
from tallyloom.plans.scratch import materialize
from tallyloom.sources.outputs import write_csv_reports
from tallyloom.taxi.reports import REPORTS, Report
from tallyloom.taxi.trips import (
    ALL_MONTHS,
    FILE_PATTERN,
    load_trips,
    register_sql_view,
    with_pickup_hour,
)

PREVIEW_ROWS = 20

# These columns have low cardinality, so all reports keyed on them can be rolled up from one combined grouping.
_CODE_COLUMNS = ("vendorid", "payment_type", "ratecodeid")


def run_reports(
    spark: SparkSession,
    data_source: str,
    output_uri: str,
    report_names: Sequence[str] = tuple(REPORTS),
    pattern: str = FILE_PATTERN,
    months: Sequence[int] = ALL_MONTHS,
) -> dict[str, DataFrame]:
    """Preview each requested report and overwrite its CSV folder ``<output_uri>/df_<name>``.

    Each column is read at most once, regardless of the number of reports. The trips remain registered as
    the SQL view ``taxi_trip``. A missing or unreadable monthly file raises ``MonthlyFileError`` before
    anything is written. Returns each report as read back from its folder.
    """
    if not report_names or not set(report_names) <= set(REPORTS):
        raise ValueError(
            f"Expected some of the reports {list(REPORTS)}, got {list(report_names)}"
        )
    reports = [REPORTS[name] for name in dict.fromkeys(report_names)]
    trips_df = load_trips(spark, data_source, pattern, months)
    register_sql_view(trips_df)

    results = _materialize_reports(with_pickup_hour(trips_df), reports)
    output_dfs = {
        report.folder: report.sort(results[report.name]).toDF(*report.header)
        for report in reports
    }
    for report in reports:
        output_dfs[report.folder].show(PREVIEW_ROWS, vertical=not report.totals.keys)
    written_dfs = write_csv_reports(output_dfs, output_uri)
    return {
        report.name: written_dfs[report.folder].toDF(*results[report.name].columns)
        for report in reports
    }


def _materialize_reports(
    trips_df: DataFrame, reports: Sequence[Report]
) -> dict[str, DataFrame]:
    """Materialize the report aggregates so that previewing, sorting and writing never rescan the trips.

    The grouped reports use the same few columns and share one scan. The revenue components use none
    of those columns, so scanning them separately is cheaper than aggregating them in every grouping set.
    """
    grouped_reports = [report for report in reports if report.totals.keys]
    results = (
        _compute_reports_in_one_scan(trips_df, grouped_reports)
        if len(grouped_reports) > 1
        else {}
    )
    for report in reports:
        if report.name not in results:
            results[report.name] = materialize(
                report.totals.compute(trips_df), report.name
            )
    return results


def _compute_reports_in_one_scan(
    trips_df: DataFrame, reports: Sequence[Report]
) -> dict[str, DataFrame]:
    grouping_sets = list(dict.fromkeys(map(_grouping_keys, reports)))
    combined_totals = Totals(
        keys=[key for grouping_set in grouping_sets for key in grouping_set],
        measures=[measure for report in reports for measure in report.totals.measures],
    )
    sums_df = materialize(
        combined_totals.sums_by_each(trips_df, grouping_sets), "report-sums"
    )
    return {
        report.name: report.totals.finish(
            report.totals.merge(
                combined_totals.of_grouping(sums_df, _grouping_keys(report))
            )
        )
        for report in reports
    }


def _grouping_keys(report: Report) -> tuple[str, ...]:
    return (
        _CODE_COLUMNS
        if set(report.totals.keys) <= set(_CODE_COLUMNS)
        else tuple(report.totals.keys)
    )

from datetime import date, datetime

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyloom.sources.monthly import MonthlyFileError
from tallyloom.taxi import queries, reports, sql
from tallyloom.taxi.refresh import deliver_month, stored_report
from tallyloom.taxi.report_job import run_reports
from tallyloom.taxi.trips import (
    FILE_PATTERN,
    TRIP_COLUMNS,
    TRIPS,
    query_trips,
    load_trips,
)
from tests.pictures import write_tree
from tests.support import (
    NAN,
    assert_matches_sql,
    get_physical_plan,
    read_report,
    collect_sorted_rows,
    settings,
    write_table,
)

NEW_YEAR = datetime(2023, 1, 1, 0, 15)
DST_TRANSITION = datetime(2023, 3, 12, 2, 30)


def make_trip(vendor_id, pickup_time, rate_code, route, amount, **overrides):
    return {
        "vendorid": vendor_id,
        "tpep_pickup_datetime": pickup_time,
        "ratecodeid": rate_code,
        "payment_type": rate_code,
        "pulocationid": route[0],
        "dolocationid": route[1],
        "total_amount": amount,
        "fare_amount": amount,
        "passenger_count": 1,
        "trip_distance": 1.5,
        **overrides,
    }


TRIPS_BY_MONTH = {
    1: [
        make_trip(1, NEW_YEAR, 1, (7, 8), 0.295),
        make_trip(2, None, None, (None, 8), NAN, trip_distance=NAN),
    ],
    2: [
        make_trip(1, NEW_YEAR, 1, (7, 8), 0.295),
        *[make_trip(None, DST_TRANSITION, 99, (8, 7), 5.0, tip_amount=-0.001)] * 2,
    ],
}


def write_month(source_dir, month, trips, without=()):
    """Write a monthly Parquet file. After month 1, use uppercase names, reversed columns and narrower numeric types."""
    arrow_types = {
        "bigint": pa.int64(),
        "double": pa.float64(),
        "timestamp_ntz": pa.timestamp("us"),
    }
    schema = {
        name: arrow_types[sql_type]
        for name, sql_type in TRIP_COLUMNS.items()
        if name not in without
    }
    if month > 1:
        narrower_types = {
            "vendorid": pa.int32(),
            "passenger_count": pa.int64(),
            "ratecodeid": pa.int64(),
        }
        schema = dict(reversed((schema | narrower_types).items()))
    table = pa.Table.from_pylist(trips, pa.schema(schema))
    column_names = [name.upper() if month > 1 else name for name in schema]
    pq.write_table(
        table.rename_columns(column_names),
        source_dir / FILE_PATTERN.format(month=month),
    )


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "trips"
    source_dir.mkdir()
    for month, trips in TRIPS_BY_MONTH.items():
        write_month(source_dir, month, trips)
    return source_dir


QUERIES = {
    queries.route_report: sql.ROUTE_TOTALS,
    queries.top_routes: sql.TOP_ROUTES,
    queries.revenue_components: sql.REVENUE_COMPONENTS,
    queries.revenue_reconciliation: sql.REVENUE_RECONCILIATION,
    queries.first_vendor_trip_count: sql.FIRST_VENDOR_TRIP_COUNT,
    queries.missing_profile: sql.MISSING_PROFILE,
}


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), QUERIES[query], data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_sql_on_empty_input(spark, tmp_path, query):
    data_dir = write_table(tmp_path, TRIPS, [])
    assert_matches_sql(query(spark, data_dir), QUERIES[query], data_dir)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir, source):
    vendor_count_plan = get_physical_plan(
        queries.first_vendor_trip_count(spark, tiny_dir)
    )
    assert (
        "EqualTo(vendorid,1)" in vendor_count_plan
        and "ReadSchema: struct<vendorid:bigint>" in vendor_count_plan
    )
    write_month(source, 3, TRIPS_BY_MONTH[2])
    by_vendor_plan = get_physical_plan(
        reports.VENDOR.totals.compute(load_trips(spark, str(source), months=[1, 2, 3]))
    )
    assert by_vendor_plan.count("FileScan") == 2
    assert (
        "ReadSchema: struct<VENDORID:int>" in by_vendor_plan
        and "partial_sum" in by_vendor_plan
    )


def test_load_trips_normalizes_schema_drift(spark, source):
    trips_df = load_trips(spark, str(source), months=[2, 1], month_column="file_month")
    assert dict(trips_df.dtypes) == TRIPS.columns
    assert collect_sorted_rows(reports.control_totals(trips_df)) == [
        (1, 1, 1, 0.29, 1.0, 1.5, NEW_YEAR, NEW_YEAR),
        (1, 2, 1, None, 1.0, None, None, None),
        (2, None, 2, 10.0, 2.0, 3.0, DST_TRANSITION, DST_TRANSITION),
        (2, 1, 1, 0.29, 1.0, 1.5, NEW_YEAR, NEW_YEAR),
    ]
    assert (
        query_trips(
            trips_df, "SELECT count(VendorId) FROM taxi_trip WHERE VENDORID = 1"
        ).first()[0]
        == 2
    )


@pytest.mark.parametrize("problem", ["missing", "unreadable", "lacks a column"])
def test_raises_on_first_invalid_month_without_writing_output(
    spark, source, tmp_path, problem
):
    if problem == "unreadable":
        write_tree(
            source, {FILE_PATTERN.format(month=3): b"made up for the test: not Parquet"}
        )
    if problem == "lacks a column":
        write_month(source, 3, TRIPS_BY_MONTH[2], without=["airport_fee"])
    with pytest.raises(MonthlyFileError, match="month 3"):
        run_reports(spark, str(source), str(tmp_path / "out"), months=[1, 2, 3, 4])
    assert not (tmp_path / "out").exists()


EXPECTED_FILES = {
    "df_vendor": ["VendorID,TripCount", ",2", "1,2", "2,1"],
    "df_payment_type": ["payment_type,TotalRevenue", ",", "1,0.59", "99,10.0"],
    "df_rate_code": ["RateCodeID,TotalRevenue", ",", "1.0,0.59", "99.0,10.0"],
    "df_day_hour": [
        "Date,Hour,TripCount,TotalRevenue,TotalPassengers,TotalDistance",
        ",,1,,1.0,",
        "2023-01-01,0,2,0.59,2.0,3.0",
        "2023-03-12,2,2,10.0,2.0,3.0",
    ],
    "df_routes": [
        "PULocationID,DOLocationID,TripCount,TotalRevenue,TotalDistance,TotalPassengers",
        "8,7,2,10.0,3.0,2.0",
        "7,8,2,0.59,3.0,2.0",
        ",8,1,,,1.0",
    ],
    "df_rev": [
        "TotalFare,TotalExtra,TotalMTA,TotalImprovementSurcharge,TotalTipAmount,TotalTollsAmount,"
        "TotalCongestionSurcharge,TotalAirportFee",
        "10.59,,,,-0.01,,,",
    ],
}


def read_output_lines(output_dir):
    return {
        report_dir.name: [
            line
            for part in sorted(report_dir.glob("part-*"))
            for line in part.read_text().splitlines()
        ]
        for report_dir in output_dir.iterdir()
    }


def test_writes_all_reports_in_one_run(spark, source, tmp_path, capsys):
    report_dfs = run_reports(spark, str(source), str(tmp_path / "out"), months=[1, 2])
    assert read_output_lines(tmp_path / "out") == EXPECTED_FILES
    assert collect_sorted_rows(report_dfs["payment_type"]) == [
        (None, None),
        (1, 0.59),
        (99, 10.0),
    ]
    assert reports.union_reports(report_dfs).count() == 5 * 3 + 8
    assert spark.table("taxi_trip").count() == 5
    assert "TotalAirportFee" in capsys.readouterr().out


@pytest.mark.parametrize(
    "names", [["routes"], ["rev"], ["day_hour", "routes"], ["rev", "vendor"]]
)
def test_report_subset_matches_full_run_and_overwrites_output(
    spark, source, tmp_path, names
):
    write_tree(tmp_path, {f"out/df_{names[0]}/part-stale.csv": b"from an earlier run"})
    run_reports(spark, str(source), str(tmp_path / "out"), names, months=[1, 2])
    assert read_output_lines(tmp_path / "out") == {
        f"df_{name}": EXPECTED_FILES[f"df_{name}"] for name in names
    }


def test_large_report_is_sorted_across_part_files(spark, small_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        run_reports(
            spark,
            small_dir,
            str(tmp_path),
            ["routes"],
            pattern="taxi_trips.parquet",
            months=[1],
        )
    revenue = read_report(tmp_path / "df_routes").TotalRevenue
    assert len(list(tmp_path.glob("df_routes/part-*"))) > 1
    pd.testing.assert_series_equal(
        revenue, revenue.sort_values(ascending=False, ignore_index=True)
    )


def test_rejects_unknown_report_names(spark, source, tmp_path):
    with pytest.raises(ValueError, match="tips"):
        run_reports(spark, str(source), str(tmp_path), ["tips"])


def test_upsert_floors_once_replaces_month_and_recovers_from_partial_write(
    spark, source, tmp_path
):
    store_path = str(tmp_path / "store")
    deliver_month(spark, str(source), store_path, 1)
    write_tree(
        tmp_path, {"store/version=2/part-0.parquet": b"left by a run that stopped"}
    )
    for month in (2, 2):
        deliver_month(spark, str(source), store_path, month)
    dst_row = (date(2023, 3, 12), 2, 2, 10.0, 2.0, 3.0, 1)
    assert collect_sorted_rows(stored_report(spark, store_path)) == [
        (None, None, 1, None, 1.0, None, 1),
        (date(2023, 1, 1), 0, 2, 0.59, 2.0, 3.0, 2),
        dst_row,
    ]

    write_month(source, 1, [])
    write_tree(source, {FILE_PATTERN.format(month=2): b"must not be read again"})
    deliver_month(spark, str(source), store_path, 1)
    assert collect_sorted_rows(stored_report(spark, store_path)) == [
        (date(2023, 1, 1), 0, 1, 0.29, 1.0, 1.5, 1),
        dst_row,
    ]

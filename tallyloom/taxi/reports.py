"""Trip report definitions and aggregations.

Reports apply no filters: duplicates, refunds and out-of-range dates are all included, and null keys
form their own group.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.money import sum_in_cents
from tallyloom.operators.ranking import top_rows
from tallyloom.operators.totals import Totals, finite_sum, money_total, row_count
from tallyloom.taxi.trips import CHARGES

TRIP_COUNT = row_count("trip_count")
REVENUE = money_total("total_revenue", "total_amount")
PASSENGERS = finite_sum("total_passengers", "passenger_count")
DISTANCE = finite_sum("total_distance", "trip_distance")


@dataclass(frozen=True)
class Report:
    """A report's aggregation, plus the header and sort order of its CSV output in ``df_<name>``."""

    name: str
    totals: Totals
    header: Sequence[str]
    descending_by: Sequence[str] = ()

    @property
    def folder(self) -> str:
        return f"df_{self.name}"

    def order(self) -> list[Column]:
        """Return the sort expressions: ``descending_by`` (nulls last), then the keys ascending (nulls first)."""
        return [
            *map(F.desc_nulls_last, self.descending_by),
            *map(F.asc_nulls_first, self.totals.keys),
        ]

    def sort(self, df: DataFrame) -> DataFrame:
        """Sort the final report by :meth:`order`. A report without keys has one row and is returned unchanged."""
        return df.orderBy(*self.order()) if self.totals.keys else df


# Downstream consumers of the CSV output depend on these names and headers.
VENDOR = Report("vendor", Totals(["vendorid"], [TRIP_COUNT]), ["VendorID", "TripCount"])
PAYMENT_TYPE = Report(
    "payment_type",
    Totals(["payment_type"], [REVENUE]),
    ["payment_type", "TotalRevenue"],
)
RATE_CODE = Report(
    "rate_code", Totals(["ratecodeid"], [REVENUE]), ["RateCodeID", "TotalRevenue"]
)
REVENUE_COMPONENTS = Report(
    "rev",
    Totals([], [money_total(charge, charge) for charge in CHARGES]),
    [
        "TotalFare",
        "TotalExtra",
        "TotalMTA",
        "TotalImprovementSurcharge",
        "TotalTipAmount",
        "TotalTollsAmount",
        "TotalCongestionSurcharge",
        "TotalAirportFee",
    ],
)
DAY_HOUR = Report(
    "day_hour",
    Totals(["pickup_date", "pickup_hour"], [TRIP_COUNT, REVENUE, PASSENGERS, DISTANCE]),
    ["Date", "Hour", "TripCount", "TotalRevenue", "TotalPassengers", "TotalDistance"],
)
ROUTES = Report(
    "routes",
    Totals(
        ["pulocationid", "dolocationid"], [TRIP_COUNT, REVENUE, DISTANCE, PASSENGERS]
    ),
    [
        "PULocationID",
        "DOLocationID",
        "TripCount",
        "TotalRevenue",
        "TotalDistance",
        "TotalPassengers",
    ],
    descending_by=[REVENUE.name],
)

REPORTS = {
    report.name: report
    for report in (
        VENDOR,
        PAYMENT_TYPE,
        RATE_CODE,
        DAY_HOUR,
        ROUTES,
        REVENUE_COMPONENTS,
    )
}


def union_reports(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union report results into one DataFrame, filling missing columns with null.

    The single-row revenue components report is unpivoted to one row per ``charge``.
    """
    dfs = []
    for name, df in results.items():
        if name == REVENUE_COMPONENTS.name:
            df = df.unpivot([], list(CHARGES), "charge", REVENUE.name)
        dfs.append(df.select(F.lit(name).alias("report"), "*"))
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    measures = [
        measure.name
        for measure in (TRIP_COUNT, REVENUE, PASSENGERS, DISTANCE)
        if measure.name in combined_df.columns
    ]
    return combined_df.select(
        *(name for name in combined_df.columns if name not in measures), *measures
    )


def top_routes(trips_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` routes by revenue, ranked from 1."""
    return top_rows(
        ROUTES.totals.compute(trips_df), ROUTES.order(), limit, "route_rank"
    )


def control_totals(trips_df: DataFrame) -> DataFrame:
    """Compute totals and the pickup time range per file and vendor, to validate a load against its source files."""
    return Totals(
        ["file_month", "vendorid"], [TRIP_COUNT, REVENUE, PASSENGERS, DISTANCE]
    ).compute(
        trips_df,
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
    )


def reconcile_revenue(trips_df: DataFrame) -> DataFrame:
    """Compare billed revenue with the sum of the eight charge totals, to the cent, per vendor and payment type."""
    cents_df = trips_df.groupBy("vendorid", "payment_type").agg(
        F.count("*").alias("trip_count"),
        sum_in_cents("total_amount").alias("billed"),
        sum(F.coalesce(sum_in_cents(charge), F.lit(0)) for charge in CHARGES).alias(
            "charged"
        ),
    )
    return cents_df.selectExpr(
        "vendorid",
        "payment_type",
        "trip_count",
        "billed / 100 AS total_revenue",
        "charged / 100 AS component_total",
        "(billed - charged) / 100 AS difference",
    )

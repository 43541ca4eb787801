"""DuckDB SQL reference implementations of the trip queries, used in tests."""

from tallyloom.taxi.trips import CHARGES, TRIP_COLUMNS


def cents(column: str) -> str:
    """Build an expression that sums finite amounts, cast to decimal via string, and floors the total to whole cents."""
    return f"floor(100 * sum(CASE WHEN isfinite({column}) THEN {column}::VARCHAR::DECIMAL(30, 6) END))::BIGINT"


TRIP_COUNT = "count(*) AS trip_count"
REVENUE = f"{cents('total_amount')} / 100 AS total_revenue"
PASSENGERS = (
    "sum(passenger_count) FILTER (isfinite(passenger_count)) AS total_passengers"
)
DISTANCE = "sum(trip_distance) FILTER (isfinite(trip_distance)) AS total_distance"

ROUTE_TOTALS = f"""
SELECT pulocationid, dolocationid, {TRIP_COUNT}, {REVENUE}, {DISTANCE}, {PASSENGERS}
FROM taxi_trips
GROUP BY ALL
"""

TOP_ROUTES = f"""
SELECT row_number() OVER (
           ORDER BY total_revenue DESC NULLS LAST, pulocationid NULLS FIRST, dolocationid NULLS FIRST
       )::INT AS route_rank, *
FROM ({ROUTE_TOTALS})
QUALIFY route_rank <= 20
"""

REVENUE_COMPONENTS = f"""
SELECT {", ".join(f"{cents(charge)} / 100 AS {charge}" for charge in CHARGES)}
FROM taxi_trips
"""

REVENUE_RECONCILIATION = f"""
SELECT vendorid, payment_type, trip_count, billed / 100 AS total_revenue,
       charged / 100 AS component_total, (billed - charged) / 100 AS difference
FROM (
    SELECT vendorid, payment_type, {TRIP_COUNT}, {cents("total_amount")} AS billed,
           {" + ".join(f"coalesce({cents(charge)}, 0)" for charge in CHARGES)} AS charged
    FROM taxi_trips
    GROUP BY ALL
)
"""

FIRST_VENDOR_TRIP_COUNT = (
    "SELECT count(*) FILTER (vendorid = 1) AS vendor1_count FROM taxi_trips"
)

MISSING_PROFILE = " UNION ALL ".join(f"""
    SELECT file_month, '{name}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({name} IS NULL OR {name}::VARCHAR IN ('nan', '-nan')) AS missing_count,
           missing_count / row_count AS missing_share
    FROM taxi_trips
    GROUP BY file_month
    """ for name in TRIP_COLUMNS)

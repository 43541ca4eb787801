"""DuckDB SQL reference implementations of the exact (non-approximate) search queries, used by the tests."""

from tallyloom.booking.searches import (
    DAY_FEATURES,
    FEATURE_COLUMNS,
    SEARCH_CSV,
    SEARCHES,
    SELECTED_FEATURES,
)
from tallyloom.functions.missing import DEFAULT_MISSING_TOKENS
from tallyloom.sources.sql import is_castable, validate_lines, split_lines


def _parse_date_sql(column: str) -> str:
    return f"try_cast(regexp_extract({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE)"


def _feature_sql(name: str) -> str:
    column, _, suffix = name.rpartition("_")
    if suffix == "encoded":
        return f"count(*) OVER (PARTITION BY {column}) / count(*) OVER () AS {name}"
    return f"({column} = {suffix})::INT AS {name}" if suffix.isdigit() else name


def _unpivot_sql(columns: tuple[str, ...], sql_type: str) -> str:
    return " UNION ALL ".join(
        f"SELECT row_id, {column_index} AS column_no, '{name}' AS column_name, {name}::{sql_type} AS value "
        "FROM hotel_searches"
        for column_index, name in enumerate(columns)
    )


MISSING_PROFILE = f"""
SELECT column_name, count(row_id) FILTER (coalesce(value, '') IN {DEFAULT_MISSING_TOKENS}) AS missing_count,
       missing_count / nullif(count(row_id), 0) AS missing_share,
       coalesce(missing_share > 0.9, false) AS is_sparse
FROM (SELECT unnest({list(SEARCHES.columns)}) AS column_name)
LEFT JOIN ({_unpivot_sql(tuple(SEARCHES.columns), "VARCHAR")}) USING (column_name)
GROUP BY column_name
"""

_DAYS = ", ".join(
    f"dayofyear({_parse_date_sql(column)})::INT AS {name}"
    for column, name in DAY_FEATURES.items()
)

# Compare NaN as a string, because DuckDB may evaluate isnan() from Parquet statistics that exclude NaN.
_VALID_SEARCHES = f"""
SELECT * FROM (SELECT *, {_DAYS} FROM hotel_searches)
WHERE COLUMNS(*) IS NOT NULL AND orig_destination_distance::VARCHAR NOT IN ('nan', '-nan')
"""

CLEAN_SEARCHES = (
    f"SELECT * EXCLUDE (date_time, srch_ci, srch_co, user_id) FROM ({_VALID_SEARCHES})"
)

MALFORMED_DATES = f"""
SELECT row_id, date_time, srch_ci, srch_co
FROM hotel_searches
WHERE {" OR ".join(f"({column} IS NOT NULL AND {_parse_date_sql(column)} IS NULL)" for column in DAY_FEATURES)}
"""

EXPORT_TYPES = " UNION ALL ".join(f"""
    SELECT {position} AS column_position, '{name}' AS column_name,
           CASE WHEN bool_and({is_castable("value", "bigint")}) THEN 'bigint'
                WHEN NOT bool_and({is_castable("value", "double")}) THEN 'string' ELSE 'double' END AS inferred_type,
           count(*) - count(value) AS missing_count
    FROM (
        SELECT fields[{position + 1}] AS value
        FROM ({split_lines("search_csv_lines", SEARCH_CSV)})
        WHERE is_well_quoted AND len(fields) = 25
    )
    """ for position, name in enumerate(SEARCHES.columns))

REJECTED_LINES = f"""
SELECT file_name, line_text, reason
FROM ({validate_lines("search_csv_lines", SEARCH_CSV)})
WHERE reason IS NOT NULL
"""

VALUE_FREQUENCIES = f"""
SELECT column_name, value AS code, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM ({_unpivot_sql(FEATURE_COLUMNS.codes, "INT")})
WHERE value IS NOT NULL
GROUP BY column_name, value
"""

_INDICATORS = " || ".join(
    f"[(level IS NOT DISTINCT FROM {name})::INT FOR level IN {name}_levels]"
    for name in FEATURE_COLUMNS.categories
)
_LEVELS = ", ".join(
    f"(SELECT list_sort(list_distinct(list({name}))) FROM hotel_searches) AS {name}_levels"
    for name in FEATURE_COLUMNS.categories
)
_ACTIVE_INDICATOR_NAMES = ", ".join(
    f"'{name}_' || {name}" for name in FEATURE_COLUMNS.categories
)

ONE_HOT_ENCODING = f"""
SELECT row_id, {_INDICATORS} AS indicators, concat_ws(',', {_ACTIVE_INDICATOR_NAMES}) AS hot_names
FROM (SELECT *, {_LEVELS} FROM hotel_searches)
"""

SELECTED_FEATURE_VALUES = f"""
SELECT row_id, {", ".join(map(_feature_sql, SELECTED_FEATURES))}, (is_booking = 1)::INT AS label
FROM ({_VALID_SEARCHES})
"""

_STANDARDIZED = ", ".join(
    f"""CASE WHEN min({name}) OVER () = max({name}) OVER () THEN 0
             ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS {name}"""
    for name in SELECTED_FEATURES
)

STANDARDIZED_FEATURES = (
    f"SELECT row_id, {_STANDARDIZED} FROM ({SELECTED_FEATURE_VALUES})"
)

_TRAINING_FREQUENCIES = ", ".join(
    f"""(SELECT count(*) FROM earlier WHERE earlier.{name} = later.{name})
        / (SELECT greatest(count(*), 1) FROM earlier) AS {name}_encoded"""
    for name in FEATURE_COLUMNS.codes
)
_UNSEEN_LEVELS = " + ".join(
    f"({name} NOT IN (SELECT {name} FROM earlier))::INT"
    for name in FEATURE_COLUMNS.categories
)

LATER_SEARCHES_ENCODED = f"""
WITH kept AS (SELECT *, orig_destination_distance AS distance FROM ({_VALID_SEARCHES})),
earlier AS (SELECT * FROM kept WHERE date_time < '2024-07-01'),
later AS (SELECT * FROM kept WHERE date_time >= '2024-07-01')
SELECT row_id, {_TRAINING_FREQUENCIES}, {_UNSEEN_LEVELS} AS unseen_levels,
       CASE WHEN (SELECT count(DISTINCT distance) FROM earlier) < 2 THEN 0
            ELSE (distance - (SELECT avg(distance) FROM earlier)) / (SELECT stddev_pop(distance) FROM earlier)
       END AS distance_scaled
FROM later
"""

CLASS_WEIGHTS = """
SELECT row_id, is_booking,
       count(*) OVER () / (count(DISTINCT is_booking) OVER () * count(*) OVER (PARTITION BY is_booking))
           AS class_weight
FROM hotel_searches
WHERE is_booking IS NOT NULL
"""

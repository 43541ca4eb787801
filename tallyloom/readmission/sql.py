"""DuckDB reference SQL for the encounter queries with exact results, used for comparison in tests."""

from tallyloom.readmission.encounters import (
    CATEGORICAL_COLUMNS,
    COUNT_COLUMNS,
    DIAGNOSIS_COLUMNS,
    ENCOUNTER_CSV,
    ENCOUNTERS,
)
from tallyloom.sources.sql import validate_lines

_CELLS = " UNION ALL ".join(f"""
    SELECT encounter_id, {column_no} AS column_no, '{name}' AS column_name, {name}::VARCHAR AS value,
           {"NULL" if sql_type == "string" else name}::BIGINT AS number
    FROM hospital_encounters
    """ for column_no, (name, sql_type) in enumerate(ENCOUNTERS.columns.items()))

MISSING_PROFILE = f"""
SELECT column_name, count(encounter_id) FILTER (coalesce(value, '') IN ('?', '')) AS missing_count,
       missing_count / nullif(count(encounter_id), 0) AS missing_share,
       coalesce(missing_share > 0.5, false) AS is_sparse
FROM (SELECT unnest({list(ENCOUNTERS.columns)}) AS column_name) LEFT JOIN ({_CELLS}) USING (column_name)
GROUP BY column_name
"""

_CLEANING = f"""
WITH cells AS ({_CELLS}),
sparse AS (SELECT column_name FROM ({MISSING_PROFILE}) WHERE is_sparse),
dense_cells AS (SELECT * FROM cells ANTI JOIN sparse USING (column_name)),
kept AS (
    SELECT *, coalesce(readmitted = '<30', false)::INT AS label
    FROM hospital_encounters
    ANTI JOIN (SELECT encounter_id FROM dense_cells WHERE coalesce(value, '?') = '?') USING (encounter_id)
)
"""

_NULL_IF_SPARSE_COLUMNS = ", ".join(
    f"CASE WHEN '{name}' NOT IN (FROM sparse) THEN {name} END AS {name}"
    for name in ("weight", *COUNT_COLUMNS, *DIAGNOSIS_COLUMNS, *CATEGORICAL_COLUMNS)
)

CLEAN_ENCOUNTERS = (
    f"{_CLEANING} SELECT encounter_id, {_NULL_IF_SPARSE_COLUMNS}, label FROM kept"
)

_DIAGNOSIS_SHARES = ", ".join(
    f"""CASE WHEN {name} != '?'
             THEN count(*) OVER (PARTITION BY {name}) / count(nullif({name}, '?')) OVER () END AS {name}_freq"""
    for name in DIAGNOSIS_COLUMNS
)

DIAGNOSIS_FREQUENCIES = (
    f"SELECT encounter_id, {_DIAGNOSIS_SHARES} FROM hospital_encounters"
)

INDICATOR_VOCABULARY = f"""
SELECT column_name, value AS category_value, column_name || '_' || value AS indicator_name,
       (row_number() OVER (ORDER BY column_no, number, value) - 1)::INT AS indicator_position,
       count(*) AS row_count
FROM ({_CELLS})
WHERE column_name IN {CATEGORICAL_COLUMNS} AND value != '?'
GROUP BY column_no, column_name, number, value
"""

ACTIVE_INDICATORS = f"""
SELECT encounter_id, cells.column_name, category_value, indicator_position
FROM ({_CELLS}) AS cells
JOIN ({INDICATOR_VOCABULARY}) AS levels ON cells.column_name = levels.column_name AND value = category_value
"""

FEATURE_MATRIX = f"""
{_CLEANING},
kept_cells AS (SELECT dense_cells.*, label FROM dense_cells JOIN kept USING (encounter_id)),
entries AS (
    SELECT encounter_id, label, 1 AS kind, column_no, NULL::BIGINT AS level_no, column_name AS feature_name,
           number::DOUBLE AS feature_value
    FROM kept_cells WHERE column_name IN {COUNT_COLUMNS}
    UNION ALL
    SELECT encounter_id, label, 2, column_no, number, column_name || '_' || value, 1
    FROM kept_cells WHERE column_name IN {CATEGORICAL_COLUMNS}
    UNION ALL
    SELECT encounter_id, label, 3, column_no, NULL, column_name || '_freq',
           count(*) OVER (PARTITION BY column_name, value) / count(*) OVER (PARTITION BY column_name)
    FROM kept_cells WHERE column_name IN {DIAGNOSIS_COLUMNS}
)
SELECT encounter_id,
       (dense_rank() OVER (ORDER BY kind, column_no, level_no, feature_name) - 1)::INT AS feature_position,
       feature_name, feature_value, label
FROM entries
QUALIFY feature_value != 0
"""

REJECTED_LINES = f"""
SELECT file_name, line_text, reason
FROM ({validate_lines("encounter_csv_lines", ENCOUNTER_CSV)})
WHERE reason IS NOT NULL
"""

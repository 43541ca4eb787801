"""DuckDB SQL reference implementation of CSV line parsing, used in tests."""

from tallyloom.sources.csv_exports import CsvLayout

_FIELD = '"(?:[^"]|"")*"|[^",][^,]*|'
_INTEGER = "[+-]?[0-9]+"
_NUMBER_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
}


def split_lines(table: str, layout: CsvLayout) -> str:
    """Build a query that splits non-empty data lines into ``fields`` and adds ``is_well_quoted``."""
    null_tokens = ", ".join(f"'{token}'" for token in layout.missing_tokens)
    return f"""
    SELECT file_name, line_text, regexp_full_match(line_text, '({_FIELD})(,({_FIELD}))*') AS is_well_quoted,
           [CASE WHEN text NOT IN ({null_tokens}) THEN text END FOR text IN
               [IF(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)
                FOR raw IN regexp_extract_all(line_text || ',', '({_FIELD}),', 1)]
           ] AS fields
    FROM {table}
    WHERE line_no != 1 AND line_text != ''
    """


def is_castable(value: str, sql_type: str) -> str:
    """Build a predicate that is true if ``value`` parses as the numeric ``sql_type``, and null for null input."""
    is_number = f"regexp_full_match({value}, '{_NUMBER_PATTERNS[sql_type]}')"
    return f"({is_number} AND ({value} IS NULL OR try_cast({value} AS {sql_type}) IS NOT NULL))"


def validate_lines(table: str, layout: CsvLayout) -> str:
    """Extend :func:`split_lines` with a rejection ``reason``, which is null for valid lines."""
    invalid_number_cases = " ".join(
        f"WHEN NOT {is_castable(f'fields[{position}]', sql_type)} THEN '{name} is no {sql_type}'"
        for position, (name, sql_type) in enumerate(layout.columns.items(), start=1)
        if sql_type != "string"
    )
    return f"""
    SELECT *, CASE WHEN NOT is_well_quoted THEN 'broken quoting'
                   WHEN len(fields) != {len(layout.columns)} THEN 'wrong number of fields'
                   {invalid_number_cases} END AS reason
    FROM ({split_lines(table, layout)})
    """


def typed_fields(layout: CsvLayout) -> str:
    """Build the SELECT list that casts ``fields`` to the layout's columns."""
    return ", ".join(
        f"fields[{position}]::{sql_type} AS {name}"
        for position, (name, sql_type) in enumerate(layout.columns.items(), start=1)
    )

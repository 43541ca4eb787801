"""Strict parsing of CSV exports with one record per line.

Spark's CSV parser supports only one null token, converts empty strings to null and tolerates unclosed
quotes. This module reads files as text, then splits, validates and casts with column expressions. Large
files are still parsed in parallel, and malformed lines are quarantined with a reason instead of being
dropped or partially parsed: every input line is accounted for as a header, empty, rejected or accepted.
"""

import csv
import posixpath
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyloom.functions.missing import DEFAULT_MISSING_TOKENS
from tallyloom.functions.sql_text import literal, literal_list, quoted
from tallyloom.plans.lookup import Lookup
from tallyloom.plans.scratch import materialize
from tallyloom.sources import storage
from tallyloom.sources.outputs import quarantine_rows, write_table

# Schema of a raw export table: one row per line, where line 1 of each file is the header.
LINE_COLUMNS = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "line_text": "string",
}

_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_WELL_QUOTED_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER_PATTERNS = {"int": "[+-]?[0-9]+", "bigint": "[+-]?[0-9]+", "double": _DECIMAL}
_ALWAYS_VALID_PATTERNS = {
    "int": "-?[0-9]{1,9}+",
    "bigint": "-?[0-9]{1,18}+",
    "double": _DECIMAL,
    "string": _FIELD,
}

# Ordered from narrowest to widest: inference picks the first type that fits all of a column's values.
_INFERRED_TYPES = ("bigint", "double", "string")


@dataclass(frozen=True)
class CsvLayout:
    """Schema of a CSV export: column names and SQL types, missing-value tokens and header aliases."""

    columns: Mapping[str, str]
    missing_tokens: Sequence[str]
    header_aliases: Mapping[str, str] = field(default_factory=dict)

    def field_order(self, header: Sequence[str]) -> list[str]:
        """Resolve header names to declared columns, ignoring case and treating ``-`` as ``_``."""
        names = [name.lower().replace("-", "_") for name in header]
        names = [self.header_aliases.get(name, name) for name in names]
        if sorted(names) != sorted(self.columns):
            mismatch = sorted(set(names) ^ set(self.columns)) or "repeated names"
            raise ValueError(
                f"The header does not match the declared columns: {mismatch}"
            )
        return names


@dataclass(frozen=True)
class ParsedLines:
    """Parse result holding a typed row or a rejection reason for every non-empty line of an export."""

    table: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The successfully parsed rows, including duplicates."""
        return self.table.where("_rejection IS NULL").drop("_rejection")

    @property
    def rejected(self) -> DataFrame:
        """The ``file_name``, ``line_text`` and ``reason`` of each rejected line."""
        return self.table.where("_rejection IS NOT NULL").select("_rejection.*")

    def set_rejected_aside(self, output_uri: str | None = None) -> DataFrame:
        """Quarantine rejected lines in the ``rejected_lines`` report and return the accepted rows."""
        quarantine_rows(self.rejected, "rejected_lines", output_uri)
        return self.accepted

    def stored(self) -> Self:
        """Materialize the result to avoid reparsing when callers make multiple passes."""
        return type(self)(materialize(self.table, "parsed-lines"))


def read_lines(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Read the files at ``path`` and return the header names and the data lines as ``file_name, line_text``.

    ``file_name`` is relative to the source directory. Raises ``ValueError`` if headers differ between files.
    """
    raw_df = spark.read.text(path, recursiveFileLookup=True)
    header = _read_first_line(spark, path)
    line_order = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    is_header = F.col("value") == header
    by_file = raw_df.select("_metadata.file_path", "value", line_order).groupBy(
        "file_path"
    )
    headers_df = by_file.agg(
        F.min_by("value", "place").alias("value"),
        F.count_if(is_header).alias("headers"),
    )
    header_anomalies_df = Lookup.measure(
        headers_df.where(~is_header | (F.col("headers") > 1))
    ).table
    if mismatch := header_anomalies_df.where(~is_header).first():
        raise ValueError(
            f"The header of {mismatch.file_path} differs from that of the other files"
        )

    # Only the first line of a file is its header. Later lines identical to it are kept as data.
    repeated_headers_df = header_anomalies_df.selectExpr(
        "file_path", "explode(array_repeat(value, int(headers) - 1))"
    )
    lines_df = (
        raw_df.where(~is_header)
        .select("_metadata.file_path", "value")
        .union(repeated_headers_df)
    )
    return next(csv.reader([header])), lines_df.select(
        _file_name(spark, path), F.col("value").alias("line_text")
    )


def read_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Like :func:`read_lines`, but allow line breaks in quoted fields; ``line_text`` holds a whole record.

    Record boundaries can only be found by reading from the start of a file, so each file is read by one task.
    """
    header = next(csv.reader([_read_first_line(spark, path)]))
    names = [f"_c{position}" for position in range(len(header))]
    csv_options = {
        "multiLine": True,
        "header": True,
        "escape": '"',
        "recursiveFileLookup": True,
    }
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, "_corrupt")]
    )
    records_df = spark.read.csv(
        path,
        schema,
        enforceSchema=False,
        columnNameOfCorruptRecord="_corrupt",
        **csv_options,
    )
    records_df = records_df.select("*", "_metadata.file_path").toDF(
        *names, "_corrupt", "file_path"
    )
    line = F.coalesce(
        "_corrupt", csv_line([F.coalesce(name, F.lit("")) for name in names])
    )
    return header, _with_non_inlined_column(records_df, "line_text", line).select(
        _file_name(spark, path), "line_text"
    )


def csv_line(fields: Sequence[Column]) -> Column:
    """Serialize string columns as a CSV record, quoting values that contain a comma, quote or line break."""
    quote = F.lit('"')

    def quote_if_needed(value: Column) -> Column:
        quoted_value = F.concat(quote, F.replace(value, quote, F.lit('""')), quote)
        return F.when(value.rlike('[,"\r\n]'), quoted_value).otherwise(value)

    return F.concat_ws(",", *map(quote_if_needed, fields))


def data_lines(numbered_lines_df: DataFrame) -> DataFrame:
    """Return the non-header lines of a DataFrame with the ``LINE_COLUMNS`` schema."""
    return numbered_lines_df.where("line_no != 1").select("file_name", "line_text")


def parse_lines(
    lines_df: DataFrame, layout: CsvLayout, field_order: Sequence[str] | None = None
) -> ParsedLines:
    """Parse data lines into typed columns, using the layout's column order unless ``field_order`` is given.

    A line is rejected if it has malformed quoting, the wrong number of fields, or a numeric field that
    is neither a missing-value token nor a plain number that fits its type. Whitespace is never trimmed.
    """
    columns = {name: layout.columns[name] for name in field_order or layout.columns}
    cast_exprs = {
        name: f"try_cast(get(_fields, {position}) AS {sql_type}) AS {quoted(name)}"
        for position, (name, sql_type) in enumerate(columns.items())
    }
    # Fast path: one regex accepts nearly all valid lines. Only the rest are validated field by field.
    matches_fast_path = F.col("line_text").rlike(
        _fast_path_line_pattern(columns.values(), layout.missing_tokens)
    )
    reason = F.when(
        ~matches_fast_path, F.expr(_rejection_reason(columns, layout.missing_tokens))
    )
    validated_df = _with_non_inlined_column(
        lines_df.select("file_name", "line_text").where("line_text != ''"),
        "reason",
        reason,
    )
    tokenized_df = _with_non_inlined_column(
        validated_df, "_fields", F.expr(_fields(layout.missing_tokens))
    )
    rejection_expr = (
        "IF(reason IS NULL, NULL, struct(file_name, line_text, reason)) AS _rejection"
    )
    return ParsedLines(
        tokenized_df.selectExpr(*map(cast_exprs.get, layout.columns), rejection_expr)
    )


def infer_types(
    lines_df: DataFrame, names: Sequence[str], missing_tokens: Sequence[str]
) -> DataFrame:
    """Infer each column's narrowest type and count its missing values across all well-formed lines.

    Missing-value tokens do not widen a numeric column to string. Columns with no values default to double.
    """
    type_rank_expr = f"""CASE WHEN value IS NULL THEN NULL WHEN {_is_castable("value", "bigint")} THEN 0
                     WHEN {_is_castable("value", "double")} THEN 1 ELSE 2 END"""
    observed_df = (
        _with_non_inlined_column(
            lines_df.where("line_text != ''"),
            "_fields",
            F.expr(_fields(missing_tokens)),
        )
        .where(F.array_size("_fields") == len(names))
        .selectExpr("posexplode(_fields) AS (column_position, value)")
        .selectExpr(
            "column_position",
            f"{type_rank_expr} AS width",
            "value IS NULL AS is_missing",
        )
    )
    all_columns_df = lines_df.sparkSession.range(
        0, len(names), numPartitions=1
    ).selectExpr("int(id)", "NULL", "false")
    return (
        observed_df.union(all_columns_df)
        .groupBy("column_position")
        .agg(
            F.max("width").alias("width"),
            F.count_if("is_missing").alias("missing_count"),
        )
        .selectExpr(
            "column_position",
            f"array({literal_list(names)})[column_position] AS column_name",
            f"coalesce(get(array({literal_list(_INFERRED_TYPES)}), width), 'double') AS inferred_type",
            "missing_count",
        )
    )


def scan_csv_null_tokens(
    spark: SparkSession, path: str, layout: CsvLayout, multi_line: bool = False
) -> ParsedLines:
    """Read CSV files with the schema declared in ``layout``. The header may list the columns in any order."""
    header, lines_df = (read_records if multi_line else read_lines)(spark, path)
    return parse_lines(lines_df, layout, layout.field_order(header))


def scan_csv_inferred(
    spark: SparkSession,
    path: str,
    missing_tokens: Sequence[str] = DEFAULT_MISSING_TOKENS,
) -> ParsedLines:
    """Read CSV files with the schema from :func:`infer_types`. Blank column names become ``_c<position>``."""
    header, lines_df = read_lines(spark, path)
    names = [name or f"_c{position}" for position, name in enumerate(header)]
    if len({name.lower() for name in names}) != len(names):
        raise ValueError(f"The header repeats a name: {names}")
    types = {
        row.column_name: row.inferred_type
        for row in infer_types(lines_df, names, missing_tokens).collect()
    }
    return parse_lines(
        lines_df, CsvLayout({name: types[name] for name in names}, missing_tokens)
    )


def load_export(
    spark: SparkSession,
    data_source: str,
    output_uri: str,
    layout: CsvLayout,
    multi_line: bool = False,
) -> DataFrame:
    """Load an export into the Parquet table ``<output_uri>/rows``, writing ``rejected_lines`` alongside it."""
    accepted_df = scan_csv_null_tokens(
        spark, data_source, layout, multi_line
    ).set_rejected_aside(output_uri)
    return write_table(accepted_df, output_uri, "rows")


def _read_first_line(spark: SparkSession, path: str) -> str:
    first_row = (
        spark.read.text(path, recursiveFileLookup=True)
        .where("_metadata.file_block_start = 0")
        .first()
    )
    if first_row is None:
        raise ValueError(f"There is no CSV header at {path}")
    return first_row.value


def _file_name(spark: SparkSession, source: str) -> Column:
    """Return ``file_path`` relative to the source directory, or to the parent of a source file or glob pattern."""
    literal_prefix = re.split(r"[*?\[{]", source)[0]
    is_dir = literal_prefix == source and storage.is_folder(spark, source)
    base_dir = source if is_dir else posixpath.dirname(literal_prefix) or "."
    return storage.relative_path(
        spark, storage.decode_uri(F.col("file_path")), base_dir
    ).alias("file_name")


def _with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator so the optimizer does not inline its expression into downstream filters."""
    return df.withColumn(name, F.explode(F.array(value)))


def _fields(missing_tokens: Sequence[str]) -> str:
    """Build SQL that splits a line into unquoted fields with missing values as null; null on malformed quoting."""
    unquote_expr = """IF(startswith(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    fields_expr = f"""CASE WHEN NOT contains(line_text, '"') THEN split(line_text, ',')
                      WHEN line_text RLIKE r'{_WELL_QUOTED_LINE}'
                      THEN transform(regexp_extract_all(line_text || ',', r'({_FIELD}),'), raw -> {unquote_expr}) END"""
    if not missing_tokens:
        return fields_expr
    return f"transform({fields_expr}, text -> IF(text IN ({literal_list(missing_tokens)}), NULL, text))"


def _fast_path_line_pattern(
    sql_types: Iterable[str], missing_tokens: Sequence[str]
) -> str:
    """Build a conservative regex that matches only valid lines, but may miss some of them."""
    tokens = [
        re.escape(token) for token in missing_tokens if not set(token) & set(',"')
    ]
    field_patterns = [
        "|".join([_ALWAYS_VALID_PATTERNS.get(sql_type, "(?!)"), *tokens])
        for sql_type in sql_types
    ]
    # Wrap each field and its terminator in an atomic group to prevent backtracking on invalid lines.
    terminators = [","] * (len(field_patterns) - 1) + [r"\z"]
    return r"\A" + "".join(
        f"(?>(?:{pattern}){terminator})"
        for pattern, terminator in zip(field_patterns, terminators)
    )


def _rejection_reason(columns: Mapping[str, str], missing_tokens: Sequence[str]) -> str:
    """Build SQL that returns a line's first validation error, or null if the line is valid."""
    type_checks = " ".join(
        f"WHEN NOT {_is_castable(f'fields[{position}]', sql_type)} THEN {literal(f'{name} is no {sql_type}')}"
        for position, (name, sql_type) in enumerate(columns.items())
        if sql_type != "string"
    )
    reason_expr = f"""CASE WHEN fields IS NULL THEN 'broken quoting'
                      WHEN size(fields) != {len(columns)} THEN 'wrong number of fields' {type_checks} END"""
    return f"transform(array({_fields(missing_tokens)}), fields -> {reason_expr})[0]"


def _is_castable(value: str, sql_type: str) -> str:
    """Build a SQL predicate that is true when ``value`` is null or parses as ``sql_type``."""
    format_check = (
        rf"{value} RLIKE r'\A{_NUMBER_PATTERNS[sql_type]}\z' AND "
        if sql_type in _NUMBER_PATTERNS
        else ""
    )
    return f"({value} IS NULL OR {format_check}try_cast({value} AS {sql_type}) IS NOT NULL)"

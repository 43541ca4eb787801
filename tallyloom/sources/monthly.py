"""Read monthly Parquet files with schema drift.

A single scan over all files fails if a column is an integer in one month and a double in another,
so each file is read with its own schema and the results are unioned by column name.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.operators.cleaning import cast_columns
from tallyloom.plans.concurrency import map_concurrently
from tallyloom.sources import storage


class MonthlyFileError(Exception):
    """A month's file is missing, unreadable or lacks a column."""

    def __init__(self, month: int, reason: str):
        super().__init__(f"Cannot load month {month}: {reason}")
        self.month = month


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by case-insensitive column name, widening numeric types and keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def scan_monthly_parquet(
    spark: SparkSession,
    source: str,
    pattern: str,
    months: Sequence[int],
    column_types: Mapping[str, str],
    month_column: str | None = None,
) -> DataFrame:
    """Union the files at ``<source>/<pattern>``, optionally adding each row's month as ``month_column``.

    ``pattern`` is a format string with a ``month`` field. Columns in ``column_types`` are required and are
    normalized to the given case and type. All footers are read eagerly, so a job fails before writing output.
    """
    paths = {
        month: storage.join(source, pattern.format(month=month)) for month in months
    }
    if not months or len(set(paths.values())) != len(months):
        raise ValueError(
            f"Expected one file for each of one or more months, got {pattern!r} for {list(months)}"
        )
    schemas = _read_validated_schemas(spark, paths, column_types)

    def scan_months(month_group: Sequence[int]) -> DataFrame:
        return cast_columns(
            spark.read.schema(schemas[month_group[0]]).parquet(
                *map(paths.get, month_group)
            ),
            column_types,
        )

    if month_column:
        return union_by_name(
            scan_months([month]).withColumn(month_column, F.lit(month))
            for month in months
        )
    # Months with the same schema share a scan, which keeps the query plan small as the number of months grows.
    months_by_schema = defaultdict(list)
    for month, schema in schemas.items():
        months_by_schema[schema].append(month)
    return union_by_name(map(scan_months, months_by_schema.values()))


def _read_validated_schemas(
    spark: SparkSession, paths: Mapping[int, str], required_columns: Iterable[str]
) -> dict[int, StructType]:
    def read_schema(month: int) -> StructType:
        try:
            schema = (
                spark.read.option("ignoreCorruptFiles", False)
                .parquet(paths[month])
                .schema
            )
        except (PySparkException, Py4JJavaError) as error:
            raise MonthlyFileError(
                month, f"{paths[month]} is missing or unreadable"
            ) from error
        _require_columns(month, schema, required_columns)
        return schema

    schemas = dict(zip(paths, map_concurrently(spark, read_schema, paths)))
    all_columns = {name for schema in schemas.values() for name in schema.names}
    for month, schema in schemas.items():
        _require_columns(month, schema, all_columns)
    return schemas


def _require_columns(month: int, schema: StructType, columns: Iterable[str]) -> None:
    if missing_columns := {name.lower() for name in columns} - {
        name.lower() for name in schema.names
    }:
        raise MonthlyFileError(
            month, f"its file lacks the columns {sorted(missing_columns)}"
        )

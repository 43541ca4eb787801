"""Missing-value profiling and removal of sparse columns and incomplete rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.missing import is_complete, is_missing_sql
from tallyloom.functions.sql_text import literal, literal_list, quoted


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the SQL ``types``, matching names case-insensitively and adopting the given casing."""
    casts = {
        name.lower(): f"CAST({quoted(name)} AS {sql_type}) AS {quoted(name)}"
        for name, sql_type in types.items()
    }
    canonical_names = {name.lower(): name for name in types}
    renamed_df = df.toDF(
        *(canonical_names.get(name.lower(), name) for name in df.columns)
    )
    return renamed_df.selectExpr(
        *(casts.get(name.lower(), quoted(name)) for name in df.columns)
    )


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise ``KeyError`` for unknown names."""
    columns = list(columns)
    if unknown_columns := [name for name in columns if name not in df.columns]:
        raise KeyError(f"Cannot drop unknown columns: {unknown_columns}")
    return df.drop(*columns)


def count_missing_values(
    df: DataFrame, missing_tokens: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``missing_count`` and ``missing_share`` per group and column in one pass.

    A value is missing if it is null, NaN or an exact match for one of the ``missing_tokens`` strings.
    """
    fields = [field for field in df.schema if field.name not in by]
    counts_sql = ", ".join(
        f"count_if({is_missing_sql(field, missing_tokens)})" for field in fields
    )
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("row_count"), F.expr(f"array({counts_sql}) AS counts"))
        .selectExpr("*", "posexplode(counts) AS (position, missing_count)")
        .selectExpr(
            *map(quoted, by),
            f"array({literal_list(field.name for field in fields)})[position] AS column_name",
            "row_count",
            "missing_count",
            "try_divide(missing_count, row_count) AS missing_share",
        )
    )


def missing_profile(
    df: DataFrame, missing_tokens: Sequence[str], max_share: float
) -> DataFrame:
    """Summarize missing values per column, setting ``is_sparse`` if their share is strictly above ``max_share``."""
    return count_missing_values(df, missing_tokens).selectExpr(
        "column_name",
        "missing_count",
        "missing_share",
        f"(missing_share > {literal(max_share)}) IS TRUE AS is_sparse",
    )


def find_sparse_columns(
    df: DataFrame, missing_tokens: Sequence[str], max_share: float
) -> list[str]:
    """Return the columns flagged as sparse by :func:`missing_profile`, in schema order."""
    sparse = {
        row.column_name
        for row in missing_profile(df, missing_tokens, max_share)
        .where("is_sparse")
        .collect()
    }
    return [name for name in df.columns if name in sparse]


def drop_sparse_columns(
    df: DataFrame, missing_tokens: Sequence[str], max_share: float
) -> DataFrame:
    """Drop columns whose share of missing values is strictly above ``max_share``."""
    return drop_columns(df, find_sparse_columns(df, missing_tokens, max_share))


def drop_incomplete_rows(
    df: DataFrame, missing_tokens: Sequence[str] = ()
) -> DataFrame:
    """Drop rows that contain null, NaN or one of the ``missing_tokens`` strings in any column."""
    return df.where(is_complete(df, df.columns, missing_tokens))

"""Shared test helpers."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NAN, INFINITY = float("nan"), float("inf")


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return _sort_rows(tuple(row) for row in df.collect())


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def run_sql(sql, data_dir):
    """Run DuckDB SQL against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    assert_same_rows(df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order and float rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sorted_tables = (
        _sort_rows(zip(*(column.to_pylist() for column in table.columns)))
        for table in (actual, expected)
    )
    for got, wanted in zip(*sorted_tables):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def write_table(data_dir, table, records):
    """Write test records to Parquet using the table's name and schema. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    pq.write_table(
        pa.Table.from_pylist(records, schema), f"{data_dir}/{table.name}.parquet"
    )
    return str(data_dir)


def read_report(report_dir):
    """Read a CSV report's part files, in order, into one pandas DataFrame."""
    return pd.concat(
        [pd.read_csv(part) for part in sorted(Path(report_dir).glob("part-*.csv"))],
        ignore_index=True,
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def compute_roc_auc(labels, probabilities):
    """Compute ROC AUC: the probability that a random positive scores above a random negative."""
    is_positive = np.asarray(labels) == 1
    num_positives = is_positive.sum()
    ranks = pd.Series(np.asarray(probabilities)).rank()
    return (ranks[is_positive].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~is_positive).sum()
    )


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_rows(rows):
    def sort_key(value):
        if value is None:
            return (0, 0)
        return (2, 0) if value != value else (1, value)

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))

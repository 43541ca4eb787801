"""Write job outputs: CSV reports for users and Parquet tables for downstream jobs.

A rerun overwrites only the job's named folders under ``output_uri``, never ``output_uri`` itself.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyloom.plans.concurrency import map_concurrently
from tallyloom.plans.scratch import scratch_path
from tallyloom.sources import storage

log = logging.getLogger(__name__)


def write_csv_report(df: DataFrame, output_uri: str, name: str) -> DataFrame:
    """Overwrite ``<output_uri>/<name>`` with a CSV report and return a DataFrame that reads it back.

    Every part file has a header. Sort order is preserved across part files taken in filename order.
    """
    path = _output_path(output_uri, name)
    csv_options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.mode("overwrite").csv(path, **csv_options)
    # Without a distinct nullValue, the reader also parses quoted empty strings as null.
    return df.sparkSession.read.csv(
        path, schema=df.schema, multiLine=True, nullValue="\0", **csv_options
    )


def write_csv_reports(
    reports: Mapping[str, DataFrame], output_uri: str
) -> dict[str, DataFrame]:
    """Write multiple named CSV reports concurrently."""
    spark = next(iter(reports.values())).sparkSession
    written_dfs = map_concurrently(
        spark, lambda name: write_csv_report(reports[name], output_uri, name), reports
    )
    return dict(zip(reports, written_dfs))


def write_table(df: DataFrame, output_uri: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``<output_uri>/<name>`` and return a DataFrame that reads it back."""
    path = _output_path(output_uri, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quarantine_rows(
    rejected_df: DataFrame, name: str, output_uri: str | None = None
) -> None:
    """Write rejected rows as CSV, to scratch storage by default, and log their count and location."""
    output_uri = output_uri or scratch_path(rejected_df.sparkSession, "set-aside")
    if count := write_csv_report(rejected_df, output_uri, name).count():
        log.warning(
            "Set aside %d %s in %s",
            count,
            name.replace("_", " "),
            _output_path(output_uri, name),
        )


def _output_path(output_uri: str, name: str) -> str:
    if not name.isidentifier():
        raise ValueError(f"An output needs a plain folder name, got {name!r}")
    return storage.join(output_uri, name)

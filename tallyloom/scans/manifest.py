"""Manifest of scan files, each labeled with the name of its parent directory."""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.frequencies import class_counts
from tallyloom.operators.sampling import STRATIFIED_TEST_ROWS, STRATIFIED_TRAIN_ROWS
from tallyloom.plans.lookup import Lookup
from tallyloom.sources.tables import Table

KEY = "file_path"

SCAN_FILES = Table(
    "scan_files",
    {KEY: "string", "modified_at": "timestamp_ntz", "file_bytes": "binary"},
)

# The parent of the class directories, and its subdirectory that holds previously generated splits.
IMAGE_ROOT = "data"
SPLIT_FOLDER = "train_test_val"


def class_label(
    root: str = IMAGE_ROOT, excluded_dirs: Collection[str] = (SPLIT_FOLDER,)
) -> Column:
    """Extract ``label`` from a ``file_path`` like ``<root>/<label>/<name>``; null for other or excluded paths."""
    class_dir = F.regexp_extract(KEY, rf"\A{re.escape(root)}/([^/]+)/[^/]+\z", 1)
    return F.when(~class_dir.isin("", *excluded_dirs), class_dir).alias("label")


def labeled_manifest(
    files_df: DataFrame,
    root: str = IMAGE_ROOT,
    excluded_dirs: Collection[str] = (SPLIT_FOLDER,),
) -> DataFrame:
    """Filter to files directly inside a class directory, regardless of content, and add their ``label``."""
    return files_df.select("*", class_label(root, excluded_dirs)).where(
        "label IS NOT NULL"
    )


def class_balance(manifest_df: DataFrame) -> DataFrame:
    """Return the file count, fraction of all files and stratified split sizes for each class."""
    counts_df = Lookup.measure(class_counts(manifest_df, "label")).table
    total = counts_df.agg(F.sum("row_count")).first()[0] or 1
    return counts_df.selectExpr(
        "label",
        "row_count AS file_count",
        f"row_count / {total} AS share",
        f"{STRATIFIED_TRAIN_ROWS} AS train_count",
        f"{STRATIFIED_TEST_ROWS} AS test_count",
    ).withColumn("val_count", F.expr("file_count - train_count - test_count"))

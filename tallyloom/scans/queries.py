"""Preprocessing queries and classifiers on the ``scan_files`` and ``backbone_filters`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallyloom.operators import sampling
from tallyloom.operators.indicators import ClassNames, encode_labels
from tallyloom.plans.partitioning import repartition_small_scan
from tallyloom.plans.scratch import materialize, scratch_path
from tallyloom.scans.manifest import (
    KEY,
    SCAN_FILES,
    class_balance,
    class_label,
    labeled_manifest,
)
from tallyloom.sources.image_files import decode_other_formats
from tallyloom.sources.outputs import quarantine_rows

PREVIEW_SCANS = 16


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in a class directory with its label and file name."""
    return _load_manifest(spark, data_dir).withColumn(
        "file_name", F.substring_index(KEY, "/", -1)
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution, overall and for each stratified split."""
    return class_balance(_load_manifest(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign manifest entries to an 80/10/10 train/test/validation split, stratified by label."""
    return sampling.stratified_split(_load_manifest(spark, data_dir), KEY, "label")


def validation_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample one ninth of the non-test entries for validation, keeping the stratified split as ``first_split``."""
    initial_split_df = stratified_split(spark, data_dir).selectExpr(
        KEY, "label", "split_name AS first_split", "split_name"
    )
    return sampling.validation_holdout(initial_split_df, KEY)


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the label of each manifest entry as a class index and a one-hot vector."""
    manifest_df = _load_manifest(spark, data_dir)
    return encode_labels(manifest_df, "label", ClassNames.fit(manifest_df, "label"))


def _load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeled_manifest(SCAN_FILES.read(spark, data_dir).select(KEY))


def _load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_other_formats(
        repartition_small_scan(SCAN_FILES.read(spark, data_dir), KEY)
    )


def _load_labeled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeled_manifest(_load_files(spark, data_dir))

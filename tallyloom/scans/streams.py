"""Streaming computation of scan embeddings with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.images import Backbone, embed_images
from tallyloom.plans.partitioning import repartition_small_scan
from tallyloom.scans.manifest import IMAGE_ROOT, KEY, labeled_manifest
from tallyloom.scans.tree import ImageTree
from tallyloom.sources.image_files import read_file_stream, decode_other_formats
from tallyloom.streaming.appended_table import BatchedTable

_STORED_SCHEMA = f"{KEY} string, label string, embedding array<double>"


def start_embedding_stream(
    files_df: DataFrame,
    backbone: Backbone,
    store_uri: str,
    interval: str | None = None,
    root: str = IMAGE_ROOT,
) -> StreamingQuery:
    """Start or resume a query that embeds the labeled files in a stream of ``file_path, file_bytes`` rows.

    Files that fail to decode are stored with a null embedding, so they are reported and not retried.
    """

    def embed_batch(batch_df: DataFrame) -> DataFrame:
        labeled_df = repartition_small_scan(labeled_manifest(batch_df, root), KEY)
        return embed_images(
            labeled_manifest(decode_other_formats(labeled_df), root), backbone
        )

    return BatchedTable(files_df.sparkSession, store_uri).follow(
        files_df.select(KEY, "file_bytes"), embed_batch, interval
    )


def follow_class_folders(
    spark: SparkSession,
    image_root: str,
    backbone: Backbone,
    store_uri: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run :func:`start_embedding_stream` on the files arriving under ``image_root``.

    Hidden files are ignored, so an upload can be written under a hidden name and then renamed.
    """
    root = ImageTree.at(spark, image_root).name
    return start_embedding_stream(
        read_file_stream(spark, image_root), backbone, store_uri, interval, root
    )


def read_embeddings(spark: SparkSession, store_uri: str) -> DataFrame:
    """Read the ``file_path``, ``label`` and ``embedding`` of all scans embedded so far."""
    return (
        BatchedTable(spark, store_uri)
        .read(_STORED_SCHEMA)
        .where("embedding IS NOT NULL")
    )


def list_unreadable_files(spark: SparkSession, store_uri: str) -> DataFrame:
    """Return the labeled files that have failed to decode so far."""
    return (
        BatchedTable(spark, store_uri)
        .read(_STORED_SCHEMA)
        .where("embedding IS NULL")
        .drop("embedding")
    )

"""Helpers for keying documents, materializing intermediate results, and joining them back to the corpus."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.plans.scratch import scratch_path, scratch_scope

# Ids may be null or duplicated, so the document key also includes a hash of the text.
KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_keyed_texts(docs: DataFrame, *extras: str) -> DataFrame:
    """Select the document key, the text, and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("text_hash"),
        "text",
        *extras,
    )


def attach(
    docs: DataFrame, findings: DataFrame, column: str, how: str = "left"
) -> DataFrame:
    """Join ``column`` from ``findings``, which has one row per key, replacing any existing column of that name.

    ``findings`` grows with the corpus, so it is never broadcast and the plan is the same at any scale.
    """
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("findings.doc_id"))
    same_text = F.hash("docs.text") == F.col("findings.text_hash")
    joined = (
        docs.drop(column)
        .alias("docs")
        .join(findings.hint("merge").alias("findings"), same_id & same_text, how)
    )
    return joined.select("docs.*", f"findings.{column}")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each action in the block finishes. Use for results that truncate lineage.

    If cleanup were left to garbage collection, shuffle files from every step would accumulate on executor disks.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a scratch table in the shared directory and clean up its shuffle files."""
    return _write_and_reload(df, scratch_path(df.sparkSession, label))


def store_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build`` like :func:`store`, then delete its intermediate scratch tables."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        return _write_and_reload(build(), path)


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with a potentially skewed join key to an aggregate grouped by that key.

    Spark splits skewed partitions only if both sides of the join come directly from a shuffle, which an
    aggregate on the join key does not. Materializing the aggregate first enables skew join optimization.
    """
    return df.join(store(agg_df, f"by-{on}"), on, how)


def open_location(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow filesystem and path, for tasks that access files directly."""
    return FileSystem.from_uri(
        uri if uri.startswith("/") else quote(re.sub("^s3a:", "s3:", uri), safe=":/@=")
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Intermediate results stored in the cluster's shared checkpoint directory.

Writing there truncates the lineage, and the data survives executor loss. Scratch tables go to a
per-application subdirectory and are deleted on exit, or earlier when a :func:`scratch_scope` ends.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary one if it is unset."""
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            checkpoint_dir = storage.make_temporary_folder(
                spark, f"file://{tempfile.gettempdir()}"
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, cleaned up when the enclosing scope (or else the application) ends."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key] = storage.make_temporary_folder(
                spark, checkpoint_dir
            )
    return storage.join(
        _scope_folder.get() or _application_folders[cache_key],
        f"{prefix}-{uuid.uuid4().hex}",
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch data to a new directory and delete it on exit."""
    scope_dir = scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        storage.remove_own_folder(spark, scope_dir)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write the rows to a scratch Parquet table and read it back, avoiding recomputation and enabling column pruning."""
    spark = rows.sparkSession
    path = scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Write the rows to a reliable checkpoint, preserving their partitioning and order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def pinned(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint the rows and cache them until exit. Partitions lost with an executor are re-read from the checkpoint."""
    cached_df = checkpointed(rows).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()

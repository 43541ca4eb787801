"""Append a stream to a Parquet table with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyloom.plans.scratch import scratch_scope
from tallyloom.sources import storage
from tallyloom.sources.versions import VersionStore
from tallyloom.streaming.triggers import create_checkpointed_writer


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table stored with its streaming checkpoint under ``root``.

    Spark's file sink logs the files of each committed batch and readers see only those files, so
    partial output from an interrupted batch is never visible.
    """

    spark: SparkSession
    root: str

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume a query that appends the stream to the table."""
        return (
            create_checkpointed_writer(stream_df, self.root, interval)
            .format("parquet")
            .start(storage.join(self.root, "rows"))
        )

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.spark.read.parquet(storage.join(self.root, "rows"))


@dataclass(frozen=True)
class BatchedTable:
    """A variant of :class:`AppendOnlyTable` for transformations that run multiple Spark jobs per micro-batch.

    Each batch is written to its own version store, and already committed batches are skipped.
    """

    spark: SparkSession
    root: str

    def follow(
        self,
        stream_df: DataFrame,
        transform_fn: Callable[[DataFrame], DataFrame],
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume a query that applies ``transform_fn`` to each micro-batch and appends the result."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            store = self._batch(f"batch-{batch_id}")
            if store.latest() is None:
                with scratch_scope(self.spark):
                    store.publish(transform_fn(batch_df))

        return (
            create_checkpointed_writer(stream_df, self.root, interval)
            .foreachBatch(append_batch)
            .start()
        )

    def read(self, schema: str) -> DataFrame:
        """Read all committed rows."""
        batch_stores = map(
            self._batch,
            storage.child_names(self.spark, storage.join(self.root, "rows")),
        )
        paths = [
            store.path(version) for store in batch_stores if (version := store.latest())
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _batch(self, name: str) -> VersionStore:
        return VersionStore(self.spark, storage.join(self.root, "rows", name))

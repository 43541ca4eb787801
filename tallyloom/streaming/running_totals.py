"""Incrementally persist the result of a streaming aggregation.

Spark's state store holds the running sums. There is no watermark because late data must always be
counted; state grows with the number of groups, not rows. Each micro-batch writes new totals only
for the groups it updated, and readers take the latest row per group. Replays are idempotent: a
batch replayed after a restart writes the same totals again, so nothing is double-counted.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.sources import storage
from tallyloom.sources.versions import VersionStore
from tallyloom.streaming.triggers import create_checkpointed_writer

# Compact the changelog into a snapshot after this many batches to limit how much readers scan.
BATCHES_PER_SNAPSHOT = 20


@dataclass(frozen=True)
class RunningTotals:
    """The result of a streaming aggregation, stored with its checkpoint under ``root``."""

    spark: SparkSession
    root: str
    keys: Sequence[str]
    _own_versions: dict[str, int] = field(
        default_factory=dict, init=False, compare=False
    )

    def follow(
        self, totals_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume a query that persists a streaming aggregation grouped by ``keys``."""
        writer = create_checkpointed_writer(totals_df, self.root, interval).outputMode(
            "update"
        )
        return writer.foreachBatch(lambda updates_df, _: self.store(updates_df)).start()

    def store(self, updates_df: DataFrame) -> None:
        """Write the new totals of the updated groups.

        Versions written by this instance are deleted once two newer snapshots exist, giving readers time to finish.
        """
        snapshot_version = self._snapshots.latest() or 0
        changelog = self._changes_after(snapshot_version)
        version = changelog.publish(updates_df)
        self._own_versions[changelog.path(version)] = snapshot_version
        if version >= BATCHES_PER_SNAPSHOT:
            new_snapshot_version = self._snapshots.publish(self.read())
            self._own_versions[self._snapshots.path(new_snapshot_version)] = (
                new_snapshot_version
            )
            for path in [
                path
                for path, base_version in self._own_versions.items()
                if base_version < snapshot_version
            ]:
                storage.remove_own_folder(self.spark, path)
                del self._own_versions[path]

    def read(self) -> DataFrame:
        """Return the latest totals for every group."""
        snapshot_version = self._snapshots.latest()
        changelog = self._changes_after(snapshot_version)
        paths = [changelog.path(version) for version in changelog.complete_versions()]
        if not paths:
            return self._snapshots.read()
        df = self.spark.read.option("basePath", changelog.root).parquet(*paths)
        if snapshot_version:
            snapshot_df = self.spark.read.parquet(
                self._snapshots.path(snapshot_version)
            )
            df = df.unionByName(snapshot_df.withColumn("version", F.lit(0)))
        totals = F.struct(
            *(name for name in df.columns if name not in {*self.keys, "version"})
        )
        return (
            df.groupBy(*self.keys)
            .agg(F.max_by(totals, "version").alias("newest"))
            .select(*self.keys, "newest.*")
        )

    @property
    def _snapshots(self) -> VersionStore:
        return VersionStore(self.spark, storage.join(self.root, "snapshots"))

    def _changes_after(self, snapshot_version: int | None) -> VersionStore:
        return VersionStore(
            self.spark,
            storage.join(
                self.root, "changes", f"after-snapshot-{snapshot_version or 0}"
            ),
        )

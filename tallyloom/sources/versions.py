"""Versioned storage for replacing tables and models atomically.

Each version is a ``version=<n>`` folder that is committed by writing a success marker. An
interrupted run leaves the previous version current, so readers never see a partial write.
This module never deletes data; expire old versions with the storage system's retention policy.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.sources import storage

_VERSION_FOLDER = re.compile(r"version=(\d+)")
_SUCCESS_MARKER = "_SUCCESS"
_MARK_SUCCESS_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class VersionStore:
    """A versioned store under ``root``. Concurrent writers are not supported."""

    spark: SparkSession
    root: str

    def path(self, version: int) -> str:
        return storage.join(self.root, f"version={version}")

    def complete_versions(self) -> Iterator[int]:
        """Yield committed versions, newest first."""
        for version in sorted(self._started_versions(), reverse=True):
            if storage.exists(
                self.spark, storage.join(self.path(version), _SUCCESS_MARKER)
            ):
                yield version

    def latest(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.complete_versions(), None)

    def latest_path(self) -> str:
        """Return the path of the latest committed version."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been stored under {self.root}")
        return self.path(version)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest committed version."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.latest_path())

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Write ``df`` as the next version and return the version number."""
        version = self._next_version()
        df.write.option(_MARK_SUCCESS_SETTING, True).parquet(
            self.path(version), partitionBy=list(partition_by) or None
        )
        return version

    def publish_folder(self, write_fn: Callable[[str], None]) -> int:
        """Call ``write_fn`` with the next version's path, e.g. to save a model, then commit and return the version."""
        version = self._next_version()
        write_fn(self.path(version))
        storage.write_json(
            self.spark, storage.join(self.path(version), _SUCCESS_MARKER), {}
        )
        return version

    def _next_version(self) -> int:
        return max(self._started_versions(), default=0) + 1

    def _started_versions(self) -> list[int]:
        matches = map(
            _VERSION_FOLDER.fullmatch, storage.child_names(self.spark, self.root)
        )
        return [int(match[1]) for match in matches if match]

"""Parquet tables with an explicit schema."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.functions.sql_text import quoted
from tallyloom.sources import storage

# By default, a file stream ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "365000d"


@dataclass(frozen=True)
class Table:
    """A table definition: a name and an ordered mapping of column names to SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quoted(name)} {sql_type}" for name, sql_type in self.columns.items()
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
        return spark.read.schema(self.schema).parquet(
            storage.join(data_dir, f"{self.name}.parquet")
        )

    def read_stream(
        self, spark: SparkSession, input_dir: str, files_per_batch: int = 1000
    ) -> DataFrame:
        """Stream this table's Parquet files from ``input_dir`` recursively, regardless of file age."""
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        ).parquet(input_dir)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as one per feature. Scanning it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

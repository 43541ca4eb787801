"""How common each value is: frequency encoding and class weights."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.sql_text import literal_list, quoted
from tallyloom.plans.lookup import Lookup
from tallyloom.plans.scratch import checkpointed
from tallyloom.sources import storage


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` and ``row_count`` for each distinct non-null value, in one pass.

    Values keep their type if all columns share it and are cast to string otherwise. Supports streaming DataFrames.
    """
    types = {sql_type for name, sql_type in df.dtypes if name in columns}
    common_type = types.pop() if len(types) == 1 else "string"
    values_sql = ", ".join(f"CAST({quoted(name)} AS {common_type})" for name in columns)
    return (
        df.selectExpr(
            f"posexplode(CAST(array({values_sql}) AS ARRAY<{common_type}>)) AS (position, value)"
        )
        .where("value IS NOT NULL")
        .groupBy("position", "value")
        .count()
        .selectExpr(
            f"string(array({literal_list(columns)})[position]) AS column_name",
            "value",
            "count AS row_count",
        )
    )


def with_shares(counts_df: DataFrame) -> DataFrame:
    """Add each value's ``share`` of its column's non-null rows to the output of :func:`value_counts`."""
    # Broadcast the totals (one row per column). A window would shuffle all of a column's values into one partition.
    totals_df = (
        counts_df.groupBy("column_name")
        .agg(F.sum("row_count"))
        .toDF("_column", "_total")
    )
    return counts_df.join(
        F.broadcast(totals_df), F.expr("column_name <=> _column")
    ).selectExpr("column_name", "value", "row_count", "row_count / _total AS share")


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` and ``share`` of each distinct non-null value in the given columns."""
    return with_shares(value_counts(df, columns))


@dataclass(frozen=True)
class FrequencyEncoding:
    """A fitted frequency encoding for columns whose cardinality is too high for one-hot encoding."""

    output_names: Mapping[str, str]
    frequencies: Lookup

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], suffix: str) -> Self:
        """Compute the relative frequency of each value. Output columns are named ``<column><suffix>``."""
        frequencies = Lookup.measure_stored(
            checkpointed(value_frequencies(df, columns))
        )
        return cls({name: name + suffix for name in columns}, frequencies)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the frequency-encoded columns. Nulls stay null, and values unseen during fitting map to 0."""
        for column, output_col in self.output_names.items():
            df = self._per_column[column].attach(
                df, F.expr(quoted(column)), "value", {"share": output_col}
            )
        return df.withColumns(
            {
                output_col: F.expr(
                    f"IF({quoted(column)} IS NULL, NULL, coalesce({quoted(output_col)}, 0D))"
                )
                for column, output_col in self.output_names.items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoding to a new directory."""
        frequencies_df = self.frequencies.table
        frequencies_df.write.parquet(storage.join(path, "frequencies"))
        metadata = {
            "output_names": self.output_names,
            "schema": frequencies_df.schema.toDDL(),
        }
        storage.write_json(spark, storage.join(path, "frequencies.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = storage.read_json(spark, storage.join(path, "frequencies.json"))
        frequencies_df = spark.read.schema(metadata["schema"]).parquet(
            storage.join(path, "frequencies")
        )
        return cls(metadata["output_names"], Lookup.measure_stored(frequencies_df))

    @cached_property
    def _per_column(self) -> dict[str, Lookup]:
        return {
            name: self.frequencies.where(F.col("column_name") == name)
            for name in self.output_names
        }


def frequency_encode(df: DataFrame, columns: Sequence[str], suffix: str) -> DataFrame:
    """Replace each column with ``<column><suffix>``, the relative frequency of its value in ``df``."""
    return FrequencyEncoding.fit(df, columns, suffix).transform(df).drop(*columns)


def distinct_classes(df: DataFrame, label_col: str) -> DataFrame:
    """Return the distinct labels."""
    return df.select(label_col).distinct()


def class_counts(df: DataFrame, label_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``row_count`` of each class, overall or within groups such as splits."""
    return df.groupBy(*by, label_col).agg(F.count("*").alias("row_count"))


def balanced_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Return the labelled rows with a ``class_weight`` of ``N / (k * n)``, so all k classes contribute equally."""
    labelled_df = df.where(F.isnotnull(label_col))
    counts_lookup = Lookup.measure(class_counts(labelled_df, label_col))
    mean_class_size = counts_lookup.table.agg(F.avg("row_count")).first()[0] or 0.0
    joined_df = counts_lookup.attach(
        labelled_df, F.col(label_col), label_col, {"row_count": "class_weight"}
    )
    return joined_df.withColumn("class_weight", mean_class_size / F.col("class_weight"))

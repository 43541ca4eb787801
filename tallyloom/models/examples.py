"""Labelled training examples and the encoder that converts them to feature vectors."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame

from tallyloom.operators.features import FeatureColumns, FeatureEncoder
from tallyloom.operators.sampling import balanced_halves, train_test_split
from tallyloom.plans.scratch import materialize


@dataclass(frozen=True)
class Examples:
    """A dataset with a unique ``key``, a binary ``label`` and the feature input columns listed in ``sources``.

    Categorical columns are one-hot encoded only in :meth:`vectors`, so the wide representation
    is never shuffled and is built only for the rows that a model reads.
    """

    rows: DataFrame
    key: str
    sources: Sequence[str]
    encoder: FeatureEncoder

    @classmethod
    def encode(cls, clean_df: DataFrame, key: str, columns: FeatureColumns) -> Self:
        """Fit the encoder on cleaned rows and materialize them with their share features for reuse."""
        encoder = FeatureEncoder.fit(clean_df, columns)
        source_columns = [
            *columns.numbers,
            *columns.categories,
            *encoder.shares.output_names.values(),
        ]
        df = materialize(
            encoder.shares.transform(clean_df).select(key, "label", *source_columns),
            "examples",
        )
        return cls(df, key, source_columns, encoder)

    @property
    def width(self) -> int:
        return len(self.encoder.features)

    @property
    def training(self) -> Self:
        return self.where("split_name = 'train'")

    @property
    def held_out(self) -> Self:
        return self.where("split_name = 'test'")

    def vectors(self) -> DataFrame:
        """Return the rows with the source columns replaced by a ``pyspark.ml`` vector column, ``features``."""
        return self.encoder.with_sparse_vector(self.rows).drop(*self.sources)

    def with_test_split(self, test_fraction: float) -> Self:
        """Add a random train/test ``split_name`` column, which :attr:`training` and :attr:`held_out` filter on."""
        return self.with_rows(train_test_split(self.rows, self.key, test_fraction))

    def with_balanced_halves(self) -> Self:
        """Add a ``split_name`` column that splits a class-balanced sample 50/50 and leaves the other rows unused."""
        return self.with_rows(balanced_halves(self.rows, self.key, "label"))

    def with_rows(self, df: DataFrame) -> Self:
        return replace(self, rows=df)

    def where(self, condition: Column | str) -> Self:
        return self.with_rows(self.rows.where(condition))

    def select_features(self, indices: Sequence[int]) -> Self:
        """Return a copy that encodes only the features at the given indices."""
        return replace(self, encoder=self.encoder.select_features(indices))

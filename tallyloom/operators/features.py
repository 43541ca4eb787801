"""Encoding of cleaned data as numeric, one-hot and frequency-encoded model features."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import groupby
from typing import Self

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.sql_text import literal_list, quoted
from tallyloom.operators.frequencies import FrequencyEncoding
from tallyloom.operators.indicators import (
    Level,
    OneHotEncoding,
    indicator,
    indicator_name,
    level_type,
)
from tallyloom.plans.concurrency import run_concurrently
from tallyloom.sources import storage


@dataclass(frozen=True)
class FeatureColumns:
    """Input columns by encoding: ``numbers`` are passed through, ``categories`` are one-hot encoded, and
    high-cardinality ``codes`` are frequency encoded as ``<column><share_suffix>``.
    """

    numbers: Sequence[str]
    categories: Sequence[str]
    codes: Sequence[str]
    share_suffix: str

    def without(self, columns: Collection[str]) -> Self:
        """Return a copy that excludes the given columns."""

        def drop_excluded(names: Sequence[str]) -> list[str]:
            return [name for name in names if name not in columns]

        return type(self)(
            *map(drop_excluded, (self.numbers, self.categories, self.codes)),
            self.share_suffix,
        )


@dataclass(frozen=True)
class Feature:
    """A model input and its source column. One-hot indicators also have a ``level``."""

    name: str
    column: str
    level: Level | None = None

    @property
    def is_indicator(self) -> bool:
        return self.level is not None

    @property
    def sql(self) -> str:
        """The SQL expression for this feature. Assumes frequency encoding has already been applied."""
        return (
            indicator(self.column, self.level)
            if self.is_indicator
            else quoted(self.name)
        )


@dataclass(frozen=True)
class FeatureEncoder:
    """An ordered list of features and the fitted state needed to compute them for new data."""

    features: Sequence[Feature]
    shares: FrequencyEncoding

    @classmethod
    def fit(cls, df: DataFrame, columns: FeatureColumns) -> Self:
        """Fit an encoder for all features, ordered as numeric, one-hot (one per level), then frequency-encoded."""
        one_hot_encoding, frequency_encoding = run_concurrently(
            df.sparkSession,
            lambda: OneHotEncoding.fit(df, columns.categories),
            lambda: FrequencyEncoding.fit(df, columns.codes, columns.share_suffix),
        )
        features = [Feature(name, name) for name in columns.numbers]
        for column, levels in one_hot_encoding.levels.items():
            features += [
                Feature(indicator_name(column, level), column, level)
                for level in levels
            ]
        features += [
            Feature(name, column)
            for column, name in frequency_encoding.output_names.items()
        ]
        return cls(features, frequency_encoding)

    @classmethod
    def fit_selected(
        cls, df: DataFrame, columns: FeatureColumns, names: Sequence[str]
    ) -> Self:
        """Fit only the named features, in the given order. An indicator whose level never occurs is always 0."""
        features = [_resolve_feature(name, df, columns) for name in names]
        code_columns = [
            feature.column for feature in features if feature.column in columns.codes
        ]
        return cls(
            features, FrequencyEncoding.fit(df, code_columns, columns.share_suffix)
        )

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def input_columns(self) -> list[str]:
        """The source columns that must be populated in each input row."""
        return list(dict.fromkeys(feature.column for feature in self.features))

    def positions(self, names: Sequence[str]) -> list[int]:
        """Return the positions of the named features. Raise ``KeyError`` for an unknown name."""
        position_by_name = {name: position for position, name in enumerate(self.names)}
        return [position_by_name[name] for name in names]

    def select_features(self, positions: Sequence[int]) -> Self:
        """Return an encoder restricted to the features at the given positions."""
        return self._with_features([self.features[position] for position in positions])

    def select_named(
        self, df: DataFrame, columns: FeatureColumns, names: Sequence[str]
    ) -> Self:
        """Return the equivalent of :meth:`fit_selected` on this encoder's training data, without refitting."""
        return self._with_features(
            [_resolve_feature(name, df, columns) for name in names]
        )

    def to_columns(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return ``keep_columns`` followed by one named column per feature."""
        feature_exprs = [
            f"{feature.sql} AS {quoted(feature.name)}" for feature in self.features
        ]
        return self.shares.transform(df).selectExpr(
            *map(quoted, keep_columns), *feature_exprs
        )

    def to_vectors(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return ``keep_columns`` followed by ``features``, an array of all feature values as doubles."""
        return self.shares.transform(df).select(
            *map(quoted, keep_columns), self.vector().alias("features")
        )

    def vector(self) -> Column:
        """Return all features as a dense array. Assumes frequency encoding has already been applied."""
        return F.expr(
            f"CAST(array({', '.join(feature.sql for feature in self.features)}) AS ARRAY<DOUBLE>)"
        )

    def with_sparse_vector(self, df: DataFrame) -> DataFrame:
        """Add the ``pyspark.ml`` vector ``features`` to already frequency-encoded rows. Nulls become NaN.

        Each categorical column costs one hash lookup and one vector entry, regardless of its cardinality.
        """
        encoded_df, input_cols = df, []
        for is_indicator, group in groupby(
            self.features, lambda feature: feature.is_indicator
        ):
            if is_indicator:
                input_cols.append(f"_indicators_{len(input_cols)}")
                encoded_df = _with_indicators(encoded_df, list(group), input_cols[-1])
            else:
                input_cols += [feature.name for feature in group]
        if not input_cols:
            return df.withColumn("features", array_to_vector(self.vector()))
        assembler = VectorAssembler(
            inputCols=input_cols, outputCol="features", handleInvalid="keep"
        )
        return assembler.transform(encoded_df).select(
            *map(quoted, df.columns), "features"
        )

    def nonzero_entries(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return one row per nonzero feature value, with ``keep_columns`` and its position, value and name."""
        entries, level_positions = [], defaultdict(list)
        for position, feature in enumerate(self.features):
            if feature.is_indicator:
                level_positions[feature.column] += [feature.level, position]
            else:
                entries.append(f"struct({position}, double({feature.sql}))")
        for column, pairs in level_positions.items():
            entries.append(
                f"struct(try_element_at(map({literal_list(pairs)}), {quoted(column)}), 1D)"
            )
        array_sql = f"CAST(array({', '.join(entries)}) AS ARRAY<STRUCT<feature_position: INT, feature_value: DOUBLE>>)"
        return (
            self.shares.transform(df)
            .selectExpr(*map(quoted, keep_columns), f"inline({array_sql})")
            .where("feature_position IS NOT NULL AND feature_value != 0")
            .selectExpr(
                "*",
                f"string(array({literal_list(self.names)})[feature_position]) AS feature_name",
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder to a new directory."""
        self.shares.save(spark, path)
        storage.write_json(
            spark,
            storage.join(path, "features.json"),
            [asdict(feature) for feature in self.features],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        features = [
            Feature(**fields)
            for fields in storage.read_json(spark, storage.join(path, "features.json"))
        ]
        return cls(features, FrequencyEncoding.load(spark, path))

    def _with_features(self, features: Sequence[Feature]) -> Self:
        used_columns = {feature.column for feature in features}
        output_names = {
            column: name
            for column, name in self.shares.output_names.items()
            if column in used_columns
        }
        return type(self)(features, replace(self.shares, output_names=output_names))


def _with_indicators(
    df: DataFrame, features: Sequence[Feature], output_col: str
) -> DataFrame:
    indices = {
        column: index
        for index, column in enumerate(
            dict.fromkeys(feature.column for feature in features)
        )
    }
    tokens_sql = ", ".join(
        f"coalesce('{index}:' || {quoted(column)}, '')"
        for column, index in indices.items()
    )
    vocabulary = [f"{indices[feature.column]}:{feature.level}" for feature in features]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="_cells", outputCol=output_col
    )
    return vectorizer.transform(df.withColumn("_cells", F.expr(f"array({tokens_sql})")))


def _resolve_feature(name: str, df: DataFrame, columns: FeatureColumns) -> Feature:
    if name in columns.numbers:
        return Feature(name, name)
    for code_column in columns.codes:
        if name == code_column + columns.share_suffix:
            return Feature(name, code_column)
    # One column name can be a prefix of another, so try the longest first.
    for column in sorted(columns.categories, key=len, reverse=True):
        if name.startswith(f"{column}_"):
            return Feature(
                name, column, level_type(df, column)(name.removeprefix(f"{column}_"))
            )
    raise KeyError(f"No column gives the feature {name!r}")

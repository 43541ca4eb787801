"""Encoders fitted on historical searches and persisted to monitor drift in later searches."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.booking.searches import FEATURE_COLUMNS, KEY
from tallyloom.operators.frequencies import FrequencyEncoding
from tallyloom.operators.indicators import OneHotEncoding
from tallyloom.operators.scaling import Standardizer
from tallyloom.plans.concurrency import run_concurrently
from tallyloom.sources.versions import VersionStore

_DISTANCE = "orig_destination_distance"


@dataclass(frozen=True)
class SearchEncoders:
    """One-hot encoding for categorical columns, frequency encoding for code columns and a distance scaler."""

    levels: OneHotEncoding
    shares: FrequencyEncoding
    distance: Standardizer

    @classmethod
    def fit(cls, clean_df: DataFrame) -> Self:
        """Fit all three encoders concurrently on cleaned searches."""
        encoders = run_concurrently(
            clean_df.sparkSession,
            lambda: OneHotEncoding.fit(clean_df, FEATURE_COLUMNS.categories),
            lambda: FrequencyEncoding.fit(
                clean_df, FEATURE_COLUMNS.codes, FEATURE_COLUMNS.share_suffix
            ),
            lambda: Standardizer.fit_columns(clean_df, [_DISTANCE]),
        )
        return cls(*encoders)

    def transform(self, clean_df: DataFrame) -> DataFrame:
        """Return each search's frequency encodings, unseen category count and standardized distance."""
        return self.distance.transform(
            self.shares.transform(clean_df), [_DISTANCE]
        ).select(
            KEY,
            *self.shares.output_names.values(),
            self.levels.unseen_count().alias("unseen_levels"),
            F.col(_DISTANCE).alias("distance_scaled"),
        )

    def save(self, spark: SparkSession, uri: str) -> None:
        """Save the encoders as a new version under ``uri``."""

        def write_encoders(version_dir: str) -> None:
            for encoder in (self.levels, self.shares, self.distance):
                encoder.save(spark, version_dir)

        VersionStore(spark, uri).publish_folder(write_encoders)

    @classmethod
    def load(cls, spark: SparkSession, uri: str) -> Self:
        """Load the latest fully written version of the encoders."""
        version_dir = VersionStore(spark, uri).latest_path()
        return cls(
            *(
                encoder_cls.load(spark, version_dir)
                for encoder_cls in (OneHotEncoding, FrequencyEncoding, Standardizer)
            )
        )

"""The readmission model: a fitted feature encoder and a random forest, saved and applied together."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.missing import is_complete
from tallyloom.functions.scores import apply_threshold
from tallyloom.models.examples import Examples
from tallyloom.models.forest import Forest
from tallyloom.operators.features import FeatureEncoder
from tallyloom.readmission.encounters import (
    FEATURE_COLUMNS,
    KEY,
    MISSING,
    CleanEncounters,
)
from tallyloom.sources.versions import VersionStore

# False negatives cost more than false positives, so the decision threshold is below 0.5.
THRESHOLD = 0.40


def flag_readmission(probability: Column) -> Column:
    """Return 1 if the probability is at or above the threshold, otherwise 0."""
    return apply_threshold(probability, THRESHOLD, inclusive=True)


def encode_encounters(cleaned: CleanEncounters) -> Examples:
    """Encode each clean encounter as a vector of counts, one-hot categories and diagnosis frequencies."""
    return Examples.encode(
        cleaned.rows, KEY, FEATURE_COLUMNS.without(cleaned.removed_columns)
    )


@dataclass(frozen=True)
class ReadmissionModel:
    """A random forest and the encoder for the exact features it was trained on."""

    encoder: FeatureEncoder
    forest: Forest

    def score(
        self, encounters_df: DataFrame, passthrough_cols: Sequence[str] = (KEY,)
    ) -> DataFrame:
        """Score raw encounters, returning ``passthrough_cols``, ``is_scored``, ``probability`` and ``predicted``.

        Encounters missing a required input are retained with null scores. Values unseen in
        training get an all-zero one-hot encoding and a frequency of 0.
        """
        flagged_df = encounters_df.withColumn(
            "is_scored",
            is_complete(encounters_df, self.encoder.input_columns, [MISSING]),
        )
        features_df = self.encoder.with_sparse_vector(
            self.encoder.shares.transform(flagged_df)
        )
        scored_df = self.forest.score(
            features_df.select(*passthrough_cols, "is_scored", "features")
        )
        probability = F.expr("IF(is_scored, probability, NULL)")
        return scored_df.withColumns(
            {"probability": probability, "predicted": flag_readmission(probability)}
        )

    def save(self, spark: SparkSession, model_uri: str) -> None:
        """Save the model as the next version under ``model_uri``."""

        def write_artifacts(version_dir: str) -> None:
            self.encoder.save(spark, version_dir)
            self.forest.save(spark, version_dir)

        VersionStore(spark, model_uri).publish_folder(write_artifacts)

    @classmethod
    def load(cls, spark: SparkSession, model_uri: str) -> Self:
        """Load the latest fully written model version."""
        version_dir = VersionStore(spark, model_uri).latest_path()
        return cls(
            FeatureEncoder.load(spark, version_dir), Forest.load(spark, version_dir)
        )

"""The booking model: fitted encoders, feature scaling and a dense network, saved and applied together."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.booking.searches import (
    FEATURE_COLUMNS,
    KEY,
    SELECTED_FEATURES,
    mark_scorable,
)
from tallyloom.functions.scores import apply_threshold
from tallyloom.models.dense import DenseNetwork
from tallyloom.models.training import (
    TrainingSettings,
    score_batch,
    score_epochs,
    train_network,
)
from tallyloom.operators.evaluation import mean_cross_entropy
from tallyloom.operators.features import FeatureEncoder
from tallyloom.operators.frequencies import balanced_class_weights
from tallyloom.operators.sampling import train_test_split
from tallyloom.operators.scaling import Standardizer
from tallyloom.plans.scratch import materialize
from tallyloom.sources import storage
from tallyloom.sources.versions import VersionStore

THRESHOLD = 0.5
TEST_FRACTION = 0.3

# Units and dropout rates of the network's hidden layers.
HIDDEN_WIDTHS = (32, 128, 64)
DROPOUT = (0.0, 0.5, 0.25)

# Bookings are rare and noisy, so the network overfits without strong weight decay.
TRAINING = TrainingSettings(
    epochs=40, batch_size=64, learning_rate=0.002, weight_decay=2.0
)


def predict_booking(probability: Column) -> Column:
    """Return 1 where the probability is strictly above the threshold, otherwise 0."""
    return apply_threshold(probability, THRESHOLD, inclusive=False)


@dataclass(frozen=True)
class BookingModel:
    """A feature encoder and a trained network. The network also holds the scaling parameters."""

    encoder: FeatureEncoder
    network: DenseNetwork

    def score(
        self, searches: DataFrame, passthrough_cols: Sequence[str] = (KEY,)
    ) -> DataFrame:
        """Score a batch or streaming DataFrame of raw searches.

        Returns ``passthrough_cols`` plus ``is_scored``, ``probability`` and ``predicted``.
        Incomplete searches are retained but not scored. Values unseen in training have frequency 0.
        """
        vectors_df = self.encoder.to_vectors(
            mark_scorable(searches), [*passthrough_cols, "is_scored"]
        )
        inputs_df = vectors_df.selectExpr(
            *passthrough_cols, "is_scored", "IF(is_scored, features, NULL) AS inputs"
        )
        return _with_predictions(score_batch(inputs_df, self.network))

    def save(self, spark: SparkSession, model_uri: str) -> None:
        """Save the model as a new version under ``model_uri``."""

        def write_model(version_dir: str) -> None:
            self.encoder.save(spark, version_dir)
            storage.write_json(
                spark, storage.join(version_dir, "network.json"), self.network.to_json()
            )

        VersionStore(spark, model_uri).publish_folder(write_model)

    @classmethod
    def load(cls, spark: SparkSession, model_uri: str) -> Self:
        """Load the latest fully written version of the model."""
        version_dir = VersionStore(spark, model_uri).latest_path()
        network = DenseNetwork.from_json(
            storage.read_json(spark, storage.join(version_dir, "network.json"))
        )
        return cls(FeatureEncoder.load(spark, version_dir), network)


@dataclass(frozen=True)
class BookingTraining:
    """Result of a training run: encoded examples with their ``split_name`` and a network snapshot per epoch."""

    encoder: FeatureEncoder
    examples: DataFrame
    history: Sequence[DenseNetwork]

    @property
    def model(self) -> BookingModel:
        return BookingModel(self.encoder, self.history[-1])

    def predictions(self) -> DataFrame:
        """Return the final network's ``probability`` and ``predicted`` for every example."""
        return _with_predictions(score_batch(self.examples, self.history[-1]))

    def progress(self) -> DataFrame:
        """Return per-epoch recall and class-balanced loss on the training set. Both are 0 if it is empty."""
        scored_df = score_epochs(
            self.examples.where("split_name = 'train'").select("label", "inputs"),
            self.history,
        )
        class_metrics_df = scored_df.groupBy(
            F.col("epoch_no").alias("round_no"), "label"
        ).agg(
            F.count("*").alias("row_count"),
            mean_cross_entropy(F.get("probabilities", "label")).alias("loss"),
            F.avg(predict_booking(F.get("probabilities", 1))).alias("flagged_share"),
        )
        epochs_df = self.examples.sparkSession.range(
            1, len(self.history) + 1, numPartitions=1
        )
        padded_df = class_metrics_df.unionByName(
            epochs_df.selectExpr("int(id) AS round_no"), allowMissingColumns=True
        )
        return padded_df.groupBy("round_no").agg(
            F.expr("coalesce(sum(row_count), 0) AS train_rows"),
            F.expr("coalesce(avg(loss), 0) AS loss"),
            F.expr("max(IF(label = 1, flagged_share, 0)) AS recall"),
        )


def train_booking_network(
    labelled_df: DataFrame,
    test_fraction: float = 0.0,
    features: Sequence[str] = SELECTED_FEATURES,
    settings: TrainingSettings = TRAINING,
) -> BookingTraining:
    """Train a class-weighted network on cleaned, labelled searches, holding out a random ``test_fraction``.

    Frequency encoding and scaling do not use labels and are fitted on all input rows.
    """
    encoder = FeatureEncoder.fit_selected(labelled_df, FEATURE_COLUMNS, features)
    return train_on_encoded(
        encoder.shares.transform(labelled_df), encoder, test_fraction, settings
    )


def train_on_encoded(
    encoded_df: DataFrame,
    encoder: FeatureEncoder,
    test_fraction: float,
    settings: TrainingSettings,
) -> BookingTraining:
    """Train as in :func:`train_booking_network`, on searches already frequency-encoded by a fitted encoder."""
    vectors_df = materialize(
        encoded_df.select(KEY, "label", encoder.vector().alias("inputs")), "examples"
    )
    scaler = Standardizer.fit(vectors_df, F.col("inputs"), len(encoder.features))
    if test_fraction:
        examples_df = train_test_split(vectors_df, KEY, test_fraction, settings.seed)
    else:
        examples_df = vectors_df.withColumn("split_name", F.lit("train"))
    weighted_df = balanced_class_weights(
        examples_df.where("split_name = 'train'"), "label"
    )
    initial_network = DenseNetwork.untrained(
        scaler.means, scaler.factors, HIDDEN_WIDTHS, DROPOUT, 2, settings.seed
    )
    history = train_network(
        weighted_df.withColumnRenamed("label", "class_index"),
        KEY,
        initial_network,
        settings,
    )
    return BookingTraining(encoder, examples_df, history)


def _with_predictions(scored_df: DataFrame) -> DataFrame:
    probability = F.get("probabilities", 1)
    predictions_df = scored_df.withColumns(
        {"probability": probability, "predicted": predict_booking(probability)}
    )
    return predictions_df.drop("probabilities")

"""Random forests for binary classification, built on ``pyspark.ml``."""

import logging
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.functions.scores import apply_threshold, safe_divide
from tallyloom.models.examples import Examples
from tallyloom.operators.frequencies import balanced_class_weights
from tallyloom.operators.ranking import top_rows
from tallyloom.operators.sampling import stratified_folds
from tallyloom.plans.partitioning import shard_count, shuffle_into_shards
from tallyloom.plans.scratch import pinned, scratch_path
from tallyloom.sources import storage
from tallyloom.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

UNLIMITED_DEPTH = 0
MAX_TREE_DEPTH = 30

# Every shard sends statistics for every active node, so the overhead of small shards outweighs their parallelism.
MIN_SHARD_ROWS = 8_000
MAX_SHARD_ROWS = 500_000

# Beyond this depth, caching each row's node ID is cheaper than sending the trees to every task.
_NODE_CACHE_DEPTH = 10

# Declaring both classes avoids a pass over the data and yields two probabilities even if only one class occurs.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# The node fields of a saved model that this module reads or modifies.
_NODE_FIELDS = {"id", "leftChild", "rightChild", "rawCount", "impurityStats"}


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a forest of bootstrapped Gini trees that consider sqrt(num_features) features per split.

    Tree size is limited only by the depth and row counts set here. The model is sent to every scoring task,
    so set ``max_depth`` or ``min_leaf_rows`` for very large datasets.
    """

    trees: int = 100
    max_depth: int = UNLIMITED_DEPTH
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    seed: int = DEFAULT_SEED

    @property
    def levels(self) -> int:
        """The effective maximum depth. ``pyspark.ml`` supports a depth of at most 30."""
        return self.max_depth or MAX_TREE_DEPTH


def training_shards(
    examples: Examples, row_count: int, seed: int
) -> AbstractContextManager[DataFrame]:
    """Partition the examples deterministically by key and checkpoint their feature vectors.

    Bootstrap sampling depends on the partitioning, so this is what makes training reproducible.
    """
    num_shards = shard_count(row_count, MIN_SHARD_ROWS, MAX_SHARD_ROWS)
    return pinned(
        examples.with_rows(
            shuffle_into_shards(examples.rows, examples.key, num_shards, seed)
        ).vectors()
    )


@dataclass(frozen=True)
class Folds:
    """Training shards with a stratified ``fold_no`` column, and their row counts (``sizes``) by fold and label."""

    shards: DataFrame
    sizes: Mapping[tuple[int, int], int]

    def rows_without(self, held_out_fold: int | None) -> Counter[int]:
        """Return the row count per label, excluding the held-out fold."""
        counts = Counter()
        for (fold, label), size in self.sizes.items():
            if fold != held_out_fold:
                counts[label] += size
        return counts

    def class_weights(self, held_out_fold: int) -> list[float]:
        """Return balanced class weights for the training folds, indexed by label."""
        counts = self.rows_without(held_out_fold)
        return [
            counts.total() / (len(counts) * counts[label]) if counts[label] else 0.0
            for label in (0, 1)
        ]

    def class_weight(self, held_out_fold: int) -> Column:
        """Return a column that maps each row's label to its weight from :meth:`class_weights`."""
        weights = self.class_weights(held_out_fold)
        return F.when(F.col("label") == 1, weights[1]).otherwise(weights[0])


@contextmanager
def folded_shards(examples: Examples, folds: int, seed: int) -> Iterator[Folds]:
    """Yield :func:`training_shards` with cross-validation folds. Row counts are computed once for all fits."""
    folds_df = stratified_folds(examples.rows, examples.key, "label", folds, seed)
    sizes = {
        (fold, label): size
        for fold, label, size in folds_df.groupBy("fold_no", "label").count().collect()
    }
    with training_shards(
        examples.with_rows(folds_df), sum(sizes.values()), seed
    ) as shards:
        yield Folds(shards, sizes)


@dataclass(frozen=True)
class Forest:
    """A forest fitted on ``width`` features. Without training data, ``model`` is None and every row scores 0."""

    model: RandomForestClassificationModel | None
    width: int

    @classmethod
    def fit(
        cls,
        shards: DataFrame,
        row_count: int,
        num_features: int,
        settings: ForestSettings,
    ) -> Self:
        """Fit on ``row_count`` rows from :func:`training_shards`, weighted by ``class_weight`` if the column exists."""
        if not num_features or not row_count:
            log.warning(
                "There is nothing to train on; the forest will give every row probability 0"
            )
            return cls(None, num_features)
        estimator = RandomForestClassifier(
            weightCol="class_weight" if "class_weight" in shards.columns else "",
            predictionCol="",
            rawPredictionCol="",
            numTrees=settings.trees,
            maxDepth=settings.levels,
            minInstancesPerNode=settings.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=settings.levels > _NODE_CACHE_DEPTH,
            # The shards are already checkpointed, and 30 levels of lineage are cheap to recompute.
            checkpointInterval=-1,
            seed=settings.seed,
        )
        model = estimator.fit(shards.withMetadata("label", _BINARY_LABEL_METADATA))
        # A split already requires 2 * min_leaf_rows rows, so pruning is only needed above that.
        if settings.min_split_rows > 2 * settings.min_leaf_rows:
            model = _prune_small_splits(
                shards.sparkSession, model, settings.min_split_rows
            )
        return cls(model, num_features)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with the ``probability`` of the positive class."""
        if self.model is None:
            return df.withColumn("probability", F.lit(0.0)).drop("features")
        return (
            self.model.transform(df)
            .withColumn("probability", vector_to_array("probability")[1])
            .drop("features")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """:meth:`score` the rows and add the more probable label as ``predicted``."""
        return self.score(df).withColumn(
            "predicted", apply_threshold(F.col("probability"), 0.5, inclusive=False)
        )

    def leaves(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``leaves``, the row's leaf index in each tree, numbered left to right."""
        leaves_df = self.model.transform(
            df, {self.model.leafCol: "leaves", self.model.probabilityCol: ""}
        )
        return leaves_df.withColumn(
            "leaves", vector_to_array("leaves").cast("array<int>")
        ).drop("features")

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per tree node. ``node`` is the zero-based preorder index within its tree."""
        node = F.col("nodeData")
        negative = node.impurityStats[0]
        positive = node.impurityStats[1]
        return _read_saved_nodes(spark, _save_to_scratch(spark, self.model)).select(
            F.col("treeID").alias("tree"),
            node.id.alias("node"),
            node.leftChild.alias("left_child"),
            node.rightChild.alias("right_child"),
            node.rawCount.alias("row_count"),
            safe_divide(positive, negative + positive).alias("probability"),
        )

    def importances(self) -> list[float]:
        """Return the Gini importance of each feature. The values sum to 1 unless no tree has a split."""
        return (
            self.model.featureImportances.toArray().tolist()
            if self.model
            else [0.0] * self.width
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest to a new directory."""
        if self.model:
            self.model.save(storage.join(path, "forest"))
        metadata = {"width": self.width, "is_trained": self.model is not None}
        storage.write_json(spark, storage.join(path, "forest.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = storage.read_json(spark, storage.join(path, "forest.json"))
        if not metadata["is_trained"]:
            return cls(None, metadata["width"])
        return cls(
            RandomForestClassificationModel.load(storage.join(path, "forest")),
            metadata["width"],
        )


def fit_random_forest(examples: Examples, settings: ForestSettings) -> Forest:
    """Fit a random forest. The result does not depend on the input's row order or partitioning."""
    row_count = examples.rows.count()
    with training_shards(examples, row_count, settings.seed) as shards:
        return Forest.fit(shards, row_count, examples.width, settings)


def fit_weighted_random_forest(examples: Examples, settings: ForestSettings) -> Forest:
    """Fit a random forest with balanced class weights."""
    return fit_random_forest(
        examples.with_rows(balanced_class_weights(examples.rows, "label")), settings
    )


def feature_importances(
    spark: SparkSession, forest: Forest, feature_names: Sequence[str]
) -> DataFrame:
    """Return the ``feature_position``, ``feature_name`` and ``importance`` of each feature."""
    rows = zip(
        range(len(feature_names)), feature_names, forest.importances(), strict=True
    )
    return create_small_dataframe(
        spark, rows, "feature_position int, feature_name string, importance double"
    )


def top_features(importances: DataFrame, count: int = 20) -> DataFrame:
    """Return the most important features, ranked from 1. Ties are broken by feature position."""
    order_by = [F.desc("importance"), "feature_position"]
    return top_rows(importances, order_by, count, "feature_rank").drop(
        "feature_position"
    )


def _save_to_scratch(
    spark: SparkSession, model: RandomForestClassificationModel
) -> str:
    path = scratch_path(spark, "forest")
    model.save(path)
    return path


def _read_saved_nodes(spark: SparkSession, path: str) -> DataFrame:
    nodes = spark.read.parquet(storage.join(path, "data"))
    if nodes.columns != ["treeID", "nodeData"] or not _NODE_FIELDS <= set(
        nodes.schema["nodeData"].dataType.names
    ):
        raise RuntimeError(
            f"Spark {spark.version} saves forests in an unknown layout: {nodes.schema.simpleString()}"
        )
    return nodes


def _prune_small_splits(
    spark: SparkSession, model: RandomForestClassificationModel, min_split_rows: int
) -> RandomForestClassificationModel:
    """Convert nodes with fewer than ``min_split_rows`` rows to leaves, as if training had stopped there.

    ``pyspark.ml`` has no such parameter, so this saves the model, edits its node table and reloads it.
    """
    source_path = _save_to_scratch(spark, model)
    target_path = scratch_path(spark, "pruned-forest")
    nodes = _read_saved_nodes(spark, source_path)
    node = F.col("nodeData")
    leaf_node = node.withField("leftChild", F.lit(-1)).withField(
        "rightChild", F.lit(-1)
    )
    pruned_df = nodes.withColumn(
        "nodeData", F.when(node.rawCount < min_split_rows, leaf_node).otherwise(node)
    )
    pruned_df.write.parquet(storage.join(target_path, "data"))
    for subdir in ("metadata", "treesMetadata"):
        storage.copy(
            spark, storage.join(source_path, subdir), storage.join(target_path, subdir)
        )
    return RandomForestClassificationModel.load(target_path)

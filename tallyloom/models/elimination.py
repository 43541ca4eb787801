"""Recursive feature elimination, with the number of features chosen by cross-validated recall."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from statistics import fmean

from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.models.examples import Examples
from tallyloom.models.forest import Forest, ForestSettings, folded_shards
from tallyloom.operators.evaluation import recall
from tallyloom.plans.concurrency import MAX_CONCURRENT_ACTIONS, map_concurrently
from tallyloom.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class EliminationSettings:
    """Settings for recursive feature elimination.

    Each step drops a ``drop_share`` fraction of the features in excess of ``fine_from``, and always at least one.
    """

    forest: ForestSettings = ForestSettings(trees=20, max_depth=5)
    drop_share: float = 0.6
    fine_from: int = 4
    min_features: int = 1
    folds: int = 5

    def set_sizes(self, num_features: int) -> list[int]:
        """Return the feature subset sizes to evaluate, descending from ``num_features``."""
        sizes = [num_features]
        while sizes[-1] > self.min_features:
            drop_count = max(
                1, math.ceil((sizes[-1] - self.fine_from) * self.drop_share)
            )
            sizes.append(max(self.min_features, sizes[-1] - drop_count))
        return sizes


@dataclass(frozen=True)
class EliminationResult:
    """Mean held-out recall and retained feature indices for each evaluated subset size."""

    names: Sequence[str]
    recalls: dict[int, float]
    survivors: dict[int, list[int]]

    @property
    def best_size(self) -> int:
        """The subset size with the highest recall. Ties go to the smaller size."""
        return min(self.recalls, key=lambda size: (-self.recalls[size], size))

    @property
    def selected(self) -> list[int]:
        """The indices of the features in the best subset."""
        return self.survivors[self.best_size]

    @property
    def selected_names(self) -> list[str]:
        """The selected feature names. Pass them to ``FeatureEncoder.fit_selected`` to avoid rerunning elimination."""
        return [self.names[index] for index in self.selected]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with the size and recall of the smallest subset that contains it.

        Subsets smaller than :attr:`best_size` are ignored.
        """
        best_size = self.best_size
        min_sizes = {}
        for size in sorted(self.survivors, reverse=True):
            if size >= best_size:
                min_sizes |= dict.fromkeys(self.survivors[size], size)
        return create_small_dataframe(
            spark,
            [
                (i, self.names[i], size == best_size, size, self.recalls[size])
                for i, size in min_sizes.items()
            ],
            "feature_position int, feature_name string, is_selected boolean, set_size int, cv_recall double",
        )


def recursive_feature_elimination(
    examples: Examples,
    settings: EliminationSettings,
    parallelism: int = MAX_CONCURRENT_ACTIONS,
) -> EliminationResult:
    """Run elimination per stratified fold to score the subset sizes, and on all examples to select the features.

    The runs are independent, so their forests are fitted concurrently. A single Spark action
    per fold computes the recall for all sizes.
    """
    spark = examples.rows.sparkSession
    sizes = settings.set_sizes(examples.width)

    with folded_shards(examples, settings.folds, settings.forest.seed) as folds:

        def eliminate(
            held_out_fold: int | None,
        ) -> tuple[dict[int, list[int]], dict[int, float]]:
            is_held_out = F.col("fold_no").eqNullSafe(held_out_fold)
            row_count = folds.rows_without(held_out_fold).total()
            subsets = {}
            predictions = []
            selected = list(range(examples.width))
            for size, next_size in pairwise([*sizes, 0]):
                sliced_df = (
                    _slice_features(folds.shards, selected) if subsets else folds.shards
                )
                forest = Forest.fit(
                    sliced_df.where(~is_held_out), row_count, size, settings.forest
                )
                if held_out_fold is not None:
                    predicted_df = forest.predict(
                        sliced_df.where(is_held_out).where("label = 1")
                    )
                    predictions.append(
                        predicted_df.selectExpr(f"{size} AS size", "label", "predicted")
                    )
                subsets[size], selected = selected, _select_top_features(
                    selected, forest.importances(), next_size
                )
            return subsets, _recall_by_size(predictions) if predictions else {}

        (final_subsets, _), *fold_results = map_concurrently(
            spark, eliminate, [None, *range(settings.folds)], parallelism
        )

    recalls = {
        size: fmean(fold_recalls.get(size, 0.0) for _, fold_recalls in fold_results)
        for size in sizes
    }
    return EliminationResult(examples.encoder.names, recalls, final_subsets)


def _slice_features(df: DataFrame, indices: list[int]) -> DataFrame:
    slicer = VectorSlicer(
        inputCol="all_features", outputCol="features", indices=indices
    )
    return slicer.transform(df.withColumnRenamed("features", "all_features"))


def _recall_by_size(predictions: list[DataFrame]) -> dict[int, float]:
    by_size = reduce(DataFrame.union, predictions).groupBy("size")
    return dict(by_size.agg(recall(F.col("label"), F.col("predicted"))).collect())


def _select_top_features(
    indices: list[int], importances: list[float], count: int
) -> list[int]:
    ranked = sorted(zip(indices, importances), key=lambda pair: -pair[1])
    return sorted(index for index, _ in ranked[:count])

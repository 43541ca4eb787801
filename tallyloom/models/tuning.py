"""Grid search over class-weighted random forests, scored by cross-validated recall.

The maximum depth and minimum rows per split only affect where a tree stops growing, not which splits
it chooses. Settings that differ only in those parameters therefore share one fully grown forest per fold
and are evaluated by pruning its trees. The default grid of 27 settings needs 15 fits instead of 135.
Unpruned forests scale with the data, so they are never assembled for large datasets: see ``deep_forests``.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.models.deep_forests import held_out_recalls
from tallyloom.models.examples import Examples
from tallyloom.models.forest import (
    UNLIMITED_DEPTH,
    Forest,
    ForestSettings,
    folded_shards,
)
from tallyloom.plans.concurrency import MAX_CONCURRENT_ACTIONS, map_concurrently
from tallyloom.plans.lookup import Lookup
from tallyloom.plans.scratch import materialize, scratch_scope
from tallyloom.sources.tables import create_small_dataframe

# Up to this many rows, fully grown forests are small enough to be assembled in the driver JVM.
MAX_ASSEMBLED_ROWS = 50_000

# A leaf ID stores the leaf index in this many low bits and the tree ID in the remaining high bits.
_LEAF_BITS = 32


def build_settings_grid(
    base_settings: ForestSettings,
    max_depths: Sequence[int] = (10, 20, UNLIMITED_DEPTH),
    min_split_rows: Sequence[int] = (2, 5, 10),
    min_leaf_rows: Sequence[int] = (1, 2, 4),
) -> list[ForestSettings]:
    """Return all parameter combinations, ordered by ``max_depth``, ``min_split_rows``, then ``min_leaf_rows``."""
    return [
        replace(
            base_settings,
            max_depth=depth,
            min_split_rows=split_rows,
            min_leaf_rows=leaf_rows,
        )
        for depth, split_rows, leaf_rows in product(
            max_depths, min_split_rows, min_leaf_rows
        )
    ]


@dataclass(frozen=True)
class GridSearchResult:
    """The mean validation recall of each parameter combination, in grid order."""

    recalls: dict[ForestSettings, float]

    @property
    def best(self) -> ForestSettings:
        """The settings with the highest recall. Ties go to the first in grid order."""
        return max(self.recalls, key=self.recalls.get)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per parameter combination, with its mean recall and an ``is_best`` flag."""
        return create_small_dataframe(
            spark,
            [
                (
                    settings.max_depth,
                    settings.min_split_rows,
                    settings.min_leaf_rows,
                    recall,
                    settings == self.best,
                )
                for settings, recall in self.recalls.items()
            ],
            "max_depth int, min_split_rows int, min_leaf_rows int, mean_recall double, is_best boolean",
        )


@dataclass(frozen=True)
class Trial:
    """A fitted forest's ``nodes`` and the ``leaves`` reached by each positive validation row."""

    nodes: DataFrame
    routes: DataFrame

    @classmethod
    def of(cls, forest: Forest, validation_df: DataFrame) -> Self:
        """Materialize the nodes and leaf assignments so that the forest can be discarded."""
        routes_df = forest.leaves(validation_df.where("label = 1")).select("leaves")
        return cls(
            forest.nodes(validation_df.sparkSession), materialize(routes_df, "routes")
        )


def grid_search(
    examples: Examples,
    grid: Sequence[ForestSettings],
    folds: int = 5,
    fits_at_once: int = MAX_CONCURRENT_ACTIONS,
) -> GridSearchResult:
    """Cross-validate all settings on the same stratified folds, with class weights from the training folds only."""
    spark = examples.rows.sparkSession
    max_depth = max(candidate.levels for candidate in grid)
    unpruned_settings = {
        candidate: replace(candidate, max_depth=max_depth, min_split_rows=2)
        for candidate in grid
    }
    pruning_limits = list(
        dict.fromkeys(
            (candidate.levels, candidate.min_split_rows) for candidate in grid
        )
    )

    with scratch_scope(spark), folded_shards(examples, folds, grid[0].seed) as cv_data:

        def fit_trial(task: tuple[ForestSettings, int]) -> Trial:
            settings, fold = task
            train_df = cv_data.shards.where(f"fold_no != {fold}").withColumn(
                "class_weight", cv_data.class_weight(fold)
            )
            forest = Forest.fit(
                train_df, cv_data.rows_without(fold).total(), examples.width, settings
            )
            return Trial.of(forest, cv_data.shards.where(f"fold_no = {fold}"))

        tasks = list(
            product(
                dict.fromkeys(unpruned_settings.values()),
                filter(cv_data.rows_without, range(folds)),
            )
        )
        if cv_data.rows_without(None).total() > MAX_ASSEMBLED_ROWS:
            recalls = held_out_recalls(examples, cv_data, tasks, pruning_limits)
        else:
            recalls = compute_pruned_recalls(
                map_concurrently(spark, fit_trial, tasks, fits_at_once), pruning_limits
            )

    def compute_mean_recall(candidate: ForestSettings) -> float:
        task_ids = [
            index
            for index, (settings, _) in enumerate(tasks)
            if settings == unpruned_settings[candidate]
        ]
        return float(
            recalls[
                task_ids,
                pruning_limits.index((candidate.levels, candidate.min_split_rows)),
            ].sum()
            / folds
        )

    return GridSearchResult(
        {candidate: compute_mean_recall(candidate) for candidate in grid}
    )


def compute_pruned_recalls(
    trials: Sequence[Trial], pruning_limits: Sequence[tuple[int, int]]
) -> np.ndarray:
    """Compute recall (probability > 0.5) per trial and (max depth, min split rows) pair in a single query plan."""
    recalls = np.zeros((len(trials), len(pruning_limits)))
    limits = np.array(pruning_limits)
    if not trials:
        return recalls

    def union_trials(dfs: Iterable[DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.union,
            (df.withColumn("trial", F.lit(index)) for index, df in enumerate(dfs)),
        )

    nodes_df = union_trials(t.nodes for t in trials).withColumn(
        "tree", F.expr(f"tree * {len(trials)} + trial")
    )
    leaf_probabilities_df = nodes_df.groupBy("tree").applyInArrow(
        lambda nodes: _compute_pruned_leaf_probabilities(nodes, limits),
        "leaf_id bigint, row_count bigint, answers array<double>",
    )
    # Rows that reach the same leaves get the same probabilities, so deduplicate them before the lookup.
    routes_df = (
        union_trials(t.routes for t in trials).groupBy("trial", "leaves").count()
    )
    leaves_df = routes_df.selectExpr(
        "trial",
        "xxhash64(leaves) AS route",
        "count",
        "posexplode(leaves) AS (tree, leaf)",
    )
    leaf_id = F.expr(
        f"shiftleft(bigint(tree * {len(trials)} + trial), {_LEAF_BITS}) + leaf"
    )
    recalls_df = (
        Lookup.measure_stored(materialize(leaf_probabilities_df, "answers"))
        .attach(leaves_df, leaf_id, "leaf_id", {"answers": "answers"})
        .groupBy("trial", "route", "count")
        .agg(
            *(
                F.expr(f"avg(answers[{index}]) > 0.5 AS is_found_{index}")
                for index in range(len(pruning_limits))
            )
        )
        .groupBy("trial")
        .agg(
            *(
                F.expr(f"sum(IF(is_found_{index}, count, 0)) / sum(count)")
                for index in range(len(pruning_limits))
            )
        )
    )
    for trial_index, *trial_recalls in recalls_df.collect():
        recalls[trial_index] = trial_recalls
    return recalls


def _compute_pruned_leaf_probabilities(nodes: pa.Table, limits: np.ndarray) -> pa.Table:
    """Return the probability predicted for each leaf after pruning one tree to each (max depth, min split rows)."""
    tree = {
        name: column.to_numpy()
        for name, column in zip(nodes.column_names, nodes.sort_by("node").columns)
    }
    probs = np.repeat(tree["probability"][:, None], len(limits), axis=1)
    is_pruned = tree["row_count"][:, None] < limits[:, 1]
    level, depth = np.array([0]), 0
    while level.size:
        is_pruned[level] |= depth >= limits[:, 0]
        splits = level[tree["left_child"][level] >= 0]
        parents = np.tile(splits, 2)
        level = np.concatenate(
            [tree["left_child"][splits], tree["right_child"][splits]]
        )
        probs[level] = np.where(is_pruned[parents], probs[parents], probs[level])
        is_pruned[level] |= is_pruned[parents]
        depth += 1
    is_leaf = tree["left_child"] < 0
    leaf_ids = (int(tree["tree"][0]) << _LEAF_BITS) + np.arange(
        is_leaf.sum(), dtype=np.int64
    )
    return pa.table(
        {
            "leaf_id": leaf_ids,
            "row_count": tree["row_count"][is_leaf],
            "answers": list(probs[is_leaf]),
        }
    )

"""Test forests trained inside Spark tasks against a recursive reference tree and ``pyspark.ml``."""

import numpy as np
import pytest

from tallyloom.models import tuning
from tallyloom.models.deep_forests import held_out_recalls
from tallyloom.models.examples import Examples
from tallyloom.models.forest import Forest, ForestSettings, folded_shards
from tallyloom.models.tree_growth import Bins, TreeSpec, fit_predict_subtree
from tallyloom.operators.features import FeatureColumns

TREE_LIMITS = [(2, 2), (5, 40), (30, 2), (30, 10), (30, 900)]


def create_synthetic_examples(spark, row_count):
    signal, noise, label_noise = (
        f"pmod(xxhash64(id, {salt}), 1000) / 1000D" for salt in range(3)
    )
    label = f"int({signal} + 0.6 * {label_noise} > 1.15) AS label"
    df = spark.range(row_count).selectExpr(
        "id", f"{signal} signal", f"{noise} noise", "string(id % 3) colour", label
    )
    columns = FeatureColumns(["signal", "noise"], ["colour"], ["code"], "_freq")
    return Examples.encode(df.selectExpr("*", "id % 17 AS code"), "id", columns)


@pytest.mark.parametrize("min_leaf_rows", [1, 4])
def test_subtree_predictions_match_exhaustive_split_search(min_leaf_rows):
    rng = np.random.default_rng(0)
    features = rng.integers(0, [2, 9, 1, 50, 2, 4] * 12, (400, 72)).astype(float)
    labels = np.uint8(features[:, 1] + rng.normal(0, 3, 400) > 6)
    bootstrap_counts = np.uint8(rng.poisson(2, 400))
    bins = Bins.fit(features, [True] + [False] * 71, 8)
    binned = bins.unpack(bins.pack(features))
    class_weights = np.array([0.7, 1.9])
    tree = TreeSpec(0, np.uint64(7), class_weights, 30, min_leaf_rows, bins.sizes)

    def weighted_counts(rows):
        return np.bincount(labels[rows], minlength=2) * class_weights

    def impurity(rows):
        return weighted_counts(rows).prod() / weighted_counts(rows).sum()

    def predict(row, rows, node_id, depth, min_split_rows):
        splits = []
        for feature in (
            tree.candidates([node_id])[0]
            if depth and len(rows) >= min_split_rows
            else ()
        ):
            for threshold in range(bins.sizes[feature]):
                children = (
                    rows[binned[rows, feature] <= threshold],
                    rows[binned[rows, feature] > threshold],
                )
                if min(map(len, children)) >= min_leaf_rows:
                    splits.append(
                        (
                            sum(map(impurity, children)),
                            int(row[feature] > threshold),
                            children,
                        )
                    )
        min_impurity, branch, children = min(
            splits, key=lambda split: split[0], default=(np.inf, 0, ())
        )
        if min_impurity > impurity(rows) - 1e-9:
            return weighted_counts(rows)[1] / weighted_counts(rows).sum()
        return predict(
            row, children[branch], 2 * node_id + branch, depth - 1, min_split_rows
        )

    expected = [
        [
            predict(row, np.arange(400).repeat(bootstrap_counts), 1, *limits)
            for limits in TREE_LIMITS
        ]
        for row in binned[bootstrap_counts == 0]
    ]
    np.testing.assert_allclose(
        fit_predict_subtree(
            tree, 1, binned, labels, bootstrap_counts, np.array(TREE_LIMITS)
        ),
        expected,
    )


def test_recalls_are_independent_of_task_row_limit(spark):
    examples = create_synthetic_examples(spark, 3000)
    trials = [
        (ForestSettings(trees=3), 0),
        (ForestSettings(trees=4, min_leaf_rows=4), 2),
    ]
    with folded_shards(examples, 3, 1) as shards:
        large_task_recalls, small_task_recalls = (
            held_out_recalls(examples, shards, trials, TREE_LIMITS, max_rows)
            for max_rows in (10_000, 400)
        )
    assert (
        large_task_recalls.tolist() == small_task_recalls.tolist()
        and large_task_recalls.min() > 0.4
        and len(set(large_task_recalls[0])) > 3
    )


def test_large_grid_search_matches_recalls_without_materializing_forests(
    spark, monkeypatch
):
    examples = create_synthetic_examples(spark, 51_000)
    grid = tuning.build_settings_grid(ForestSettings(trees=8), (7, 9), (2, 100), (2,))
    with monkeypatch.context() as patcher:
        patcher.setattr(
            Forest, "fit", lambda *_: pytest.fail("a whole forest was assembled")
        )
        in_task_result = tuning.grid_search(examples, grid, folds=2)
    monkeypatch.setattr(tuning, "MAX_ASSEMBLED_ROWS", 51_000)
    assert in_task_result.recalls == pytest.approx(
        tuning.grid_search(examples, grid, folds=2).recalls, abs=0.03
    )

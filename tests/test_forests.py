"""Tests for random forests, feature elimination and tuning on synthetic data with a known signal."""

from dataclasses import replace

import pytest

from tallyloom.models.elimination import (
    EliminationResult,
    EliminationSettings,
    recursive_feature_elimination,
)
from tallyloom.models.examples import Examples
from tallyloom.models.forest import (
    Forest,
    ForestSettings,
    feature_importances,
    fit_random_forest,
    top_features,
    fit_weighted_random_forest,
)
from tallyloom.models.tuning import (
    GridSearchResult,
    Trial,
    grid_search,
    compute_pruned_recalls,
    build_settings_grid,
)
from tallyloom.operators.features import FeatureColumns
from tests.support import compute_roc_auc, collect_sorted_rows

SMALL_FOREST_SETTINGS = ForestSettings(trees=8, max_depth=4)


@pytest.fixture(scope="module")
def examples(spark):
    def uniform_sql(salt):
        return f"pmod(xxhash64(id, {salt}), 1000) / 1000D"

    df = spark.range(2500).selectExpr(
        "id",
        f"{uniform_sql(1)} AS noise",
        f"{uniform_sql(2)} AS signal",
        "1 AS constant",
        "string(id % 3) AS colour",
        "id % 17 AS code",
        f"int({uniform_sql(2)} + 0.6 * {uniform_sql(3)} > 1.15) AS label",
    )
    columns = FeatureColumns(
        ["noise", "signal", "constant"], ["colour"], ["code"], "_freq"
    )
    return Examples.encode(df, "id", columns).with_test_split(0.3)


@pytest.fixture(scope="module")
def forest(examples):
    return fit_random_forest(examples.training, SMALL_FOREST_SETTINGS)


@pytest.fixture(scope="module")
def held_out(examples):
    return examples.held_out.vectors()


def compute_recall(forest, df):
    return forest.predict(df.where("label = 1")).toPandas().predicted.mean()


def test_forest_learns_informative_feature(spark, examples, forest, held_out):
    scores = forest.score(held_out).toPandas()
    assert compute_roc_auc(scores.label, scores.probability) > 0.85
    importances_df = feature_importances(spark, forest, examples.encoder.names)
    assert sum(forest.importances()) == pytest.approx(1)
    assert importances_df.where("feature_name = 'constant'").first().importance == 0
    assert top_features(importances_df, 2).first()[:2] == (1, "signal")


def test_forest_scores_are_unchanged_by_repartitioning_and_save_load(
    spark, examples, forest, held_out, tmp_path
):
    training = examples.training
    fit_random_forest(
        training.with_rows(training.rows.repartition(5)), SMALL_FOREST_SETTINGS
    ).save(spark, str(tmp_path))
    assert collect_sorted_rows(
        Forest.load(spark, str(tmp_path)).score(held_out)
    ) == collect_sorted_rows(forest.score(held_out))


def test_class_weights_improve_minority_class_recall(examples, forest, held_out):
    assert (
        compute_recall(
            fit_weighted_random_forest(examples.training, SMALL_FOREST_SETTINGS),
            held_out,
        )
        > compute_recall(forest, held_out) + 0.1
    )


@pytest.mark.parametrize(
    ("condition", "probability"),
    [("label = 0", 0.0), ("label = 1", 1.0), ("label = 2", 0.0)],
)
def test_single_class_or_empty_input_yields_constant_model(
    examples, held_out, condition, probability
):
    constant_model = fit_random_forest(examples.where(condition), SMALL_FOREST_SETTINGS)
    assert collect_sorted_rows(
        constant_model.score(held_out).select("probability").distinct()
    ) == [(probability,)]
    assert constant_model.importances() == [0] * examples.width


def test_tree_growth_is_limited_only_by_explicit_settings(spark, examples):
    deep_forest = fit_random_forest(examples, ForestSettings(trees=2, min_leaf_rows=3))
    assert deep_forest.model.getOrDefault("minWeightFractionPerNode") == 0
    assert deep_forest.nodes(spark).groupBy().min("row_count").first()[0] == 3


def test_pruned_forest_recall_matches_refitting_each_setting(spark, examples, held_out):
    base = ForestSettings(trees=5, max_depth=8)
    regularized = replace(base, min_split_rows=150)
    stump = replace(base, max_depth=1)
    base_forest, regularized_forest = (
        fit_random_forest(examples.training, settings)
        for settings in (base, regularized)
    )
    pruning_limits = [
        (settings.levels, settings.min_split_rows)
        for settings in (base, regularized, stump)
    ]
    trials = [Trial.of(model, held_out) for model in (base_forest, regularized_forest)]
    base_recalls, regularized_recalls = compute_pruned_recalls(trials, pruning_limits)
    recalls = dict(zip((base, regularized, stump), base_recalls))
    assert regularized_recalls.tolist() == [
        recalls[regularized],
        recalls[regularized],
        recalls[stump],
    ]

    assert (
        regularized_forest.nodes(spark)
        .where("left_child >= 0 AND row_count < 150")
        .isEmpty()
    )
    assert regularized_forest.model.totalNumNodes < base_forest.model.totalNumNodes
    assert recalls[base] == pytest.approx(compute_recall(base_forest, held_out))
    assert recalls[regularized] == pytest.approx(
        compute_recall(regularized_forest, held_out)
    )
    assert recalls[stump] == pytest.approx(
        compute_recall(fit_random_forest(examples.training, stump), held_out)
    )
    assert len(set(recalls.values())) == 3


def test_grid_search_evaluates_every_combination(spark, examples):
    grid = build_settings_grid(
        ForestSettings(trees=5),
        max_depths=(2, 6),
        min_split_rows=(2, 50),
        min_leaf_rows=(1, 20),
    )
    result = grid_search(examples, grid, folds=3)
    report = result.report(spark).toPandas()
    assert len(report) == 8 and report.mean_recall.between(0.5, 1).all()
    assert report.index[report.is_best].tolist() == [report.mean_recall.idxmax()]


def test_default_grid_has_27_combinations_and_ties_select_first():
    grid = build_settings_grid(ForestSettings())
    assert len(set(grid)) == 27
    assert GridSearchResult(dict.fromkeys(grid, 0.5)).best == ForestSettings(
        max_depth=10
    )


def test_elimination_retains_informative_feature(examples):
    settings = EliminationSettings(
        SMALL_FOREST_SETTINGS, drop_share=0.5, fine_from=0, folds=3
    )
    result = recursive_feature_elimination(
        examples.with_balanced_halves().training, settings
    )
    assert list(result.recalls) == [7, 3, 1]
    assert result.survivors[1] == [1] and "signal" in result.selected_names
    assert result.recalls[result.best_size] > 0.75


def test_elimination_subset_sizes():
    assert EliminationSettings(drop_share=0).set_sizes(7) == [7, 6, 5, 4, 3, 2, 1]
    assert EliminationSettings().set_sizes(202) == [202, 83, 35, 16, 8, 5, 4, 3, 2, 1]
    assert EliminationSettings(drop_share=0.5, fine_from=0, min_features=4).set_sizes(
        21
    ) == [21, 10, 5, 4]


def test_elimination_selects_and_reports_smaller_subset_on_tie(spark):
    features_by_size = {4: [0, 1, 2, 3], 3: [0, 1, 3], 2: [1, 3], 1: [3]}
    result = EliminationResult(
        list("abcd"), {4: 0.6, 3: 0.8, 2: 0.8, 1: 0.7}, features_by_size
    )
    assert result.selected_names == ["b", "d"]
    assert collect_sorted_rows(result.report(spark)) == [
        (0, "a", False, 3, 0.8),
        (1, "b", True, 2, 0.8),
        (2, "c", False, 4, 0.6),
        (3, "d", True, 2, 0.8),
    ]

import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyloom.functions.draws import random_int64
from tallyloom.operators import sampling
from tallyloom.plans import lookup
from tests.support import get_physical_plan, collect_sorted_rows

CLASS_SIZES = {"hot": 2001, "mid": 487, "ten": 10, "two": 2, "one": 1, None: 7}


@pytest.fixture(scope="module")
def rows(spark):
    labels = [label for label, size in CLASS_SIZES.items() for _ in range(size)]
    df = spark.createDataFrame(
        list(enumerate(labels)), "id bigint, label string"
    ).cache()
    yield df
    df.unpersist()


def sizes(df, *columns):
    return Counter(tuple(row) for row in df.select(*columns).collect())


@pytest.mark.parametrize("is_huge", [False, True])
def test_assign_parts_matches_window_ranking(rows, monkeypatch, is_huge):
    if is_huge:
        monkeypatch.setattr(sampling, "ZOOM_BITS", 4)
        monkeypatch.setattr(sampling, "MAX_RANKED_DRAWS", 30)
        monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 1)
    random_key = random_int64("id", 1, "test")
    parts_df = sampling.assign_parts(
        rows, random_key, ["0", "2", "row_count - 1", "row_count"], "part", "label"
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy(random_key))
    class_size = F.count("*").over(Window.partitionBy("label"))
    assert collect_sorted_rows(parts_df) == collect_sorted_rows(
        rows.withColumn(
            "part", 1 + (rank > 2).cast("int") + (rank == class_size).cast("int")
        )
    )


@pytest.mark.parametrize(
    ("count", "share", "expected"),
    [(10, 0.3, 3), (11, 0.3, 4), (100, 0.07, 7), (1, 0.5, 1)],
)
def test_train_test_split_has_exact_sizes(spark, count, share, expected):
    split_df = sampling.train_test_split(spark.range(count), "id", share)
    assert sizes(split_df, "split_name") == Counter(
        {("test",): expected, ("train",): count - expected}
    )


def test_split_depends_on_seed_but_not_partitioning_or_key_order(rows):
    split_rows = collect_sorted_rows(sampling.train_test_split(rows, "id", 0.3))
    assert split_rows == collect_sorted_rows(
        sampling.train_test_split(rows.repartition(5), "id", 0.3)
    )
    assert split_rows != collect_sorted_rows(
        sampling.train_test_split(rows, "id", 0.3, seed=7)
    )
    first_half = [
        split_name for key, _, split_name in split_rows if key < len(split_rows) / 2
    ]
    assert first_half.count("test") / len(first_half) == pytest.approx(0.3, abs=0.04)


def test_stratified_split_avoids_shuffles_and_windows(spark):
    df = spark.range(1000).withColumn("label", F.col("id") % 2)
    plan = get_physical_plan(sampling.stratified_split(df, "id", "label"))
    assert not any(
        operator in plan
        for operator in ("hashpartitioning", "SinglePartition", "Window", "NestedLoop")
    )


def test_stratified_split_and_resampled_validation_holdout(rows):
    split_df = sampling.stratified_split(rows, "id", "label")
    split_counts = sizes(split_df, "label", "split_name")
    for label, size in CLASS_SIZES.items():
        train_size = size * 4 // 5
        test_size = (size - train_size) // 2
        assert [
            split_counts[label, split_name] for split_name in ("train", "test", "val")
        ] == [train_size, test_size, size - train_size - test_size]

    holdout_df = sampling.validation_holdout(
        split_df.withColumn("first", F.col("split_name")), "id"
    )
    transition_counts = sizes(holdout_df, "first", "split_name")
    train_val_size = sum(CLASS_SIZES.values()) - transition_counts["test", "test"]
    assert transition_counts["test", "test"] == sum(
        split_counts[label, "test"] for label in CLASS_SIZES
    )
    assert (
        transition_counts["train", "val"] + transition_counts["val", "val"]
        == train_val_size // 9
    )
    assert transition_counts["train", "val"] > transition_counts["val", "val"] > 0


def test_folds_differ_by_at_most_one_row_per_class(rows):
    fold_counts = sizes(
        sampling.stratified_folds(rows, "id", "label"), "label", "fold_no"
    )
    for label, size in CLASS_SIZES.items():
        fold_sizes = [fold_counts[label, fold] for fold in range(5)]
        assert sum(fold_sizes) == size
        assert max(fold_sizes) == math.ceil(size / 5) and min(fold_sizes) == size // 5


def test_undersample_preserves_columns_and_does_not_bias_subsequent_splits(rows):
    two_class_df = rows.where("label IN ('hot', 'mid')")
    undersampled_df = sampling.undersample(two_class_df, "id", "label")
    assert undersampled_df.columns == rows.columns
    assert sizes(undersampled_df, "label") == {("hot",): 487, ("mid",): 487}

    balanced_counts = sizes(
        sampling.balanced_halves(two_class_df, "id", "label"), "label", "split_name"
    )
    assert (
        balanced_counts["hot", "unused"] == 2001 - 487
        and balanced_counts["mid", "unused"] == 0
    )
    assert balanced_counts["hot", "test"] + balanced_counts["mid", "test"] == 487
    assert balanced_counts["hot", "test"] == balanced_counts["mid", "train"] == 243

    split_counts = sizes(
        sampling.train_test_split(undersampled_df, "id", 0.5), "label", "split_name"
    )
    assert split_counts["hot", "test"] == pytest.approx(487 / 2, abs=35)


@pytest.mark.parametrize("size", [50, 5000])
def test_sample_n_returns_same_unique_numbered_rows_with_either_plan(
    rows, size, monkeypatch
):
    sample = collect_sorted_rows(sampling.sample_n(rows, "id", size))
    assert [row_number for row_number, *_ in sample] == list(
        range(1, min(size, rows.count()) + 1)
    )
    assert len({key for _, key, _ in sample}) == len(sample)
    monkeypatch.setattr(sampling, "MAX_TOP_ROWS", 0)
    assert collect_sorted_rows(sampling.sample_n(rows, "id", size)) == sample


def test_balanced_halves_handles_empty_input(rows):
    assert sampling.balanced_halves(rows.where("id < 0"), "id", "label").isEmpty()


def test_rejects_invalid_test_fraction_and_fold_count(rows):
    with pytest.raises(ValueError):
        sampling.train_test_split(rows, "id", 1.5)
    with pytest.raises(ValueError):
        sampling.stratified_folds(rows, "id", "label", folds=1)

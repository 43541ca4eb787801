from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.plans import lookup
from tallyloom.plans.concurrency import map_concurrently
from tallyloom.plans.lookup import Lookup
from tallyloom.plans.partitioning import number_rows, shard_count, shuffle_into_shards
from tallyloom.plans.scratch import materialize, scratch_scope, get_checkpoint_dir
from tallyloom.sources import storage
from tests.support import get_physical_plan, collect_sorted_rows, settings


def mock_session_without_checkpoint_dir(master):
    return SimpleNamespace(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables_across_threads(spark):
    unscoped_df = materialize(spark.range(1), "kept")
    with scratch_scope(spark):
        scoped_dfs = map_concurrently(
            spark, lambda size: materialize(spark.range(size), "gone"), [1, 2]
        )
        assert [df.count() for df in scoped_dfs] == [1, 2]
    assert [
        storage.exists(spark, df.inputFiles()[0]) for df in (unscoped_df, *scoped_dfs)
    ] == [True, False, False]


def test_checkpoint_dir_is_optional_only_in_local_mode(monkeypatch):
    monkeypatch.setattr(
        storage, "make_temporary_folder", lambda _, parent: f"{parent}/new"
    )
    local_session = mock_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = get_checkpoint_dir(local_session)
    assert checkpoint_dir.startswith("file://")
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_session_without_checkpoint_dir("yarn"))


def test_temporary_directories_are_unique(spark, tmp_path):
    created_dirs = {
        storage.make_temporary_folder(spark, str(tmp_path)) for _ in range(2)
    }
    assert len(created_dirs) == 2 and created_dirs == {
        str(path) for path in tmp_path.iterdir()
    }


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame split equally among one hot key, null keys and unique keys."""
    return spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END AS code"
    )


def count_by_code(df):
    return df.groupBy(F.col("code").alias("key")).agg(F.count("*").alias("row_count"))


def test_small_lookup_uses_broadcast_join_without_shuffle(skewed):
    joined_df = Lookup.measure(count_by_code(skewed)).attach(
        skewed, F.col("code"), "key", {"row_count": "n"}
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert "hashpartitioning" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("bound", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_large_lookup_matches_broadcast_join_and_avoids_skew(
    spark, skewed, monkeypatch, bound
):
    counts_df = count_by_code(skewed.where("id < 6000"))
    expected = collect_sorted_rows(
        Lookup.measure(counts_df).attach(
            skewed, F.col("code"), "key", {"row_count": "n"}
        )
    )
    monkeypatch.setattr(lookup, bound, 100)
    monkeypatch.setattr(lookup, "MAX_HOT_KEYS", 10)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        large_lookup = Lookup.measure(counts_df)
        joined_df = large_lookup.attach(
            skewed, F.col("code"), "key", {"row_count": "n"}
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert not large_lookup.is_small
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert collect_sorted_rows(joined_df) == expected
        assert max(partition_sizes) < 1.2 * 9000 / 8


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(1000).selectExpr("(id * 37) % 1000 AS value")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert collect_sorted_rows(number_rows(df, ["value"], "number")) == [
            (n, n) for n in range(1000)
        ]
    assert number_rows(df.where("false"), ["value"], "number").isEmpty()


def test_shard_count_scales_with_row_count_and_bounds_shard_size():
    counts = [
        shard_count(row_count, 1000, 500_000)
        for row_count in (0, 1000, 10**5, 10**7, 10**12)
    ]
    assert counts == [1, 1, 10, 100, 2_000_000]


def test_shards_are_independent_of_input_partitioning(spark):
    df = spark.range(500)
    assert (
        shuffle_into_shards(df, "id", 3, 1).collect()
        == shuffle_into_shards(df.repartition(7), "id", 3, 1).collect()
    )


def test_map_concurrently_preserves_order_and_raises_first_error(spark):
    def count_or_raise(size):
        if size > 3:
            raise ValueError(size)
        return spark.range(size).count()

    assert map_concurrently(spark, count_or_raise, [3, 1, 2]) == [3, 1, 2]
    with pytest.raises(ValueError, match="5"):
        map_concurrently(spark, count_or_raise, [1, 5, 4])

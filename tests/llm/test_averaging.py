import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyloom.llm.averaging import train_round


@pytest.mark.parametrize("shards", [1, 5, 40, 500])
def test_state_is_averaged_over_non_empty_shards(spark, shards):
    def update_state(state, batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        state[:2] += ids.sum(), -ids[-1]

    ids_by_shard = [range(shard, 100, shards) for shard in range(min(shards, 100))]
    expected = 1 + np.mean([(sum(ids), -ids[-1], 0) for ids in ids_by_shard], axis=0)
    state = train_round(
        spark.range(100).repartition(4), F.col("id"), shards, np.ones(3), update_state
    )
    np.testing.assert_allclose(state, expected)


def test_shards_are_distributed_evenly_across_shuffle_partitions(spark):
    def record_partition(state, _):
        state[TaskContext.get().partitionId()] = 1

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard_fractions = train_round(
        spark.range(1000),
        F.col("id"),
        5 * num_partitions,
        np.zeros(num_partitions),
        record_partition,
    )
    assert shard_fractions.tolist() == [1 / num_partitions] * num_partitions


def test_large_state_is_averaged_exactly_without_collecting_a_row_per_element(
    spark, monkeypatch
):
    def apply_strided_update(state, batches):
        shard = next(batches)["id"][0].as_py()
        state[:: shard + 1] += np.arange(len(state))[:: shard + 1] * (-1) ** shard

    input_df, collected = spark.range(4), []
    to_arrow = type(input_df).toArrow
    monkeypatch.setattr(
        type(input_df),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    state = train_round(
        input_df, F.col("id"), 4, np.ones(100_000), apply_strided_update
    )
    indices = np.arange(len(state))
    deltas = [
        indices * (-1) ** shard * (indices % (shard + 1) == 0) for shard in range(4)
    ]
    np.testing.assert_array_equal(state, 1 + np.mean(deltas, axis=0))
    assert 0 < sum(map(len, collected)) < 100


def test_empty_input_leaves_state_unchanged(spark):
    assert train_round(
        spark.range(0), F.col("id"), 3, np.ones(2), lambda *_: None
    ).tolist() == [1, 1]

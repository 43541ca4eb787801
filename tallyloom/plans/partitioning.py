"""Repartitioning, sharding and distributed row numbering."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.draws import random_int64
from tallyloom.functions.sql_text import literal_list
from tallyloom.plans.scratch import checkpointed

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID in the upper bits.
_ROW_NUMBER_BITS = 33


def repartition_small_scan(
    df: DataFrame, key: str, tasks_per_core: int = 3
) -> DataFrame:
    """Repartition a small scan, or a stream's micro-batches, across all cores before expensive per-row work.

    A scan with at least ``tasks_per_core`` partitions per core has enough tasks to balance the load
    and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = 0 if df.isStreaming else df.rdd.getNumPartitions()
    return (
        df
        if num_partitions >= tasks_per_core * num_cores
        else df.repartition(max(num_partitions, num_cores), key)
    )


def shard_count(row_count: int, min_rows: int, max_rows: int) -> int:
    """Return the number of training shards. Shard count and size grow together, up to ``max_rows`` per shard.

    The count depends only on the data size, so models are reproducible on any cluster.
    """
    return max(
        1, math.ceil(math.sqrt(row_count / min_rows)), math.ceil(row_count / max_rows)
    )


def shuffle_into_shards(
    df: DataFrame, key: str, num_shards: int, seed: int
) -> DataFrame:
    """Hash-partition rows into even shards, in a random order determined only by the key and seed."""
    key_hash = random_int64(key, seed, "training order")
    return df.repartition(num_shards, key_hash).sortWithinPartitions(key_hash)


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 0-based row number in the given order, without moving all rows to a single partition."""
    sorted_df = checkpointed(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id_expr = f"int(shiftright(_id, {_ROW_NUMBER_BITS}))"
    partition_sizes = dict(
        sorted_df.groupBy(F.expr(partition_id_expr)).count().collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    row_number_expr = f"array({literal_list(offsets)})[{partition_id_expr}] + _id % {2**_ROW_NUMBER_BITS}"
    return sorted_df.withColumn(output_col, F.expr(row_number_expr)).drop("_id")

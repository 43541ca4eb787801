"""One round of data-parallel training: each shard trains a copy of the model state, and the copies are averaged."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import find_runs, stable_argsort
from tallyloom.llm.documents import releasing_shuffles
from tallyloom.llm.texts import binary_array, flat_values

# Deltas are summed as fixed-point integers, so the result does not depend on task completion order.
_FIXED_POINT_SCALE = 2.0**20
# Index of the shard counter, an extra entry after the flattened state.
_SHARD_COUNT = -1
# Deltas are shuffled as one row per block of this many entries.
_BLOCK_ENTRIES = 1 << 14
_BLOCK_SCHEMA = "block long, places binary, steps binary"


def train_round(
    df: DataFrame,
    row_hash: Column,
    num_shards: int,
    state: np.ndarray,
    train_shard: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
) -> np.ndarray:
    """Update a copy of ``state`` in place with ``train_shard`` for each non-empty shard, and return the mean.

    ``row_hash`` determines each row's shard and its order within the shard, so the result is independent of
    partitioning. Each task sums the deltas of all its shards and emits the nonzero entries, packed by
    block. The blocks are then shuffled and summed on the executors. The number of tasks and of rows to sum
    therefore scales with the session's shuffle partitions, not the number of shards. Task retries are
    deterministic.
    """
    spark = df.sparkSession
    broadcast_state = spark.sparkContext.broadcast(state)
    size = state.size + 1

    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_slices = (
            batch.slice(*run)
            for batch in batches
            for run in zip(*find_runs(batch["shard"].to_numpy()))
        )
        delta_sums = np.zeros(size, np.int64)
        for _, shard_batches in groupby(
            shard_slices, lambda shard_slice: shard_slice["shard"][0].as_py()
        ):
            local_state = broadcast_state.value.copy()
            train_shard(local_state, shard_batches)
            indices = np.flatnonzero(local_state != broadcast_state.value)
            deltas = (
                local_state.ravel()[indices].astype(np.float64)
                - broadcast_state.value.ravel()[indices]
            ) * _FIXED_POINT_SCALE
            if not np.isfinite(deltas).all():
                raise ArithmeticError("Training diverged; lower the learning rate")
            delta_sums[indices] += np.rint(deltas).astype(np.int64)
            delta_sums[_SHARD_COUNT] += 1
        yield _encode_sparse_blocks(delta_sums)

    def sum_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _encode_sparse_blocks(_sum_sparse_blocks(batches, size))

    # Assign shards to tasks round-robin. Hash partitioning so few keys would leave some tasks idle and overload others.
    num_tasks = min(
        num_shards,
        max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        ),
    )
    sharded = df.withColumn(
        "shard", F.pmod(row_hash, F.lit(num_shards)).cast("int")
    ).repartitionById(num_tasks, "shard")
    deltas = sharded.sortWithinPartitions("shard", row_hash).mapInArrow(
        compute_deltas, _BLOCK_SCHEMA
    )
    with releasing_shuffles(spark):
        totals = (
            deltas.repartition("block").mapInArrow(sum_deltas, _BLOCK_SCHEMA).toArrow()
        )
    broadcast_state.destroy()
    sums = _sum_sparse_blocks(totals.to_batches(), size)
    return (
        state
        + sums[:-1].reshape(state.shape)
        / (_FIXED_POINT_SCALE * max(sums[_SHARD_COUNT], 1))
    ).astype(state.dtype)


def _encode_sparse_blocks(sums: np.ndarray) -> pa.RecordBatch:
    """Encode the nonzero entries as one row per non-empty block.

    Entries are assigned to blocks round-robin, so row sizes stay balanced even when updates cluster in the state.
    """
    num_blocks = -(-len(sums) // _BLOCK_ENTRIES)
    indices = np.flatnonzero(sums != 0)
    indices = indices[stable_argsort(indices % num_blocks)]
    block_starts, _ = find_runs(indices % num_blocks)
    offsets = np.append(block_starts, len(indices))
    deltas = sums[indices].astype(np.float64)
    packed = {
        "places": binary_array(offsets, indices),
        "steps": binary_array(offsets, deltas),
    }
    return pa.record_batch({"block": indices[block_starts] % num_blocks, **packed})


def _sum_sparse_blocks(batches: Iterable[pa.RecordBatch], size: int) -> np.ndarray:
    sums = np.zeros(size)
    for batch in filter(len, batches):
        np.add.at(
            sums,
            flat_values(batch["places"], np.int64)[1],
            flat_values(batch["steps"], np.float64)[1],
        )
    return sums

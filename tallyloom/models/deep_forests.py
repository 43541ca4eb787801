"""Cross-validation for random forests that are too large to fit in a single process.

``pyspark.ml`` collects statistics for every active node from every shard and assembles each forest in one JVM, so
the cost of a deep tree scales with shards times nodes. Here only large nodes are split using histograms aggregated
across shards, in one pass per level for all trees. The rows of each smaller node are shuffled to a single task,
which fits the subtree and scores the held-out rows that reach it (PLANET; Panda et al., 2009). Only the upper
levels of each tree are held on the driver.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.draws import random_int64
from tallyloom.models.examples import Examples
from tallyloom.models.forest import Folds, ForestSettings
from tallyloom.models.tree_growth import Bins, TreeSpec, fit_predict_subtree
from tallyloom.plans.scratch import pinned

# The subtree of a node with at most this many training rows is fitted in a single task.
SUBTREE_ROWS = 200_000

# As in ``pyspark.ml``, candidate split thresholds are computed from a sample. Trees are trained on all rows.
MAX_BINS = 32
THRESHOLD_SAMPLE_ROWS = 10_000

_ROWS_PER_TASK = 1_000_000


class _ShardRows(NamedTuple):
    """Column arrays for one shard: unique row ID, key hash, fold, label and packed feature bins."""

    numbers: np.ndarray
    draws: np.ndarray
    folds: np.ndarray
    labels: np.ndarray
    packed: np.ndarray

    @classmethod
    def read(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[Self]:
        """Yield a partition's blocks concatenated into one instance, or nothing if the partition is empty."""
        if blocks := [block for batch in batches for block in batch.to_pylist()]:
            dtypes = np.int64, np.uint64, np.int32, np.uint8, np.uint8
            *columns, packed = (
                _concat_buffers(blocks, name, dtype)
                for name, dtype in zip(cls._fields, dtypes)
            )
            yield cls(*columns, packed.reshape(len(columns[0]), -1))


@dataclass
class _PartialTree:
    """The upper levels of one tree.

    Frontier nodes are ``large`` (need a distributed split), ``small`` (fit in a single task) or ``leaves``.
    """

    trial: int
    tree: TreeSpec
    large: list[int] = field(default_factory=lambda: [1])
    small: list[int] = field(default_factory=list)
    leaves: list[int] = field(default_factory=list)
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    totals: dict[int, np.ndarray] = field(default_factory=dict)

    def split(
        self, position: int, histogram: np.ndarray, max_subtree_rows: int
    ) -> None:
        best = self.tree.best_splits(self.tree.candidates([position]), histogram)
        self.large.remove(position)
        self.totals[position] = best.children[0].sum(axis=0)
        if not best.is_split[0]:
            self.leaves.append(position)
            return
        self.splits[position] = int(best.feature[0]), int(best.last_left_bin[0])
        for child, class_counts in enumerate(best.children[0], start=2 * position):
            self.totals[child] = class_counts
            queue = self.large if class_counts.sum() > max_subtree_rows else self.small
            (queue if self.tree.may_split(child, class_counts) else self.leaves).append(
                child
            )

    def route(
        self, columns: np.ndarray, rows: np.ndarray, targets: Sequence[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (position, row indices) for each frontier node in ``targets`` that at least one row reaches."""
        path_nodes = {
            target >> shift
            for target in targets
            for shift in range(target.bit_length())
        }
        stack = [(1, rows)] if targets else []
        while stack:
            position, node_rows = stack.pop()
            if position in self.splits:
                feature, last_left_bin = self.splits[position]
                is_right = columns[feature].take(node_rows) > last_left_bin
                child_masks = enumerate((~is_right, is_right), start=2 * position)
                stack += [
                    (child, node_rows.compress(mask))
                    for child, mask in child_masks
                    if child in path_nodes
                ]
            elif len(node_rows):
                yield position, node_rows

    def answers(self, node: int, limits: np.ndarray) -> np.ndarray:
        """Return a frontier node's predicted probability under each (max depth, min split rows) pruning limit.

        The value is NaN where the prediction is left to the node's subtree.
        """
        probs = np.full(
            len(limits),
            self.tree.probability(self.totals[node]) if node in self.leaves else np.nan,
        )
        for ancestor in (node >> shift for shift in range(1, node.bit_length())):
            counts = self.totals[ancestor]
            probs[
                (ancestor.bit_length() > limits[:, 0]) | (counts.sum() < limits[:, 1])
            ] = self.tree.probability(counts)
        return probs


def held_out_recalls(
    examples: Examples,
    folds: Folds,
    trials: Sequence[tuple[ForestSettings, int]],
    limits: Sequence[tuple[int, int]],
    max_subtree_rows: int = SUBTREE_ROWS,
) -> np.ndarray:
    """Fit a class-weighted forest on the shards of ``folds`` for each (settings, held-out fold) trial.

    Returns each forest's held-out recall under each (max depth, min split rows) pruning limit. A row is predicted
    positive when its probability exceeds 0.5.
    """
    recalls = np.zeros((len(trials), len(limits)))
    if not trials or not examples.width:
        return recalls
    seed = trials[0][0].seed
    values = vector_to_array("features").alias("values")
    sample = (
        folds.shards.orderBy(random_int64(examples.key, seed, "thresholds"))
        .limit(THRESHOLD_SAMPLE_ROWS)
        .select(values)
    )
    is_indicator = [feature.is_indicator for feature in examples.encoder.features]
    bins = Bins.fit(
        np.stack(sample.toArrow()["values"].to_numpy()), is_indicator, MAX_BINS
    )
    trees = [
        _PartialTree(
            trial,
            TreeSpec(
                fold,
                salt,
                np.array(folds.class_weights(fold)),
                settings.levels,
                settings.min_leaf_rows,
                bins.sizes,
            ),
        )
        for trial, (settings, fold) in enumerate(trials)
        for salt in np.random.SeedSequence(
            [settings.seed % 2**64, fold]
        ).generate_state(settings.trees, np.uint64)
    ]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = bins.pack(
                batch["values"].flatten().to_numpy().reshape(len(batch), -1)
            )
            columns = *(column.to_numpy() for column in batch.columns[:-1]), packed
            yield pa.record_batch(
                {
                    name: [column.tobytes()]
                    for name, column in zip(_ShardRows._fields, columns)
                }
            )

    id_columns = F.monotonically_increasing_id(), F.xxhash64(
        examples.key, F.lit("bootstrap")
    )
    df = folds.shards.select(
        *id_columns,
        F.col("fold_no").cast("int"),
        F.col("label").cast("tinyint"),
        values,
    )
    with pinned(
        df.mapInArrow(
            pack_batches, ", ".join(f"{name} binary" for name in _ShardRows._fields)
        )
    ) as blocks:
        while any(partial_tree.large for partial_tree in trees):
            _split_large_nodes(blocks, bins, trees, max_subtree_rows)
        recalls_df = (
            _predict_held_out(blocks, bins, trees, np.array(limits))
            .groupBy("trial", "number")
            .agg(
                *(
                    F.expr(f"avg(answer_{index}) > 0.5 AS is_found_{index}")
                    for index in range(len(limits))
                )
            )
            .groupBy("trial")
            .agg(
                *(
                    F.expr(f"count_if(is_found_{index}) / count(*)")
                    for index in range(len(limits))
                )
            )
        )
        for trial, *trial_recalls in recalls_df.collect():
            recalls[trial] = trial_recalls
    return recalls


def _split_large_nodes(
    blocks: DataFrame, bins: Bins, trees: Sequence[_PartialTree], max_subtree_rows: int
) -> None:
    """Grow every partial tree by one level in a single pass over the data."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _ShardRows.read(batches):
            columns = np.ascontiguousarray(bins.unpack(shard.packed).T)
            for tree_id, partial_tree in enumerate(trees):
                if not partial_tree.large:
                    continue
                repeats = partial_tree.tree.repeats(shard.draws, shard.folds)
                records = []
                candidates = dict(
                    zip(
                        partial_tree.large,
                        partial_tree.tree.candidates(partial_tree.large),
                    )
                )
                for position, node_rows in partial_tree.route(
                    columns, np.flatnonzero(repeats), partial_tree.large
                ):
                    labels, weights = shard.labels.take(node_rows), repeats.take(
                        node_rows
                    ).astype(float)
                    counts = [
                        np.bincount(
                            2 * columns[feature].take(node_rows) + labels,
                            weights,
                            2 * bins.sizes[feature],
                        )
                        for feature in candidates[position]
                    ]
                    records.append(
                        {
                            "tree": tree_id,
                            "position": position,
                            "counts": np.concatenate(counts),
                        }
                    )
                if records:
                    yield pa.RecordBatch.from_pylist(records)

    histograms = (
        blocks.mapInArrow(
            build_histograms, "tree long, position long, counts array<double>"
        )
        .selectExpr("tree", "position", "posexplode(counts) AS (cell, count)")
        .groupBy("tree", "position", "cell")
        .sum("count")
        .toArrow()
        .to_pandas()
        .sort_values("cell")
    )
    for (tree_id, position), counts in histograms.groupby(["tree", "position"])[
        "sum(count)"
    ]:
        trees[tree_id].split(int(position), counts.to_numpy(), max_subtree_rows)
    for partial_tree in trees:
        # A bootstrap sample of very few rows can be empty.
        if not partial_tree.totals:
            partial_tree.large, partial_tree.leaves, partial_tree.totals = (
                [],
                [1],
                {1: np.zeros(2)},
            )


def _predict_held_out(
    blocks: DataFrame, bins: Bins, trees: Sequence[_PartialTree], limits: np.ndarray
) -> DataFrame:
    """Fit the remaining subtrees and score the held-out positive rows.

    Returns one row per tree and held-out positive: ``trial``, the row ID (``number``) and a probability per limit.
    """
    partition_keys = "tree", "position", "part"
    names = ["trial", "number", *(f"answer_{index}" for index in range(len(limits)))]

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _ShardRows.read(batches):
            columns = np.ascontiguousarray(bins.unpack(shard.packed).T)
            for tree_id, partial_tree in enumerate(trees):
                repeats = partial_tree.tree.repeats(shard.draws, shard.folds)
                is_scored = (shard.folds == partial_tree.tree.fold) & (
                    shard.labels == 1
                )
                # Leaves need no training rows and can be arbitrarily large, so key their rows by shard to avoid skew.
                routes = (partial_tree.small, is_scored | (repeats > 0), 0), (
                    partial_tree.leaves,
                    is_scored,
                    int(shard.numbers[0]),
                )
                for targets, row_mask, part in routes:
                    for position, node_rows in partial_tree.route(
                        columns, np.flatnonzero(row_mask), targets
                    ):
                        chunk = {
                            "tree": tree_id,
                            "position": position,
                            "part": part,
                            "numbers": shard.numbers.take(
                                node_rows[is_scored.take(node_rows)]
                            ).tobytes(),
                            "labels": shard.labels.take(node_rows).tobytes(),
                            "repeats": repeats.take(node_rows).tobytes(),
                            "packed": _compress_rows(shard.packed.take(node_rows, 0)),
                        }
                        yield pa.RecordBatch.from_pylist([chunk])

    def fit_and_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for (tree_id, position, _), group in groupby(
            sorted_chunks, itemgetter(*partition_keys)
        ):
            partial_tree, chunks = trees[tree_id], list(group)
            row_ids = _concat_buffers(chunks, "numbers", np.int64)
            probs = np.tile(partial_tree.answers(position, limits), (len(row_ids), 1))
            if position in partial_tree.small:
                packed = np.concatenate(
                    [
                        _decompress_rows(chunk["packed"], len(chunk["labels"]))
                        for chunk in chunks
                    ]
                )
                labels, repeats = (
                    _concat_buffers(chunks, name, np.uint8)
                    for name in ("labels", "repeats")
                )
                subtree_probs = fit_predict_subtree(
                    partial_tree.tree,
                    position,
                    bins.unpack(packed),
                    labels,
                    repeats,
                    limits,
                )
                probs = np.where(np.isnan(probs), subtree_probs, probs)
            # Round to multiples of a power of two so that sums are exact regardless of aggregation order.
            probs = np.round(probs.T * 2.0**36) / 2.0**36
            yield pa.record_batch(
                [np.full(len(row_ids), partial_tree.trial), row_ids, *probs],
                names=names,
            )

    shuffle_rows = sum(
        partial_tree.totals[position].sum()
        for partial_tree in trees
        for position in partial_tree.small
    )
    num_partitions = max(
        math.ceil(shuffle_rows / _ROWS_PER_TASK),
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    schema = "tree long, position long, part long, numbers binary, labels binary, repeats binary, packed binary"
    routed_df = (
        blocks.mapInArrow(route_rows, schema)
        .repartition(num_partitions, *partition_keys)
        .sortWithinPartitions(*partition_keys)
    )
    return routed_df.mapInArrow(
        fit_and_score,
        ", ".join(
            ["trial long", "number long", *(f"{name} double" for name in names[2:])]
        ),
    )


def _concat_buffers(records: Sequence[dict], name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(record[name] for record in records), dtype)


def _compress_rows(packed: np.ndarray) -> bytes:
    """Compress packed rows, prefixed with their uncompressed size. Column-major order compresses far better."""
    return packed.size.to_bytes(8) + pa.compress(
        packed.tobytes("F"), "zstd", asbytes=True
    )


def _decompress_rows(payload: bytes, row_count: int) -> np.ndarray:
    columns = np.frombuffer(
        pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd"), np.uint8
    )
    return np.ascontiguousarray(columns.reshape(-1, row_count).T)

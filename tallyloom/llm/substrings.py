"""Exact substring deduplication using suffix arrays, keeping the first occurrence in the corpus.

A window is a substring of ``length`` bytes. Identical windows must be sorted in the same shard, and
most of a corpus has no duplicates, so the algorithm works as follows:

1. Split texts into pieces. A window's anchor is its minimizer, the smallest hash of its byte n-grams,
   so identical windows have the same anchor and adjacent windows usually share one.
2. Assign each repeated anchor a partition key (``home``): the id of one piece that contains it.
   Consecutive windows with the same key form a passage, and passages are sharded by that key.
3. Build a suffix array for each shard (``induced_sort``). Suffixes whose longest common prefix (LCP)
   is at least ``length`` start with the same window, and all but the first occurrence are removed.
4. Salt skewed keys across several shards. Their first occurrences in each shard are reprocessed with
   longer anchors until no key needs salting.

Hashes only determine partitioning. Every removal is based on an exact byte comparison.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    run_start_mask,
    find_runs,
    rolling_hashes,
)
from tallyloom.llm.documents import (
    KEY,
    attach,
    join_skewed_aggregate,
    select_keyed_texts,
    store,
    store_with_cleanup,
)
from tallyloom.llm.induced_sort import sorted_suffixes
from tallyloom.llm.spill import Workspace, sort_by_position
from tallyloom.llm.texts import slice_batches, remove_spans
from tallyloom.plans.lookup import Lookup
from tallyloom.plans.scratch import scratch_path
from tallyloom.sources import storage

# 0xFF never occurs in valid UTF-8, so a window that crosses a passage boundary cannot match a real window.
_SEPARATOR = b"\xff"
_BYTE_HASHES = splitmix64(np.arange(1, 257, dtype=np.uint64))
_POSITION_COLUMNS = (*KEY, "start")
_POSITION_FIELDS = {"doc_id": pa.int64(), "text_hash": pa.int32(), "start": pa.int64()}
_PASSAGE_SCHEMA = pa.schema(
    {
        **_POSITION_FIELDS,
        "content": pa.binary(),
        "windows": pa.int64(),
        "home": pa.int64(),
    }
)
_SHARD_RESULT_SCHEMA = pa.schema(
    {**_POSITION_FIELDS, "end": pa.int64(), "content": pa.binary()}
)


@dataclass(frozen=True)
class SubstringSettings:
    """Deduplication settings. ``length`` is the window size in bytes; the other settings only affect performance.

    A partition key with more than ``home_windows`` windows is salted. ``shard_bytes`` is the target shard
    size, and each of a shard's arrays and queues spills to disk when it exceeds ``memory_rows``.
    """

    length: int = 100
    piece_windows: int = 4096
    home_windows: int = 1 << 18
    shard_bytes: int = 2 << 20
    memory_rows: int = 1 << 19

    def __post_init__(self) -> None:
        if self.length < 1 or self.home_windows < 4 * self.piece_windows:
            raise ValueError(
                "The length must be positive, and a home must hold four pieces for splitting to end"
            )


def remove_repeated_substrings(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Add ``removed_spans`` (maximal duplicate byte ranges) and ``kept_bytes`` (the text with them removed).

    A byte is removed if it lies in a window that also occurs earlier, either in a previous document or at
    a lower offset in the same one. Windows may overlap, never cross documents, and are matched against the
    original input. ``kept_bytes`` is binary because a span may end inside a multi-byte character. Null text
    is treated as empty, and text shorter than a window is unchanged. Rows with the same id and text count as
    one document and are not deduplicated against each other. Existing columns with either name are overwritten.
    """
    spans = store_with_cleanup(
        docs.sparkSession,
        lambda: _find_repeated_spans(select_keyed_texts(docs), settings),
        "spans",
    )
    docs_with_spans = attach(docs, spans, "removed_spans")
    return docs_with_spans.withColumns(
        {
            "kept_bytes": F.coalesce(remove_spans("text", "removed_spans"), F.lit(b"")),
            "removed_spans": F.coalesce("removed_spans", F.array()),
        }
    )


def find_duplicate_windows(
    text: np.ndarray, length: int, workspace: Workspace
) -> Iterator[np.ndarray]:
    """Return the start positions of ``length``-byte windows that also occur earlier, as blocks in ascending order."""

    def iter_duplicates() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        prev_min = 0
        for positions, lcp in sorted_suffixes(text, workspace, length):
            # A group of identical windows may continue from the previous block, so carry over its minimum position.
            positions = np.insert(positions, 0, prev_min)
            run_starts = np.flatnonzero(np.append(True, lcp < length))
            min_positions = np.minimum.reduceat(positions, run_starts)
            duplicates = positions.compress(
                positions
                != min_positions.repeat(np.diff(run_starts, append=len(positions)))
            )
            yield duplicates, duplicates
            prev_min = min_positions[-1]

    return (
        block.astype(np.int64)
        for block in sort_by_position(workspace, len(text), iter_duplicates())
    )


def _find_repeated_spans(texts: DataFrame, settings: SubstringSettings) -> DataFrame:
    pieces = _split_into_pieces(texts, settings)
    spans = []
    for anchor_bytes in chain(
        [math.ceil(settings.length * ratio) for ratio in (0.32, 0.75)],
        repeat(settings.length),
    ):
        results = _sort_shards(
            _find_candidate_passages(pieces, anchor_bytes, settings.length), settings
        )
        spans.append(results.where("content IS NULL").drop("content"))
        pieces = results.where("content IS NOT NULL").drop("end")
        if pieces.isEmpty():
            break
    return _merge_spans(reduce(DataFrame.unionByName, spans))


def _split_into_pieces(texts: DataFrame, settings: SubstringSettings) -> DataFrame:
    """Split texts into overlapping pieces so that each window belongs to exactly one piece."""
    docs = texts.where(F.octet_length("text") >= settings.length)
    docs = docs.select(*KEY, F.col("text").cast("binary").alias("content"))
    starts = F.sequence(
        F.lit(0), F.length("content") - settings.length, F.lit(settings.piece_windows)
    )
    content = F.substring(
        "content", F.col("start") + 1, settings.piece_windows + settings.length - 1
    )
    exploded = docs.withColumn("start", F.explode(starts))
    return exploded.select(
        *KEY, F.col("start").cast("long").alias("start"), content.alias("content")
    )


def _window_anchors(
    content: bytes, anchor_bytes: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor (minimizer) and the window indices where a new anchor occurrence is selected."""
    hashes = rolling_hashes(
        _BYTE_HASHES.take(np.frombuffer(content, np.uint8)), anchor_bytes
    ).view(np.int64)
    anchors = hashes
    n_covered = 1
    width = length - anchor_bytes + 1
    while n_covered < width:
        step = min(n_covered, width - n_covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        n_covered = n_covered + step
    return anchors, np.flatnonzero(
        run_start_mask(anchors) | (hashes[width - 1 :] == anchors)
    )


def _find_candidate_passages(
    pieces: DataFrame, anchor_bytes: int, length: int
) -> DataFrame:
    """Return runs of consecutive windows with repeated anchors, each with its ``home`` partition key."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "content"):
            results = (
                _window_anchors(content, anchor_bytes, length)
                for content in batch["content"].to_pylist()
            )
            piece_anchors = [
                np.sort(window_anchors[anchor_starts])
                for window_anchors, anchor_starts in results
            ]
            piece_ids = batch["piece"].to_numpy()[
                segment_ids([len(arr) for arr in piece_anchors])
            ]
            anchors = np.concatenate(piece_anchors)
            run_starts = np.flatnonzero(
                run_start_mask(anchors) | run_start_mask(piece_ids)
            )
            counts = np.diff(run_starts, append=len(anchors))
            yield pa.record_batch(
                {
                    "anchor": anchors[run_starts],
                    "piece": piece_ids[run_starts],
                    "times": counts,
                }
            )

    def split_piece(
        piece: dict, repeated_anchors: np.ndarray, anchor_keys: np.ndarray
    ) -> Iterator[dict]:
        anchors, anchor_starts = _window_anchors(piece["content"], anchor_bytes, length)
        indices = np.minimum(
            repeated_anchors.searchsorted(anchors[anchor_starts]),
            len(repeated_anchors) - 1,
        )
        is_repeated = repeated_anchors[indices] == anchors[anchor_starts]
        partition_keys = anchor_keys[indices]
        run_starts = np.flatnonzero(
            run_start_mask(is_repeated) | run_start_mask(partition_keys)
        )
        bounds = np.append(anchor_starts[run_starts], len(anchors)).tolist()
        for run_idx in np.flatnonzero(is_repeated[run_starts]).tolist():
            start, end = bounds[run_idx : run_idx + 2]
            passage = {
                "start": piece["start"] + start,
                "content": piece["content"][start : end + length - 1],
            }
            yield piece | passage | {
                "windows": end - start,
                "home": partition_keys[run_starts[run_idx]],
            }

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "content"):
            offsets = lengths_to_offsets(batch["homes"].value_lengths().to_numpy())[
                1:-1
            ]
            lookup_arrays = (
                np.split(column.to_numpy(), offsets)
                for column in batch["homes"].flatten().flatten()
            )
            passages = map(
                split_piece,
                batch.select([*_POSITION_COLUMNS, "content"]).to_pylist(),
                *lookup_arrays
            )
            yield pa.RecordBatch.from_pylist(
                list(chain.from_iterable(passages)), _PASSAGE_SCHEMA
            )

    pieces = pieces.withColumn("piece", F.xxhash64(*_POSITION_COLUMNS))
    anchors = pieces.select("piece", "content").mapInArrow(
        count_anchors, "anchor long, piece long, times long"
    )
    anchors = store(anchors, "anchors")
    keys_df = anchors.groupBy("anchor").agg(
        F.sum("times").alias("total"), F.min("piece").alias("home")
    )
    keys_df = (
        join_skewed_aggregate(anchors, keys_df.where("total > 1"), "anchor")
        .repartition("piece")
        .groupBy("piece")
    )
    keys_df = store(
        keys_df.agg(
            F.sort_array(F.collect_set(F.struct("anchor", "home"))).alias("homes")
        ),
        "homes",
    )
    return store(
        pieces.join(keys_df, "piece").mapInArrow(
            extract_passages, from_arrow_schema(_PASSAGE_SCHEMA)
        ),
        "passages",
    )


def _sort_shards(passages: DataFrame, settings: SubstringSettings) -> DataFrame:
    """Return duplicate spans (null ``content``) and spans of salted keys that need another pass (with ``content``)."""
    spark = passages.sparkSession
    salts = passages.groupBy("home").agg(
        F.ceil(F.sum("windows") / settings.home_windows).alias("salts")
    )
    salted = passages.join(
        Lookup.measure(salts.where("salts > 1")).join_side(), "home", "left"
    )
    total_bytes = (
        passages.agg(F.sum(F.col("windows") + settings.length)).first()[0] or 0
    )
    n_partitions = max(
        math.ceil(total_bytes / settings.shard_bytes),
        spark.sparkContext.defaultParallelism,
    )
    shards = salted.repartition(
        n_partitions, "home", F.pmod(F.xxhash64(*_POSITION_COLUMNS), "salts")
    ).sortWithinPartitions(*_POSITION_COLUMNS)
    spill_dir = storage.qualify_path(spark, scratch_path(spark, "suffix-queues"))

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with Workspace(spill_dir, settings.memory_rows) as workspace:
            yield from _Shard(batches, settings.length, workspace).outcomes()

    shards = shards.select(
        *_POSITION_COLUMNS, "content", F.isnotnull("salts").alias("is_split")
    )
    return store(
        shards.mapInArrow(sort_shard, from_arrow_schema(_SHARD_RESULT_SCHEMA)),
        "repeats",
    )


class _Shard:
    """Passages concatenated in corpus order, so that a lower position means an earlier occurrence."""

    def __init__(
        self, batches: Iterable[pa.RecordBatch], length: int, workspace: Workspace
    ) -> None:
        self.length = length
        self.workspace = workspace
        self.places = []
        sizes, is_split = [], []

        def iter_passage_bytes() -> Iterator[np.ndarray]:
            for passage in chain.from_iterable(
                batch.to_pylist() for batch in slice_batches(batches, "content")
            ):
                passage_key = tuple(passage[name] for name in _POSITION_COLUMNS)
                if self.places[-1:] != [passage_key]:
                    self.places.append(passage_key)
                    sizes.append(len(passage["content"]) + len(_SEPARATOR))
                    is_split.append(passage["is_split"])
                    yield np.frombuffer(passage["content"] + _SEPARATOR, np.uint8)

        self.text = workspace.store(iter_passage_bytes()).mapped()
        self.offsets = lengths_to_offsets(np.array(sizes, np.int64))
        self.is_split = np.array(is_split, bool)

    def outcomes(self) -> Iterator[pa.RecordBatch]:
        cursor = 0
        for duplicates in chain(
            find_duplicate_windows(self.text, self.length, self.workspace),
            [np.array([len(self.text)])],
        ):
            yield self._spans(duplicates, with_content=False)
            if not self.is_split.any():
                continue
            for start in range(cursor, duplicates[-1], self.workspace.capacity):
                positions = np.arange(
                    start, min(start + self.workspace.capacity, duplicates[-1])
                )
                first_occurrences = positions[
                    ~np.isin(positions, duplicates, kind="table")
                ]
                yield self._spans(
                    first_occurrences[
                        self.is_split[self._passage_at(first_occurrences)]
                    ],
                    with_content=True,
                )
            cursor = duplicates[-1] + 1

    def _spans(self, positions: np.ndarray, with_content: bool) -> pa.RecordBatch:
        """Convert runs of consecutive positions to document byte ranges, dropping incomplete windows."""
        positions = positions[positions < len(self.text)]
        positions = positions[
            positions + self.length < self.offsets[self._passage_at(positions) + 1]
        ]
        run_starts, run_lengths = find_runs(positions - np.arange(len(positions)))
        spans = []
        for shard_offset, n_windows, passage_idx in zip(
            positions[run_starts], run_lengths, self._passage_at(positions[run_starts])
        ):
            doc_id, text_hash, passage_start = self.places[passage_idx]
            start = passage_start + shard_offset - self.offsets[passage_idx]
            size = n_windows + self.length - 1
            content = (
                self.text[shard_offset : shard_offset + size].tobytes()
                if with_content
                else None
            )
            spans.append(
                dict(
                    zip(
                        _SHARD_RESULT_SCHEMA.names,
                        (doc_id, text_hash, start, start + size, content),
                    )
                )
            )
        return pa.RecordBatch.from_pylist(spans, _SHARD_RESULT_SCHEMA)

    def _passage_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into a sorted array per document."""
    window_spec = Window.partitionBy(*KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = spans.withColumn("is_new", F.col("start") > prev_max_end).withColumn(
        "run", F.count_if("is_new").over(window_spec)
    )
    merged = with_run_ids.groupBy(*KEY, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed_spans")
    )

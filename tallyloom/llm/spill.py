"""Arrays and priority queues that spill to disk when they exceed a task's memory budget."""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem

from tallyloom.llm.arrays import stable_argsort
from tallyloom.llm.documents import open_location


@dataclass(frozen=True)
class StoredArray:
    """A write-once array that supports reading row ranges."""

    source: pa.NativeFile
    row_type: np.dtype
    length: int

    def read(self, start: int, end: int) -> np.ndarray:
        size = self.row_type.itemsize
        return np.frombuffer(
            self.source.read_at((min(end, self.length) - start) * size, start * size),
            self.row_type,
        )

    def mapped(self) -> np.ndarray:
        """Return all rows for random access, memory-mapped on a local file system and copied otherwise."""
        self.source.seek(0)
        return np.frombuffer(self.source.read_buffer(), self.row_type)


class Workspace:
    """A temporary spill directory under ``parent_dir``, private to one task attempt and deleted on exit.

    ``capacity`` is the maximum number of rows that one array or queue may hold in memory.
    """

    def __init__(self, parent_dir: str, capacity: int) -> None:
        self.capacity = capacity
        self.block_rows = max(capacity // 4, 1)
        self._filesystem, path = open_location(parent_dir)
        self._folder = f"{path}/spill-{uuid.uuid4().hex}"
        self.files: dict[pa.NativeFile, str] = {}
        self._has_folder = False

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for file in self.files:
            file.close()
        if self._has_folder:
            self._filesystem.delete_dir(self._folder)

    def store(
        self, blocks: Iterable[np.ndarray], in_memory: int | None = None
    ) -> StoredArray:
        """Concatenate blocks of the same dtype and width, spilling to disk if they exceed ``in_memory`` rows."""
        blocks = map(np.ascontiguousarray, blocks)
        buffered = []
        n_rows = 0
        for block in blocks:
            buffered.append(block)
            n_rows += len(block)
            if n_rows > (self.capacity if in_memory is None else in_memory):
                source = self._write(chain(buffered, blocks))
                break
        else:
            source = pa.BufferReader(b"".join(block.tobytes() for block in buffered))
        row_type = np.dtype(
            (buffered[0].dtype, buffered[0].shape[1:]) if buffered else np.uint8
        )
        return StoredArray(source, row_type, source.size() // row_type.itemsize)

    def discard(self, array: StoredArray) -> None:
        """Close an array that is no longer needed and delete its spill file, if any."""
        array.source.close()
        if path := self.files.pop(array.source, None):
            self._filesystem.delete_file(path)

    def _write(self, blocks: Iterable[np.ndarray]) -> pa.NativeFile:
        if not self._has_folder:
            self._filesystem.create_dir(self._folder)
            self._has_folder = True
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with self._filesystem.open_output_stream(path, buffer_size=1 << 20) as sink:
            for block in blocks:
                sink.write(block.ravel().view(np.uint8))
        is_local = isinstance(self._filesystem, LocalFileSystem)
        file = (
            pa.memory_map(path) if is_local else self._filesystem.open_input_file(path)
        )
        self.files[file] = path
        return file


def sort_by_key(rows: np.ndarray) -> np.ndarray:
    """Stable-sort rows by their first column."""
    keys = rows[:, 0].copy()
    return (
        rows
        if (keys[1:] >= keys[:-1]).all()
        else rows.take(stable_argsort(keys), axis=0)
    )


class DiskQueue:
    """A monotone min-priority queue of integer rows, keyed on the first column, with ties in insertion order.

    ``bounds`` range-partitions the keys into buckets, each of which must have a single key or be small
    enough to sort in memory. Buffered rows spill to disk whenever the number of rows pushed since the
    last spill exceeds the workspace's capacity.
    """

    def __init__(self, workspace: Workspace, bounds: np.ndarray) -> None:
        self._workspace = workspace
        self._bounds = bounds
        self._pushed = 0
        self._waiting: list[list[np.ndarray]] = [[] for _ in bounds[1:]]
        self._spilled: list[list[tuple[StoredArray, int, int]]] = [
            [] for _ in bounds[1:]
        ]
        self._runs: list[StoredArray] = []

    def push(self, rows: np.ndarray) -> None:
        """Enqueue rows. During :meth:`drain`, their keys must fall after the current bucket."""
        rows = sort_by_key(rows)
        offsets = np.searchsorted(rows[:, 0], self._bounds)
        nonempty = np.flatnonzero(np.diff(offsets))
        for bucket, start, end in zip(
            nonempty.tolist(),
            offsets[nonempty].tolist(),
            offsets[nonempty + 1].tolist(),
        ):
            self._waiting[bucket].append(rows[start:end])
        self._pushed += len(rows)
        if self._pushed > self._workspace.capacity:
            self._spill()

    def drain(self) -> Iterator[tuple[np.ndarray, int]]:
        """Dequeue all rows in key order, yielding each block with its bucket's exclusive upper bound."""
        for bucket, (low, high) in enumerate(
            zip(self._bounds.tolist(), self._bounds[1:].tolist())
        ):
            buffered, self._waiting[bucket] = self._waiting[bucket], []
            if buffered or self._spilled[bucket]:
                spilled = (
                    array.read(start, end)
                    for array, start, end in self._spilled[bucket]
                )
                blocks = chain(spilled, [np.concatenate(buffered)] if buffered else [])
                for block in (
                    blocks
                    if high - low == 1
                    else [sort_by_key(np.concatenate(list(blocks)))]
                ):
                    yield block, high
        for run in self._runs:
            self._workspace.discard(run)

    def buckets(self) -> Iterator[Iterator[np.ndarray]]:
        """Group the blocks from :meth:`drain` by bucket. No more rows may be pushed."""
        return (
            (block for block, _ in group)
            for _, group in groupby(self.drain(), lambda item: item[1])
        )

    def _spill(self) -> None:
        rows_by_bucket = {
            bucket: np.concatenate(blocks)
            for bucket, blocks in enumerate(self._waiting)
            if blocks
        }
        run = self._workspace.store(rows_by_bucket.values(), in_memory=0)
        start = 0
        self._runs.append(run)
        for bucket, rows in rows_by_bucket.items():
            self._spilled[bucket].append((run, start, start + len(rows)))
            self._waiting[bucket] = []
            start += len(rows)
        self._pushed = 0


def sort_by_position(
    workspace: Workspace, size: int, blocks: Iterable[tuple[np.ndarray, np.ndarray]]
) -> Iterator[np.ndarray]:
    """Yield the values from ``(positions, values)`` blocks, ordered by position.

    Positions must be unique and less than ``size``, and neither positions nor values may be negative. Rows are
    range-partitioned into buckets that fit in memory, then scattered directly to their offsets without a sort.
    """
    bucket_size = workspace.block_rows
    queue = DiskQueue(workspace, np.arange(size // bucket_size + 2))
    for positions, values in blocks:
        bucket_ids = positions // bucket_size
        order = stable_argsort(bucket_ids)
        queue.push(
            np.column_stack(
                [column.take(order) for column in (bucket_ids, positions, values)]
            )
        )
    for bucket in queue.buckets():
        bucket_ids, positions, values = np.concatenate(list(bucket)).T
        output = np.full(bucket_size, -1, values.dtype)
        output.put(positions - bucket_ids[0] * bucket_size, values)
        yield output.compress(output >= 0)

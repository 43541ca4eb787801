"""Build suffix and longest common prefix (LCP) arrays by induced sorting with disk-backed priority queues.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).
A suffix is L-type if it is larger than the next one and S-type otherwise. The seeds are the leftmost
S-type (LMS) suffixes, which directly follow an L-type suffix. Given the sorted seeds, an ascending pass
induces the order of the L-type suffixes, and a descending pass that of the S-type suffixes. To sort the
seeds, the LMS substrings are ranked and the reduced string of ranks is suffix-sorted recursively, until
it fits in memory.

Queue entries are (key, position, LCP) tuples. The key encodes the suffix's first symbol, its type and
that symbol's run length, so a whole run is induced at once and no single-symbol bucket induces into
itself. The suffix array is streamed from the last queue and never materialized. Symbols stay in
memory-mapped files.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyloom.llm.arrays import (
    concat_ranges,
    run_start_mask,
    find_runs,
    stable_argsort,
    suffix_array,
)
from tallyloom.llm.spill import (
    DiskQueue,
    StoredArray,
    Workspace,
    sort_by_key,
    sort_by_position,
)

_KEY, _POSITION, _PREFIX = range(3)
_MIN_BUCKETS = 32
_SAMPLES_PER_BUCKET = 64
_COMPARE_BATCH_SIZE = 2048


def sorted_suffixes(
    text: np.ndarray, workspace: Workspace, max_lcp: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes of a byte string in descending order, as blocks of (positions, LCP lengths).

    Each LCP is the number of leading bytes shared with the previously yielded suffix, capped at ``max_lcp``.
    """
    if len(text):
        for block in _RecursionLevel(text, workspace).sort(max_lcp):
            yield block[:, _POSITION], block[:, _PREFIX]


class _RecursionLevel:
    """The string at one recursion level, with the sort key and preceding run of each suffix."""

    def __init__(self, symbols: np.ndarray, workspace: Workspace) -> None:
        self.symbols = symbols
        self.workspace = workspace
        self.size = len(symbols)
        self.longest_run = max(int(lengths.max()) for _, lengths, _ in self._runs())
        self.radix = 2 * self.longest_run + 1
        self.key_limit = (int(symbols.max()) + 1) * self.radix
        self.dtype = (
            np.int32 if max(self.key_limit, self.size) < 2**31 - 1 else np.int64
        )
        # Key 0 is reserved for the end-of-string sentinel, and the first position has no preceding run.
        keys = chain((self._keys_of(*runs) for runs in self._runs()), [np.zeros(1)])
        ends = chain([np.zeros(1)], (self._ends_of(*runs) for runs in self._runs()))
        self.keys = workspace.store(
            block.astype(np.min_scalar_type(~self.key_limit)) for block in keys
        ).mapped()
        self.run_before = workspace.store(
            block.astype(self.keys.dtype) for block in ends
        ).mapped()

    def sort(self, max_lcp: int = 0) -> Iterator[np.ndarray]:
        """Yield all suffix tuples in descending order. Computing LCPs (``max_lcp > 0``) requires byte symbols."""
        seeds_desc = self._sorted_seeds()

        def iter_seeds() -> Iterator[tuple[np.ndarray, np.ndarray | int]]:
            for block in self._backwards(seeds_desc):
                yield block[1:], (
                    _common_prefix_lengths(self.symbols, block, max_lcp)
                    if max_lcp
                    else 0
                )

        return self._induce_all(iter_seeds(), max_lcp)

    def _sorted_seeds(self) -> StoredArray:
        """Return the LMS positions in descending suffix order."""
        workspace = self.workspace
        block_rows = self.workspace.block_rows
        seeds = workspace.store(
            map(self._seeds_from, range(0, self.size, block_rows))
        ).mapped()
        seed_blocks = (
            seeds[start : start + block_rows]
            for start in range(0, len(seeds), block_rows)
        )

        def rank_substrings() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            ranks = [-1]
            for positions, is_new in self._by_substring(seed_blocks):
                ranks = ranks[-1] + np.cumsum(is_new, dtype=self.dtype)
                yield positions, ranks

        reduced = workspace.store(
            sort_by_position(workspace, self.size, rank_substrings())
        ).mapped()
        if len(reduced) <= workspace.capacity:
            return workspace.store([seeds[suffix_array(reduced)[::-1]]])
        return workspace.store(
            seeds.take(block[:, _POSITION])
            for block in _RecursionLevel(reduced, workspace).sort()
        )

    def _induce_all(
        self, seeds: Iterable[tuple[np.ndarray, np.ndarray | int]], max_lcp: int
    ) -> Iterator[np.ndarray]:
        ascending = self._induce(seeds, 1, max_lcp)
        l_suffixes = (
            block.compress(self._is_large(block[:, _KEY]), axis=0)
            for block in ascending
        )
        l_suffixes = self.workspace.store(block[:, _POSITION:] for block in l_suffixes)
        # In the descending pass, each suffix takes the LCP of its successor from the ascending pass.
        return self._induce(
            ((block[1:, 0], block[:-1, 1]) for block in self._backwards(l_suffixes)),
            -1,
            max_lcp,
        )

    def _induce(
        self,
        suffixes: Iterable[tuple[np.ndarray, np.ndarray | int]],
        direction: int,
        max_lcp: int,
    ) -> Iterator[np.ndarray]:
        """Merge ``suffixes`` with the L-type (ascending) or S-type (descending) suffixes they induce."""
        queue = DiskQueue(
            self.workspace, self._bounds(direction, by_symbol=max_lcp > 0)
        )
        lcp_tracker = _LcpTracker(self.radix, max_lcp) if max_lcp else None
        for positions, lcps in suffixes:
            queue.push(
                self._tuples(self._keys_at(positions, direction), positions, lcps)
            )
        queue.push(self._predecessors(np.array([self.size]), direction)[0])
        for block, end_key in queue.drain():
            induced, sources = self._predecessors(block[:, _POSITION], direction)
            if (is_in_bucket := induced[:, _KEY] < end_key).any():
                in_bucket = self._induced_inside(
                    block[np.unique(sources[is_in_bucket])], end_key, direction
                )
                block = np.concatenate([block, in_bucket])
                # NumPy's stable sort merges two sorted halves in one pass.
                block = block.take(np.argsort(block[:, _KEY], kind="stable"), axis=0)
                induced, sources = self._predecessors(block[:, _POSITION], direction)
            if lcp_tracker:
                block = lcp_tracker.settled(block)
                induced[:, _PREFIX] = lcp_tracker.induce(
                    block[:, _PREFIX], induced[:, _KEY], sources
                )
            queue.push(induced[np.searchsorted(induced[:, _KEY], end_key) :])
            yield block

    def _induced_inside(
        self, sources: np.ndarray, end_key: int, direction: int
    ) -> np.ndarray:
        """Return the tuples that a multi-symbol bucket induces into itself, iterating to a fixed point."""
        in_bucket = sources[:0]
        while True:
            induced, _ = self._predecessors(
                sort_by_key(np.concatenate([sources, in_bucket]))[:, _POSITION],
                direction,
            )
            if np.array_equal(
                induced := induced[induced[:, _KEY] < end_key], in_bucket
            ):
                return in_bucket
            in_bucket = induced

    def _predecessors(
        self, positions: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return key-sorted tuples and source indices for the runs of this pass's type that precede ``positions``."""
        prev_runs = self.run_before.take(positions)
        sources = np.flatnonzero(prev_runs > 0 if direction > 0 else prev_runs < 0)
        first_keys = np.abs(prev_runs.take(sources))
        symbols = first_keys // self.radix
        lengths = first_keys - symbols * self.radix
        # Generate tuples by ascending repeat count so they only need sorting by symbol. Most runs have length 1.
        long_runs = np.flatnonzero(lengths > 1)
        n_extra = lengths.take(long_runs) - 1
        repeats = concat_ranges(2, n_extra)
        by_repeats = stable_argsort(repeats)
        run_idx = long_runs.repeat(n_extra).take(by_repeats)
        repeats = np.concatenate(
            [np.ones(len(sources), self.dtype), repeats.take(by_repeats)],
            dtype=self.dtype,
        )
        symbols, sources = (
            np.concatenate([values, values.take(run_idx)])
            for values in (symbols, sources)
        )
        order = stable_argsort(symbols)
        repeats, sources = repeats.take(order), sources.take(order)
        return (
            self._tuples(
                symbols.take(order) * self.radix + repeats,
                positions.take(sources) - repeats,
                0,
            ),
            sources,
        )

    def _keys_at(self, positions: np.ndarray, direction: int) -> np.ndarray:
        """Return the keys at ``positions``, inverted when descending so both passes can use a min-priority queue."""
        return (
            self.keys.take(positions)
            if direction > 0
            else self.key_limit - self.keys.take(positions)
        )

    def _tuples(
        self, keys: np.ndarray, positions: np.ndarray, lcps: np.ndarray | int
    ) -> np.ndarray:
        tuples = np.empty((len(positions), 3), self.dtype)
        tuples[:, _KEY], tuples[:, _POSITION], tuples[:, _PREFIX] = (
            keys,
            positions,
            lcps,
        )
        return tuples

    def _bounds(self, direction: int, by_symbol: bool) -> np.ndarray:
        """Compute bucket bounds from sampled key quantiles. A key spanning several quantiles gets its own bucket."""
        n_buckets = max(self.size // self.workspace.block_rows, _MIN_BUCKETS)
        sample = self.keys[
            np.random.default_rng(0).integers(
                self.size, size=n_buckets * _SAMPLES_PER_BUCKET
            )
        ]
        quantiles = np.sort(sample)[::_SAMPLES_PER_BUCKET].astype(np.int64)
        symbol_bounds = np.arange(
            0, self.key_limit + 1, self.radix if by_symbol else self.key_limit
        )
        bounds = np.unique(
            np.concatenate(
                [symbol_bounds, quantiles, quantiles[1:][np.diff(quantiles) == 0] + 1]
            )
        )
        return bounds if direction > 0 else self.key_limit + 1 - bounds[::-1]

    def _by_substring(
        self, seeds: Iterable[np.ndarray], depth: int = 0, was_l_type: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield seeds in ascending LMS substring order, with a mask marking the first of each distinct substring.

        The seeds must share their first ``depth`` symbols. Substrings are compared run by run, up to and
        including the key of the next seed. Seeds are bucketed by their next key, and a single-key bucket
        that does not fit in memory is recursively partitioned by the following key.
        """
        workspace = self.workspace
        step = self.workspace.block_rows
        queue = DiskQueue(workspace, self._bounds(1, by_symbol=False))
        for positions in seeds:
            queue.push(np.column_stack([self.keys.take(positions + depth), positions]))
        for bucket in map(workspace.store, queue.buckets()):
            key, last_key = (
                int(bucket.read(row, row + 1)[0, _KEY])
                for row in (0, bucket.length - 1)
            )
            blocks = (
                bucket.read(start, start + step)[:, _POSITION].copy()
                for start in range(0, bucket.length, step)
            )
            if bucket.length <= workspace.capacity or key != last_key:
                yield self._ordered_in_memory(
                    bucket.mapped()[:, _POSITION].copy(), depth, was_l_type
                )
            elif self._is_large(key) or not was_l_type:
                yield from self._by_substring(
                    blocks,
                    depth + int(_decode_keys(key, self.radix)[1]),
                    self._is_large(key),
                )
            else:
                for block_idx, positions in enumerate(blocks):
                    yield positions, np.arange(len(positions)) + block_idx == 0
            workspace.discard(bucket)

    def _ordered_in_memory(
        self, seeds: np.ndarray, depth: int, was_l_type: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort seeds by LMS substring in memory, repeatedly breaking ties with as many keys as fit in one integer."""
        is_new = np.arange(len(seeds)) == 0
        tied = np.arange(len(seeds))
        cursors = seeds.astype(np.int64) + depth
        was_l_type = np.full(len(seeds), was_l_type)
        while len(tied):
            packed = np.cumsum(is_new.take(tied)) - 1
            is_active = np.ones(len(tied), bool)
            free_bits = 63 - len(tied).bit_length() - int(packed[-1]).bit_length()
            for _ in range(max(free_bits // self.key_limit.bit_length(), 1)):
                keys = self.keys.take(cursors) * is_active
                packed *= self.key_limit
                packed += keys
                cursors += _decode_keys(keys, self.radix)[1]
                is_l_type = self._is_large(keys)
                is_active = is_active & (is_l_type | ~was_l_type)
                was_l_type = is_l_type
            order = stable_argsort(packed)
            seeds[tied] = seeds.take(tied).take(order)
            is_new[tied] = is_run_start = run_start_mask(packed.take(order))
            still_tied = np.flatnonzero(
                is_active.take(order)
                & ~(is_run_start & np.append(is_run_start[1:], True))
            )
            tied = tied.take(still_tied)
            order = order.take(still_tied)
            cursors = cursors.take(order)
            was_l_type = was_l_type.take(order)
        return seeds, is_new

    def _backwards(
        self, stored: StoredArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield an array in reverse, then discard it. Each block starts with the last row yielded, or a placeholder."""
        for end in range(stored.length, 0, -self.workspace.block_rows):
            rows = stored.read(max(end - self.workspace.block_rows, 0), end + 1)[::-1]
            yield np.concatenate([rows[:1], rows]) if end == stored.length else rows
        self.workspace.discard(stored)

    def _is_large(self, keys: np.ndarray) -> np.ndarray:
        return keys - keys // self.radix * self.radix <= self.longest_run

    def _seeds_from(self, start: int) -> np.ndarray:
        """Return the LMS positions in the block beginning at ``start``."""
        block = slice(start, min(start + self.workspace.block_rows, self.size))
        is_seed = (self.run_before[block] > 0) & ~self._is_large(self.keys[block])
        return (start + np.flatnonzero(is_seed)).astype(self.dtype)

    def _runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the symbol, length and type (True for L-type) of each run, in blocks of complete runs."""
        start, read_size = 0, self.workspace.block_rows
        while start < self.size:
            run_starts, lengths = find_runs(self.symbols[start : start + read_size])
            count = (
                len(run_starts)
                if start + read_size >= self.size
                else len(run_starts) - 1
            )
            if count:
                values = self.symbols[start:].take(run_starts)
                yield values[:count], lengths[:count], np.append(
                    values[:-1] > values[1:], True
                )[:count]
            start = start + int(lengths[:count].sum())
            read_size = self.workspace.block_rows if count else 2 * read_size

    def _keys_of(
        self, values: np.ndarray, lengths: np.ndarray, is_l_type: np.ndarray
    ) -> np.ndarray:
        """Encode suffix keys. Per symbol, L-type sorts first by ascending run length, then S-type by descending."""
        last_keys = values.astype(self.dtype) * self.radix + (
            ~is_l_type * self.dtype(self.radix - 2) + 1
        )
        long_runs = np.flatnonzero(lengths > 1)
        n_extra = lengths.take(long_runs) - 1
        signed = np.where(is_l_type.take(long_runs), -1, 1) * last_keys.take(long_runs)
        return np.insert(
            last_keys,
            long_runs.repeat(n_extra),
            np.abs(concat_ranges(signed - n_extra, n_extra)),
        )

    def _ends_of(
        self, values: np.ndarray, lengths: np.ndarray, is_l_type: np.ndarray
    ) -> np.ndarray:
        """Return each run's first key at its last position (inverted and negated for S-type), and 0 elsewhere."""
        ends = np.zeros(lengths.sum(), self.dtype)
        idx = np.cumsum(lengths) - 1
        lengths = lengths.astype(self.dtype)
        first_keys = values.astype(self.dtype) * self.radix + lengths
        ends[idx] = (
            first_keys
            - ~is_l_type * (2 * lengths)
            - ~is_l_type * self.dtype(self.key_limit - self.radix)
        )
        return ends


class _LcpTracker:
    """Propagates LCP values from popped suffixes to the suffixes they induce.

    The LCP of two suffixes with the same key is their run length plus the minimum LCP popped between
    the two suffixes that induced them. A running minimum is kept per key across blocks.
    """

    def __init__(self, radix: int, max_lcp: int) -> None:
        self._radix = radix
        self._cap = max_lcp
        self._last_key = -1
        self._least_since = np.zeros((256, max_lcp + 1), np.min_scalar_type(max_lcp))

    def settled(self, block: np.ndarray) -> np.ndarray:
        """Fill in the LCP of each key's first tuple, which depends only on that key and the previous one."""
        block, keys = block.copy(), np.append(self._last_key, block[:, _KEY])
        starts = np.flatnonzero(keys[1:] != keys[:-1])
        (symbol, run), (next_symbol, next_run) = _decode_keys(
            keys[starts], self._radix
        ), _decode_keys(keys[starts + 1], self._radix)
        block[starts, _PREFIX] = np.minimum(np.minimum(run, next_run), self._cap) * (
            symbol == next_symbol
        )
        self._last_key = keys[-1]
        return block

    def induce(
        self, popped_lcps: np.ndarray, keys: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        """Compute the LCPs of induced tuples, which must be sorted by key and then by source."""
        popped_lcps = np.append(popped_lcps, self._cap).astype(self._least_since.dtype)
        starts, counts = find_runs(keys)
        symbol, run = _decode_keys(keys[starts], self._radix)
        run = np.minimum(run, self._cap)
        source_lcps = np.roll(np.minimum.reduceat(popped_lcps, sources + 1), 1)
        # Split at each key's first and last source; the segment minima give the minimum before and after them.
        splits, inverse = np.unique(
            np.append(0, sources[[starts, starts + counts - 1]] + 1),
            return_inverse=True,
        )
        mins, (after_first, after_last) = np.minimum.reduceat(
            popped_lcps, splits
        ), inverse[1:].reshape(2, len(starts))
        source_lcps[starts] = np.minimum(
            self._least_since[symbol, run], np.minimum.accumulate(mins)[after_first - 1]
        )
        np.minimum(self._least_since, mins.min(), out=self._least_since)
        self._least_since[symbol, run] = np.minimum.accumulate(mins[::-1])[::-1][
            after_last
        ]
        return np.minimum(np.repeat(run, counts) + source_lcps, self._cap)


def _decode_keys(keys: np.ndarray, radix: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode each key, inverted or not, into its symbol and run length."""
    symbols = keys // radix
    remainder = keys - symbols * radix
    return symbols, np.minimum(remainder, radix - remainder)


def _common_prefix_lengths(
    text: np.ndarray, positions: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return the LCP in bytes of each adjacent pair of suffixes in ``positions``, capped at ``max_lcp``."""
    # Read suffixes near the end from a padded copy so that every row has the full width.
    tail_start = max(len(text) - max_lcp, 0)
    row_dtype = np.dtype((np.void, max_lcp + 1))
    tail = sliding_window_view(
        np.pad(text[tail_start:], (0, max_lcp + 1)), max_lcp + 1
    ).view(row_dtype)[:, 0]
    body = (
        sliding_window_view(text, max_lcp + 1).view(row_dtype)[:, 0]
        if tail_start
        else tail
    )
    lengths = []
    for start in range(0, len(positions) - 1, _COMPARE_BATCH_SIZE):
        batch = positions[start : start + _COMPARE_BATCH_SIZE + 1]
        rows = body[np.minimum(batch, len(body) - 1)]
        in_tail = batch >= tail_start
        rows[in_tail] = tail[batch[in_tail] - tail_start]
        is_mismatch = (rows[1:].view(np.uint8) != rows[:-1].view(np.uint8)).reshape(
            -1, max_lcp + 1
        )
        is_mismatch[:, max_lcp] = True
        lengths.append(is_mismatch.argmax(axis=1))
    return np.minimum(
        np.concatenate(lengths), len(text) - np.maximum(positions[1:], positions[:-1])
    )

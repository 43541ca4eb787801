"""NumPy helpers for flat arrays that hold many variable-length segments."""

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MODULUS = 1 << 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of every element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. The segments must cover all of ``values``."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def put_rows(target: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Assign ``target[indices] = rows`` for contiguous arrays of one dtype. Copying a short row as one item is much faster."""
    row_dtype = np.dtype((np.void, target.nbytes // len(target)))
    np.frombuffer(target, row_dtype).put(indices, np.frombuffer(rows, row_dtype))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    (boundaries,) = is_boundary.nonzero()
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def true_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true at positions covered by at least one span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, using the fastest algorithm for their range."""
    min_key = int(keys.min()) if len(keys) else 0
    key_bits = (int(keys.max(initial=0)) - min_key).bit_length()
    index_bits = len(keys).bit_length()
    keys = keys - min_key if min_key else keys
    if key_bits <= 16:
        return keys.astype(
            np.uint8 if key_bits <= 8 else np.uint16, copy=False
        ).argsort(kind="stable")
    if key_bits + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = (keys.astype(np.int64, copy=False) << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial rolling hash of each window of ``width`` consecutive 64-bit hashes."""
    if width == 1 or len(hashes) < width:
        return hashes if width == 1 else hashes[:0]
    half = width // 2
    half_hashes = rolling_hashes(hashes, half)
    combined = (
        half_hashes[:-half] * np.uint64(pow(_HASH_BASE, half, _HASH_MODULUS))
        + half_hashes[half:]
    )
    return (
        combined[:-1] * np.uint64(_HASH_BASE) + hashes[width - 1 :]
        if width % 2
        else combined
    )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start indices of all suffixes in lexicographic order, using in-memory prefix doubling."""
    size = len(symbols)
    rank = np.append(symbols.astype(np.int64) + 1, 0)
    radix = max(size, int(rank.max())) + 1
    order = np.arange(size)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        suffixes = order.take(tied)
        keys = rank.take(suffixes) * radix + rank.take(
            suffixes + prefix_length, mode="clip"
        )
        key_order = stable_argsort(keys)
        order[tied] = suffixes = suffixes.take(key_order)
        is_run_start = run_start_mask(keys.take(key_order))
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start) + 1
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        prefix_length *= 2
    return order

"""Sequence packing plans computed from the histogram of piece lengths alone.

Uses the non-negative least-squares histogram packing of Krell et al., "Efficient Sequence
Packing without Cross-contamination" (2021). Its cost depends on the capacity, not on the corpus size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# A pattern that covers fewer than this many additional pieces would be rounded down to zero.
_MIN_GAIN = 0.01
# Down-weight short lengths: empty short slots add little padding, and short pieces are the easiest to pack later.
_SHORT_SHARE, _SHORT_WEIGHT = 1 / 64, 0.09


class Layout(NamedTuple):
    """A group of ``repeats`` sequences that each contain pieces of the given ``lengths``."""

    repeats: int
    lengths: tuple[int, ...]


def plan_packing(
    histogram: np.ndarray, depth: int = 3, grid: int = 512
) -> list[Layout]:
    """Return layouts that pack exactly ``histogram[n]`` pieces of each length ``n``; its last index is the capacity.

    A pattern fills a sequence with up to ``depth`` lengths, rounded up to at most ``grid`` distinct
    sizes. Repeat counts are fitted to the histogram and rounded, and each pattern is used while all its
    slots can be filled. Remaining pieces are packed into existing or new sequences by best-fit decreasing.
    """
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    bin_width = -(-capacity // grid)
    n_bins = capacity // bin_width
    sizes = -(-np.arange(capacity + 1) // bin_width)
    target_counts = np.bincount(sizes, remaining)[: n_bins + 1]
    patterns = np.array(list(enumerate_patterns(n_bins, depth, n_bins)))
    weights = np.where(
        np.arange(n_bins + 1) <= n_bins * _SHORT_SHARE, _SHORT_WEIGHT, 1.0
    )
    repeats = np.floor(
        fit_repeats(patterns, target_counts, weights) + _MIN_GAIN
    ).astype(np.int64)
    layouts = []
    for pattern_index in np.flatnonzero(repeats):
        slots = [
            np.flatnonzero(sizes == size) for size in patterns[pattern_index] if size
        ]
        layouts += _fill_pattern(slots, int(repeats[pattern_index]), remaining)
    return _pack_residuals(layouts, remaining)


def enumerate_patterns(
    total: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of ``depth`` sizes that sum to ``total``; 0 marks an unused slot."""
    if depth == 1:
        yield (total,)
        return
    for first in range(min(total, max_size), -(-total // depth) - 1, -1):
        for rest in enumerate_patterns(total - first, depth - 1, first):
            yield first, *rest


def fit_repeats(
    patterns: np.ndarray, target_counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit pattern repeat counts to the per-size ``target_counts`` by weighted non-negative least squares.

    Uses the Lawson-Hanson active-set method, which selects no more patterns than there are sizes,
    so the rounding error is small. The inverse Gram matrix is updated incrementally as patterns
    enter and leave the active set.
    """
    weights = np.append(0.0, weights[1:])
    target = target_counts * weights
    active = np.empty(0, np.int64)
    repeats = np.empty(0)
    columns = np.empty((0, len(target)))
    inverse = np.empty((0, 0))
    slots = np.ascontiguousarray(patterns.T)
    for _ in range(5 * len(target)):
        gains = (weights * (target - repeats @ columns))[slots].sum(axis=0)
        best = int(gains.argmax())
        column = np.bincount(patterns[best], minlength=len(target)) * weights
        inner_products = columns @ column
        border = np.append(inverse @ inner_products, -1.0)
        schur_complement = column @ column - inner_products @ border[:-1]
        if gains[best] < _MIN_GAIN or schur_complement < 1e-9:
            break
        inverse = np.pad(inverse, (0, 1)) + np.outer(border / schur_complement, border)
        active = np.append(active, best)
        repeats = np.append(repeats, 0.0)
        columns = np.vstack([columns, column])
        while (
            fitted := repeats + inverse @ (columns @ (target - repeats @ columns))
        ).min(initial=0) < 0:
            infeasible = np.flatnonzero(fitted < 0)
            step_sizes = repeats[infeasible] / (
                repeats[infeasible] - fitted[infeasible]
            )
            leaving = infeasible[step_sizes.argmin()]
            keep = np.arange(len(active)) != leaving
            repeats = np.maximum(repeats + step_sizes.min() * (fitted - repeats), 0)[
                keep
            ]
            inverse -= np.outer(
                inverse[leaving] / inverse[leaving, leaving], inverse[leaving]
            )
            active = active[keep]
            columns = columns[keep]
            inverse = np.delete(inverse[keep], leaving, axis=1)
        repeats = fitted
    return np.bincount(active, repeats, minlength=len(patterns))


def _fill_pattern(
    slots: list[np.ndarray], repeats: int, remaining: np.ndarray
) -> Iterator[Layout]:
    """Fill a pattern's slots by consuming lengths from ``remaining``, longest first, until a slot cannot be filled."""
    while repeats:
        lengths: list[int] = []
        for candidates in slots:
            lengths += [
                int(length)
                for length in candidates
                if remaining[length] > lengths.count(length)
            ][-1:]
        if len(lengths) < len(slots):
            return
        count = min(
            repeats,
            *(int(remaining[length]) // lengths.count(length) for length in lengths),
        )
        np.subtract.at(remaining, lengths, count)
        repeats -= count
        yield Layout(count, tuple(lengths))


def _pack_residuals(layouts: list[Layout], remaining: np.ndarray) -> list[Layout]:
    """Pack the remaining pieces by best-fit decreasing, processing all sequences of a layout at once."""
    capacity = len(remaining) - 1
    by_free_space: list[list[Layout]] = [[] for _ in remaining]

    def add_layout(repeats: int, lengths: tuple[int, ...]) -> None:
        if repeats and lengths:
            by_free_space[capacity - sum(lengths)].append(Layout(repeats, lengths))

    for layout in layouts:
        add_layout(*layout)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_unpacked = int(remaining[length])
        while n_unpacked:
            free_space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            repeats, lengths = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else (n_unpacked, ())
            )
            per_sequence = min(free_space // length, n_unpacked)
            n_filled = min(repeats, n_unpacked // per_sequence)
            add_layout(repeats - n_filled, lengths)
            add_layout(n_filled, lengths + (length,) * per_sequence)
            n_unpacked -= n_filled * per_sequence
    return [layout for bucket in by_free_space for layout in bucket]

"""Exact set similarity join within a single task.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017): posting lists
are split into blocks that can be skipped by position, and a set's overlaps are computed
incrementally from those of a similar set instead of from scratch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    segment_sums,
    stable_argsort,
)


@dataclass(frozen=True)
class OrderedSets:
    """Sets of zero-based token ids, each sorted by the same global token order.

    Tokens unique to one set sort first; they count towards ``sizes`` but are not stored. The first
    ``prefix_lengths`` stored tokens complete the prefix used for prefix filtering: any two sets that
    meet the similarity threshold must share a prefix token.
    """

    sizes: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray
    prefix_lengths: np.ndarray

    def tokens_of(self, set_id: int) -> np.ndarray:
        return self.tokens[self.offsets[set_id] : self.offsets[set_id + 1]]


def required_overlap(size: int, other_sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum overlap for sets of these sizes to reach a Jaccard similarity of ``percent``."""
    return -(-percent * (size + other_sizes) // (100 + percent))


class SkipIndex:
    """An inverted index of prefix tokens, with postings grouped into blocks by set size and sorted by position."""

    def __init__(self, sets: OrderedSets, set_ids: np.ndarray, percent: int) -> None:
        self._sets = sets
        self._percent = percent
        self._radix = int(sets.sizes.max()) + 1
        entry_set_ids = np.repeat(set_ids, sets.prefix_lengths[set_ids])
        token_indices = concat_ranges(
            sets.offsets[set_ids], sets.prefix_lengths[set_ids]
        )
        positions = sets.sizes[entry_set_ids] - (
            sets.offsets[entry_set_ids + 1] - token_indices
        )
        block_keys = (
            sets.tokens[token_indices] * self._radix + sets.sizes[entry_set_ids]
        )
        order = np.lexsort((positions, block_keys))
        self._block_starts, block_lengths = find_runs(block_keys[order])
        self._block_keys = block_keys[order[self._block_starts]]
        self._entry_keys = segment_ids(block_lengths) * self._radix + positions[order]
        self._entry_members = entry_set_ids[order]

    def candidates(self, probe_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate set ids and the position of each one's first match in the probe's prefix."""
        sets = self._sets
        percent = self._percent
        size = self._sets.sizes[probe_id]
        token_keys = (
            sets.tokens_of(probe_id)[: sets.prefix_lengths[probe_id]] * self._radix
        )
        n_remaining = len(sets.tokens_of(probe_id)) - np.arange(len(token_keys))

        # Length filter: skip blocks whose sets are too small, or too large for the probe's remaining tokens.
        max_sizes = np.clip(
            n_remaining * (100 + percent) // percent - size, 0, self._radix - 1
        )
        first_blocks = np.searchsorted(
            self._block_keys, token_keys - (-percent * size // 100)
        )
        block_counts = np.maximum(
            np.searchsorted(self._block_keys, token_keys + max_sizes, side="right")
            - first_blocks,
            0,
        )
        blocks = concat_ranges(first_blocks, block_counts)

        # Position filter: scan each block only up to the last position that can still reach the required overlap.
        sizes = self._block_keys[blocks] % self._radix
        max_entry_keys = (
            blocks * self._radix + sizes - required_overlap(size, sizes, percent)
        )
        starts = self._block_starts[blocks]
        counts = np.maximum(
            np.searchsorted(self._entry_keys, max_entry_keys, side="right") - starts, 0
        )
        first_match = np.full(len(sets.sizes), len(token_keys))
        np.minimum.at(
            first_match,
            self._entry_members[concat_ranges(starts, counts)],
            np.repeat(segment_ids(block_counts), counts),
        )
        candidate_ids = np.flatnonzero(first_match < len(token_keys))
        return candidate_ids, first_match[candidate_ids]


class IncrementalOverlaps:
    """Incrementally compute intersection sizes between successive probes and the indexed sets."""

    def __init__(self, sets: OrderedSets, set_ids: np.ndarray) -> None:
        self._sets = sets
        self._lengths = np.diff(sets.offsets)
        self._in_probe = np.zeros(sets.tokens.max(initial=0) + 1, bool)
        self._probe_tokens = sets.tokens[:0]
        self._overlaps = np.zeros(len(sets.sizes), np.int64)
        self._is_known = np.zeros(len(sets.sizes), bool)
        tokens = sets.tokens[
            concat_ranges(sets.offsets[set_ids], self._lengths[set_ids])
        ]
        self._holders = np.repeat(set_ids, self._lengths[set_ids])[
            stable_argsort(tokens)
        ]
        self._holder_counts = np.bincount(tokens, minlength=len(self._in_probe))
        self._first_holders = lengths_to_offsets(self._holder_counts)

    def of(self, probe_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Return the probe's overlap with each candidate, updating cached counts when cheaper than recomputing."""
        tokens = self._sets.tokens_of(probe_id)
        prev_tokens = self._probe_tokens
        added = tokens[~self._in_probe[tokens]]
        self._in_probe[prev_tokens] = False
        self._in_probe[tokens] = True
        removed, self._probe_tokens = prev_tokens[~self._in_probe[prev_tokens]], tokens

        update_cost = (
            self._holder_counts[added].sum() + self._holder_counts[removed].sum()
        )
        if (
            update_cost
            < self._lengths[candidate_ids[self._is_known[candidate_ids]]].sum()
        ):
            self._overlaps += self._held_by_each(added) - self._held_by_each(removed)
        else:
            self._is_known[:] = False
        if len(uncached := candidate_ids[~self._is_known[candidate_ids]]):
            is_common = self._in_probe[
                self._sets.tokens[
                    concat_ranges(self._sets.offsets[uncached], self._lengths[uncached])
                ]
            ]
            self._overlaps[uncached], self._is_known[uncached] = (
                segment_sums(is_common, lengths_to_offsets(self._lengths[uncached])),
                True,
            )
        return self._overlaps[candidate_ids]

    def _held_by_each(self, tokens: np.ndarray) -> np.ndarray:
        set_ids = self._holders[
            concat_ranges(self._first_holders[tokens], self._holder_counts[tokens])
        ]
        return np.bincount(set_ids, minlength=len(self._overlaps))


def similar_sets(
    sets: OrderedSets,
    probe_ids: np.ndarray,
    indexed_ids: np.ndarray,
    is_owned: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield probe ids with their matching indexed set ids. The two sides must be identical or disjoint.

    ``is_owned`` has a flag for every prefix token of every set. A pair is emitted once, and only if this
    task owns its first shared token, so tasks that own different tokens never emit duplicate pairs.
    """
    index = SkipIndex(sets, indexed_ids, percent)
    overlaps = IncrementalOverlaps(sets, indexed_ids)
    prefix_offsets = lengths_to_offsets(sets.prefix_lengths)
    is_processed = np.zeros(len(sets.sizes), bool)
    # Similar sets usually share their min and max tokens, so sorting by these makes similar probes adjacent.
    sort_keys = [
        ufunc.reduceat(sets.tokens, sets.offsets[:-1])[probe_ids]
        for ufunc in (np.minimum, np.maximum)
    ]
    for probe_id in probe_ids[np.lexsort(sort_keys)]:
        is_processed[probe_id] = True
        candidate_ids, first_match = index.candidates(probe_id)
        if len(
            candidate_ids := candidate_ids[
                ~is_processed[candidate_ids]
                & is_owned[prefix_offsets[probe_id] + first_match]
            ]
        ):
            min_overlaps = required_overlap(
                sets.sizes[probe_id], sets.sizes[candidate_ids], percent
            )
            yield probe_id, candidate_ids[
                overlaps.of(probe_id, candidate_ids) >= min_overlaps
            ]

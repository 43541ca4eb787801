"""An FM-index over integer symbols with vectorized batch queries."""

import numpy as np

from tallyloom.llm.arrays import lengths_to_offsets, suffix_array


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet matrix level, where zeros are stably partitioned before ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class FmIndex:
    """A Burrows-Wheeler transform in a wavelet tree, with the suffix array sampled every ``sample_rate`` symbols.

    The tree is stored level by level, as a wavelet matrix. Symbols must be positive: 0 is the end-of-text
    sentinel, and in a query it represents an out-of-vocabulary symbol.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(text)
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        first_rows = lengths_to_offsets(np.bincount(text))[:-1]
        self._levels, bwt = {}, text[suffixes - 1]
        for bit in reversed(range(int(text.max()).bit_length())):
            is_set = bwt & (1 << bit) != 0
            self._levels[bit] = RankBitVector(is_set)
            bwt = np.concatenate([bwt.compress(~is_set), bwt.compress(is_set)])
        self._leaf_to_row = first_rows - self._to_leaves(
            np.arange(len(first_rows)), np.zeros_like(first_rows)
        )

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range matching each pattern ``symbols[start:end]``, using backward search."""
        bounds = np.repeat([[0], [self._size]], len(starts), axis=1)
        active, n_matched = np.arange(len(starts)), 0
        while len(active := active[ends[active] - n_matched > starts[active]]):
            n_matched += 1
            symbol = symbols[ends[active] - n_matched]
            new_bounds = (
                self._to_leaves(symbol, bounds[:, active]) + self._leaf_to_row[symbol]
            ) * (symbol > 0)
            bounds[:, active] = new_bounds
            active = active[new_bounds[0] < new_bounds[1]]
        return bounds[0], bounds[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            done = self._sampled.get(rows)
            positions[pending[done]] = (
                self._samples[self._sampled.rank(rows[done])] + steps
            )
            pending = pending[~done]
            rows = self._step_back(rows[~done])
            steps = steps + 1
        return positions

    def _to_leaves(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, level in self._levels.items():
            positions = level.descend(positions, (symbols >> bit) & 1)
        return positions

    def _step_back(self, rows: np.ndarray) -> np.ndarray:
        symbols = np.zeros_like(rows)
        for level in self._levels.values():
            bits = level.get(rows)
            rows = level.descend(rows, bits)
            symbols = 2 * symbols + bits
        return rows + self._leaf_to_row[symbols]

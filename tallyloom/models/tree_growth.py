"""Task-local training of Gini trees on binned features: histogram building, split selection and subtree fitting.

A node's ``position`` is its binary heap index: the root is 1 and the children of ``p`` are ``2p`` and ``2p + 1``.
All randomness comes from hashing a row or a position, so a tree does not depend on how work is assigned to tasks.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np

# Sample size for estimating each feature's default (most common) bin. A poor estimate only affects performance.
_DEFAULT_BIN_SAMPLE_ROWS = 101

# A row's bootstrap count is Poisson(1) distributed. The lookup table holds that distribution's quantiles.
_DRAW_BITS = 16
_POISSON_CDF = np.cumsum(
    [math.exp(-1) / math.factorial(repeats) for repeats in range(12)]
)
_BOOTSTRAP_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
).astype(np.uint8)


@dataclass(frozen=True)
class Bins:
    """Ascending bin thresholds for each feature. A value's bin index is the number of thresholds below it."""

    thresholds: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, is_indicator: list[bool], max_bins: int) -> Self:
        """Place thresholds between a feature's distinct values, or at quantiles if it has more than ``max_bins``."""

        def find_thresholds(values: np.ndarray) -> np.ndarray:
            values = values[~np.isnan(values)]
            distinct = np.unique(values)
            midpoints = distinct[:-1] / 2 + distinct[1:] / 2
            if len(distinct) <= max_bins:
                return midpoints
            quantiles = np.quantile(
                values, np.arange(1, max_bins) / max_bins, method="lower"
            )
            return np.unique(
                midpoints.take(np.searchsorted(distinct, quantiles), mode="clip")
            )

        return cls(
            [
                np.array([0.5]) if flag else find_thresholds(col)
                for col, flag in zip(sample.T, is_indicator)
            ]
        )

    @cached_property
    def order(self) -> list[int]:
        """The feature indices in packed order: byte-encoded features first, then bit-packed ones."""
        return sorted(
            range(len(self.thresholds)),
            key=lambda feature: len(self.thresholds[feature]) < 2,
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(self.thresholds[feature]) + 1 for feature in self.order])

    def pack(self, values: np.ndarray) -> np.ndarray:
        byte_features, bit_features = np.split(
            np.array(self.order), [(self.sizes > 2).sum()]
        )
        columns = [
            np.searchsorted(self.thresholds[i], values[:, i]).astype(np.uint8)
            for i in byte_features
        ]
        is_above = values > [
            thresholds.min(initial=np.inf) for thresholds in self.thresholds
        ]
        return np.column_stack(
            [*columns, np.packbits(is_above.take(bit_features, 1), axis=1)]
        )

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        byte_bins, bits = np.hsplit(packed, [(self.sizes > 2).sum()])
        return np.ascontiguousarray(
            np.hstack(
                [byte_bins, np.unpackbits(bits, axis=1, count=(self.sizes <= 2).sum())]
            )
        )


class Splits(NamedTuple):
    """Per-node split results: whether the node splits, its feature and threshold bin, and class counts per child."""

    is_split: np.ndarray
    feature: np.ndarray
    last_left_bin: np.ndarray
    children: np.ndarray


@dataclass(frozen=True)
class TreeSpec:
    """Training parameters for one tree, which is fitted on the rows outside the held-out ``fold``."""

    fold: int
    salt: np.uint64
    class_weights: np.ndarray
    levels: int
    min_leaf_rows: int
    bin_counts: np.ndarray

    def repeats(self, row_hashes: np.ndarray, folds: np.ndarray) -> np.ndarray:
        """Return each row's bootstrap count, derived from its 64-bit hash. Held-out rows get 0."""
        quantiles = (row_hashes * (self.salt | 1)) >> (64 - _DRAW_BITS)
        return _BOOTSTRAP_COUNT_LOOKUP.take(quantiles.view(np.int64)) * (
            folds != self.fold
        )

    def may_split(self, positions: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
        is_impure = class_counts.min(axis=-1) > 0
        return (
            is_impure
            & (class_counts.sum(axis=-1) >= 2 * self.min_leaf_rows)
            & (positions < 2**self.levels)
        )

    def probability(self, class_counts: np.ndarray) -> np.ndarray:
        """Return each node's class-weighted probability of the positive class, or 0 for an empty node."""
        weighted = class_counts * self.class_weights
        return weighted[..., 1] / np.maximum(
            weighted.sum(axis=-1), np.finfo(float).tiny
        )

    def candidates(self, positions: np.ndarray) -> np.ndarray:
        """Sample ceil(sqrt(num_features)) feature indices per node with Floyd's algorithm, sorted ascending."""
        num_features = len(self.bin_counts)
        selected = np.empty(
            (math.ceil(math.sqrt(num_features)), len(positions)), np.intp
        )
        hashes = _splitmix64(np.asarray(positions, np.uint64))
        for i, max_index in enumerate(
            range(num_features - len(selected), num_features)
        ):
            hashes = _splitmix64(hashes + self.salt)
            sampled = (hashes % (max_index + 1)).astype(np.intp)
            selected[i] = np.where(
                (selected[:i] == sampled).any(axis=0), max_index, sampled
            )
        return np.sort(np.ascontiguousarray(selected.T))

    def best_splits(self, candidates: np.ndarray, histograms: np.ndarray) -> Splits:
        """Find each node's split with the highest Gini gain, subject to ``min_leaf_rows``. Ties go to the first."""
        sizes = self.bin_counts[candidates]
        ends = sizes.cumsum()
        bins_per_node = sizes.sum(axis=1)
        starts = ends - sizes.ravel()
        node_starts = bins_per_node.cumsum() - bins_per_node
        prefix_sums = np.zeros((2, ends[-1] + 1))
        np.cumsum(histograms.reshape(-1, 2).T, axis=1, out=prefix_sums[:, 1:])
        left = prefix_sums[:, 1:] - prefix_sums.take(starts, 1).repeat(sizes.ravel(), 1)
        right = prefix_sums.take(ends, 1).repeat(sizes.ravel(), 1) - prefix_sums[:, 1:]

        impurity = self._impurity(left) + self._impurity(right)
        parent_impurity = impurity[node_starts + bins_per_node - 1]
        impurity[
            np.minimum(left.sum(axis=0), right.sum(axis=0)) < self.min_leaf_rows
        ] = np.inf
        min_impurity = np.minimum.reduceat(impurity, node_starts)
        ties = np.flatnonzero(impurity == min_impurity.repeat(bins_per_node))
        best = ties[np.searchsorted(ties, node_starts)]
        candidate = np.searchsorted(ends, best, side="right")
        children = np.stack([left[:, best].T, right[:, best].T], axis=1)
        # Treat a gain within floating-point error as zero.
        return Splits(
            min_impurity < parent_impurity * (1 - 1e-12),
            candidates.take(candidate),
            best - starts[candidate],
            children,
        )

    def _impurity(self, counts: np.ndarray) -> np.ndarray:
        negative, positive = counts * self.class_weights[:, None]
        return (
            negative * positive / np.maximum(negative + positive, np.finfo(float).tiny)
        )


class _HistogramBuilder:
    """Builds per-node histograms. Most values fall in their feature's default bin, so only the rest are scanned."""

    def __init__(
        self,
        binned: np.ndarray,
        labels: np.ndarray,
        repeats: np.ndarray,
        bin_counts: np.ndarray,
    ) -> None:
        self._binned = binned
        self._labels = labels
        self._repeats = repeats
        self._bin_counts = bin_counts
        self._usual = np.median(binned[:_DEFAULT_BIN_SAMPLE_ROWS], axis=0).astype(
            np.uint8
        )
        self._unusual = _pack_bitsets(binned != self._usual)

    def histograms(
        self,
        candidates: np.ndarray,
        class_counts: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
    ) -> np.ndarray:
        """Sum the bootstrap counts of ``rows`` by node, candidate feature, bin and label into a flat array.

        ``class_counts`` is indexed by node and label.
        """
        num_features = self._binned.shape[1]
        sizes = 2 * self._bin_counts[candidates]
        offsets = sizes.cumsum().reshape(sizes.shape) - sizes
        feature_offsets = np.full((len(candidates), num_features), -1, np.int32)
        np.put_along_axis(feature_offsets, candidates, offsets, axis=1)
        counts = np.zeros(sizes.sum())
        for word, (non_default, candidate_mask) in enumerate(
            zip(self._unusual, _pack_bitsets(feature_offsets >= 0))
        ):
            active_rows = rows
            active_nodes = nodes
            bits = non_default.take(rows) & candidate_mask.take(nodes)
            while len(active := np.flatnonzero(bits != 0)):
                active_rows = active_rows.take(active)
                active_nodes = active_nodes.take(active)
                bits = bits.take(active)
                features = np.bitwise_count(bits ^ (bits - 1)) + np.intp(64 * word - 1)
                cells = 2 * self._binned.take(
                    active_rows * num_features + features
                ) + self._labels.take(active_rows)
                cells = cells + feature_offsets.take(
                    active_nodes * num_features + features
                )
                np.add.at(counts, cells, self._repeats.take(active_rows).astype(float))
                bits &= bits - 1
        counts_by_bin = counts.reshape(-1, 2)
        bin_offsets = offsets.ravel() // 2
        default_counts = class_counts.repeat(candidates.shape[1], 0) - np.add.reduceat(
            counts_by_bin, bin_offsets
        )
        counts_by_bin[bin_offsets + self._usual.take(candidates.ravel())] = (
            default_counts
        )
        return counts


def fit_predict_subtree(
    tree: TreeSpec,
    position: int,
    binned: np.ndarray,
    labels: np.ndarray,
    repeats: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Fit the subtree rooted at ``position`` level by level and score its held-out rows.

    Rows with a bootstrap count (``repeats``) of 0 are held out. Returns their probabilities under each
    (max depth, min split rows) pruning limit.
    """
    held_out = np.flatnonzero(repeats == 0)
    probs = np.full((len(held_out), len(limits)), np.nan)
    positions = np.array([position])
    class_counts = np.bincount(labels, repeats, minlength=2)[None]
    rows = np.arange(len(binned))
    nodes = np.zeros(len(binned), np.intp)
    depth = position.bit_length() - 1
    is_unpruned = np.ones((1, len(limits)), bool)
    builder = _HistogramBuilder(binned, labels, repeats, tree.bin_counts)
    while True:
        is_held_out = repeats.take(rows) == 0
        out_idx = np.searchsorted(held_out, rows[is_held_out])
        node_idx = nodes[is_held_out]
        probs[out_idx] = np.where(
            is_unpruned[node_idx],
            tree.probability(class_counts)[node_idx, None],
            probs[out_idx],
        )
        is_unpruned &= (depth < limits[:, 0]) & (
            class_counts.sum(axis=1)[:, None] >= limits[:, 1]
        )

        can_split = tree.may_split(positions, class_counts)
        if not can_split.any():
            return probs
        rows, nodes = _filter_rows_by_node(can_split, rows, nodes)
        candidates = tree.candidates(positions[can_split])
        splits = tree.best_splits(
            candidates,
            builder.histograms(candidates, class_counts[can_split], rows, nodes),
        )
        rows, nodes = _filter_rows_by_node(splits.is_split, rows, nodes)
        _, feature, last_left_bin, children = (
            values[splits.is_split] for values in splits
        )
        nodes = 2 * nodes + (
            binned.take(rows * binned.shape[1] + feature.take(nodes))
            > last_left_bin.take(nodes)
        )
        parents = np.flatnonzero(can_split)[splits.is_split]
        positions = (2 * positions[parents, None] + [0, 1]).ravel()
        class_counts = children.reshape(-1, 2)
        is_unpruned = is_unpruned[parents.repeat(2)]
        depth = depth + 1


def _filter_rows_by_node(
    node_mask: np.ndarray, rows: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows of the nodes selected by ``node_mask``, and their renumbered node indices."""
    indices = np.flatnonzero(node_mask.take(nodes))
    return rows.take(indices), (node_mask.cumsum() - 1).take(nodes.take(indices))


def _pack_bitsets(flags: np.ndarray) -> np.ndarray:
    """Pack each row's flags into 64-bit words, indexed by word and row."""
    packed = np.packbits(flags, axis=1, bitorder="little")
    return np.ascontiguousarray(
        np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view("<u8").T
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

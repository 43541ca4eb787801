"""Hierarchical softmax: a token's probability is the product of the branch probabilities on its Huffman tree path.

Each branch's prior is proportional to the corpus frequency of the tokens under it, so an untrained
model is exactly the unigram model, and the network only has to learn the effect of context.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from tallyloom.llm.arrays import (
    lengths_to_offsets,
    put_rows,
    concat_ranges,
    find_runs,
    stable_argsort,
)

BRANCHES = 16

_MAX_SCORE = 30.0
_TILE = 16


@dataclass(frozen=True)
class OutputTree:
    """``paths[:, t]`` lists the edges from the root to token ``t`` as ``node * BRANCHES + branch``, padded with -1.

    The root is the last node. The padding token -1 has no edges and probability 1.
    """

    paths: np.ndarray
    shares: np.ndarray
    log_frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Build the Huffman tree from positive token counts."""
        n_leaves = max(len(counts), 2)
        n_leaves += (1 - n_leaves) % (BRANCHES - 1)
        heap = sorted(
            zip(np.pad(counts, (0, n_leaves - len(counts))).tolist(), range(n_leaves))
        )
        children, weights = [], []
        while len(heap) > 1:
            child_weights, child_ids = zip(
                *(heapq.heappop(heap) for _ in range(BRANCHES))
            )
            heapq.heappush(heap, (sum(child_weights), n_leaves + len(children)))
            children.append(child_ids)
            weights.append(child_weights)

        parent_edges = np.append(np.argsort(np.ravel(children)), -1)
        levels = [np.append(parent_edges[: len(counts)], -1)]
        while (levels[-1] >= 0).any():
            levels.append(
                np.where(
                    levels[-1] >= 0, parent_edges[n_leaves + levels[-1] // BRANCHES], -1
                )
            )
        leaf_to_root = np.array(levels, np.int32)
        depths = (leaf_to_root >= 0).sum(axis=0)
        paths = np.take_along_axis(
            leaf_to_root,
            np.maximum(depths - 1 - np.arange(len(levels))[:, None], -1),
            axis=0,
        )
        priors = np.float32(weights / np.sum(weights, axis=1, keepdims=True))
        return cls(paths, priors, np.append(np.log(counts / counts.sum()), 0))

    def descend(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and edges of the tokens that reach each level, root first. The last pair is empty."""
        indices = np.arange(len(tokens))
        for level in self.paths:
            edges = level.take(tokens.take(indices))
            (active,) = (edges >= 0).nonzero()
            indices = indices.take(active)
            yield indices, edges.take(active)
            if not len(indices):
                return


class BranchDecisions:
    """The branch decisions for one batch of targets.

    Every target has a decision at the root, which uses the hidden states without reordering. Decisions
    below the root are grouped by node into fixed-size tiles for batched matrix multiplication.
    """

    def __init__(
        self,
        tree: OutputTree,
        node_weights: np.ndarray,
        states: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        self._tree = tree
        self._node_weights = node_weights
        self._targets = targets
        (valid_rows, *self._levels), (root_edges, *lower_edges) = zip(
            *tree.descend(targets)
        )
        self._root = _Tiles(
            states[None], node_weights[-1:], tree.shares[-1:], valid_rows, root_edges
        )

        self._tokens = np.concatenate(self._levels)
        edges = np.concatenate(lower_edges)
        order = stable_argsort(edges)
        nodes = edges.take(order) // BRANCHES
        run_starts, counts = find_runs(nodes)
        self._nodes = nodes.take(run_starts)
        self._tile_counts = (counts + (_TILE - 1)) // _TILE
        self._first_tiles = lengths_to_offsets(self._tile_counts)
        rows = np.empty(len(edges), np.intp)
        rows[order] = concat_ranges(self._first_tiles[:-1] * _TILE, counts)
        state_indices = np.zeros((self._first_tiles[-1], _TILE), np.intp)
        state_indices.ravel()[rows] = self._tokens
        tile_nodes = self._nodes.repeat(self._tile_counts)
        tiles = (
            states.take(state_indices, 0),
            node_weights.take(tile_nodes, 0),
            tree.shares.take(tile_nodes, 0),
        )
        self._below = _Tiles(*tiles, rows, edges)

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each target."""
        log_probs = self._tree.log_frequencies.take(self._targets)
        log_probs[self._root.rows] += self._root.gains()
        return log_probs + np.bincount(
            self._tokens, self._below.gains(), minlength=len(log_probs)
        )

    def gradients(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the state gradients, visited nodes and their weight gradients for the total negative log-likelihood.

        Overwrites the states and exponentiated logits in place, so it can only be called once.
        """
        nodes = np.append(self._nodes, len(self._node_weights) - 1)
        first_tiles = self._first_tiles.tolist()
        priors = self._tree.shares.take(nodes, 0)[:, None, :]
        weights_t = np.ascontiguousarray(
            (self._node_weights.take(nodes, 0) * priors).transpose(0, 2, 1)
        )
        state_grads, root_grads = self._root.gradients(
            self._tree.shares, weights_t[-1:]
        )
        row_grads, tile_grads = self._below.gradients(
            self._tree.shares, weights_t[:-1].repeat(self._tile_counts, 0)
        )

        weight_grads = np.concatenate(
            [tile_grads.take(self._first_tiles[:-1], 0), root_grads]
        )
        for node in (self._tile_counts > 1).nonzero()[0].tolist():
            np.add.reduce(
                tile_grads[first_tiles[node] : first_tiles[node + 1]],
                out=weight_grads[node],
            )
        weight_grads *= priors

        offset = 0
        for indices in self._levels:
            sums = row_grads.take(self._below.rows[offset : offset + len(indices)], 0)
            sums += state_grads.take(indices, 0)
            put_rows(state_grads, indices, sums)
            offset += len(indices)
        return state_grads, nodes, weight_grads


class _Tiles:
    """Tiles of hidden states, each for one node. ``rows`` are the non-padding rows and ``edges`` their targets."""

    def __init__(
        self,
        states: np.ndarray,
        weights: np.ndarray,
        priors: np.ndarray,
        rows: np.ndarray,
        edges: np.ndarray,
    ) -> None:
        self.rows = rows
        self._states = states
        self._edges = edges
        self._taken = (rows - edges // BRANCHES) * BRANCHES + edges
        logits = states @ weights
        if needs_shift(logits):
            stabilize_logits(logits)
        self._odds = np.exp(logits, out=logits)
        self._totals = (self._odds @ priors[:, :, None]).take(rows)

    def gains(self) -> np.ndarray:
        """Return the log ratio of each edge's predicted probability to its prior."""
        return np.log(self._odds.take(self._taken) / self._totals)

    def gradients(
        self, priors: np.ndarray, weights_t: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's state gradient, and each tile's weight gradient divided by the branch priors.

        ``weights_t`` holds each tile's weights, multiplied by those priors and transposed.
        """
        scales = np.zeros((*self._odds.shape[:2], 1), self._odds.dtype)
        scales.ravel()[self.rows] = 1 / self._totals
        errors = np.multiply(self._odds, scales, out=self._odds)
        np.subtract.at(
            errors.ravel(),
            self._taken,
            np.reciprocal(priors.take(self._edges), dtype=errors.dtype),
        )
        weight_grads = self._states.transpose(0, 2, 1) @ errors
        return (
            np.matmul(errors, weights_t, out=self._states).reshape(
                -1, weights_t.shape[-1]
            ),
            weight_grads,
        )


def needs_shift(logits: np.ndarray) -> bool:
    """Return whether any logit is too large in magnitude to exponentiate safely in float32."""
    return logits.min(initial=0) < -_MAX_SCORE or logits.max(initial=0) > _MAX_SCORE


def stabilize_logits(logits: np.ndarray) -> None:
    """Subtract each row's maximum in place, which preserves its softmax, then clip from below to avoid underflow."""
    logits -= logits.max(axis=-1, keepdims=True)
    np.maximum(logits, -2 * _MAX_SCORE, out=logits)

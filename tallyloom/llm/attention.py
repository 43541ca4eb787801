"""A small causal self-attention language model in NumPy: one attention layer and one feed-forward layer.

Each document is split into tiles of ``stride`` tokens. A window consists of a tile and the preceding tile,
so windows overlap by half. Only the second half of a window is scored, so every token is scored once
with between ``stride`` and ``2 * stride`` tokens of context.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    put_rows,
    concat_ranges,
    run_start_mask,
    find_runs,
    stable_argsort,
)
from tallyloom.llm.output_tree import (
    BRANCHES,
    BranchDecisions,
    OutputTree,
    needs_shift,
    stabilize_logits,
)

# As a target this id marks padding. As an input it selects the last embedding, the beginning-of-sequence token.
_NO_TOKEN = -1
_INITIAL_ACCUMULATOR = 1.0
_LAYERS = ("query", "value", "expand", "contract")
# Batches are processed in blocks that fit in a core's CPU cache. Block size affects results only through rounding.
_BLOCK_TILES = 128


@dataclass(frozen=True)
class Architecture:
    """Model dimensions: embedding width, feed-forward hidden size and stride (half the window length)."""

    width: int = 16
    hidden: int = 32
    stride: int = 16


class WindowBatch(NamedTuple):
    """A batch of tiles. ``inputs`` has one more tile than ``targets``, as context for the first target tile."""

    inputs: np.ndarray
    targets: np.ndarray
    starts_text: np.ndarray
    text: np.ndarray


def iter_window_batches(
    offsets: np.ndarray, token_ids: np.ndarray, stride: int, batch_tokens: int
) -> Iterator[WindowBatch]:
    """Yield batches that cover every token exactly once. Each document starts a new tile."""
    lengths = np.diff(offsets)
    tile_counts = -(-lengths // stride)
    doc_indices = segment_ids(tile_counts)
    is_doc_start = run_start_mask(doc_indices)
    targets = np.full((len(doc_indices) + 1, stride), _NO_TOKEN, np.int32)
    targets.put(
        concat_ranges((lengths_to_offsets(tile_counts)[:-1] + 1) * stride, lengths),
        token_ids,
    )
    inputs = np.roll(targets, 1)
    inputs[1:][is_doc_start, 0] = _NO_TOKEN
    batch_tiles = max(batch_tokens // stride, 1)
    for start in range(0, len(doc_indices), batch_tiles):
        end = start + batch_tiles
        yield WindowBatch(
            inputs[start : end + 1],
            targets[start + 1 : end + 1],
            is_doc_start[start:end],
            doc_indices[start:end],
        )


class AttentionModel:
    """A language model whose parameters are named views of ``state``: one row of weights, one of summed squared gradients.

    With a single head, the key projection is absorbed into ``query`` and the output projection into ``value``.
    Positions are encoded with a learned relative position bias.
    """

    def __init__(
        self,
        architecture: Architecture,
        tree: OutputTree,
        state: np.ndarray | None = None,
    ) -> None:
        width = architecture.width
        hidden = architecture.hidden
        self.stride = architecture.stride
        shapes = {
            "embedding": (len(tree.log_frequencies), width),
            "query": (width, width),
            "distance": (2 * self.stride,),
            "value": (width, width),
            "expand": (width, hidden),
            "contract": (hidden, width),
            "output": (len(tree.shares), width, BRANCHES),
        }
        offsets = lengths_to_offsets([math.prod(shape) for shape in shapes.values()])
        self.tree = tree
        self.state = np.zeros((2, offsets[-1]), np.float32) if state is None else state
        self.weights, self._squares = (
            {
                name: part.reshape(shape)
                for (name, shape), part in zip(
                    shapes.items(), np.split(row, offsets[1:-1])
                )
            }
            for row in self.state
        )
        self._distances = np.arange(self.stride, 2 * self.stride)[:, None] - np.arange(
            2 * self.stride
        )
        if state is None:
            self._initialise()

    def log_probabilities(self, windows: WindowBatch) -> np.ndarray:
        """Return the natural log probability of each target given the preceding tokens, or 0 for padding."""
        states = np.concatenate([block.states for block in self._forward(windows)])
        return (
            self._choices(states, windows)
            .log_probabilities()
            .reshape(windows.targets.shape)
        )

    def learn(self, windows: WindowBatch, learning_rate: float) -> None:
        """Take one AdaGrad step, updating only the embeddings and output nodes that the batch uses.

        A layer's weight updates accumulate across its inputs, so its learning rate is divided by sqrt(fan-in).
        """
        for name, (rows, gradient) in self.gradients(windows).items():
            accumulator = gradient * gradient
            accumulator += self._squares[name].take(rows, 0)
            put_rows(self._squares[name], rows, accumulator)
            gradient /= np.sqrt(accumulator, out=accumulator)
            gradient *= (
                -learning_rate / math.sqrt(len(rows))
                if name in _LAYERS
                else -learning_rate
            )
            gradient += self.weights[name].take(rows, 0)
            put_rows(self.weights[name], rows, gradient)

    def gradients(
        self, windows: WindowBatch
    ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return sparse gradients of the summed negative log-likelihood as (row indices, values) per weight array."""
        blocks = list(self._forward(windows))
        decisions = self._choices(
            np.concatenate([block.states for block in blocks]), windows
        )
        grad_states, nodes, grad_output = decisions.gradients()
        grad_inputs = np.zeros(
            (windows.inputs.size, grad_states.shape[1]), grad_states.dtype
        )
        layer_grads = Counter()
        block_tokens = _BLOCK_TILES * self.stride
        while blocks:
            start = (len(blocks) - 1) * block_tokens
            block_grads = (
                grad_states[start : start + block_tokens],
                grad_inputs[start : start + block_tokens + self.stride],
            )
            layer_grads.update(blocks.pop().gradients(*block_grads))
        grad_distance = np.bincount(
            np.maximum(self._distances, 0).ravel(), layer_grads["distance"]
        )
        layer_grads["distance"] = grad_distance.astype(grad_states.dtype)

        token_ids = windows.inputs.ravel()
        order = stable_argsort(token_ids - _NO_TOKEN)
        run_starts, _ = find_runs(token_ids.take(order))
        return {
            "embedding": (
                token_ids.take(order.take(run_starts)),
                np.add.reduceat(grad_inputs.take(order, 0), run_starts),
            ),
            "output": (nodes, grad_output),
            **{
                name: (np.arange(len(gradient)), gradient)
                for name, gradient in layer_grads.items()
            },
        }

    def _forward(self, windows: WindowBatch) -> Iterator["_Block"]:
        # Apply the causal mask so tokens cannot attend to later positions.
        position_weights = np.exp(self.weights["distance"])[self._distances] * (
            self._distances >= 0
        )
        for start in range(0, len(windows.targets), _BLOCK_TILES):
            end = start + _BLOCK_TILES
            yield _Block(
                self.weights,
                position_weights,
                windows.inputs[start : end + 1],
                windows.starts_text[start:end],
            )

    def _choices(self, states: np.ndarray, windows: WindowBatch) -> BranchDecisions:
        return BranchDecisions(
            self.tree, self.weights["output"], states, windows.targets.ravel()
        )

    def _initialise(self) -> None:
        rng, self.state[1] = np.random.default_rng(0), _INITIAL_ACCUMULATOR
        for name in ("embedding", *_LAYERS):
            self.weights[name][:] = rng.normal(0, 0.1, self.weights[name].shape)
        self.weights["distance"][:] = -0.5 * np.log1p(np.arange(2 * self.stride))


class _Block:
    """Forward pass over consecutive tiles. Holds the final ``states`` and the activations needed for backpropagation."""

    def __init__(
        self,
        weights: dict[str, np.ndarray],
        position_weights: np.ndarray,
        inputs: np.ndarray,
        is_doc_start: np.ndarray,
    ) -> None:
        self._weights, stride = weights, inputs.shape[1]
        embedded = weights["embedding"].take(inputs.ravel(), 0)
        self._own = embedded[stride:]
        self._visible = _sliding_windows(embedded, stride)
        # Small matrix multiplications are twice as fast when the right operand is not a transposed view.
        self._keys = _sliding_windows(np.asfortranarray(embedded), stride).transpose(
            0, 2, 1
        )
        self._queries = (self._own @ weights["query"]).reshape(
            len(is_doc_start), stride, -1
        )
        self._attention = attention = self._queries @ self._keys
        if needs_shift(attention):
            attention[:, position_weights == 0] = attention[
                is_doc_start, :, :stride
            ] = -np.inf
            stabilize_logits(attention)
        np.exp(attention, out=attention)
        attention *= position_weights
        # Mask attention across document boundaries.
        attention[is_doc_start, :, :stride] = 0
        attention *= 1 / _row_sums(attention).reshape(-1, stride, 1)
        self._context = (attention @ self._visible).reshape(self._own.shape)
        self._mixed = self._context @ weights["value"]
        self._mixed += self._own
        self._hidden = self._mixed @ weights["expand"]
        self._hidden.clip(0, np.inf, out=self._hidden)
        self.states = self._hidden @ weights["contract"]
        self.states += self._mixed

    def gradients(
        self, grad_states: np.ndarray, grad_inputs: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Accumulate the input embedding gradients into ``grad_inputs`` and return the layer weight gradients.

        The ``distance`` gradient has one entry per (query position, key position) pair in a window.
        """
        transposed_weights = {name: self._weights[name].T.copy() for name in _LAYERS}
        num_tiles, stride, width = shape = self._queries.shape
        grad_hidden = grad_states @ transposed_weights["contract"]
        grad_hidden *= (self._hidden > 0).view(np.uint8)
        layer_grads = {
            "contract": self._hidden.T @ grad_states,
            "expand": self._mixed.T @ grad_hidden,
        }
        grad_mixed = grad_hidden @ transposed_weights["expand"]
        grad_mixed += grad_states
        layer_grads["value"] = self._context.T @ grad_mixed

        grad_context = grad_mixed @ transposed_weights["value"]
        grad_scores = grad_context.reshape(shape) @ self._keys
        grad_scores -= _row_sums(grad_context * self._context).reshape(
            num_tiles, stride, 1
        )
        grad_scores *= self._attention
        layer_grads["distance"] = np.add.reduce(grad_scores.reshape(num_tiles, -1))
        grad_queries = (grad_scores @ self._visible).reshape(-1, width)
        layer_grads["query"] = self._own.T @ grad_queries
        grad_mixed += grad_queries @ transposed_weights["query"]
        grad_inputs[stride:] += grad_mixed

        grad_visible = self._attention.transpose(0, 2, 1) @ grad_context.reshape(shape)
        grad_visible += grad_scores.transpose(0, 2, 1) @ self._queries
        grad_tiles = grad_inputs.reshape(num_tiles + 1, stride, width)
        grad_tiles[:-1] += grad_visible[:, :stride]
        grad_tiles[1:] += grad_visible[:, stride:]
        return layer_grads


def _sliding_windows(matrix: np.ndarray, stride: int) -> np.ndarray:
    """Return a view of a contiguous matrix as windows of ``2 * stride`` rows, one starting every ``stride`` rows."""
    shape = len(matrix) // stride - 1, 2 * stride, matrix.shape[1]
    return np.ndarray(
        shape,
        matrix.dtype,
        matrix,
        strides=(stride * matrix.strides[0], *matrix.strides),
    )


def _row_sums(values: np.ndarray) -> np.ndarray:
    # For short rows a matrix product is several times faster than a reduction.
    return values.reshape(-1, values.shape[-1]) @ np.ones(
        values.shape[-1], values.dtype
    )

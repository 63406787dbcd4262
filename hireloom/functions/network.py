"""Task-local NumPy routines for the match regressor: ReLU layers over binary inputs, with one linear output.

MLlib's multilayer perceptron only supports classification, so the forward and backward passes are implemented here.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hireloom.functions.arrays import sum_rows_by_index

# Standard RMSprop constants: the decay rate of the mean squared gradient, and a guard against division by zero.
RMSPROP_DECAY = 0.99
EPSILON = 1e-8
_INIT_BLOCK_ROWS = 256


class Layers(NamedTuple):
    """The weight matrices (one row per input) and bias vectors of a network's layers."""

    matrices: Sequence[np.ndarray]
    biases: Sequence[np.ndarray]


def as_layers(parameters: np.ndarray, layer_sizes: Sequence[int]) -> Layers:
    """Return per-layer views into a flat parameter vector, given the layer sizes from input to output."""
    shapes = [
        shape
        for fan_in, fan_out in pairwise(layer_sizes)
        for shape in ((fan_in, fan_out), (fan_out,))
    ]
    parts = np.split(parameters, np.cumsum([np.prod(shape) for shape in shapes])[:-1])
    views = [part.reshape(shape) for part, shape in zip(parts, shapes)]
    return Layers(views[0::2], views[1::2])


def init_first_layer_rows(
    feature_ids: np.ndarray, layer_sizes: Sequence[int], seed: int
) -> np.ndarray:
    """Initialize the first-layer weights of the given features, uniformly within +/- 1 / sqrt(fan_in).

    Rows are sampled in fixed blocks, so a feature's weights do not depend on which other features are requested.
    """
    blocks, block_indices = np.unique(
        feature_ids // _INIT_BLOCK_ROWS, return_inverse=True
    )
    samples = [
        np.random.default_rng([seed, 1, block]).uniform(
            -1, 1, _INIT_BLOCK_ROWS * layer_sizes[1]
        )
        for block in blocks
    ]
    rows = np.reshape(samples, (-1, _INIT_BLOCK_ROWS, layer_sizes[1]))[
        block_indices, feature_ids % _INIT_BLOCK_ROWS
    ]
    return (rows / np.sqrt(max(layer_sizes[0], 1))).astype(np.float32)


def init_remaining_parameters(
    layer_sizes: Sequence[int], mean_label: float, seed: int
) -> np.ndarray:
    """Initialize all parameters after the first weight matrix, uniformly within +/- 1 / sqrt(fan_in).

    The output bias is shifted so that predictions start at the mean label. Otherwise the first epochs are spent
    reaching it, and the large updates leave dead ReLUs in the narrow final layers.
    """
    rng = np.random.default_rng(seed)
    samples = [rng.uniform(-1, 1, layer_sizes[1]) / np.sqrt(max(layer_sizes[0], 1))]
    samples += [
        rng.uniform(-1, 1, (fan_in + 1) * fan_out) / np.sqrt(fan_in)
        for fan_in, fan_out in pairwise(layer_sizes[1:])
    ]
    parameters = np.concatenate(samples).astype(np.float32)
    layers = as_layers(parameters, (0, *layer_sizes[1:]))
    parameters[-1] += (
        mean_label
        - finish(np.zeros((1, layer_sizes[1])), layers.matrices[1:], layers.biases)[0]
    )
    return parameters


def finish(
    first_layer_sums: np.ndarray,
    weights: Sequence[np.ndarray],
    biases: Sequence[np.ndarray],
) -> np.ndarray:
    """Complete the forward pass from the summed first-layer rows, the remaining weight matrices and all biases.

    Unlike a blocked matrix product, einsum gives identical results for identical rows at any position in a batch.
    """
    activations = first_layer_sums + biases[0]
    for weight, bias in zip(weights, biases[1:]):
        activations = np.einsum("ri,iu->ru", np.maximum(activations, 0), weight) + bias
    return activations[:, 0]


def predict_from_partial_sums(
    left: np.ndarray,
    right: np.ndarray,
    weights: Sequence[np.ndarray],
    biases: Sequence[np.ndarray],
) -> np.ndarray:
    """Return the prediction matrix for all pairs of ``left`` and ``right`` partial first-layer sums."""
    activations = ((left + biases[0])[:, None] + right).reshape(-1, left.shape[1])
    for weight, bias in zip(weights, biases[1:]):
        activations = np.maximum(activations, 0, out=activations) @ weight
        activations += bias
    return activations.reshape(len(left), len(right))


def predict(layers: Layers, active_features: pa.ListArray) -> np.ndarray:
    """Return predictions for rows given as lists of active feature indices."""
    sums = sum_rows_by_index(
        layers.matrices[0],
        active_features.flatten().to_numpy(),
        pc.list_value_length(active_features).to_numpy(),
    )
    return finish(sums, layers.matrices[1:], layers.biases)


def gradients(
    layers: Layers, inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Backpropagate the mean squared error of a dense batch, returning each layer's weight and bias gradients."""
    activations = [inputs]
    for weight, bias in zip(layers.matrices[:-1], layers.biases):
        activations.append(np.maximum(activations[-1] @ weight + bias, 0))
    delta = (
        activations[-1] @ layers.matrices[-1] + layers.biases[-1] - labels[:, None]
    ) * (2 / len(labels))
    grads = []
    for depth in reversed(range(len(activations))):
        grads[:0] = [activations[depth].T @ delta, delta.sum(axis=0)]
        if depth:
            delta = (delta @ layers.matrices[depth].T) * (activations[depth] > 0)
    return grads


def run_rmsprop(
    parameters: np.ndarray,
    mean_squares: np.ndarray,
    layer_sizes: Sequence[int],
    active_features: pa.ListArray,
    labels: np.ndarray,
    learning_rate: float,
    batch_size: int,
) -> None:
    """Run one RMSprop step per ``batch_size`` rows, updating ``parameters`` and ``mean_squares`` in place.

    First-layer updates are sparse: a step touches only the rows of its active features. The other rows have
    zero gradient, so their decay is applied lazily when they are next used.
    """
    layers = as_layers(parameters, layer_sizes)
    first_mean_squares = as_layers(mean_squares, layer_sizes).matrices[0]
    first_weights = layers.matrices[0]
    dense_slice = slice(layers.matrices[0].size, None)
    feature_ids = active_features.flatten().to_numpy()
    row_indices = pc.list_parent_indices(active_features).to_numpy()
    batch_starts = range(0, len(labels), batch_size)
    batch_offsets = np.searchsorted(row_indices, [*batch_starts, len(labels)])
    last_decay_step = np.zeros(len(first_weights), np.float32)
    for step, start in enumerate(batch_starts):
        entries = slice(batch_offsets[step], batch_offsets[step + 1])
        batch_labels = labels[start : start + batch_size]
        used_ids, columns = np.unique(feature_ids[entries], return_inverse=True)
        batch = np.zeros((len(batch_labels), len(used_ids)), np.float32)
        np.add.at(batch, (row_indices[entries] - start, columns), 1)
        sparse_grad, *other_grads = gradients(
            Layers([first_weights[used_ids], *layers.matrices[1:]], layers.biases),
            batch,
            batch_labels,
        )

        mean_square = (
            first_mean_squares[used_ids]
            * (RMSPROP_DECAY ** (step + 1 - last_decay_step[used_ids]))[:, None]
            + (1 - RMSPROP_DECAY) * sparse_grad**2
        )
        first_weights[used_ids] -= (
            learning_rate * sparse_grad / (np.sqrt(mean_square) + EPSILON)
        )
        first_mean_squares[used_ids], last_decay_step[used_ids] = mean_square, step + 1

        dense_grad = np.concatenate([grad.ravel() for grad in other_grads])
        mean_squares[dense_slice] = (
            RMSPROP_DECAY * mean_squares[dense_slice]
            + (1 - RMSPROP_DECAY) * dense_grad**2
        )
        parameters[dense_slice] -= (
            learning_rate * dense_grad / (np.sqrt(mean_squares[dense_slice]) + EPSILON)
        )
    first_mean_squares *= (RMSPROP_DECAY ** (len(batch_starts) - last_decay_step))[
        :, None
    ]

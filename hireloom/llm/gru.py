"""A gated recurrent network over symbols, with a class-factored softmax, for use inside tasks.

Many sequences advance side by side as lanes. Arrays are laid out as (step, unit, lane), and the state that ends
one window of steps starts the next. Symbol s is member s % CLASS_SIZE of class s // CLASS_SIZE, and its probability
is that of its class times its own within the class, so a step evaluates two small softmaxes and not one large one.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

CLASSES = CLASS_SIZE = 64
SYMBOLS = CLASSES * CLASS_SIZE
# The symbol that closes every document. Reading it clears the state.
END = 0

_TRAINING_LANES = 128
_TRUNCATION_STEPS = 16
_SCORING_LANES = 512
_SCORING_WINDOW = 8192
_MAX_LOGIT = 40
# AdaGrad's step sizes. Weights that every token moves take smaller steps than those of single symbols.
_STEP_SIZES = {
    "embedding": 0.5,
    "input": 0.1,
    "gate_bias": 0.1,
    "recurrent": 0.05,
    "classes": 0.1,
    "members": 0.2,
}
_FIRST_SQUARES = 1.0

Weights = dict[str, np.ndarray]


def init_weights(
    frequencies: np.ndarray, units: int, seed: int = 0
) -> tuple[Weights, Weights]:
    """A network that predicts the symbols' plain frequencies, and AdaGrad's sums of squares for it."""
    normal = np.random.default_rng(seed).normal
    by_class = frequencies.reshape(CLASSES, CLASS_SIZE) + 1e-6
    classes = np.zeros((CLASSES, units + 1))
    members = np.zeros((CLASSES, CLASS_SIZE, units + 1))
    classes[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
    members[:, :, -1] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
    gate_bias = np.zeros((3 * units, 1))
    # Units start with memories that range from one word to dozens.
    gate_bias[:units, 0] = np.linspace(-2, 4, units)
    weights = {
        "embedding": normal(0, 0.3, (SYMBOLS, units)),
        "input": normal(0, units**-0.5, (3 * units, units)),
        "gate_bias": gate_bias,
        "recurrent": normal(0, 0.5 * units**-0.5, (3 * units, units)),
        "classes": classes,
        "members": members,
    }
    weights = {name: values.astype(np.float32) for name, values in weights.items()}
    return weights, {
        name: np.full_like(values, _FIRST_SQUARES) for name, values in weights.items()
    }


class _ForwardPass:
    """The recurrence over one window of inputs (step, lane), keeping what backpropagation needs."""

    def __init__(self, weights: Weights, inputs: np.ndarray, state: np.ndarray):
        units = len(state)
        recurrent = weights["recurrent"]
        self._weights, self._inputs = weights, inputs
        self._embedded = weights["embedding"].take(inputs, axis=0)
        self._carried = (inputs != END).astype(state.dtype)
        self._gates = weights["input"] @ self._embedded.transpose(0, 2, 1)
        self._gates += weights["gate_bias"]
        self.states, self._before, self._recalled = np.empty(
            (3, len(inputs), *state.shape), state.dtype
        )
        for gates, carried, before, recalled, after in zip(
            self._gates, self._carried, self._before, self._recalled, self.states
        ):
            mixed = recurrent @ np.multiply(state, carried, out=before)
            switches = gates[: 2 * units]
            proposal = gates[2 * units :]
            np.add(
                0.5 * np.tanh(0.5 * (switches + mixed[: 2 * units])), 0.5, out=switches
            )
            proposal += np.multiply(switches[units:], mixed[2 * units :], out=recalled)
            np.tanh(proposal, out=proposal)
            state = np.add(proposal, switches[:units] * (before - proposal), out=after)

    def gradients(self, by_state: np.ndarray) -> Weights:
        """Backpropagate the loss's gradient by each state, as far as the start of the window."""
        steps, units, lanes = by_state.shape
        update, reset, proposal = np.split(self._gates, 3, axis=1)
        by_proposal = (1 - update) * (1 - proposal * proposal)
        by_update = (self._before - proposal) * update * (1 - update)
        by_mixed = np.stack(
            [
                by_update,
                by_proposal * self._recalled * (1 - reset),
                by_proposal * reset,
            ],
            axis=1,
        )
        backward = self._weights["recurrent"].T.copy()
        later = 0
        for step in reversed(range(steps)):
            total = by_state[step]
            total += later
            by_mixed[step] *= total
            later = (
                backward @ by_mixed[step].reshape(-1, lanes) + total * update[step]
            ) * self._carried[step]
        by_gates = by_mixed.reshape(steps, 3 * units, lanes)
        by_recurrent = (by_gates @ self._before.transpose(0, 2, 1)).sum(axis=0)
        by_gates[:, 2 * units :] = by_proposal * by_state
        cells = (
            self._inputs[:, :, None].astype(np.intp) * units + np.arange(units)
        ).ravel()
        by_embedded = (by_gates.transpose(0, 2, 1) @ self._weights["input"]).ravel()
        return {
            "embedding": np.bincount(cells, by_embedded, SYMBOLS * units)
            .reshape(-1, units)
            .astype(by_state.dtype),
            "input": (by_gates @ self._embedded).sum(axis=0),
            "gate_bias": by_gates.sum(axis=0).sum(axis=1, keepdims=True),
            "recurrent": by_recurrent,
        }


class _Softmax:
    """Rows of logits, overwritten as they are used, and the outcome of each row."""

    def __init__(self, logits: np.ndarray, outcomes: np.ndarray):
        self._odds = np.exp(
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
        )
        self._totals = self._odds @ np.ones(logits.shape[1], logits.dtype)
        self._chosen = np.arange(0, logits.size, logits.shape[1]) + outcomes

    def log_likelihoods(self) -> np.ndarray:
        return np.log(self._odds.take(self._chosen)) - np.log(self._totals)

    def errors(self) -> np.ndarray:
        self._odds *= (1 / self._totals)[:, None]
        self._odds.ravel()[self._chosen] -= 1
        return self._odds


class _HierarchicalSoftmax:
    """Both softmaxes for the targets (step, lane) of a window, ordered by class; a negative target is padding."""

    def __init__(self, weights: Weights, states: np.ndarray, targets: np.ndarray):
        self._weights = weights
        self._shape = targets.shape
        self._places = np.argsort(targets.ravel(), kind="stable")[
            np.count_nonzero(targets < 0) :
        ]
        classes, members = np.divmod(targets.ravel()[self._places], CLASS_SIZE)
        extended = np.ones((*targets.shape, states.shape[1] + 1), states.dtype)
        extended[:, :, :-1] = states.transpose(0, 2, 1)
        self._states = extended.reshape(targets.size, -1).take(self._places, axis=0)
        bounds = pairwise(np.searchsorted(classes, np.arange(CLASSES + 1)).tolist())
        self._runs = [
            (number, slice(start, stop))
            for number, (start, stop) in enumerate(bounds)
            if start < stop
        ]
        logits = np.empty((len(classes), CLASS_SIZE), states.dtype)
        for number, run in self._runs:
            self._states[run].dot(weights["members"][number].T, logits[run])
        self._of_class = _Softmax(self._states @ weights["classes"].T, classes)
        self._of_member = _Softmax(logits, members)

    def log_likelihoods(self) -> np.ndarray:
        """The natural logarithm of the probability of each lane's targets."""
        each = self._of_class.log_likelihoods() + self._of_member.log_likelihoods()
        return np.bincount(self._places % self._shape[1], each, self._shape[1])

    def gradients(self) -> tuple[Weights, np.ndarray]:
        """The gradients of the negative log-likelihood by the output weights and by the states."""
        class_errors = self._of_class.errors()
        member_errors = self._of_member.errors()
        members = self._weights["members"]
        by_members = np.zeros_like(members)
        by_ordered = np.empty_like(self._states)
        for number, run in self._runs:
            errors = member_errors[run]
            errors.T.dot(self._states[run], by_members[number])
            errors.dot(members[number], by_ordered[run])
        by_state = np.zeros((*self._shape, by_ordered.shape[1]), by_ordered.dtype)
        by_state.reshape(-1, by_ordered.shape[1])[self._places] = (
            by_ordered + class_errors @ self._weights["classes"]
        )
        by_output = {"classes": class_errors.T @ self._states, "members": by_members}
        return by_output, by_state[:, :, :-1].transpose(0, 2, 1).copy()


def compute_window_gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """The gradient of one window's negative log-likelihood, and the state that the window ends in."""
    window = _ForwardPass(weights, inputs, state)
    by_output, by_state = _HierarchicalSoftmax(
        weights, window.states, targets
    ).gradients()
    return by_output | window.gradients(by_state), window.states[-1]


def _inputs(symbols: np.ndarray) -> np.ndarray:
    """What the network reads before each symbol. As documents close with END, that is what a first word sees."""
    return np.roll(symbols, 1)


def train(weights: Weights, squares: Weights, symbols: np.ndarray) -> None:
    """One pass of truncated backpropagation over documents laid end to end; updates both tables in place."""
    lanes = int(np.clip(len(symbols) // _TRUNCATION_STEPS**2, 1, _TRAINING_LANES))

    def in_lanes(stream: np.ndarray, padding: int) -> np.ndarray:
        return (
            np.pad(stream, (0, -len(stream) % lanes), constant_values=padding)
            .reshape(lanes, -1)
            .T.copy()
        )

    inputs = in_lanes(_inputs(symbols), END)
    targets = in_lanes(symbols, -1)
    state = np.zeros((weights["recurrent"].shape[1], lanes), np.float32)
    for start in range(0, len(targets), _TRUNCATION_STEPS):
        window = slice(start, start + _TRUNCATION_STEPS)
        gradients, state = compute_window_gradients(
            weights, inputs[window], targets[window], state
        )
        for name, gradient in gradients.items():
            squares[name] += gradient * gradient
            gradient /= np.sqrt(squares[name])
            gradient *= _STEP_SIZES[name]
            weights[name] -= gradient


def _iter_windows(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stream positions (step, lane) and which are in use, for documents ordered longest first."""
    done = 0
    while lanes := np.count_nonzero(lengths > done):
        steps = np.arange(done, min(done + _SCORING_WINDOW // lanes, lengths[0]))[
            :, None
        ]
        yield starts[:lanes] + np.minimum(steps, lengths[:lanes] - 1), steps < lengths[
            :lanes
        ]
        done += len(steps)


def log_likelihoods(
    weights: Weights, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The natural logarithm of the probability of each whole document in a stream of them."""
    inputs = _inputs(symbols)
    starts = np.cumsum(lengths) - lengths
    totals = np.zeros(len(lengths))
    longest_first = np.argsort(-lengths, kind="stable")
    for first in range(0, len(lengths), _SCORING_LANES):
        group = longest_first[first : first + _SCORING_LANES]
        state = np.zeros(
            (weights["recurrent"].shape[1], len(group)), weights["recurrent"].dtype
        )
        for places, used in _iter_windows(starts[group], lengths[group]):
            lanes = places.shape[1]
            window = _ForwardPass(weights, inputs[places], state[:, :lanes])
            targets = np.where(used, symbols[places], -1)
            totals[group[:lanes]] += _HierarchicalSoftmax(
                weights, window.states, targets
            ).log_likelihoods()
            state = window.states[-1]
    return totals

"""A small bidirectional GRU (Cho et al., 2014) for per-byte classification.

The input is a byte matrix with one text sequence per column. Each time step is vectorized over both directions and
all sequences, so it takes only a few array operations. Gates and candidate states use the softsign activation,
which is shaped like tanh but much cheaper to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

LEARNING_RATE = 0.04
MAX_GRADIENT_NORM = 1.0
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99


class Batch(NamedTuple):
    lanes: np.ndarray
    is_text: np.ndarray
    """Mask over the sequences in ``lanes``: True for text, False for padding."""
    labels: np.ndarray


class _StepCache(NamedTuple):
    """Activations of one time step, cached for backpropagation. Axes are (direction, unit, sequence)."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


class Network(NamedTuple):
    """GRU weights, stacked per direction in the order update gate, reset gate, candidate state."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, units: int, num_classes: int, rng: np.random.Generator) -> Network:
        shapes = (
            (2, 3 * units, 256),
            (2, 3 * units, units),
            (2, num_classes, units),
            (num_classes, 1),
        )
        scales = (0.1, units**-0.5, units**-0.5, 0.0)
        return cls(
            *(
                rng.normal(0, scale, shape).astype(np.float32)
                for scale, shape in zip(scales, shapes)
            )
        )

    def probabilities(self, sequences: np.ndarray) -> np.ndarray:
        """Return per-byte class probabilities with axes (position, class, sequence)."""
        return self._classify(step.after for step in self._steps(sequences))

    def loss_and_gradients(self, batch: Batch) -> tuple[float, Network]:
        """Compute the mean cross-entropy, ignoring padding, and its gradients by backpropagation through time."""
        steps = list(self._steps(batch.lanes))
        states = np.stack([step.after for step in steps])
        errors = self._classify(states)
        loss_weights = (batch.is_text / batch.is_text.sum()).astype(errors.dtype)
        seq_indices = np.arange(len(batch.labels))
        loss = -np.sum(
            loss_weights * np.log(errors[:, batch.labels, seq_indices] + 1e-30)
        )
        errors[:, batch.labels, seq_indices] -= 1
        errors *= loss_weights[:, None]
        d_logits = np.stack([errors, errors[::-1]], axis=1)

        units, d_from_next = self.recurrent.shape[2], 0
        d_input_projs, d_recurrent_projs = [], []
        for step, d_from_output in zip(
            reversed(steps), (self.outputs.mT @ d_logits)[::-1]
        ):
            d_state = d_from_output + d_from_next
            update = step.gates[:, :units]
            reset = step.gates[:, units:]
            d_candidate = d_state * update * _softsign_derivative(step.candidate)
            d_gates = np.concatenate(
                [d_state * (step.candidate - step.before), d_candidate * step.recalled],
                axis=1,
            )
            d_gates *= _softsign_derivative(2 * step.gates - 1) / 2
            d_input_projs.append(np.concatenate([d_gates, d_candidate], axis=1))
            d_recurrent_projs.append(
                np.concatenate([d_gates, d_candidate * reset], axis=1)
            )
            d_from_next = (
                d_state * (1 - update) + self.recurrent.mT @ d_recurrent_projs[-1]
            )

        row_offsets = np.arange(2 * 3 * units).reshape(2, -1, 1) * 256
        flat_indices = (
            row_offsets + np.stack([batch.lanes, batch.lanes[::-1]], axis=1)[:, :, None]
        )
        d_inputs = np.bincount(
            flat_indices.ravel(),
            np.stack(d_input_projs[::-1]).ravel(),
            self.inputs.size,
        )
        return float(loss), Network(
            d_inputs.reshape(self.inputs.shape).astype(errors.dtype),
            (np.stack(d_recurrent_projs[::-1])[1:] @ states[:-1].mT).sum(axis=0),
            (d_logits @ states.mT).sum(axis=0),
            errors.sum(axis=(0, 2))[:, None],
        )

    def _steps(self, sequences: np.ndarray) -> Iterator[_StepCache]:
        units = self.recurrent.shape[2]
        state = np.zeros((2, units, sequences.shape[1]), self.inputs.dtype)
        input_proj = np.empty((2, 3 * units, sequences.shape[1]), self.inputs.dtype)
        for step_bytes in zip(sequences, sequences[::-1]):
            for embeddings, byte_values, out in zip(
                self.inputs, step_bytes, input_proj
            ):
                embeddings.take(byte_values, axis=1, out=out, mode="clip")
            recurrent_proj = self.recurrent @ state
            gates = _softsign(
                input_proj[:, : 2 * units] + recurrent_proj[:, : 2 * units]
            )
            gates *= 0.5
            gates += 0.5
            candidate = _softsign(
                input_proj[:, 2 * units :]
                + gates[:, units:] * recurrent_proj[:, 2 * units :]
            )
            prev_state = state
            state = state + gates[:, :units] * (candidate - state)
            yield _StepCache(
                prev_state, gates, recurrent_proj[:, 2 * units :], candidate, state
            )

    def _classify(self, states: Iterable[np.ndarray]) -> np.ndarray:
        direction_logits = np.stack([self.outputs @ state for state in states])
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(network: Network, sample_batch: Callable[[], Batch], steps: int) -> None:
    """Train the network in place using Adam, with gradient clipping and a learning rate that decays to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        _, gradients = network.loss_and_gradients(sample_batch())
        clip_divisor = max(
            1.0,
            np.sqrt(sum(np.sum(gradient**2) for gradient in gradients))
            / MAX_GRADIENT_NORM,
        )
        lr = LEARNING_RATE * min(1.0, 2 * (steps + 1 - step) / steps)
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += (1 - MEAN_DECAY) * (gradient / clip_divisor - m)
            v += (1 - SQUARE_DECAY) * ((gradient / clip_divisor) ** 2 - v)
            weights -= (
                lr
                * m
                / (1 - MEAN_DECAY**step)
                / (np.sqrt(v / (1 - SQUARE_DECAY**step)) + 1e-8)
            )


def _softsign(values: np.ndarray) -> np.ndarray:
    """Compute x / (1 + |x|) in place."""
    scale = np.abs(values)
    scale += 1
    values /= scale
    return values


def _softsign_derivative(activation: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activation)) ** 2

"""A bidirectional gated recurrent unit (GRU) network that classifies each byte of short segments.

Both directions are computed together, stacked on the first axis of the weights and states. Segments
are batched on the last axis, so each time step is a few matrix operations over hundreds of segments.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np


class Segments(NamedTuple):
    """A padded batch of byte strings with shape (position, segment). The ``filled`` mask is false for padding."""

    codes: np.ndarray
    filled: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Segments":
        """Build a batch from the given ranges of a byte array."""
        positions = np.arange(lengths.max())[:, None]
        return cls(data.take(starts + positions, mode="clip"), positions < lengths)


class Network(NamedTuple):
    """The GRU weights. Gate rows are ordered update, reset, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_labels: np.ndarray
    label_bias: np.ndarray

    @classmethod
    def random(
        cls,
        n_labels: int,
        hidden_size: int,
        embedding_dim: int,
        rng: np.random.Generator,
    ) -> "Network":
        """Create a randomly initialized network. The last column of ``from_input`` holds the gate biases."""
        shapes_and_scales = (
            ((256, embedding_dim), 1.0),
            ((2, 3 * hidden_size, embedding_dim + 1), embedding_dim**-0.5),
            ((2, 3 * hidden_size, hidden_size), hidden_size**-0.5),
            ((2, n_labels, hidden_size), hidden_size**-0.5),
            ((n_labels, 1), 0.0),
        )
        return cls(
            *(
                rng.normal(0, scale, shape).astype(np.float32)
                for shape, scale in shapes_and_scales
            )
        )


class _StepState(NamedTuple):
    state: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    candidate: np.ndarray
    recalled: np.ndarray


def predict_label_probabilities(network: Network, segments: Segments) -> np.ndarray:
    """Return label probabilities with shape (position, label, segment). Padded positions are 0."""
    return _output_probabilities(
        network,
        segments,
        _forward_steps(network, segments, _embed_inputs(network, segments)),
    )


def loss_and_gradient(
    network: Network, segments: Segments, labels: np.ndarray
) -> tuple[float, Network]:
    """Compute the mean cross-entropy over all positions and its gradient, using backpropagation through time."""
    inputs = _embed_inputs(network, segments)
    steps = list(_forward_steps(network, segments, inputs))
    probabilities = _output_probabilities(network, segments, steps)
    targets = (np.arange(len(network.label_bias))[:, None] == labels) & segments.filled[
        :, None
    ]
    loss = -np.log(probabilities[targets] + 1e-30).mean()

    d_logits = (probabilities - targets) / int(segments.filled.sum())
    d_outputs = _stack_bidirectional(d_logits)
    states, update, reset, candidate, recurrent_candidate = (
        np.stack(values) for values in zip(*steps)
    )
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])

    # Local gradients of the state w.r.t. each gate's input do not depend on later steps, so compute them up front.
    candidate_grad = (1 - update) * (1 - candidate**2)
    update_grad = (prev_states - candidate) * update * (1 - update)
    reset_grad = candidate_grad * recurrent_candidate * reset * (1 - reset)
    d_recurrent = np.stack([update_grad, reset_grad, candidate_grad * reset], axis=2)
    d_states = network.to_labels.mT @ d_outputs
    d_carry = np.zeros_like(states[0])
    for step in reversed(range(len(steps))):
        d_state = d_states[step]
        d_state += d_carry
        d_state[1] *= segments.filled[-1 - step]
        d_recurrent[step] *= d_state[:, None]
        d_carry = d_state * update[step] + network.from_state.mT @ d_recurrent[
            step
        ].reshape(2, -1, len(labels))

    d_recurrent = d_recurrent.reshape(len(steps), 2, -1, len(labels))
    d_input_proj = np.concatenate(
        [d_recurrent[:, :, : 2 * states.shape[2]], d_states * candidate_grad], axis=2
    )
    d_inputs = network.from_input.mT @ d_input_proj
    d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)[:-1]
    d_embedding = [
        np.bincount(segments.codes.ravel(), feature.ravel(), 256)
        for feature in d_embedded
    ]
    return float(loss), Network(
        embedding=np.column_stack(d_embedding).astype(inputs.dtype),
        from_input=(d_input_proj @ inputs.mT).sum(axis=0),
        from_state=(d_recurrent @ prev_states.mT).sum(axis=0),
        to_labels=(d_outputs @ states.mT).sum(axis=0),
        label_bias=d_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    network: Network,
    batches: Iterable[tuple[Segments, np.ndarray]],
    learning_rates: Iterable[float],
) -> Network:
    """Run one Adam step per labelled batch and learning rate, clipping the global gradient norm to 1."""
    network = Network(*(weights.copy() for weights in network))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (lr, (segments, labels)) in enumerate(
        zip(learning_rates, batches), start=1
    ):
        _, gradients = loss_and_gradient(network, segments, labels)
        clip_divisor = max(
            1.0, sum(float((grad**2).sum()) for grad in gradients) ** 0.5
        )
        for weights, grad, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (grad / clip_divisor - m)
            v += 0.01 * ((grad / clip_divisor) ** 2 - v)
            weights -= (
                lr * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return network


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def _embed_inputs(network: Network, segments: Segments) -> np.ndarray:
    """Return the input for each time step and direction: the byte embedding and a constant 1 for the bias."""
    table = np.pad(network.embedding, ((0, 0), (0, 1)), constant_values=1)
    return table.take(_stack_bidirectional(segments.codes), axis=0).mT


def _forward_steps(
    network: Network, segments: Segments, inputs: np.ndarray
) -> Iterator[_StepState]:
    hidden = network.from_state.shape[2]
    state = np.zeros((2, hidden, inputs.shape[3]), inputs.dtype)
    for step_input, backward_mask in zip(
        inputs, segments.filled[::-1].astype(inputs.dtype)
    ):
        input_proj = network.from_input @ step_input
        recurrent = network.from_state @ state
        gates = _sigmoid(input_proj[:, : 2 * hidden] + recurrent[:, : 2 * hidden])
        update = gates[:, :hidden]
        reset = gates[:, hidden:]
        recurrent_candidate = recurrent[:, 2 * hidden :]
        candidate = reset * recurrent_candidate
        candidate += input_proj[:, 2 * hidden :]
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= update
        state += candidate
        # The backward direction sees the padding first, so keep its state at zero until the first real byte.
        state[1] *= backward_mask
        yield _StepState(state, update, reset, candidate, recurrent_candidate)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values


def _output_probabilities(
    network: Network, segments: Segments, steps: Iterable[_StepState]
) -> np.ndarray:
    outputs = np.stack([network.to_labels @ step.state for step in steps])
    scores = outputs[:, 0] + outputs[::-1, 1]
    scores += network.label_bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= segments.filled[:, None] / scores.sum(axis=1, keepdims=True)
    return scores

"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Labels apply to bags, not to individual instances. Each instance x is embedded as h = tanh(Ex) and
weighted by the per-bag softmax of w . (tanh(Vh) * sigmoid(Uh)). A bag's log odds are linear in the
weighted sum of its embeddings. Bags are stored contiguously in one matrix and must be non-empty.
"""

from typing import NamedTuple

import numpy as np

from lodgeclime.llm.batches import lengths_to_offsets, concat_ranges

EMBEDDING_SIZE = 24
ATTENTION_SIZE = 12
TRAINING_STEPS = 1200
BAGS_PER_BATCH = 48
LEARNING_RATE = 0.01
WEIGHT_DECAY = 2e-4

Weights = dict[str, np.ndarray]


class ForwardPass(NamedTuple):
    """Forward pass outputs and the intermediate activations needed for backpropagation."""

    log_odds: np.ndarray
    attention: np.ndarray
    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    pooled: np.ndarray


def forward(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray
) -> ForwardPass:
    starts = lengths_to_offsets(bag_sizes)[:-1]
    embedded = np.tanh(_linear(instances, weights["embed"]))
    content = np.tanh(_linear(embedded, weights["content"]))
    gate = sigmoid(_linear(embedded, weights["gate"]))
    energy = _linear(content * gate, weights["energy"])
    exp_energy = np.exp(
        energy - np.maximum.reduceat(energy, starts).repeat(bag_sizes, axis=0)
    )
    attention = exp_energy / np.add.reduceat(exp_energy, starts).repeat(
        bag_sizes, axis=0
    )
    pooled = np.add.reduceat(attention * embedded, starts)
    return ForwardPass(
        _linear(pooled, weights["output"]), attention, embedded, content, gate, pooled
    )


def compute_gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Return each layer's gradient of the logistic loss, averaged over bags."""
    log_odds, attention, embedded, content, gate, pooled = forward(
        weights, instances, bag_sizes
    )

    def backprop(grad: np.ndarray, layer: str) -> np.ndarray:
        return grad @ weights[layer][:-1].T

    d_output = ((sigmoid(log_odds) - labels[:, None]) / len(labels)).astype(
        log_odds.dtype
    )
    d_pooled = backprop(d_output, "output").repeat(bag_sizes, axis=0)
    centered = embedded - pooled.repeat(bag_sizes, axis=0)
    d_energy = attention * (d_pooled * centered).sum(axis=1, keepdims=True)
    d_content = backprop(d_energy, "energy") * gate * (1 - content**2)
    d_gate = backprop(d_energy, "energy") * content * gate * (1 - gate)
    d_embedded = (
        attention * d_pooled + backprop(d_content, "content") + backprop(d_gate, "gate")
    )
    layers = {
        "embed": (instances, d_embedded * (1 - embedded**2)),
        "content": (embedded, d_content),
        "gate": (embedded, d_gate),
        "energy": (content * gate, d_energy),
        "output": (pooled, d_output),
    }
    return {
        name: np.vstack([inputs.T @ grad, grad.sum(axis=0)])
        for name, (inputs, grad) in layers.items()
    }


def fit_weights(
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> Weights:
    """Train with Adam on random mini-batches of bags. With no bags, all log odds are zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(instances.shape[1], rng)
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    starts = lengths_to_offsets(bag_sizes)[:-1]
    for step in range(1, steps + 1 if len(bag_sizes) else 0):
        bags = rng.integers(len(bag_sizes), size=BAGS_PER_BATCH)
        batch = instances[concat_ranges(starts[bags], bag_sizes[bags])]
        lr = (
            LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in compute_gradients(
            weights, batch, bag_sizes[bags], labels[bags]
        ).items():
            grad += WEIGHT_DECAY * weights[name]
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.001 * (grad**2 - second_moments[name])
            weights[name] -= (
                lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return weights


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialise one weight matrix per layer, with the bias in the last row."""
    shapes = {
        "embed": (num_features, EMBEDDING_SIZE),
        "content": (EMBEDDING_SIZE, ATTENTION_SIZE),
        "gate": (EMBEDDING_SIZE, ATTENTION_SIZE),
        "energy": (ATTENTION_SIZE, 1),
    }
    weights = {
        name: rng.normal(0, fan_in**-0.5, (fan_in + 1, fan_out)).astype(np.float32)
        for name, (fan_in, fan_out) in shapes.items()
    }
    return weights | {"output": np.zeros((EMBEDDING_SIZE + 1, 1), np.float32)}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _linear(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return inputs @ weights[:-1] + weights[-1]

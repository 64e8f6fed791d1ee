"""NumPy training and scoring for a log-bilinear model (Mnih and Teh, 2012), on a single task's symbol arrays.

The predicted vector is the sum of the context symbols' embeddings, each multiplied by its position's matrix. A
symbol's score is the dot product of that vector with the symbol's embedding, plus its bias and its log prior.
"""

from typing import NamedTuple

import numpy as np

_EXAMPLES_PER_STEP = 2048
_EXAMPLES_PER_NOISE_DRAW = 64
_CONTEXTS_PER_MATMUL = 256


class Weights(NamedTuple):
    """Model parameters. ``vectors`` has an extra last row for the padding before a text's first word."""

    vectors: np.ndarray
    positions: np.ndarray
    biases: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def filled_from(self, values: np.ndarray) -> "Weights":
        """Unflatten ``values`` into new weights with the same shapes as these."""
        params = np.split(
            np.array(values, np.float32), np.cumsum([param.size for param in self])[:-1]
        )
        return Weights(
            *(new.reshape(old.shape) for new, old in zip(params, self, strict=True))
        )


def init_weights(
    vocabulary_size: int, context_size: int, embedding_dim: int, seed: int
) -> Weights:
    """Initialise small weights, so that the model's initial predictions are close to the prior."""
    vectors = (
        np.random.default_rng(seed)
        .normal(0, 0.05, (vocabulary_size + 1, embedding_dim))
        .astype(np.float32)
    )
    positions = np.tile(
        np.eye(embedding_dim, dtype=np.float32) / context_size, (context_size, 1)
    )
    return Weights(vectors, positions, np.zeros(vocabulary_size + 1, np.float32))


def train_nce_epoch(
    weights: Weights,
    accumulators: Weights,
    contexts: np.ndarray,
    targets: np.ndarray,
    prior: np.ndarray,
    noise_samples: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> None:
    """Train one shuffled epoch of noise-contrastive estimation (NCE) with AdaGrad.

    Updates ``weights`` and ``accumulators`` (AdaGrad's sums of squared gradients) in place. Noise is sampled from
    the prior, so the prior cancels out of the log-odds that a symbol came from the data.
    """
    order = rng.permutation(len(targets))
    cdf = np.cumsum(prior)
    for start in range(0, len(order), _EXAMPLES_PER_STEP):
        batch = order[start : start + _EXAMPLES_PER_STEP]
        batch = np.resize(batch, len(batch) + -len(batch) % _EXAMPLES_PER_NOISE_DRAW)
        draws = (
            rng.random((len(batch) // _EXAMPLES_PER_NOISE_DRAW, noise_samples))
            * cdf[-1]
        )
        gradients = nce_gradients(
            weights, contexts[batch], targets[batch], np.searchsorted(cdf, draws)
        )
        for param, accumulator, gradient in zip(
            weights, accumulators, gradients, strict=True
        ):
            accumulator += gradient * gradient
            param += learning_rate * gradient / np.sqrt(accumulator)


def nce_gradients(
    weights: Weights, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
) -> Weights:
    """Compute the gradient of the NCE log-likelihood. Each group of examples shares one row of ``noise``."""
    vectors, positions, biases = weights
    n_groups, n_samples = noise.shape
    inputs = vectors.take(contexts, axis=0).reshape(len(targets), -1)
    predicted = inputs @ positions
    grouped = predicted.reshape(n_groups, -1, vectors.shape[1])
    target_vectors = vectors.take(targets, axis=0)
    noise_vectors = vectors.take(noise, axis=0)
    offsets = biases - np.float32(np.log(n_samples))

    target_error = 1 - _sigmoid(
        np.einsum("nd,nd->n", predicted, target_vectors) + offsets[targets]
    )
    noise_error = _sigmoid(
        grouped @ noise_vectors.transpose(0, 2, 1) + offsets[noise][:, None, :]
    )
    grad_predicted = target_error[:, None] * target_vectors - (
        noise_error @ noise_vectors
    ).reshape(predicted.shape)
    grad_rows = [
        grad_predicted @ positions.T,
        target_error[:, None] * predicted,
        -noise_error.transpose(0, 2, 1) @ grouped,
    ]

    output_ids = np.concatenate([targets, noise.ravel()])
    flat_indices = np.concatenate([contexts.ravel(), output_ids])[
        :, None
    ] * vectors.shape[1] + np.arange(vectors.shape[1])
    grad_vectors = np.bincount(
        flat_indices.ravel(),
        np.concatenate([rows.ravel() for rows in grad_rows]),
        vectors.size,
    )
    grad_biases = np.bincount(
        output_ids,
        np.concatenate([target_error, -noise_error.sum(axis=1).ravel()]),
        len(biases),
    )
    gradients = (
        grad_vectors.reshape(vectors.shape),
        inputs.T @ grad_predicted,
        grad_biases,
    )
    return Weights(*(gradient.astype(np.float32) for gradient in gradients))


class NormaliserCache:
    """A fixed-size, direct-mapped cache of normalisers by context. A slot collision evicts the existing entry."""

    def __init__(self, slots: int = 1 << 19) -> None:
        self._entries = np.full(slots, -1, [("key", np.int64), ("normaliser", float)])

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the cached normaliser for each key, or NaN on a cache miss."""
        entries = self._entries[keys % len(self._entries)]
        return np.where(entries["key"] == keys, entries["normaliser"], np.nan)

    def remember(self, keys: np.ndarray, normalisers: np.ndarray) -> None:
        self._entries[keys % len(self._entries)] = np.rec.fromarrays(
            [keys, normalisers], self._entries.dtype
        )


def log_probabilities(
    weights: Weights,
    contexts: np.ndarray,
    targets: np.ndarray,
    prior: np.ndarray,
    cache: NormaliserCache,
) -> np.ndarray:
    """Return each target's natural-log probability, computing the softmax normaliser once per uncached context."""
    vectors, positions, biases = weights
    keys = np.ravel_multi_index(contexts.T, (len(vectors),) * contexts.shape[1])
    keys, context_indices = np.unique(keys, return_inverse=True)
    unique_contexts = np.column_stack(
        np.unravel_index(keys, (len(vectors),) * contexts.shape[1])
    )
    predicted = (
        vectors.take(unique_contexts, axis=0).reshape(len(keys), len(positions))
        @ positions
    )
    predicted = np.column_stack([predicted, np.ones(len(keys), np.float32)])
    output_weights = np.column_stack(
        [vectors[:-1], biases[:-1] + np.log(prior).astype(np.float32)]
    )

    normalisers = cache.look_up(keys)
    cache_misses = np.flatnonzero(np.isnan(normalisers))
    for start in range(0, len(cache_misses), _CONTEXTS_PER_MATMUL):
        batch = cache_misses[start : start + _CONTEXTS_PER_MATMUL]
        scores = output_weights @ predicted[batch].T
        max_scores = scores.max(axis=0)
        scores -= max_scores
        normalisers[batch] = np.log(np.exp(scores, out=scores).sum(axis=0)) + max_scores
    cache.remember(keys[cache_misses], normalisers[cache_misses])
    scores = np.einsum(
        "nd,nd->n",
        predicted.take(context_indices, axis=0),
        output_weights.take(targets, axis=0),
    )
    return scores - normalisers[context_indices]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)

"""A linear-chain conditional random field (CRF) over hashed word features, vectorized across sequences."""

from collections.abc import Callable
from functools import lru_cache
from itertools import cycle, islice, pairwise
from typing import NamedTuple

import numpy as np

from patentloom.llm.buffers import lengths_to_offsets, concat_ranges, run_offsets

# Approximate batch size in words x labels, so that memory use does not grow with the number of labels.
BATCH_CELLS = 1 << 21
# Maximum words per training step. Larger batches are slower and barely improve the fit.
_WORDS_PER_STEP = 1 << 15

# Lower bound on a label's log-potential relative to the word's best label, so products do not underflow to zero.
_LOG_FLOOR = -30.0


class Features(NamedTuple):
    """Sparse features of a vocabulary, as (word id, weight slot) pairs."""

    words: np.ndarray
    slots: np.ndarray
    n_words: int


class LinearChainCRF(NamedTuple):
    """Log-space parameters: ``weights`` is label x feature, and ``transitions`` is previous label x next label."""

    weights: np.ndarray
    transitions: np.ndarray

    def potentials(self, features: Features) -> np.ndarray:
        """Return the word x label matrix of emission potentials, up to a scale factor per word."""
        scores = np.array(
            [
                np.bincount(features.words, row[features.slots], features.n_words)
                for row in self.weights
            ]
        )
        return np.exp(np.maximum(scores - scores.max(axis=0), _LOG_FLOOR)).T.copy()


def forward_backward(
    potentials: np.ndarray,
    words: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each position and the expected transition counts.

    Positions are arranged in time-major order, longest sequence first, so that one matrix multiplication
    advances all active sequences.
    """
    lengths = np.diff(offsets)
    by_length = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(-lengths[by_length], -np.arange(lengths.max(initial=0)))
    positions = offsets[by_length][concat_ranges(0 * n_active, n_active)] + np.repeat(
        np.arange(len(n_active)), n_active
    )
    starts = lengths_to_offsets(n_active)
    steps = list(
        zip(starts[:-2].tolist(), starts[1:-1].tolist(), n_active[1:].tolist())
    )
    exp_transitions = np.exp(transitions)
    ones = np.ones((len(transitions), 1))

    emissions = potentials.take(words[positions], axis=0)
    forward = emissions / (emissions @ ones)
    for prev_start, start, n in steps:
        step_forward = forward[start : start + n]
        step_emissions = emissions[start : start + n]
        np.dot(forward[prev_start : prev_start + n], exp_transitions, out=step_forward)
        step_emissions /= (step_forward * step_emissions).dot(ones)
        step_forward *= step_emissions
    backward = np.ones_like(forward)
    for prev_start, start, n in reversed(steps):
        step_emissions = emissions[start : start + n]
        step_emissions *= backward[start : start + n]
        np.dot(
            step_emissions, exp_transitions.T, out=backward[prev_start : prev_start + n]
        )

    prev_forward = forward.take(concat_ranges(starts[:-2], n_active[1:]), axis=0)
    expected_counts = exp_transitions * (
        prev_forward.T @ emissions[len(emissions) - len(prev_forward) :]
    )
    forward *= backward
    inverse_order = np.empty_like(positions)
    inverse_order[positions] = np.arange(len(positions))
    return forward.take(inverse_order, axis=0), expected_counts


def fit_crf(
    extract_features: Callable[[np.ndarray], Features],
    words: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    min_steps: int = 30,
    penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized likelihood with AdaGrad. ``shape`` is (labels, feature slots).

    ``extract_features`` returns the features for the given word ids. Each step uses a mini-batch of whole sequences,
    so the sequences must already be in random order. The batch size shrinks as the number of labels grows. Training
    runs for at least two epochs and at least ``min_steps`` steps.
    """
    n_labels, _ = shape
    transition_counts = _count_transitions(labels, offsets, n_labels) + 1
    model = LinearChainCRF(
        np.zeros(shape),
        np.log(transition_counts / transition_counts.sum(axis=1, keepdims=True)),
    )
    squared_grad_sums = [np.ones_like(params) for params in model]

    @lru_cache(maxsize=1)
    def get_batch(start: int, end: int) -> _Batch:
        span = slice(offsets[start], offsets[end])
        return _Batch(
            extract_features,
            words[span],
            offsets[start : end + 1] - offsets[start],
            labels[span],
            n_labels,
        )

    bounds = list(
        pairwise(
            run_offsets(
                offsets[:-1] // min(BATCH_CELLS // n_labels, _WORDS_PER_STEP)
            ).tolist()
        )
    )
    for start, end in islice(cycle(bounds), max(min_steps, 2 * len(bounds))):
        batch = get_batch(start, end)
        gradients = batch.gradients(
            LinearChainCRF(model.weights.take(batch.slots, axis=1), model.transitions)
        )
        for params, sum_squares, gradient, columns in zip(
            model, squared_grad_sums, gradients, (batch.slots, slice(None))
        ):
            gradient = gradient + penalty / len(bounds) * params[:, columns]
            sum_squares[:, columns] += gradient**2
            params[:, columns] -= 0.2 * gradient / np.sqrt(sum_squares[:, columns])
    return LinearChainCRF(model.weights.astype(np.float32), model.transitions)


def _count_transitions(
    labels: np.ndarray, offsets: np.ndarray, n_labels: int
) -> np.ndarray:
    """Count label transitions within sequences, as a previous label x next label matrix."""
    next_positions = np.setdiff1d(np.arange(len(labels)), offsets, assume_unique=True)
    counts = np.zeros((n_labels, n_labels))
    np.add.at(counts, (labels[next_positions - 1], labels[next_positions]), 1)
    return counts


class _Batch:
    """A mini-batch of labelled sequences, with word ids and feature ``slots`` remapped to batch-local indices."""

    def __init__(
        self,
        extract_features: Callable,
        words: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        n_labels: int,
    ):
        vocabulary, self.words = np.unique(words, return_inverse=True)
        features = extract_features(vocabulary)
        self.slots, local_slots = np.unique(features.slots, return_inverse=True)
        self.features = features._replace(slots=local_slots)
        self.offsets = offsets
        self.labels = labels
        self.moves = _count_transitions(labels, offsets, n_labels)

    def gradients(self, model: LinearChainCRF) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients for the batch's slot weights and for the transitions."""
        features = self.features
        errors, expected_counts = forward_backward(
            model.potentials(features), self.words, self.offsets, model.transitions
        )
        errors[np.arange(len(self.labels)), self.labels] -= 1
        word_grads = (
            np.bincount(self.words, column, features.n_words) for column in errors.T
        )
        slot_grads = [
            np.bincount(features.slots, column[features.words], len(self.slots))
            for column in word_grads
        ]
        return np.array(slot_grads), expected_counts - self.moves

"""Cumulative-link regression (McCullagh 1980) on sparse features: P(grade > k) = sigmoid(x . w - threshold k)."""

from dataclasses import dataclass

import numpy as np

# Matrix-vector products run in batches, so they need little memory beyond the matrix's own compact arrays.
ENTRIES_PER_BATCH = 2**16


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one entry per column."""
        return self._product(self.rows, self.columns, weights, self.n_rows)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one entry per row of the original."""
        return self._product(self.columns, self.rows, vector, n_columns)

    def _product(
        self,
        output_indices: np.ndarray,
        input_indices: np.ndarray,
        vector: np.ndarray,
        length: int,
    ) -> np.ndarray:
        product = np.zeros(length)
        for start in range(0, len(self.values), ENTRIES_PER_BATCH):
            batch = slice(start, start + ENTRIES_PER_BATCH)
            product += np.bincount(
                output_indices[batch],
                vector.take(input_indices[batch]) * self.values[batch],
                length,
            )
        return product


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade >= k) for each score, for k = 1, 2 and so on."""
    return _sigmoid(scores[:, None] - thresholds)


def thresholds_from_steps(steps: np.ndarray) -> np.ndarray:
    """Build monotonically increasing thresholds from the first threshold and the logs of the subsequent gaps."""
    return np.cumsum([steps[0], *np.exp(steps[1:])])


def compute_gradients(
    scores: np.ndarray, steps: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to each example's score and the threshold `steps`."""
    cutpoints = np.concatenate([[-np.inf], thresholds_from_steps(steps), [np.inf]])
    p_at_least = _sigmoid(scores - cutpoints[grades])
    p_above = _sigmoid(scores - cutpoints[grades + 1])
    gap_term = 1 / np.expm1(cutpoints[grades + 1] - cutpoints[grades])
    grad_cutpoints = np.bincount(grades, 1 - p_at_least + gap_term, len(cutpoints))
    grad_cutpoints -= np.bincount(grades + 1, p_above + gap_term, len(cutpoints))
    grad_steps = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * [1, *np.exp(steps[1:])]
    return p_at_least + p_above - 1, grad_steps


def fit(
    features: SparseMatrix,
    n_columns: int,
    grades: np.ndarray,
    n_grades: int,
    l1: float,
    l2: float,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with an elastic-net penalty, using proximal Adam.

    One all-zero pseudo-example is added per grade to keep the thresholds of unseen grades finite.
    """
    grades = np.concatenate([grades, np.arange(n_grades)]).astype(np.int64)
    parameters = np.zeros(n_columns + n_grades - 1)
    weights = parameters[:n_columns]
    steps = parameters[n_columns:]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for iteration in range(1, iterations + 1):
        grad_scores, grad_steps = compute_gradients(
            np.pad(features.times(weights), (0, n_grades)), steps, grades
        )
        gradient = np.concatenate(
            [
                features.transposed_times(grad_scores, n_columns) + l2 * weights,
                grad_steps,
            ]
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        learning_rate = (
            0.2
            * (1 - (iteration - 1) / iterations)
            / (np.sqrt(second_moment / (1 - 0.99**iteration)) + 1e-8)
        )
        parameters -= learning_rate * first_moment / (1 - 0.9**iteration)
        weights[:] = np.sign(weights) * np.maximum(
            np.abs(weights) - l1 * learning_rate[:n_columns], 0
        )
    return weights, thresholds_from_steps(steps)

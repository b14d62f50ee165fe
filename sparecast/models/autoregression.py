"""NumPy routines for ridge autoregression, vectorised over a batch of series.

The first axis of every array indexes the series. Variable 0 is the target, and variable k is the value at
a lag of k days.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def _build_lag_view(daily: np.ndarray, lags: int) -> np.ndarray:
    """Return a view of the target and its lags with shape (series, variable, sample)."""
    return sliding_window_view(daily, daily.shape[1] - lags, axis=1)[:, ::-1]


def _compute_gram_matrix(daily: np.ndarray, lags: int) -> np.ndarray:
    """Compute the Gram matrix of the target and its lags.

    Lagging both variables by one more day adds one product at the start and drops one at the end, so only
    the first row needs a pass over the series.
    """
    variables = _build_lag_view(daily, lags)
    first = daily[:, lags - 1 :: -1]
    last = daily[:, : -lags - 1 : -1]
    gram = np.empty((len(daily), lags + 1, lags + 1))
    gram[:, 0] = gram[:, :, 0] = np.vecdot(variables, variables[:, :1])
    for lag in range(lags):
        delta = first[:, lag, None] * first - last[:, lag, None] * last
        gram[:, lag + 1, 1:] = gram[:, lag, :-1] + delta
    return gram


def moments(daily: np.ndarray, lags: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the variables' means and scatter matrix (centred sums of products)."""
    n_samples = daily.shape[1] - lags
    n_head_samples = max(n_samples - lags, 1)
    # Shift by the rounded mean of the days shared by all variables. This avoids catastrophic cancellation
    # and keeps integer quantities exact.
    shift = np.rint(daily[:, lags : lags + n_head_samples].mean(axis=1, keepdims=True))
    daily = daily - shift
    variables = _build_lag_view(daily, lags)
    # The latest days occur in only some variables, so compute their products directly. The incremental update
    # would lose precision by adding and then subtracting a bulk order in sums that it doesn't belong to.
    tail_samples = np.ascontiguousarray(variables[:, :, n_head_samples:])
    gram = (
        _compute_gram_matrix(daily[:, : lags + n_head_samples], lags)
        + tail_samples @ tail_samples.mT
    )
    sums = variables.sum(axis=2)
    return (
        sums / n_samples + shift,
        gram - sums[:, :, None] * sums[:, None, :] / n_samples,
    )


def solve_ridge(
    means: np.ndarray, scatter: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intercepts and weights that minimise squared error with an L2 penalty on the weights only."""
    system = scatter[:, 1:, 1:] + penalty * np.eye(scatter.shape[1] - 1)
    rhs = scatter[:, 1:, :1]
    try:
        weights = np.linalg.solve(system, rhs)
    except np.linalg.LinAlgError:
        # With very large quantities the penalty is lost to rounding, so a periodic series has a singular system.
        is_singular = np.linalg.slogdet(system).sign == 0
        weights = np.empty_like(rhs)
        weights[~is_singular] = np.linalg.solve(system[~is_singular], rhs[~is_singular])
        weights[is_singular] = (
            np.linalg.pinv(np.nan_to_num(system[is_singular])) @ rhs[is_singular]
        )
    weights = weights[:, :, 0]
    return means[:, 0] - np.vecdot(means[:, 1:], weights), weights


def get_latest_lags(daily: np.ndarray, lags: int) -> np.ndarray:
    """Return the last `lags` days, newest first to match the order of the weights."""
    return daily[:, : -lags - 1 : -1]


def predict(
    intercepts: np.ndarray, weights: np.ndarray, latest_lags: np.ndarray, steps: int
) -> np.ndarray:
    """Recursively forecast `steps` days from `latest_lags`. The predictions may diverge."""
    lags = weights.shape[1]
    reversed_series = np.empty((len(weights), steps + lags))
    reversed_series[:, steps:] = latest_lags
    for day in reversed(range(steps)):
        reversed_series[:, day] = intercepts + np.vecdot(
            weights, reversed_series[:, day + 1 : day + 1 + lags]
        )
    return reversed_series[:, steps - 1 :: -1]

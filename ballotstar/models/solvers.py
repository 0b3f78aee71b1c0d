"""Numerical solvers that run on executors, on one year's summed cross products of vote shares.

Each public function takes that year's rows from ``operators.matrices.sum_cross_products``.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The constant feature (1 in every section) and the prefixes for first-round and runoff features.
CONSTANT_FEATURE = "constant"
SOURCE_PREFIX = "from:"
TARGET_PREFIX = "to:"

_MAX_STEPS = 200_000


def first_component(moments: pd.DataFrame) -> pd.DataFrame:
    """Compute the leading eigenvector of the share covariance matrix.

    The sign is normalized so that the loading with the largest magnitude is positive.
    """
    group_key, sums = _to_moment_matrix(moments)
    parties = sums.index.drop(CONSTANT_FEATURE)
    means = sums / sums.at[CONSTANT_FEATURE, CONSTANT_FEATURE]
    mean_shares = means.loc[CONSTANT_FEATURE, parties].to_numpy()
    covariance = means.loc[parties, parties].to_numpy() - np.outer(
        mean_shares, mean_shares
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    eigenvalues = np.maximum(eigenvalues, np.finfo(float).tiny)
    loading = eigenvectors[:, -1]
    return pd.DataFrame(
        {**group_key, "party": parties, "mean_share": mean_shares}
    ).assign(
        loading=loading * np.sign(loading[np.abs(loading).argmax()]),
        explained=eigenvalues[-1] / eigenvalues.sum(),
    )


def transfer_rates(moments: pd.DataFrame) -> pd.DataFrame:
    """Fit the row-stochastic matrix that best maps the source shares to the target shares."""
    group_key, sums = _to_moment_matrix(moments)
    sources, targets = (
        sums.index[sums.index.str.startswith(prefix)]
        for prefix in (SOURCE_PREFIX, TARGET_PREFIX)
    )
    rates = _solve_simplex_least_squares(
        sums.loc[sources, sources].to_numpy(),
        sums.loc[sources, targets].to_numpy(),
        np.trace(sums.loc[targets, targets]),
    )
    return pd.DataFrame(
        {
            **group_key,
            "from_number": np.repeat(
                sources.str.removeprefix(SOURCE_PREFIX), len(targets)
            ),
            "to_number": np.tile(targets.str.removeprefix(TARGET_PREFIX), len(sources)),
            "sections": round(sums.at[CONSTANT_FEATURE, CONSTANT_FEATURE]),
            "rate": rates.ravel(),
        }
    )


def _to_moment_matrix(moments: pd.DataFrame) -> tuple[pd.Series, pd.DataFrame]:
    sums = moments.pivot(
        index="left_feature", columns="right_feature", values="product"
    )
    group_key = moments.drop(
        columns=["left_feature", "right_feature", "product", "overlap"]
    ).iloc[0]
    return group_key, sums.fillna(0.0)


def _solve_simplex_least_squares(
    xtx: np.ndarray, xty: np.ndarray, yty_trace: float
) -> np.ndarray:
    """Minimize |Y - XR|² by accelerated projected gradient descent with adaptive restart.

    The stopping criterion is the Frank-Wolfe gap, an upper bound on the loss above its minimum.
    Raises ``ArithmeticError`` rather than returning rates that have not converged.
    """
    # Shares are non-negative, so the row sums bound the curvature; rare options get larger steps.
    step_size = 1 / xtx.sum(axis=1, keepdims=True)
    rates = lookahead = np.full(xty.shape, 1 / xty.shape[1])
    momentum_steps = 0
    for _ in range(_MAX_STEPS):
        next_rates = _project_rows_to_simplex(
            lookahead - step_size * (xtx @ lookahead - xty)
        )
        momentum_steps = (
            0
            if np.sum((lookahead - next_rates) * (next_rates - rates) / step_size) > 0
            else momentum_steps + 1
        )
        rates, lookahead = next_rates, next_rates + momentum_steps / (
            momentum_steps + 3
        ) * (next_rates - rates)
        gradient = xtx @ rates - xty
        loss = yty_trace + np.sum(rates * (gradient - xty))
        if (
            2 * (np.sum(rates * gradient) - gradient.min(axis=1).sum())
            <= 1e-5 * loss + 1e-9
        ):
            return rates
    raise ArithmeticError(f"the transfer rates did not converge in {_MAX_STEPS} steps")


def _project_rows_to_simplex(matrix: np.ndarray) -> np.ndarray:
    """Project each row onto the probability simplex (non-negative entries that sum to 1)."""
    excess = np.cumsum(-np.sort(-matrix, axis=1), axis=1) - 1
    threshold = (excess / np.arange(1, matrix.shape[1] + 1)).max(axis=1, keepdims=True)
    return np.clip(matrix - threshold, 0, 1)

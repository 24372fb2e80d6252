"""Reference lasso solver and metrics in pandas and NumPy, used to validate the models."""

from collections.abc import Sequence

import numpy as np
import pandas as pd


def to_matrix(df: pd.DataFrame, columns: Sequence[str]) -> np.ndarray:
    return df[list(columns)].to_numpy(float)


def lasso_objective(
    x: np.ndarray, y: np.ndarray, intercept: float, weights: np.ndarray, alpha: float
) -> float:
    return (
        np.mean((y - intercept - x @ weights) ** 2) / 2 + alpha * np.abs(weights).sum()
    )


def lasso_dual_bound(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, alpha: float
) -> float:
    """Return the dual lower bound on the optimal objective. The bound is tight only if the weights are optimal."""
    x, y = x - x.mean(axis=0), y - y.mean()
    residual = y - x @ weights
    residual *= min(1, alpha * len(y) / max(np.abs(x.T @ residual).max(), 1e-300))
    return (residual @ y - residual @ residual / 2) / len(y)


def solve_lasso(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[float, np.ndarray]:
    """Solve for the intercept and weights with ADMM, iterating until the duality gap is within tolerance."""
    x_centered, rho = x - x.mean(axis=0), 10 * alpha
    inverse = np.linalg.inv(
        x_centered.T @ x_centered / len(y) + rho * np.eye(x.shape[1])
    )
    cov_xy = x_centered.T @ y / len(y)
    weights = np.zeros(x.shape[1])
    dual = np.zeros(x.shape[1])
    for _ in range(1000):
        for _ in range(500):
            unthresholded = inverse @ (cov_xy + rho * (weights - dual)) + dual
            dual = np.clip(unthresholded, -alpha / rho, alpha / rho)
            weights = unthresholded - dual
        intercept = y.mean() - x.mean(axis=0) @ weights
        if lasso_objective(
            x, y, intercept, weights, alpha
        ) <= 1.00001 * lasso_dual_bound(x, y, weights, alpha):
            return intercept, weights
    raise AssertionError("The solver did not converge")


def counts_from_log_change(lag: pd.Series, log_change: pd.Series) -> pd.Series:
    return np.rint(((lag + 0.1) * np.exp(log_change) - 0.1).clip(lower=0))


def rmse(actual: pd.Series, forecast: pd.Series) -> float:
    return ((forecast - actual) ** 2).mean() ** 0.5

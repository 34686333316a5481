"""Single-machine reference implementations of the models, using raw rows instead of aggregates."""

import math
from hashlib import md5

import numpy as np
import pandas as pd


def held_out(keys: pd.Series, test_fraction: float, seed: int) -> pd.Series:
    return keys.map(
        lambda key: int(md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32
        < test_fraction
    )


def build_design_matrix(rows: pd.DataFrame, features) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows[list(features)].to_numpy(float)])


def fit_least_squares(
    rows: pd.DataFrame, target: str, features
) -> tuple[np.ndarray, np.ndarray]:
    """Return the OLS coefficients (intercept first) and residuals."""
    x = build_design_matrix(rows, features)
    y = rows[target].to_numpy(float)
    coefficients = np.linalg.lstsq(x, y, rcond=None)[0]
    return coefficients, y - x @ coefficients


def linear_aic(rows: pd.DataFrame, target: str, features) -> float:
    residuals = fit_least_squares(rows, target, features)[1]
    return len(rows) * (math.log(2 * math.pi * (residuals**2).mean()) + 1) + 2 * (
        len(features) + 2
    )


def logistic(
    rows: pd.DataFrame, label: str, features
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit logistic regression by IRLS; return coefficients, standard errors and log-likelihood."""
    x = build_design_matrix(rows, features)
    y = rows[label].to_numpy(float)
    coefficients = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ coefficients))
        sqrt_weights = np.sqrt(p * (1 - p))
        pinv = np.linalg.pinv(x * sqrt_weights[:, None])
        coefficients += pinv @ ((y - p) / sqrt_weights)
    return (
        coefficients,
        np.linalg.norm(pinv, axis=1),
        float(np.log(np.where(y, p, 1 - p)).sum()),
    )


def logistic_aic(rows: pd.DataFrame, label: str, features) -> float:
    return 2 * (len(features) + 1) - 2 * logistic(rows, label, features)[2]


def search(features, aic, backward: bool) -> list[tuple]:
    """Run stepwise feature selection and return ``(step, action, feature, features, aic)`` rows."""
    selected = list(features) if backward else []
    trace = [(0, "start", None, ",".join(selected), aic(selected))]
    while True:
        candidates = {
            name: [f for f in features if f in set(selected) ^ {name}]
            for name in (selected if backward else features)
        }
        best = min(candidates, key=lambda name: aic(candidates[name]), default=None)
        if best is None or aic(candidates[best]) >= trace[-1][-1]:
            return trace
        action, selected = "remove" if best in selected else "add", candidates[best]
        trace.append((len(trace), action, best, ",".join(selected), aic(selected)))


def z_scores(rows: pd.DataFrame, reference: pd.DataFrame | None = None) -> np.ndarray:
    reference = rows if reference is None else reference
    return ((rows - reference.mean()) / reference.std(ddof=0)).fillna(0).to_numpy()


def components(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return principal components (one per row) and explained variance ratios, computed by SVD."""
    _, singular_values, directions = np.linalg.svd(z_scores(rows), full_matrices=False)
    sign_normalized = [d if d[np.abs(d).argmax()] > 0 else -d for d in directions]
    return np.array(sign_normalized), singular_values**2 / (singular_values**2).sum()


def best_wcss(points: np.ndarray, k: int, num_runs: int = 10) -> float:
    """Return the lowest within-cluster sum of squares over randomly initialized k-means runs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_runs):
        centroids, labels = rng.choice(points, k, replace=False), None
        while True:
            distances = (centroids**2).sum(axis=1) - 2 * points @ centroids.T
            if np.array_equal(labels, labels := distances.argmin(axis=1)):
                break
            centroids = np.array(
                [points[labels == j].mean(axis=0) for j in np.unique(labels)]
            )
        costs.append(((points - centroids[labels]) ** 2).sum())
    return float(min(costs))


def density(values: np.ndarray, num_points: int = 200) -> list[tuple]:
    """Return ``(point_index, value, density)`` rows of an exact Gaussian KDE on a uniform grid."""
    grid = np.linspace(values.min(), values.max(), num_points)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
    densities = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    return list(zip(range(num_points), grid.tolist(), densities.tolist()))


def scatter_grid(rows: pd.DataFrame, x: str, y: str, bins: int = 20) -> list[tuple]:
    """Return ``(x_bin, y_bin, count, mean_x, mean_y)`` for each non-empty grid cell."""
    points = rows[[x, y]].astype(float)
    points = points[np.isfinite(points).all(axis=1)]
    scaled = (points - points.min()) * bins / (points.max() - points.min())
    cells = np.floor(scaled.fillna(0)).clip(upper=bins - 1).astype(int)
    groups = points.groupby([cells[x].to_numpy(), cells[y].to_numpy()])
    return [
        (*map(int, cell), len(group), *group.mean().tolist()) for cell, group in groups
    ]


def _integrate(integrand, upper_bound: float) -> float:
    nodes, weights = np.polynomial.legendre.leggauss(400)
    return float(weights @ integrand((nodes + 1) * upper_bound / 2)) * upper_bound / 2


def t_p_value(t: float, dof: float) -> float:
    """Return the two-sided p-value by integrating the Student's t density."""
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
    mass = _integrate(lambda x: (1 + x * x / dof) ** (-(dof + 1) / 2), abs(t))
    return max(1 - 2 * mass * scale / math.sqrt(dof * math.pi), 0.0)


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Return the upper-tail p-value by integrating the density of the statistic's square root."""
    log_scale = (1 - dof / 2) * math.log(2) - math.lgamma(dof / 2)
    return 1 - _integrate(
        lambda x: np.exp((dof - 1) * np.log(x) - x * x / 2 + log_scale),
        math.sqrt(statistic),
    )

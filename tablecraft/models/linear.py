"""Ordinary least squares with an intercept, solved from :class:`Moments`.

The moments from one scan cover every feature subset, so feature selection needs no further scans.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from tablecraft.functions.numbers import linear_combination
from tablecraft.functions.tails import f_tail, t_critical, t_two_sided
from tablecraft.models.moments import Moments, compute_moments
from tablecraft.models.selection import Direction, SelectionStep, select_features
from tablecraft.sources.tables import create_small_dataframe

logger = logging.getLogger(__name__)

INTERCEPT = "intercept"

COEFFICIENT_SCHEMA = """
    term string, coefficient double, std_error double, t_value double, p_value double,
    ci_low double, ci_high double, collinear boolean
"""
SUMMARY_SCHEMA = """
    n_rows bigint, r_squared double, adj_r_squared double, f_statistic double, f_p_value double,
    log_likelihood double, aic double, bic double, selection_aic double
"""

# A feature is collinear if earlier ones leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11
# Residual variance below this fraction of the target's variance is floating-point noise.
_NOISE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per column."""

    intercept: float
    weights: Mapping[str, float]

    def predict(self) -> Column:
        """Return the model's prediction as a column expression."""
        return linear_combination(self.weights, self.intercept)

    @property
    def terms(self) -> dict[str, float]:
        """Coefficients keyed by term name, with the intercept first."""
        return {INTERCEPT: self.intercept, **self.weights}


@dataclass(frozen=True)
class LinearFit:
    """A fitted model with statistics for inference. ``collinear`` lists the dropped features."""

    model: LinearModel
    n_rows: int
    sse: float
    sst: float
    unit_variances: np.ndarray
    collinear: tuple[str, ...]

    @property
    def mse(self) -> float:
        return self.sse / self.n_rows

    @property
    def r_squared(self) -> float | None:
        return 1 - self.sse / self.sst if self.sst > 0 else None

    @property
    def residual_freedom(self) -> int:
        return self.n_rows - len(self.model.terms)

    @property
    def log_likelihood(self) -> float:
        sse = max(self.sse, self.sst * _NOISE_TOLERANCE, 1e-280)
        return -self.n_rows / 2 * (math.log(2 * math.pi * sse / self.n_rows) + 1)

    @property
    def selection_aic(self) -> float:
        """AIC counting all features (even collinear ones), the intercept and residual variance."""
        return (
            2 * (len(self.model.weights) + len(self.collinear) + 2)
            - 2 * self.log_likelihood
        )

    def coefficient_table(
        self, spark: SparkSession, confidence: float = 0.95
    ) -> DataFrame:
        """Return each coefficient with its non-robust standard error, t-test and interval."""
        dof = self.residual_freedom
        is_testable = dof > 0 and self.sse > 0
        t_crit = t_critical(confidence, dof) if is_testable else None
        rows = []
        for (term, coef), unit_variance in zip(
            self.model.terms.items(), self.unit_variances
        ):
            inference = [None] * 5
            if is_testable:
                std_err = math.sqrt(unit_variance * self.sse / dof)
                t_test = (coef / std_err, t_two_sided(coef / std_err, dof))
                inference = [
                    std_err,
                    *t_test,
                    coef - t_crit * std_err,
                    coef + t_crit * std_err,
                ]
            rows.append((term, coef, *inference, False))
        rows += [(term, *[None] * 6, True) for term in self.collinear]
        return create_small_dataframe(spark, rows, COEFFICIENT_SCHEMA)

    def summary_table(self, spark: SparkSession) -> DataFrame:
        """Return one row with R-squared, the F-test, log-likelihood and information criteria."""
        n = self.n_rows
        n_features = len(self.model.weights)
        dof = self.residual_freedom
        adj_r_squared = f_statistic = f_p_value = None
        if dof > 0 and self.sst > 0:
            adj_r_squared = 1 - (self.sse / dof) / (self.sst / (n - 1))
        if dof > 0 and self.sse > 0 and n_features:
            f_statistic = (self.sst - self.sse) / n_features / (self.sse / dof)
            f_p_value = f_tail(f_statistic, n_features, dof)
        deviance = -2 * self.log_likelihood
        aic, bic = (
            deviance + penalty * (n_features + 1) for penalty in (2, math.log(n))
        )
        criteria = (self.log_likelihood, aic, bic, self.selection_aic)
        row = (n, self.r_squared, adj_r_squared, f_statistic, f_p_value, *criteria)
        return create_small_dataframe(spark, [row], SUMMARY_SCHEMA)


def independent_columns(stats: Moments) -> list[str]:
    """Return the columns that are neither constant nor linearly dependent on earlier columns."""
    residual_cov = stats.correlation
    independent = []
    for index, name in enumerate(stats.columns):
        if (pivot := residual_cov[index, index]) > _COLLINEARITY_TOLERANCE:
            independent.append(name)
            residual_cov = (
                residual_cov
                - np.outer(residual_cov[index], residual_cov[index]) / pivot
            )
    return independent


def solve_linear(stats: Moments, target: str, features: Sequence[str]) -> LinearFit:
    """Regress ``target`` on ``features`` using precomputed moments that include those columns."""
    if stats.count == 0:
        raise ValueError(f"there are no complete rows to fit {target} on")
    basis = stats.select(independent_columns(stats.select(features)))
    joint = stats.select([*basis.columns, target])
    cross_products = joint.scatter[-1, :-1]
    sst = joint.scatter[-1, -1]

    # Solve on the correlation scale so that feature units don't affect the conditioning.
    scales = basis.inverse_deviation / math.sqrt(stats.count)
    slopes = scales * np.linalg.solve(basis.correlation, scales * cross_products)
    inverse = np.linalg.inv(basis.correlation) * np.outer(scales, scales)
    intercept = float(joint.mean[-1] - slopes @ basis.mean)
    return LinearFit(
        model=LinearModel(intercept, dict(zip(basis.columns, slopes.tolist()))),
        n_rows=stats.count,
        sse=max(float(sst - slopes @ cross_products), 0.0),
        sst=float(sst),
        unit_variances=np.r_[
            1 / stats.count + basis.mean @ inverse @ basis.mean, np.diag(inverse)
        ],
        collinear=tuple(name for name in features if name not in basis.columns),
    )


def linear_fit(df: DataFrame, target: str, features: Sequence[str]) -> LinearFit:
    """Regress ``target`` on ``features``, using only rows where all of them are finite."""
    fit = solve_linear(compute_moments(df, [*features, target]), target, features)
    if fit.collinear:
        logger.warning(
            "left out of the model of %s as collinear: %s", target, fit.collinear
        )
    return fit


def formula_fit(df: DataFrame, formula: str) -> LinearFit:
    """Run :func:`linear_fit` for an additive formula of column names, such as ``price ~ a + b``."""
    target, tilde, terms = formula.partition("~")
    target, *features = (name.strip() for name in [target, *terms.split("+")])
    if not tilde or not {target, *features} <= set(df.columns):
        raise ValueError(
            f"{formula!r} is not 'target ~ a + b' over the columns {df.columns}"
        )
    return linear_fit(df, target, list(dict.fromkeys(features)))


def select_linear(
    stats: Moments, target: str, features: Sequence[str], direction: Direction
) -> tuple[LinearFit, list[SelectionStep]]:
    """Run stepwise feature selection by AIC and return the final fit and the selection steps."""

    def compute_aics(subsets):
        return [solve_linear(stats, target, subset).selection_aic for subset in subsets]

    steps = select_features(features, compute_aics, direction)
    return solve_linear(stats, target, steps[-1].features), steps

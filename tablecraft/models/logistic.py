"""Unregularized logistic regression using Newton's method.

A single pass over the cached rows computes the log-likelihood, gradient and information matrix for
any number of feature subsets. All candidates in a selection step are therefore fitted as a batch,
each warm-started from a fit with one additional feature. A full search takes about as many passes
as two individual fits.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tablecraft.functions.columns import column
from tablecraft.functions.tails import normal_two_sided
from tablecraft.models.blocks import SumOverRows, cached_rows
from tablecraft.models.linear import LinearModel, independent_columns
from tablecraft.models.moments import Moments, compute_moments
from tablecraft.models.selection import (
    Direction,
    Features,
    SelectionStep,
    select_features,
)
from tablecraft.operators.cleaning import as_doubles
from tablecraft.sources.tables import create_small_dataframe

COEFFICIENT_SCHEMA = """
    term string, coefficient double, std_error double, z_value double, p_value double,
    log_likelihood double, pseudo_r_squared double, collinear boolean
"""

MAX_PASSES = 100
# Convergence tolerances on the expected log-likelihood gain of the next Newton step: a looser one
# for AIC scoring, and a tighter one for final coefficients and standard errors.
_SCORING_TOLERANCE = 1e-5
_FINAL_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LogisticFit:
    """A fitted log-odds model excluding ``collinear`` features, with moments of all candidates."""

    model: LinearModel
    feature_moments: Moments
    log_likelihood: float
    null_log_likelihood: float
    std_errors: np.ndarray
    collinear: tuple[str, ...]

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return a row per term with its Wald test, the log-likelihood and McFadden's R-squared."""
        fit_stats = (
            self.log_likelihood,
            1 - self.log_likelihood / self.null_log_likelihood,
        )
        rows = [
            (
                term,
                coef,
                stderr,
                coef / stderr,
                normal_two_sided(coef / stderr),
                *fit_stats,
                False,
            )
            for (term, coef), stderr in zip(self.model.terms.items(), self.std_errors)
        ]
        rows += [
            (term, None, None, None, None, *fit_stats, True) for term in self.collinear
        ]
        return create_small_dataframe(spark, rows, COEFFICIENT_SCHEMA)


@dataclass(frozen=True)
class _SolverState:
    """Standardized coefficients (intercept first), with the log-likelihood and its derivatives."""

    coefficients: np.ndarray
    log_likelihood: float
    gradient: np.ndarray
    information: np.ndarray

    @cached_property
    def covariance(self) -> np.ndarray:
        return np.linalg.pinv(self.information, hermitian=True)

    @property
    def step(self) -> np.ndarray:
        return self.covariance @ self.gradient

    @property
    def gain(self) -> float:
        """Expected increase in log-likelihood from one Newton step."""
        return float(self.gradient @ self.step) / 2

    def without(self, index: int) -> tuple[float, np.ndarray]:
        """Estimate the loss from fixing one coefficient at 0, and the optimal remaining ones."""
        optimum = self.coefficients + self.step
        scale = optimum[index] / self.covariance[index, index]
        return scale * optimum[index], np.delete(
            optimum - scale * self.covariance[index], index
        )


class _LogisticFitter:
    """Fits feature subsets against a cached matrix whose last column is the label."""

    def __init__(
        self, stats: Moments, positive_rate: float, sum_over_rows: SumOverRows
    ):
        self._stats = stats
        self._positive_share = positive_rate
        self._sum_over_rows = sum_over_rows
        self._best: dict[Features, _SolverState] = {}

    def aic_of(self, subsets: Sequence[Features]) -> list[float]:
        """Return the AIC of the maximum-likelihood fit for each subset."""
        states = self._maximize(
            [self._usable(subset) for subset in subsets], _SCORING_TOLERANCE
        )
        return [
            2 * (len(subset) + 1) - 2 * (state.log_likelihood + state.gain)
            for subset, state in zip(subsets, states)
        ]

    def fit(self, features: Sequence[str]) -> LogisticFit:
        """Fit one subset to full precision, with coefficients on the original feature scale."""
        stats = self._stats.select(self._usable(features))
        (state,) = self._maximize([stats.columns], _FINAL_TOLERANCE)
        to_original_scale = np.diag(np.r_[1, stats.inverse_deviation])
        to_original_scale[0, 1:] = -stats.mean * stats.inverse_deviation
        intercept, *weights = (
            to_original_scale @ (state.coefficients + state.step)
        ).tolist()
        class_rates = (self._positive_share, 1 - self._positive_share)
        return LogisticFit(
            model=LinearModel(intercept, dict(zip(stats.columns, weights))),
            feature_moments=self._stats,
            log_likelihood=state.log_likelihood,
            null_log_likelihood=stats.count
            * sum(rate * math.log(rate) for rate in class_rates),
            std_errors=np.sqrt(
                np.diag(to_original_scale @ state.covariance @ to_original_scale.T)
            ),
            collinear=tuple(name for name in features if name not in stats.columns),
        )

    def _usable(self, features: Sequence[str]) -> Features:
        return tuple(independent_columns(self._stats.select(features)))

    def _start(self, subset: Features) -> np.ndarray:
        """Warm-start from the closest related fit, falling back to the base rate."""
        if cached := self._best.get(subset):
            return cached.coefficients + cached.step
        candidates = [
            state.without(1 + index)
            for superset, state in self._best.items()
            for index in range(len(superset))
            if superset[:index] + superset[index + 1 :] == subset
        ]
        loss, warm_start = min(
            candidates, key=lambda pair: pair[0], default=(math.inf, None)
        )
        if loss < self._stats.count / 10:
            return warm_start
        odds = self._positive_share / (1 - self._positive_share)
        return np.r_[math.log(odds), np.zeros(len(subset))]

    def _maximize(
        self, subsets: Sequence[Features], tolerance: float
    ) -> list[_SolverState]:
        """Run batched Newton steps until no subset's expected gain exceeds ``tolerance``."""

        def needs_step(subset: Features) -> bool:
            return subset not in self._best or self._best[subset].gain > tolerance

        trials = {
            subset: self._start(subset) for subset in subsets if needs_step(subset)
        }
        for _ in range(MAX_PASSES):
            if not trials:
                return [self._best[subset] for subset in subsets]
            for subset, state in self._evaluate(trials).items():
                best = self._best.get(subset)
                if best and state.log_likelihood < best.log_likelihood * (1 + 1e-10):
                    # The step overshot, so retry with half the step size.
                    trials[subset] = (state.coefficients + best.coefficients) / 2
                else:
                    self._best[subset] = state
                    trials[subset] = state.coefficients + state.step
            trials = {
                subset: trial for subset, trial in trials.items() if needs_step(subset)
            }
        raise ArithmeticError(
            f"the fit of {list(trials)} did not converge in {MAX_PASSES} passes"
        )

    def _evaluate(
        self, trials: dict[Features, np.ndarray]
    ) -> dict[Features, _SolverState]:
        """Evaluate all trial coefficients in one pass, zero-padding excluded features."""
        width = 1 + len(self._stats.columns)
        term_indices = [
            [0, *(1 + self._stats.columns.index(name) for name in subset)]
            for subset in trials
        ]
        padded = np.zeros((len(trials), width))
        for row, idx, coefficients in zip(padded, term_indices, trials.values()):
            row[idx] = coefficients

        def evaluate_block(block):
            design = np.vstack([np.ones(len(block)), block[:, :-1].T])
            sign = 2 * block[:, -1] - 1
            # Compute the log loss and the probability of the wrong label per trial and row.
            # logaddexp and expm1 preserve precision for probabilities near 0 or 1.
            losses = np.logaddexp(0, -sign * (padded @ design))
            p_error = -np.expm1(-losses)
            variances = p_error * (1 - p_error)
            information = [
                ((design * variance) @ design.T).ravel() for variance in variances
            ]
            return np.column_stack(
                [-losses.sum(axis=1), (p_error * sign) @ design.T, information]
            )

        states = {}
        totals = self._sum_over_rows(evaluate_block).reshape(len(trials), -1)
        for (subset, coefficients), idx, total in zip(
            trials.items(), term_indices, totals
        ):
            gradient, information = total[1 : 1 + width], total[1 + width :].reshape(
                width, width
            )
            states[subset] = _SolverState(
                coefficients,
                float(total[0]),
                gradient[idx],
                information[np.ix_(idx, idx)],
            )
        return states


@contextmanager
def _cached_fitter(
    df: DataFrame, label: str, features: Sequence[str]
) -> Iterator[_LogisticFitter]:
    columns = [*features, label]
    labeled_df = df.filter(column(label).cast("double").isin(0, 1))
    stats = compute_moments(labeled_df, columns)
    if stats.deviation[-1] == 0:
        raise ValueError(
            f"the complete rows must hold both labels, 0 and 1, in {label}"
        )
    feature_stats = stats.select(features)
    with cached_rows(
        as_doubles(feature_stats.standardize(labeled_df), columns)
    ) as sum_over_rows:
        yield _LogisticFitter(feature_stats, float(stats.mean[-1]), sum_over_rows)


def logistic_fit(df: DataFrame, label: str, features: Sequence[str]) -> LogisticFit:
    """Fit by maximum likelihood, using rows with finite features and a label of 0 or 1."""
    with _cached_fitter(df, label, features) as fitter:
        return fitter.fit(features)


def select_logistic(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    direction: Direction = "backward",
) -> tuple[LogisticFit, list[SelectionStep]]:
    """Run stepwise feature selection by AIC and return the final fit and the selection steps."""
    with _cached_fitter(df, label, features) as fitter:
        steps = select_features(features, fitter.aic_of, direction)
        return fitter.fit(steps[-1].features), steps

"""Regression diagnostics: residual tests and multicollinearity checks."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.models.linear import INTERCEPT, independent_columns, solve_linear
from tablecraft.models.moments import Moments
from tablecraft.operators.ordering import sum_squared_steps
from tablecraft.session import run_concurrently
from tablecraft.sources.tables import create_small_dataframe

RESIDUAL_SCHEMA = """
    skewness double, kurtosis double, jarque_bera double, jarque_bera_p double,
    omnibus double, omnibus_p double, durbin_watson double
"""


def _skewness_z(skewness: float, n: int) -> float:
    """Convert sample skewness to a z-score (D'Agostino, 1970)."""
    scaled = skewness * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    excess = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    # sqrt(4 + 2 * excess) - 2, rearranged to avoid catastrophic cancellation for very large n.
    w = 2 * excess / (math.sqrt(4 + 2 * excess) + 2)
    return math.asinh(scaled * math.sqrt(w / 2)) / math.sqrt(math.log1p(w) / 2)


def _kurtosis_z(kurtosis: float, n: int) -> float:
    """Convert sample kurtosis to a z-score (Anscombe and Glynn, 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    scaled = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    skew = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    skew *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / skew * (2 / skew + math.sqrt(1 + 4 / skew**2))
    root = math.cbrt((1 - 2 / a) / (1 + scaled * math.sqrt(2 / (a - 4))))
    return (1 - 2 / (9 * a) - root) / math.sqrt(2 / (9 * a))


def _with_p_value(statistic: float | None) -> tuple[float | None, float | None]:
    """Return a chi-square statistic and its p-value for two degrees of freedom."""
    return statistic, None if statistic is None else math.exp(-statistic / 2)


def residual_diagnostics(predictions: DataFrame, order: str) -> DataFrame:
    """Return one row of normality and autocorrelation tests on the ``residual`` column.

    ``order`` is a unique integer sort key. Kurtosis is 3 for a normal distribution. The omnibus
    test requires at least eight rows, and undefined statistics are null.
    """
    spark = predictions.sparkSession
    residual = F.col("residual")
    predictions = predictions.filter(residual.isNotNull())
    summary = predictions.agg(
        F.count(residual),
        F.sum(residual * residual),
        F.skewness(residual),
        F.kurtosis(residual) + 3,
    )
    (n, sse, skewness, kurtosis), diff_stats = run_concurrently(
        spark, [summary.first, sum_squared_steps(predictions, order, "residual").first]
    )

    jarque_bera = omnibus = None
    if skewness is not None:
        jarque_bera = n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)
        if n >= 8:
            omnibus = _skewness_z(skewness, n) ** 2 + _kurtosis_z(kurtosis, n) ** 2
    durbin_watson = diff_stats.squared_steps / sse if sse else None
    row = (
        skewness,
        kurtosis,
        *_with_p_value(jarque_bera),
        *_with_p_value(omnibus),
        durbin_watson,
    )
    return create_small_dataframe(spark, [row], RESIDUAL_SCHEMA)


def condition_number(stats: Moments) -> float:
    """Return the condition number of the unscaled design matrix, including the intercept column."""
    # This small matrix has the design matrix's singular values up to a common factor. The
    # eigenvalues of the uncentred Gram matrix would give them too, but with half the precision.
    eigenvalues, eigenvectors = np.linalg.eigh(stats.correlation)
    cov_root = (
        np.sqrt(np.maximum(eigenvalues, 0))[:, None] * eigenvectors.T * stats.deviation
    )
    factor = np.vstack(
        [np.r_[1, stats.mean], np.column_stack([np.zeros(len(cov_root)), cov_root])]
    )
    return float(np.linalg.cond(factor))


def variance_inflation(spark: SparkSession, stats: Moments) -> DataFrame:
    """Return the variance inflation factor (``vif``) of each ``term``, including the intercept.

    A column's VIF is ``1 / (1 - R^2)`` from regressing it on the others, and is infinite under
    perfect collinearity. The intercept's VIF uses the uncentred ``R^2`` of a column of ones.
    """
    basis = stats.select(independent_columns(stats))
    scaled_mean = basis.mean * basis.inverse_deviation
    rows = [
        (
            INTERCEPT,
            1 + float(scaled_mean @ np.linalg.solve(basis.correlation, scaled_mean)),
        )
    ]
    for name in stats.columns:
        others = [other for other in stats.columns if other != name]
        if name in independent_columns(stats.select([*others, name])):
            fit = solve_linear(stats, name, others)
            rows.append((name, fit.sst / fit.sse))
        else:
            rows.append((name, math.inf))
    return create_small_dataframe(spark, rows, "term string, vif double")

"""Means and cross products: sufficient statistics for least squares, scaling and PCA."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import quoted
from tablecraft.functions.numbers import double_literal
from tablecraft.models.blocks import sum_over_rows
from tablecraft.operators.cleaning import as_doubles, filter_finite_rows

# Up to this many columns, the cross products fit in one compiled aggregate, which is fastest.
# Beyond it the JVM stops compiling the aggregate, and NumPy matrix multiplication is faster.
_MAX_SQL_AGGREGATE_COLUMNS = 12


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (sums of mean-centered cross products)."""

    columns: tuple[str, ...]
    count: int
    mean: np.ndarray
    scatter: np.ndarray

    def select(self, columns: Sequence[str]) -> "Moments":
        """Return the moments for a subset of the columns, over the same rows."""
        indices = [self.columns.index(name) for name in columns]
        return Moments(
            tuple(columns),
            self.count,
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(np.maximum(np.diag(self.scatter), 0) / max(self.count, 1))

    @property
    def inverse_deviation(self) -> np.ndarray:
        """Reciprocal standard deviations, with 0 for constant columns."""
        stddev = self.deviation
        return np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)

    @property
    def correlation(self) -> np.ndarray:
        """Correlation matrix, with 0 for every entry involving a constant column."""
        scale_factors = self.inverse_deviation
        return (
            self.scatter * np.outer(scale_factors, scale_factors) / max(self.count, 1)
        )

    def standardize(self, df: DataFrame) -> DataFrame:
        """Convert these columns to z-scores (0 if constant), keeping rows where all are finite."""
        z_scores = {
            name: F.expr(_rescale_sql(name, mean, stddev) if stddev > 0 else "0D")
            for name, mean, stddev in zip(self.columns, self.mean, self.deviation)
        }
        return filter_finite_rows(df, self.columns).withColumns(z_scores)


def _rescale_sql(name: str, origin: float, unit: float = 1.0) -> str:
    # Only valid for rows without nulls. coalesce makes the result non-nullable, so Spark generates
    # no null checks and wide sums of products stay small enough for the JVM to compile.
    offset = f"double({quoted(name)}) - {double_literal(origin)}"
    return f"coalesce(({offset}) / {double_literal(unit)}, 0D)"


def _sum_cross_products(df: DataFrame) -> np.ndarray:
    names = df.columns
    upper_indices = np.triu_indices(len(names))
    sums = df.selectExpr(
        *(f"sum({names[i]} * {names[j]})" for i, j in zip(*upper_indices))
    ).first()
    products = np.zeros((len(names), len(names)))
    products[upper_indices] = products.T[upper_indices] = sums
    return products


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments in one scan over the rows where all ``columns`` are finite."""
    n_cols = len(columns)
    finite_df = filter_finite_rows(df, columns)
    # Shift by the first row so large offsets don't lose precision and constants become exactly 0.
    origin = as_doubles(finite_df, columns).first()
    if origin is None:
        return Moments(tuple(columns), 0, np.zeros(n_cols), np.zeros((n_cols, n_cols)))

    offsets = ["1D", *map(_rescale_sql, columns, origin)]
    shifted_df = finite_df.selectExpr(
        *(f"{offset} AS x{i}" for i, offset in enumerate(offsets))
    )
    if n_cols <= _MAX_SQL_AGGREGATE_COLUMNS:
        products = _sum_cross_products(shifted_df)
    else:
        products = sum_over_rows(shifted_df, lambda block: block.T @ block).reshape(
            n_cols + 1, -1
        )

    count, sums = products[0, 0], products[0, 1:]
    scatter = products[1:, 1:] - np.outer(sums, sums) / count
    return Moments(tuple(columns), int(count), np.array(origin) + sums / count, scatter)


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale ``columns`` to zero mean and unit variance, keeping rows where all are finite."""
    return compute_moments(df, columns).standardize(df)

"""Principal component analysis (PCA) of standardized features."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tablecraft.functions.numbers import linear_combination
from tablecraft.models.linear import LinearModel
from tablecraft.models.moments import Moments
from tablecraft.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class Components:
    """Unit-length ``directions``, one per row by descending variance, with scaling statistics."""

    stats: Moments
    directions: np.ndarray
    variances: np.ndarray

    @property
    def names(self) -> list[str]:
        return [f"pc{i}" for i in range(1, len(self.variances) + 1)]

    def scores(self, df: DataFrame, k: int | None = None) -> DataFrame:
        """Replace the features of complete rows with the first ``k`` scores ``pc1``, ``pc2``..."""
        features = self.stats.columns
        projections = {
            name: linear_combination(dict(zip(features, direction)))
            for name, direction in zip(self.names[:k], self.directions)
        }
        return self.stats.standardize(df).withColumns(projections).drop(*features)

    def on_raw_features(self, model: LinearModel) -> LinearModel:
        """Convert a model fitted on component scores to a standalone model on unscaled features."""
        weights = np.array([model.weights.get(name, 0.0) for name in self.names])
        slopes = weights @ self.directions * self.stats.inverse_deviation
        intercept = model.intercept - float(slopes @ self.stats.mean)
        return LinearModel(intercept, dict(zip(self.stats.columns, slopes.tolist())))

    def variance_table(self, spark: SparkSession) -> DataFrame:
        """Return each component's explained variance ratio, or null if total variance is zero."""
        total = self.variances.sum()
        rows = [
            (
                i,
                *((var / total, cum_var / total) if total else (None, None)),
                self.stats.count,
            )
            for i, (var, cum_var) in enumerate(
                zip(self.variances, self.variances.cumsum()), 1
            )
        ]
        schema = "component int, explained_ratio double, cumulative_ratio double, n_rows bigint"
        return create_small_dataframe(spark, rows, schema)


def principal_components(stats: Moments) -> Components:
    """Compute principal components from ``stats``, each with its largest loading positive."""
    eigenvalues, eigenvectors = np.linalg.eigh(stats.correlation)
    directions = eigenvectors.T[::-1]
    # Round so that loadings differing only by floating-point noise tie; the first sets the sign.
    max_indices = np.abs(directions).round(12).argmax(axis=1)
    signs = np.sign(directions[np.arange(len(directions)), max_indices])
    return Components(
        stats, directions * signs[:, None], np.maximum(eigenvalues[::-1], 0)
    )

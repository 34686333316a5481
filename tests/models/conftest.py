import numpy as np
import pandas as pd
import pyarrow as pa
import pytest


@pytest.fixture(scope="package")
def sample():
    """Synthetic features on very different scales; ``noise`` is independent of both targets."""
    rng = np.random.default_rng(8)
    a, b, c, noise, error = rng.normal(size=(5, 400))
    return pd.DataFrame(
        {
            "id": np.arange(400) * 1000,
            "area": 2000 + 500 * a,
            "year": 2024 + (a + b) / 10,
            "rate": c / 1e4,
            "noise": noise,
            "y": 3 * a + 2 * b - c + error * (1 + (error > 1)),
            "label": (a + b - c + rng.logistic(size=400) > 0.5).astype(int),
        }
    )


@pytest.fixture(scope="package")
def df(spark, sample):
    """The sample data plus three rows with non-finite values that every model must exclude."""
    invalid_rows = sample.head(3).assign(id=[1, 2, 3], area=[np.nan, np.inf, -np.inf])
    return spark.createDataFrame(
        pa.table(pd.concat([invalid_rows, sample], ignore_index=True))
    )

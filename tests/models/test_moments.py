import numpy as np
import pyarrow as pa
import pytest

from tablecraft.models.moments import compute_moments, standardize
from tests.support import assert_rows_equal


@pytest.mark.parametrize("width", [3, 25])
def test_moments_preserve_precision_with_large_offset(spark, width):
    deviations = np.random.default_rng(9).integers(-50, 50, (300, width))
    columns = [f"c.{index}" for index in range(width)]
    df = spark.createDataFrame(pa.table(dict(zip(columns, (deviations + 10**12).T))))
    stats = compute_moments(df, columns)
    assert stats.count == 300
    assert stats.mean == pytest.approx(deviations.mean(axis=0) + 1e12, rel=1e-15)
    assert stats.scatter == pytest.approx(np.cov(deviations.T) * 299, rel=1e-9)


def test_standardize_uses_population_stddev_and_maps_constants_to_zero(table):
    df = table(
        "id int, v int, constant double", (1, 1, 0.1), (2, 3, 0.1), (3, None, 5.0)
    )
    assert_rows_equal(
        standardize(df, ["v", "constant"]), [(1, -1.0, 0.0), (2, 1.0, 0.0)]
    )
    assert_rows_equal(standardize(df.limit(0), ["v"]), [])

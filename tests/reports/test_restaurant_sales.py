import pytest

from tablecraft.reports import restaurant_sales
from tests import brute_force
from tests.support import assert_rows_equal, query_duckdb

INPUTS_SQL = f"""{restaurant_sales.SALES_CTE}
SELECT station_id, obs_date, tavg, tmin, tmax, prcp, wspd, pres, estimated_population, month,
       year(obs_date) AS year, dayofyear(obs_date) AS day_of_year,
       season = 'Spring' AS season_Spring, season = 'Summer' AS season_Summer,
       season = 'Winter' AS season_Winter, daily_sales
FROM sales
"""


@pytest.fixture(scope="module")
def days(data_dir):
    df = query_duckdb(data_dir, INPUTS_SQL).df().set_index(["station_id", "obs_date"])
    return df.dropna().astype(float)


def test_sales_feature_grids(spark, data_dir, days):
    expected = [
        (name, *cell)
        for name in days.columns.drop("daily_sales")
        for cell in brute_force.scatter_grid(days, name, "daily_sales")
    ]
    assert_rows_equal(restaurant_sales.sales_feature_grids(spark, data_dir), expected)


def test_sales_pca_variance_and_scores(spark, data_dir, days):
    features = days.drop(columns="daily_sales")
    components, ratios = brute_force.components(features)
    variances = [
        (number, ratio, len(features))
        for number, ratio in enumerate(ratios.tolist(), 1)
    ]
    assert_rows_equal(restaurant_sales.sales_pca_variance(spark, data_dir), variances)

    scores = (brute_force.z_scores(features) @ components.T).tolist()
    expected = [
        (station, day.date(), *row)
        for (station, day), row in zip(features.index, scores)
    ]
    assert_rows_equal(
        restaurant_sales.sales_pca_scores(spark, data_dir), expected, 1e-7
    )

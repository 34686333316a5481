import math

import pytest

from tablecraft.models.evaluation import mean_squared_error
from tablecraft.models.linear import LinearModel
from tablecraft.models.registry import RunRegistry
from tablecraft.plans import housing
from tablecraft.reports.housing import read_houses
from tablecraft.sources.csv_files import read_csv, write_csv
from tests import housing_models
from tests.support import assert_rows_equal, write_lines


@pytest.fixture
def source(spark, data_dir, folder):
    write_csv(read_houses(spark, data_dir), folder("houses"))
    return folder("houses")


@pytest.fixture
def stored(spark, folder):
    return lambda name: read_csv(spark, folder("out", name), infer_types=True)


def load_single_run(spark, folder):
    registry = RunRegistry(spark, folder("out", "runs"))
    (row,) = registry.runs().collect()
    return registry.load(row.run_id)


def test_price_model(spark, data_dir, source, folder, stored):
    expected = housing_models.expected_price_run(data_dir)
    assert_rows_equal(housing.run_price_model(spark, source, folder("out")), expected)
    run = load_single_run(spark, folder)
    assert stored("coefficients").count() == len(run.model.terms)
    for split, _, n_rows, *_ in expected:
        count_and_mse = mean_squared_error(stored(split), run.model, "price")
        assert count_and_mse == (n_rows, pytest.approx(run.metrics[f"mse_{split}"]))


def test_luxury_model(spark, data_dir, source, folder, stored):
    expected = housing_models.expected_luxury_run(data_dir)
    assert_rows_equal(housing.run_luxury_model(spark, source, folder("out")), expected)
    assert [stored(row[0]).count() for row in expected] == [
        sum(row[2:6]) for row in expected
    ]
    assert {row.term for row in stored("coefficients").collect()} == {
        "intercept",
        *expected[0][1].split(","),
    }
    assert stored("variance_inflation").filter("vif >= 1").count() == 9


def test_component_regression(spark, data_dir, source, folder, stored):
    result = housing.run_component_regression(spark, source, folder("out"))
    assert_rows_equal(result, housing_models.expected_component_run(data_dir))
    assert stored("test").columns == ["house_id", "price", "pc1", "pc2"]
    assert stored("explained_variance").count() == 12
    raw_test_df = stored("features").filter("split = 'test'")
    _, recomputed_mse = mean_squared_error(
        raw_test_df, load_single_run(spark, folder).model, "price"
    )
    assert recomputed_mse == pytest.approx(result.first().mse_test)


def test_price_estimates_use_latest_or_specified_run(spark, folder):
    registry = RunRegistry(spark, folder("runs"))
    older_id = registry.record("flat", LinearModel(5.0, {}), {}, {})
    latest_id = registry.record(
        "sized", LinearModel(1.0, {"square_footage": 2.0, "garage": 10.0}), {}, {}
    )
    listings = ("1,Yes,100", "2,yes,100", "3,No,", "4,No,NaN")
    write_lines(folder("new.csv"), "HouseID,Garage,SquareFootage", *listings)

    paths = (folder("new.csv"), folder("runs"), folder("out"))
    assert_rows_equal(
        housing.run_price_estimates(spark, *paths),
        [
            (1, 211.0, latest_id),
            (2, None, latest_id),
            (3, None, latest_id),
            (4, None, latest_id),
        ],
    )
    older_estimates = housing.run_price_estimates(spark, *paths, older_id)
    assert_rows_equal(
        older_estimates, [(house_id, 5.0, older_id) for house_id in range(1, 5)]
    )


def test_segment_profiles_report_unscaled_feature_values(table):
    def make_house(house_id, feature_value, **labels):
        return {
            "house_id": house_id,
            **dict.fromkeys(housing.NUMERIC_FEATURES, feature_value),
            **labels,
        }

    houses = table(
        housing.HOUSING_SCHEMA,
        make_house(1, 100, price=9, is_luxury=1),
        make_house(2, 102, price=math.nan, is_luxury=7),
        make_house(3, 1, price=2, is_luxury=0),
        make_house(4, 3, price=4, is_luxury=1),
        make_house(5, None, price=1000),
    )
    profiles = housing.segment_profiles(houses)
    assert_rows_equal(
        profiles.select(
            "cluster", "houses", "mean_price", "luxury_share", "mean_crime_rate"
        ),
        [(0, 2, 3.0, 0.5, 2.0), (1, 2, 9.0, 1.0, 101.0)],
    )


def test_luxury_shares_exclude_missing_values_per_feature(table):
    houses = [
        (0.0, "Yes", 1),
        (0.4, "Yes", 0),
        (10.0, "yes", 1),
        (None, "Yes", 1),
        (99.0, "No", 2),
    ]
    rows = (dict(zip(["crime_rate", "garage", "is_luxury"], house)) for house in houses)
    assert_rows_equal(
        housing.luxury_shares(table(housing.HOUSING_SCHEMA, *rows)),
        [
            ("crime_rate", 0, 2, 1, 0.5, 0.2),
            ("crime_rate", 19, 1, 1, 1.0, 10.0),
            ("garage", 0, 3, 2, 2 / 3, 1.0),
        ],
    )

import math

import numpy as np
import pytest

from tablecraft.operators.distributions import bivariate_grid, histogram, kernel_density
from tests import brute_force
from tests.support import assert_rows_equal

NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf]


@pytest.fixture(scope="module")
def values():
    sample = np.random.default_rng(6).gamma(2, 10, 400)
    return np.r_[sample, sample[:50], 900.0]


@pytest.fixture
def df(table, values):
    return table(
        "v double, constant int, nothing double",
        *((v, 3, None) for v in [*values, *NULL_AND_NON_FINITE_VALUES])
    )


@pytest.mark.parametrize("bins", [None, 5])
def test_histogram_matches_numpy(df, values, bins):
    bin_width = (
        2 * np.subtract(*np.percentile(values, [75, 25])) / len(values) ** (1 / 3)
    )
    counts, edges = np.histogram(values, bins or math.ceil(np.ptp(values) / bin_width))
    expected = [
        ("v", i, *edges[i : i + 2].tolist(), int(n)) for i, n in enumerate(counts)
    ]
    assert 0 in counts
    assert_rows_equal(
        histogram(df, df.columns, bins),
        [*expected, ("constant", 0, 3.0, 3.0, df.count())],
    )


def test_histogram_handles_zero_iqr_and_empty_input(table):
    df = table("v int", *([0],) * 7, [8])
    assert_rows_equal(
        histogram(df, ["v"]).select("bin_index", "n_values"),
        list(enumerate([7, 0, 0, 1])),
    )
    assert_rows_equal(histogram(df.limit(0), ["v"]), [])


def test_kernel_density_matches_brute_force(df, values):
    expected = [("v", *point) for point in brute_force.density(values, 50)]
    assert_rows_equal(kernel_density(df, ["constant", "v"], 50), expected)


@pytest.mark.parametrize("column", ["constant", "nothing"])
def test_kernel_density_is_empty_with_fewer_than_two_distinct_values(df, column):
    assert_rows_equal(kernel_density(df, [column]), [])


def test_groups_share_bin_edges(table):
    rows = [
        ("a", 0, 5.0),
        ("a", 4, 5.0),
        (None, 10, 5.0),
        ("a", 99, math.nan),
        ("b", None, 1.0),
    ]
    df = table("g string, x int, y double", *rows)
    grid = bivariate_grid(df, ["x"], "y", ["g"], bins=2)
    assert_rows_equal(
        grid, [("x", "a", 0, 0, 2, 2.0, 5.0), ("x", None, 1, 0, 1, 10.0, 5.0)]
    )
    assert_rows_equal(bivariate_grid(df.limit(0), ["x"], "y"), [])


def test_grid_bounds_are_computed_per_column_pair(table):
    df = table("a int, b double, y int", (0, 0, 0), (1, 8, 4), (2, math.inf, 10))
    grids = bivariate_grid(df, ["a", "b"], "y", bins=2)
    assert_rows_equal(
        grids.select("column_name", "x_bin", "y_bin", "row_count"),
        [
            ("a", 0, 0, 1),
            ("a", 1, 0, 1),
            ("a", 1, 1, 1),
            ("b", 0, 0, 1),
            ("b", 1, 1, 1),
        ],
    )

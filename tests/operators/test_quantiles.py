import math

import numpy as np
import pytest

from tablecraft.operators.quantiles import summarize
from tablecraft.sources import tables
from tests.support import assert_rows_equal

PROBABILITIES = {"p0": 0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "p100": 1}


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(4)
    return {
        "around zero": np.r_[rng.normal(size=200), 0.0, -0.0],
        "heavy tail": np.exp(rng.normal(scale=30, size=201)),
        "one narrow band": 1000 + rng.random(300) / 1e4,
        "mostly one value": np.r_[
            np.full(150, 7.0), 7 + rng.normal(scale=1e-3, size=100)
        ],
        "constant": np.full(9, 0.1),
        None: np.array([-3.0, -3.001]),
    }


def expected_rows(samples):
    return [
        (name, len(v), *map(float, [v.mean(), v.std(ddof=1), v.min(), v.max()]))
        + tuple(np.quantile(v, list(PROBABILITIES.values())).tolist())
        for name, v in samples.items()
    ]


def create_samples_df(table, samples):
    return table(
        "g string, v double",
        *((name, v) for name, values in samples.items() for v in values),
    )


@pytest.mark.parametrize("values_per_task", [1_000_000, 2])
def test_matches_numpy_regardless_of_values_per_task(table, samples, values_per_task):
    summary = summarize(
        create_samples_df(table, samples), ["g"], "v", PROBABILITIES, values_per_task
    )
    assert_rows_equal(summary, expected_rows(samples))


def test_matches_numpy_with_broadcast_disabled(table, samples, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    assert_rows_equal(
        summarize(create_samples_df(table, samples), ["g"], "v", PROBABILITIES),
        expected_rows(samples),
    )


def test_handles_groups_with_at_most_one_finite_value(table):
    df = table(
        "g int, v double", (0, None), (0, math.nan), (1, math.inf), (1, 5.0), (1, None)
    )
    assert_rows_equal(
        summarize(df, ["g"], "v"), [(0, 0, *[None] * 7), (1, 1, 5.0, None, *[5.0] * 5)]
    )


def test_computes_global_quantiles_without_grouping_keys(table):
    summary = summarize(table("v int", [1], [2], [3], [4]), [], "v")
    assert_rows_equal(summary.select("q1", "median_value", "q3"), [(1.75, 2.5, 3.25)])

import numpy as np
import pandas as pd
import pytest

from tablecraft.reports import subscribers
from tablecraft.sources.tables import table_path
from tests import brute_force
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def rows(data_dir):
    return pd.read_parquet(table_path(data_dir, "telecom_subscribers")).replace(
        [np.inf, -np.inf], np.nan
    )


def expected_welch_result(pdf):
    churned, retained = (
        pdf.monthly_charge[pdf.churn == label].dropna() for label in ("Yes", "No")
    )
    a, b = churned.sem() ** 2, retained.sem() ** 2
    t_stat = float((churned.mean() - retained.mean()) / (a + b) ** 0.5)
    dof = float((a + b) ** 2 / (a**2 / (len(churned) - 1) + b**2 / (len(retained) - 1)))
    group_stats = (
        len(churned),
        len(retained),
        float(churned.mean()),
        float(retained.mean()),
    )
    return (*group_stats, t_stat, dof, round(brute_force.t_p_value(t_stat, dof), 5))


def chi_square(pdf, first_col, second_col):
    observed = pd.crosstab(pdf[first_col], pdf[second_col])
    counts = observed.to_numpy()
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
    dof = (counts.shape[0] - 1) * (counts.shape[1] - 1)
    deviations = np.maximum(np.abs(counts - expected) - (0.5 if dof == 1 else 0), 0)
    statistic = float((deviations**2 / expected).sum())
    result = (statistic, dof, round(brute_force.chi_square_p_value(statistic, dof), 5))
    return [
        (
            f"{first_col}_{second_col}",
            r,
            c,
            int(counts[i, j]),
            float(expected[i, j]),
            *result,
        )
        for i, r in enumerate(observed.index)
        for j, c in enumerate(observed.columns)
    ]


def test_charge_welch_test(spark, data_dir, rows):
    assert_rows_equal(
        subscribers.charge_welch_test(spark, data_dir), [expected_welch_result(rows)]
    )


def test_category_chi_square_tests(spark, data_dir, rows):
    expected = chi_square(rows, "contract", "area") + chi_square(
        rows, "churn", "tablet"
    )
    assert_rows_equal(subscribers.category_chi_square_tests(spark, data_dir), expected)


def test_exploration_report(spark, data_dir, rows):
    complete_rows = rows.dropna()
    *_, t_stat, _, t_p_value = expected_welch_result(complete_rows)
    *_, chi2_stat, _, chi2_p_value = chi_square(complete_rows, "contract", "area")[0]
    expected = (
        len(rows),
        len(complete_rows),
        t_stat,
        t_p_value,
        chi2_stat,
        chi2_p_value,
    )
    assert_rows_equal(subscribers.exploration_report(spark, data_dir), [expected])

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecraft.models import diagnostics
from tablecraft.models.moments import compute_moments
from tests import brute_force
from tests.support import assert_rows_equal

FEATURES = ["area", "year", "rate", "noise"]


def run_diagnostics(table, residuals):
    df = table("id int, residual double", *reversed(list(enumerate(residuals))))
    return diagnostics.residual_diagnostics(df, "id").first()


def test_normality_statistics_match_published_values(table):
    """Use the Shapiro and Wilk (1965) sample, whose normality statistics are widely published."""
    weights = np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236])
    result = run_diagnostics(table, weights.tolist())
    assert result.jarque_bera == pytest.approx(6.982848, abs=1e-6)
    assert result.omnibus == pytest.approx(13.034263, abs=1e-6)
    assert result.omnibus_p == pytest.approx(0.0014779, abs=1e-7)
    assert result.durbin_watson == pytest.approx(
        (np.diff(weights) ** 2).sum() / (weights**2).sum()
    )


def test_undefined_statistics_are_null(table):
    assert (
        set(run_diagnostics(table, [0.0] * 9))
        == set(run_diagnostics(table, []))
        == {None}
    )
    small_sample_result = run_diagnostics(table, [1.0, None, -1.0, 1.0, -1.0])
    assert (small_sample_result.omnibus, small_sample_result.durbin_watson) == (
        None,
        3.0,
    )


def test_condition_number_matches_the_design_matrix(df, sample):
    expected = np.linalg.cond(brute_force.build_design_matrix(sample, FEATURES))
    assert diagnostics.condition_number(compute_moments(df, FEATURES)) == pytest.approx(
        expected, rel=1e-7
    )


def test_vif_matches_auxiliary_regressions(spark, df, sample):
    intercept_rss = np.linalg.lstsq(sample[FEATURES], np.ones(400), rcond=None)[1][0]
    expected = [("intercept", float(400 / intercept_rss))]
    for feature in FEATURES:
        residuals = brute_force.fit_least_squares(
            sample, feature, [f for f in FEATURES if f != feature]
        )[1]
        expected.append((feature, float(sample[feature].var(ddof=0) / residuals.var())))
    assert_rows_equal(
        diagnostics.variance_inflation(spark, compute_moments(df, FEATURES)),
        expected,
        1e-7,
    )


def test_perfectly_collinear_features_have_infinite_vif(spark, df):
    moments = compute_moments(
        df.withColumn("twice", 2 * F.col("rate")), ["rate", "twice", "noise"]
    )
    vif_by_feature = dict(diagnostics.variance_inflation(spark, moments).collect())
    assert vif_by_feature["rate"] == vif_by_feature["twice"] == math.inf
    assert vif_by_feature["noise"] == pytest.approx(1, abs=0.05)

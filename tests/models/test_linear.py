from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecraft.models.linear import formula_fit, linear_fit, select_linear
from tablecraft.models.moments import compute_moments
from tablecraft.models.selection import trace_table
from tests import brute_force
from tests.support import assert_rows_equal

FEATURES = ["area", "year", "rate", "noise"]


def test_coefficients_and_standard_errors_match_reference_ols(spark, df, sample):
    coefficients, residuals = brute_force.fit_least_squares(sample, "y", FEATURES)
    pinv_norms = np.linalg.norm(
        np.linalg.pinv(brute_force.build_design_matrix(sample, FEATURES)), axis=1
    )
    std_errors = pinv_norms * np.sqrt((residuals**2).sum() / 395)
    actual = linear_fit(df, "y", FEATURES).coefficient_table(spark)
    expected = zip(["intercept", *FEATURES], coefficients.tolist(), std_errors.tolist())
    assert_rows_equal(
        actual.select("term", "coefficient", "std_error"), list(expected), 1e-8
    )


def test_formula_fit_matches_linear_fit(df):
    by_formula = formula_fit(df, " y~area +year")
    by_list = linear_fit(df, "y", ["area", "year"])
    assert by_formula.model.terms == pytest.approx(by_list.model.terms)


@pytest.mark.parametrize("formula", ["y", "y ~", "y ~ area * year", "y ~ absent"])
def test_formula_fit_rejects_invalid_formulas(df, formula):
    with pytest.raises(ValueError, match="target ~"):
        formula_fit(df, formula)


def test_collinear_and_constant_features_are_flagged_and_excluded(spark, df):
    collinear_df = df.withColumns(
        {"mix": F.col("area") / 3 - F.col("year"), "constant": F.lit(0.1)}
    )
    fit = linear_fit(collinear_df, "y", ["area", "year", "mix", "constant"])
    assert fit.model.terms == pytest.approx(
        linear_fit(df, "y", ["area", "year"]).model.terms
    )
    flagged = (
        fit.coefficient_table(spark).filter("collinear").select("term", "coefficient")
    )
    assert_rows_equal(flagged, [("mix", None), ("constant", None)])


@pytest.mark.parametrize("direction", ["backward", "both"])
def test_selection_matches_refitting_every_candidate(spark, df, sample, direction):
    fit, steps = select_linear(
        compute_moments(df, [*FEATURES, "y"]), "y", FEATURES, direction
    )
    aic = partial(brute_force.linear_aic, sample, "y")
    assert_rows_equal(
        trace_table(spark, steps),
        brute_force.search(FEATURES, aic, direction == "backward"),
    )
    assert list(fit.model.weights) == ["area", "year", "rate"]


def test_significance_is_null_with_zero_residual_degrees_of_freedom(spark, table):
    fit = linear_fit(table("x int, y int", (0, 1), (2, 5)), "y", ["x"])
    assert_rows_equal(
        fit.coefficient_table(spark).select("coefficient", "p_value"),
        [(1.0, None), (2.0, None)],
    )
    assert_rows_equal(
        fit.summary_table(spark).select("r_squared", "f_statistic"), [(1.0, None)]
    )


def test_linear_fit_rejects_empty_input(df):
    with pytest.raises(ValueError, match="no complete rows"):
        linear_fit(df.limit(0), "y", FEATURES)

import math

import numpy as np
import pytest

from tablecraft.plans.housing import LUXURY, MODEL_FEATURES, NUMERIC_FEATURES, PRICE
from tablecraft.reports import housing
from tests import brute_force
from tests.housing_models import (
    read_complete_rows,
    select_luxury_features,
    compute_price_residuals,
    select_price_features,
    split,
)
from tests.support import assert_rows_equal

TERMS = ["intercept", *MODEL_FEATURES]


@pytest.fixture(scope="module")
def price_split(data_dir):
    return split(data_dir, PRICE, 0.2, 42)


@pytest.fixture(scope="module")
def luxury_split(data_dir):
    return split(data_dir, LUXURY, 0.4, 1)


@pytest.fixture(scope="module")
def features(data_dir):
    return read_complete_rows(data_dir, NUMERIC_FEATURES).set_index("house_id")[
        NUMERIC_FEATURES
    ]


def drop_action(trace):
    return [(step, *rest) for step, _, *rest in trace]


def test_housing_densities(spark, data_dir):
    expected = [
        (name, *point)
        for name in [PRICE, *housing.PLOTTED_FEATURES]
        for point in brute_force.density(
            read_complete_rows(data_dir, [name])[name].to_numpy()
        )
    ]
    assert_rows_equal(housing.housing_densities(spark, data_dir), expected)


def test_price_feature_grids(spark, data_dir):
    houses = read_complete_rows(data_dir, [PRICE])
    expected = [
        (name, *cell)
        for name in housing.PLOTTED_FEATURES
        for cell in brute_force.scatter_grid(houses, name, PRICE)
    ]
    assert_rows_equal(housing.price_feature_grids(spark, data_dir), expected)


def test_price_estimates(spark, data_dir, price_split):
    houses = read_complete_rows(data_dir, MODEL_FEATURES)
    coefficients, _ = brute_force.fit_least_squares(
        price_split[0], PRICE, MODEL_FEATURES
    )
    predictions = brute_force.build_design_matrix(houses, MODEL_FEATURES) @ coefficients
    estimates = dict(zip(houses.house_id, predictions.tolist()))
    expected = [
        (key, estimates.get(key))
        for key in read_complete_rows(data_dir, ["house_id"]).house_id
    ]
    assert_rows_equal(housing.price_estimates(spark, data_dir).drop(PRICE), expected)


def test_price_coefficients(spark, data_dir, price_split):
    train = price_split[0]
    dof = len(price_split[0]) - 9
    coefficients, residuals = brute_force.fit_least_squares(
        train, PRICE, MODEL_FEATURES
    )
    unscaled_std_errors = np.linalg.norm(
        np.linalg.pinv(brute_force.build_design_matrix(train, MODEL_FEATURES)), axis=1
    )
    std_errors = unscaled_std_errors * math.sqrt((residuals**2).sum() / dof)

    actual = {
        row.term: row for row in housing.price_coefficients(spark, data_dir).collect()
    }
    assert list(actual) == TERMS
    for row, coef, se in zip(actual.values(), coefficients, std_errors):
        assert row[1:4] == pytest.approx((coef, se, coef / se), rel=1e-8)
        assert row.p_value == round(brute_force.t_p_value(coef / se, dof), 5)
        for margin_of_error in (row.ci_high - coef, coef - row.ci_low):
            assert brute_force.t_p_value(margin_of_error / se, dof) == pytest.approx(
                0.05
            )


def test_price_fit_summary(spark, data_dir, price_split):
    train, n = price_split[0], len(price_split[0])
    sse = float((compute_price_residuals(train, train, MODEL_FEATURES) ** 2).sum())
    sst = float(train[PRICE].var()) * (n - 1)
    variance = sse / (n - 9)
    deviance = n * (math.log(2 * math.pi * sse / n) + 1)
    fit_stats = (
        1 - sse / sst,
        1 - variance / (sst / (n - 1)),
        (sst - sse) / 8 / variance,
        0.0,
    )
    criteria = (-deviance / 2, deviance + 18, deviance + 9 * math.log(n), deviance + 20)
    assert_rows_equal(
        housing.price_fit_summary(spark, data_dir), [(n, *fit_stats, *criteria)]
    )


def test_price_residual_diagnostics(spark, data_dir, price_split):
    train = price_split[0]
    residuals = compute_price_residuals(train, train, MODEL_FEATURES).to_numpy()
    z = residuals / residuals.std()
    skewness, kurtosis = (z**3).mean(), (z**4).mean()
    actual = housing.price_residual_diagnostics(spark, data_dir).first()
    jarque_bera = len(z) / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)
    assert actual[:3] == pytest.approx((skewness, kurtosis, jarque_bera))
    assert actual.durbin_watson == pytest.approx((np.diff(z) ** 2).sum() / len(z))
    design = brute_force.build_design_matrix(train, MODEL_FEATURES)
    assert actual.condition_number == pytest.approx(np.linalg.cond(design), rel=1e-10)


def test_price_feature_selection(spark, data_dir, price_split):
    backward = select_price_features(price_split[0], backward=True)
    assert_rows_equal(
        housing.price_backward_elimination(spark, data_dir), drop_action(backward)
    )
    stepwise = select_price_features(price_split[0], backward=False)
    assert_rows_equal(housing.price_stepwise_selection(spark, data_dir), stepwise)


def test_price_formula_fit(spark, data_dir, price_split):
    actual = housing.price_formula_fit(spark, data_dir).collect()
    expected, _ = brute_force.fit_least_squares(
        price_split[0], PRICE, [row.term for row in actual[1:]]
    )
    assert len(actual) == 5
    assert [row.coefficient for row in actual] == pytest.approx(expected)


def test_price_test_residuals(spark, data_dir, price_split):
    train, test = price_split
    residuals = compute_price_residuals(train, test, MODEL_FEATURES)
    expected = list(zip(test.house_id, test[PRICE], test[PRICE] - residuals, residuals))
    assert_rows_equal(housing.price_test_residuals(spark, data_dir), expected, 1e-7)


def test_model_run_registry(spark, data_dir):
    expected = []
    for run_name, test_fraction in (("holdout_20", 0.2), ("holdout_40", 0.4)):
        train, test = split(data_dir, PRICE, test_fraction, 42)
        residuals = (
            compute_price_residuals(train, df, MODEL_FEATURES)
            for df in (train, test, test)
        )
        expected.append(
            (run_name, test_fraction, *(float((r**2).mean()) for r in residuals))
        )
    runs = housing.model_run_registry(spark, data_dir)
    assert_rows_equal(runs.drop("run_id"), expected)
    assert runs.select("run_id").dropna().distinct().count() == 2


def test_luxury_coefficients_and_scores(spark, data_dir, luxury_split):
    train, test = luxury_split
    coefficients, std_errors, log_likelihood = brute_force.logistic(
        train, LUXURY, MODEL_FEATURES
    )
    fit_stats = (
        log_likelihood,
        1 - log_likelihood / brute_force.logistic(train, LUXURY, [])[2],
    )
    expected = [
        (
            term,
            coef,
            se,
            coef / se,
            round(math.erfc(abs(coef / se) / math.sqrt(2)), 5),
            *fit_stats,
        )
        for term, coef, se in zip(TERMS, coefficients.tolist(), std_errors.tolist())
    ]
    assert_rows_equal(housing.luxury_coefficients(spark, data_dir), expected, 1e-7)

    p1 = (
        1
        / (
            1
            + np.exp(
                -brute_force.build_design_matrix(test, MODEL_FEATURES) @ coefficients
            )
        )
    ).tolist()
    scores = [
        (k, int(y), 1 - p, p, int(p > 0.5))
        for k, y, p in zip(test.house_id, test[LUXURY], p1)
    ]
    assert_rows_equal(housing.luxury_class_scores(spark, data_dir), scores)


def test_luxury_backward_elimination(spark, data_dir, luxury_split):
    expected = drop_action(select_luxury_features(luxury_split[0]))
    assert_rows_equal(housing.luxury_backward_elimination(spark, data_dir), expected)


def test_variance_inflation(spark, data_dir, luxury_split):
    design = brute_force.build_design_matrix(luxury_split[0], MODEL_FEATURES)
    sums_of_squares = len(design) * np.r_[1, design.var(axis=0)[1:]]
    vifs = sums_of_squares * np.linalg.norm(np.linalg.pinv(design), axis=1) ** 2
    assert_rows_equal(
        housing.housing_variance_inflation(spark, data_dir),
        list(zip(TERMS, vifs.tolist())),
    )


def test_pca_variance_and_scores(spark, data_dir, features):
    components, ratios = brute_force.components(features)
    variances = zip(
        range(1, 13), ratios.tolist(), ratios.cumsum().tolist(), [len(features)] * 12
    )
    assert_rows_equal(housing.housing_pca_variance(spark, data_dir), list(variances))
    scores = (brute_force.z_scores(features) @ components.T).tolist()
    expected = [(key, *row) for key, row in zip(features.index, scores)]
    assert_rows_equal(housing.housing_pca_scores(spark, data_dir), expected, 1e-7)


def test_kmeans_elbow(spark, data_dir, features):
    curve = housing.housing_kmeans_elbow(spark, data_dir).collect()
    assert [row[:2] for row in curve] == [(k, len(features)) for k in range(1, 12)]
    assert curve[0].wcss == pytest.approx(12 * len(features), rel=1e-9)
    for row in curve[1:]:
        expected_wcss = brute_force.best_wcss(brute_force.z_scores(features), row.k)
        assert row.wcss == pytest.approx(expected_wcss, rel=0.03)


def test_kmeans_segments(spark, data_dir, features):
    segments = (
        housing.housing_kmeans_segments(spark, data_dir).orderBy("house_id").toPandas()
    )
    assert list(segments.house_id) == list(features.index)
    points = brute_force.z_scores(features)
    labels = segments.cluster.to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in (0, 1)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert centroids[0, 0] < centroids[1, 0]
    assert list(segments.squared_distance) == pytest.approx(
        np.choose(labels, distances.T), rel=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() > 0.995
    assert segments.squared_distance.sum() < 1.001 * brute_force.best_wcss(points, 2)

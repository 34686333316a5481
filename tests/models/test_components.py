import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecraft.models.components import principal_components
from tablecraft.models.linear import LinearModel
from tablecraft.models.moments import compute_moments
from tests import brute_force
from tests.support import assert_rows_equal

FEATURES = ["area", "year", "rate", "noise"]


@pytest.fixture(scope="module")
def components(df):
    return principal_components(compute_moments(df, FEATURES))


def test_scores_and_explained_variance_match_svd(spark, df, sample, components):
    directions, explained_ratios = brute_force.components(sample[FEATURES])
    expected_scores = brute_force.z_scores(sample[FEATURES]) @ directions[:2].T
    scores_df = components.scores(df.select("id", *FEATURES), 2)
    assert scores_df.columns == ["id", "pc1", "pc2"]
    assert_rows_equal(
        scores_df,
        [(key, *row) for key, row in zip(sample.id, expected_scores.tolist())],
        1e-7,
    )
    variance_rows = components.variance_table(spark).collect()
    assert [row.explained_ratio for row in variance_rows] == pytest.approx(
        explained_ratios
    )
    assert variance_rows[-1][2:] == (pytest.approx(1), 400)


def test_converting_model_to_raw_features_preserves_predictions(df, components):
    model = LinearModel(5.0, {"pc2": -3.0})
    scores_df = components.scores(
        df.withColumn("raw", components.on_raw_features(model).predict())
    )
    assert scores_df.agg(F.max(F.abs(model.predict() - F.col("raw")))).first()[0] < 1e-8


def test_first_feature_is_positive_when_loadings_tie(df):
    anticorrelated_pca = principal_components(
        compute_moments(df.withColumn("year", -F.col("year")), ["area", "year"])
    )
    assert np.sign(anticorrelated_pca.directions).tolist() == [[1, -1], [1, 1]]


def test_constant_features_explain_no_variance(spark, table):
    df = table("v int, constant int", (1, 7), (2, 7))
    for features, expected_ratios in (
        (["v", "constant"], [(1.0,), (0.0,)]),
        (["constant"], [(None,)]),
    ):
        variance_df = principal_components(
            compute_moments(df, features)
        ).variance_table(spark)
        assert_rows_equal(variance_df.select("explained_ratio"), expected_ratios)

"""Check that models fitted from shared aggregates match those fitted individually by MLlib."""

import pytest
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from tablecraft.models.components import principal_components
from tablecraft.models.linear import linear_fit
from tablecraft.models.logistic import logistic_fit
from tablecraft.models.moments import compute_moments, standardize

FEATURES = ["area", "year", "rate", "noise"]


@pytest.fixture(scope="module")
def assembled(df):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return assembler.transform(standardize(df, FEATURES))


@pytest.mark.parametrize(
    ("fit", "target", "family"),
    [
        (linear_fit, "y", "gaussian"),
        (logistic_fit, "label", "binomial"),
    ],
)
def test_coefficients_standard_errors_and_p_values(
    spark, assembled, fit, target, family
):
    model = GeneralizedLinearRegression(labelCol=target, family=family, tol=1e-10).fit(
        assembled
    )
    intercept, *slopes = (
        fit(assembled, target, FEATURES).coefficient_table(spark).collect()
    )
    terms = [*slopes, intercept]

    coefficients = [*model.coefficients.toArray(), model.intercept]
    std_errors = model.summary.coefficientStandardErrors
    assert [term.coefficient for term in terms] == pytest.approx(coefficients)
    assert [term.std_error for term in terms] == pytest.approx(std_errors)
    assert [term.p_value for term in terms] == pytest.approx(
        model.summary.pValues, abs=1e-7
    )


def test_explained_variance(spark, assembled):
    model = PCA(k=len(FEATURES), inputCol="features").fit(assembled)
    variance_df = principal_components(
        compute_moments(assembled, FEATURES)
    ).variance_table(spark)
    explained_ratios = [row.explained_ratio for row in variance_df.collect()]
    assert explained_ratios == pytest.approx(model.explainedVariance.toArray())

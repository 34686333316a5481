import math

from tablecraft.models import evaluation
from tablecraft.models.linear import LinearModel
from tests.support import assert_rows_equal

IDENTITY_MODEL = LinearModel(0.0, {"x": 1.0})


def test_percentage_errors_are_null_when_any_actual_is_zero(table):
    df = table(
        "g string, x double, y double",
        ("a", 9, 10),
        ("a", 8, 5),
        ("b", 1, 0),
        ("b", 3, 4),
    )
    metrics_df = evaluation.regression_metrics(
        evaluation.predict_residuals(df, IDENTITY_MODEL, "y"), ["g"]
    )
    assert_rows_equal(
        metrics_df,
        [
            ("a", 2, -1.0, 5.0, math.sqrt(5), 2.0, -25.0, 35.0),
            ("b", 2, 0.0, 1.0, 1.0, 1.0, None, None),
        ],
    )
    assert evaluation.mean_squared_error(df, IDENTITY_MODEL, "y") == (4, 3.0)


def test_zero_logit_predicts_class_zero_and_extreme_logits_do_not_overflow(table):
    df = table("x double, label int", (0, 1), (1e4, 1), (-1e4, 0), (1e4, 0), (-1e4, 0))
    predictions_df = evaluation.predict_classes(df, IDENTITY_MODEL, "label")
    assert_rows_equal(
        predictions_df.select("p0", "p1", "predicted").distinct(),
        [
            (0.5, 0.5, 0),
            (0.0, 1.0, 1),
            (1.0, 0.0, 0),
        ],
    )
    assert_rows_equal(
        evaluation.classification_metrics(predictions_df), [(2, 1, 1, 1, 0.6)]
    )

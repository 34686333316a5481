"""Model predictions and evaluation metrics for regression and classification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import column
from tablecraft.models.linear import LinearModel

# The cells of a confusion matrix, as (actual, predicted).
CONFUSION_CELLS = {
    "true_negatives": (0, 0),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_positives": (1, 1),
}


def predict_residuals(df: DataFrame, model: LinearModel, target: str) -> DataFrame:
    """Add ``actual``, ``predicted`` and ``residual`` (actual minus predicted) columns."""
    predictions = df.withColumns(
        {"actual": column(target), "predicted": model.predict()}
    )
    return predictions.withColumn("residual", F.col("actual") - F.col("predicted"))


def regression_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute error metrics per group from the output of :func:`predict_residuals`.

    Percentage errors are null if any actual value in the group is 0.
    """
    error = F.col("residual")
    percent_error = F.try_divide(100 * error, F.col("actual"))
    no_zero_actuals = F.count_if(F.col("actual") == 0) == 0
    return predictions.groupBy(*map(column, by)).agg(
        F.count(error).alias("n_rows"),
        F.avg(error).alias("mean_error"),
        F.avg(error * error).alias("mse"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(no_zero_actuals, F.avg(percent_error)).alias("mpe"),
        F.when(no_zero_actuals, F.avg(F.abs(percent_error))).alias("mape"),
    )


def mean_squared_error(
    df: DataFrame, model: LinearModel, target: str
) -> tuple[int, float | None]:
    """Return the number of rows the model can score and its mean squared error on them."""
    metrics = regression_metrics(predict_residuals(df, model, target))
    return tuple(metrics.select("n_rows", "mse").first())


def predict_classes(df: DataFrame, logit_model: LinearModel, label: str) -> DataFrame:
    """Add ``actual``, the class probabilities ``p0`` and ``p1``, and the ``predicted`` class."""
    p1 = 1 / (1 + F.exp(-logit_model.predict()))
    return df.withColumns(
        {
            "actual": column(label),
            "p0": 1 - p1,
            "p1": p1,
            "predicted": (p1 > 0.5).cast("int"),
        }
    )


def classification_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix and accuracy per group from :func:`predict_classes` output."""
    actual = F.col("actual")
    predicted = F.col("predicted")
    cells = [
        F.count_if((actual == actual_label) & (predicted == predicted_label)).alias(
            name
        )
        for name, (actual_label, predicted_label) in CONFUSION_CELLS.items()
    ]
    accuracy = F.avg((actual == predicted).cast("double")).alias("accuracy")
    return predictions.groupBy(*map(column, by)).agg(*cells, accuracy)

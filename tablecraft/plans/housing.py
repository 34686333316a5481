"""Housing models: price regression, luxury classification, PCA and k-means segmentation."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecraft.functions.columns import lookup
from tablecraft.functions.numbers import finite_or_null
from tablecraft.models import evaluation
from tablecraft.models.components import principal_components
from tablecraft.models.diagnostics import variance_inflation
from tablecraft.models.kmeans import Clustering, assign_clusters, kmeans
from tablecraft.models.linear import LinearModel, linear_fit, select_linear
from tablecraft.models.logistic import select_logistic
from tablecraft.models.moments import compute_moments, standardize
from tablecraft.models.registry import Run, RunRegistry
from tablecraft.models.selection import SelectionStep, trace_table
from tablecraft.operators.cleaning import filter_finite_rows
from tablecraft.operators.distributions import bivariate_grid
from tablecraft.operators.splits import (
    SPLIT,
    TEST,
    TRAIN,
    get_train_test_sets,
    select_split,
    train_test_split,
)
from tablecraft.sources.csv_files import read_csv_by_name, write_csv
from tablecraft.sources.folders import require_no_overlap, join_path
from tablecraft.sources.outputs import write_outputs
from tablecraft.sources.scratch import cached
from tablecraft.sources.tables import as_struct, from_values, create_small_dataframe

KEY = "house_id"
PRICE = "price"
LUXURY = "is_luxury"

NUMERIC_FEATURES = [
    "square_footage",
    "num_bathrooms",
    "backyard_space",
    "crime_rate",
    "school_rating",
    "age_of_home",
    "distance_to_city_center",
    "employment_rate",
    "property_tax_rate",
    "renovation_quality",
    "local_amenities",
    "previous_sale_price",
]
# Candidate features for the price model and the classifier. Selection ties go by list order.
MODEL_FEATURES = [
    "square_footage",
    "num_bathrooms",
    "crime_rate",
    "school_rating",
    "renovation_quality",
    "local_amenities",
    "distance_to_city_center",
    "garage",
]
# Binary encoding of the ``garage`` column; any other value is treated as missing.
GARAGE_CODES = {"Yes": 1, "No": 0}

HOUSING_SCHEMA = (
    "house_id bigint, price double, is_luxury int, garage string, "
    + ", ".join(f"{name} double" for name in NUMERIC_FEATURES)
)


def _encode_garage(houses: DataFrame) -> DataFrame:
    if "garage" not in houses.columns:
        return houses
    return houses.withColumn("garage", lookup("garage", GARAGE_CODES))


def _prepare_model_data(
    houses: DataFrame, target: str, test_share: float, seed: int
) -> DataFrame:
    columns = [target, *MODEL_FEATURES]
    complete_df = filter_finite_rows(_encode_garage(houses), columns).select(
        KEY, *columns
    )
    return train_test_split(complete_df, [KEY], test_share, seed)


def prepare_price_data(
    houses: DataFrame, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Encode features, drop invalid rows and assign train/test splits for the price model."""
    return _prepare_model_data(houses, PRICE, test_share, seed)


def prepare_luxury_data(
    houses: DataFrame, test_share: float = 0.4, seed: int = 1
) -> DataFrame:
    """Encode features, drop invalid rows and assign train/test splits for the luxury classifier."""
    return _prepare_model_data(
        houses.filter(F.col(LUXURY).isin(0, 1)), LUXURY, test_share, seed
    )


def luxury_shares(houses: DataFrame, bins: int = 20) -> DataFrame:
    """Compute house counts, luxury share and mean value per model ``feature`` and non-empty bin.

    Each feature uses all labelled rows where it is present, even if other features are missing.
    """
    labelled_df = _encode_garage(houses).filter(F.col(LUXURY).isin(0, 1))
    grid_df = bivariate_grid(labelled_df, MODEL_FEATURES, LUXURY, bins=bins)
    house_count = F.sum("row_count")
    luxury_count = F.sum(F.col("row_count") * F.col("mean_y").cast("bigint"))
    group_keys = (
        F.col("column_name").alias("feature"),
        F.col("x_bin").alias("bin_index"),
    )
    return grid_df.groupBy(*group_keys).agg(
        house_count.alias("houses"),
        luxury_count.alias("luxury_houses"),
        (luxury_count / house_count).alias("luxury_share"),
        (F.sum(F.col("row_count") * F.col("mean_x")) / house_count).alias("mean_value"),
    )


def standardize_features(houses: DataFrame) -> DataFrame:
    """Return the key and feature z-scores for houses with no missing numeric features.

    The full set of PCA scores is a rotation of these, so distances and clusters are the same.
    """
    return standardize(houses.select(KEY, *NUMERIC_FEATURES), NUMERIC_FEATURES)


def elbow_curve(
    houses: DataFrame, k_values: Iterable[int] = range(1, 12), seed: int = 42
) -> DataFrame:
    """Compute the within-cluster sum of squares (``wcss``) for each cluster count ``k``."""
    fits = kmeans(
        standardize_features(houses), NUMERIC_FEATURES, k_values, seed, tolerance=1e-3
    )
    rows = [(k, fit.n_rows, fit.wcss) for k, fit in fits.items()]
    return create_small_dataframe(
        houses.sparkSession, rows, "k int, n_rows bigint, wcss double"
    )


def _fit_kmeans(scaled_df: DataFrame, k: int, seed: int) -> Clustering:
    fits = kmeans(scaled_df, NUMERIC_FEATURES, [k], seed, tolerance=1e-6)
    if k not in fits:
        raise ValueError(f"there are fewer than {k} different houses with all features")
    return fits[k]


def segments(houses: DataFrame, k: int = 2, seed: int = 42) -> DataFrame:
    """Return each house's k-means ``cluster`` and squared distance to the centroid.

    Clusters are numbered in ascending order of mean square footage.
    """
    scaled_df = standardize_features(houses)
    clustered_df = assign_clusters(
        scaled_df, NUMERIC_FEATURES, _fit_kmeans(scaled_df, k, seed).means
    )
    return clustered_df.select(KEY, "cluster", "squared_distance")


def segment_profiles(houses: DataFrame, k: int = 2, seed: int = 42) -> DataFrame:
    """Compute size, mean price, luxury share and feature means per :func:`segments` cluster."""
    unscaled_cols = {f"mean_{name}": F.col(name) for name in NUMERIC_FEATURES}
    scaled_df = standardize(houses.withColumns(unscaled_cols), NUMERIC_FEATURES)
    clustered_df = assign_clusters(
        scaled_df, NUMERIC_FEATURES, _fit_kmeans(scaled_df, k, seed).means
    )
    return clustered_df.groupBy("cluster").agg(
        F.count("*").alias("houses"),
        F.avg(finite_or_null(PRICE)).alias("mean_price"),
        F.avg(F.when(F.col(LUXURY).isin(0, 1), F.col(LUXURY))).alias("luxury_share"),
        *(F.avg(name).alias(name) for name in unscaled_cols),
    )


def estimate_prices(houses: DataFrame, run: Run) -> DataFrame:
    """Add a saved model's predicted price as ``estimate``; null if any model feature is missing."""
    return _encode_garage(houses).withColumn(
        "estimate", finite_or_null(run.model.predict())
    )


def record_holdout_run(
    houses: DataFrame,
    registry: RunRegistry,
    run_name: str,
    test_share: float,
    seed: int = 42,
) -> str:
    """Regress price on all model features, record the run and return its ID."""
    split_df = prepare_price_data(houses, test_share, seed)
    fit = linear_fit(select_split(split_df, TRAIN), PRICE, MODEL_FEATURES)
    _, mse_test = evaluation.mean_squared_error(
        select_split(split_df, TEST), fit.model, PRICE
    )
    metrics = {"mse_train": fit.mse, "mse_test": mse_test}
    return registry.record(
        run_name, fit.model, {"test_share": test_share, "seed": seed}, metrics
    )


def _summarize_split_metrics(
    metrics_df: DataFrame, steps: Sequence[SelectionStep]
) -> DataFrame:
    """Return train and test metrics with the selected features. An empty split has counts of 0."""
    split_names_df = from_values(metrics_df.sparkSession, [TRAIN, TEST], SPLIT)
    split_features_df = split_names_df.withColumn(
        "features", F.lit(",".join(steps[-1].features))
    )
    count_cols = [
        name for name, data_type in metrics_df.dtypes if data_type == "bigint"
    ]
    return split_features_df.join(metrics_df, SPLIT, "left").fillna(0, count_cols)


def _evaluate_price_model(split_df: DataFrame, model: LinearModel) -> DataFrame:
    predictions_df = evaluation.predict_residuals(split_df, model, PRICE)
    # Least-squares training residuals sum to zero, so any nonzero mean is floating-point error.
    bias = F.when(F.col(SPLIT) == TRAIN, 0.0).otherwise(F.col("mean_error"))
    return evaluation.regression_metrics(predictions_df, [SPLIT]).withColumn(
        "mean_error", bias
    )


def _read_houses(
    spark: SparkSession, source: str, columns: Sequence[str], line_breaks: bool
) -> DataFrame:
    """Read the key and ``columns`` from a housing CSV. Other columns may be absent."""
    full_schema = as_struct(HOUSING_SCHEMA)
    read_schema = StructType([full_schema[name] for name in [KEY, *columns]])
    return read_csv_by_name(spark, source, read_schema, line_breaks).select(
        *read_schema.names
    )


def run_price_model(
    spark: SparkSession,
    source: str,
    output: str,
    test_share: float = 0.2,
    seed: int = 42,
    line_breaks: bool = True,
) -> DataFrame:
    """Train the price model on a housing CSV, using stepwise feature selection by AIC.

    Writes the CSV directories ``train``, ``test``, ``trace``, ``coefficients``, ``summary`` and
    ``metrics``, records the run in the ``runs`` registry, and returns the train and test metrics.
    """
    require_no_overlap(spark, output, source)
    columns = [*MODEL_FEATURES, PRICE]
    houses_df = _read_houses(spark, source, columns, line_breaks)
    with cached(prepare_price_data(houses_df, test_share, seed)) as split_df:
        splits = get_train_test_sets(split_df)
        fit, steps = select_linear(
            compute_moments(splits[TRAIN], columns), PRICE, MODEL_FEATURES, "both"
        )
        outputs = {
            "metrics": _summarize_split_metrics(
                _evaluate_price_model(split_df, fit.model), steps
            ),
            "trace": trace_table(spark, steps),
            "coefficients": fit.coefficient_table(spark),
            "summary": fit.summary_table(spark),
        }
        metrics_df = write_outputs(spark, output, splits | outputs)["metrics"]

    RunRegistry(spark, join_path(output, "runs")).record(
        "price_model",
        fit.model,
        {"test_share": test_share, "seed": seed, "selection": "stepwise"},
        {
            f"mse_{split}": mse
            for split, mse in metrics_df.select(SPLIT, "mse").collect()
        },
    )
    return metrics_df


def run_luxury_model(
    spark: SparkSession,
    source: str,
    output: str,
    test_share: float = 0.4,
    seed: int = 1,
    line_breaks: bool = True,
) -> DataFrame:
    """Train the luxury classifier on a housing CSV, using backward feature elimination by AIC.

    Writes the CSV directories ``train``, ``test``, ``trace``, ``coefficients``,
    ``variance_inflation`` and ``metrics``, and returns each split's confusion matrix and accuracy.
    """
    require_no_overlap(spark, output, source)
    houses_df = _read_houses(spark, source, [*MODEL_FEATURES, LUXURY], line_breaks)
    with cached(prepare_luxury_data(houses_df, test_share, seed)) as split_df:
        splits = get_train_test_sets(split_df)
        fit, steps = select_logistic(splits[TRAIN], LUXURY, MODEL_FEATURES)
        predictions_df = evaluation.predict_classes(split_df, fit.model, LUXURY)
        outputs = {
            "metrics": _summarize_split_metrics(
                evaluation.classification_metrics(predictions_df, [SPLIT]), steps
            ),
            "variance_inflation": variance_inflation(spark, fit.feature_moments),
            "trace": trace_table(spark, steps),
            "coefficients": fit.coefficient_table(spark),
        }
        return write_outputs(spark, output, splits | outputs)["metrics"]


def run_component_regression(
    spark: SparkSession,
    source: str,
    output: str,
    k: int = 2,
    test_share: float = 0.4,
    seed: int = 42,
    line_breaks: bool = True,
) -> DataFrame:
    """Regress price on the first ``k`` principal components of a housing CSV's numeric features.

    Scaling and PCA are fitted on the training set only. Writes the CSV directories ``features``,
    ``train``, ``test`` and ``explained_variance``, and records the run in the ``runs`` registry
    with the model expressed in terms of the raw features. Returns one row of split sizes,
    coefficients and metrics.
    """
    require_no_overlap(spark, output, source)
    columns = [PRICE, *NUMERIC_FEATURES]
    complete_df = filter_finite_rows(
        _read_houses(spark, source, columns, line_breaks), columns
    )
    with cached(train_test_split(complete_df, [KEY], test_share, seed)) as split_df:
        pca = principal_components(
            compute_moments(select_split(split_df, TRAIN), NUMERIC_FEATURES)
        )
        splits = get_train_test_sets(pca.scores(split_df, k))
        pc_cols = pca.names[:k]
        fit, _ = select_linear(
            compute_moments(splits[TRAIN], [*pc_cols, PRICE]),
            PRICE,
            pc_cols,
            "backward",
        )
        n_test, mse_test = evaluation.mean_squared_error(splits[TEST], fit.model, PRICE)
        outputs = {
            "features": split_df,
            "explained_variance": pca.variance_table(spark),
        }
        write_outputs(spark, output, splits | outputs)

    metrics = {"r_squared": fit.r_squared, "mse_train": fit.mse, "mse_test": mse_test}
    RunRegistry(spark, join_path(output, "runs")).record(
        "component_regression",
        pca.on_raw_features(fit.model),
        {"components": k, "test_share": test_share, "seed": seed},
        metrics,
    )

    coefficients = {
        f"{name}_coefficient": fit.model.weights.get(name) for name in pc_cols
    }
    summary = {"intercept": fit.model.intercept, **coefficients, **metrics}
    schema = "n_train bigint, n_test bigint, " + ", ".join(
        f"{name} double" for name in summary
    )
    return create_small_dataframe(
        spark, [(fit.n_rows, n_test, *summary.values())], schema
    )


def run_price_estimates(
    spark: SparkSession,
    source: str,
    runs: str,
    output: str,
    run_id: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Predict prices for a CSV of listings using a saved model, without refitting it.

    ``runs`` is the registry path of the price model or the component regression. The latest run is
    used unless ``run_id`` is given. The CSV needs only the key and that model's features.
    """
    require_no_overlap(spark, output, source, runs)
    run = RunRegistry(spark, runs).load(run_id)
    houses_df = _read_houses(spark, source, list(run.model.weights), line_breaks)
    estimates_df = estimate_prices(houses_df, run)
    return write_csv(
        estimates_df.select(KEY, "estimate", F.lit(run.run_id).alias("run_id")), output
    )

"""Housing queries: summary statistics, price regression, luxury classification, PCA and k-means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.models import diagnostics, evaluation
from tablecraft.models.components import principal_components
from tablecraft.models.linear import (
    LinearFit,
    formula_fit,
    linear_fit,
    select_linear,
    solve_linear,
)
from tablecraft.models.logistic import logistic_fit, select_logistic
from tablecraft.models.moments import Moments, compute_moments
from tablecraft.models.registry import RunRegistry
from tablecraft.models.selection import SelectionStep, trace_table
from tablecraft.operators.distributions import bivariate_grid, histogram, kernel_density
from tablecraft.operators.joins import lookup_rows_by_key
from tablecraft.operators.profile import describe_numeric, value_counts
from tablecraft.operators.significance import round_p_values
from tablecraft.operators.splits import (
    SPLIT,
    TEST,
    TRAIN,
    get_train_test_sets,
    select_split,
    train_test_split,
)
from tablecraft.plans import housing
from tablecraft.plans.housing import (
    KEY,
    LUXURY,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    PRICE,
)
from tablecraft.sources.outputs import write_outputs
from tablecraft.sources.scratch import generate_scratch_path
from tablecraft.sources.tables import read_table, create_small_dataframe

# Default house IDs to inspect alongside model output.
INSPECTED_HOUSES = (2764, 932, 2721, 702, 500, 200, 4000, 900, 700)

PLOTTED_FEATURES = [name for name in MODEL_FEATURES if name in NUMERIC_FEATURES]

# Maps each run name to the fraction of houses held out for testing.
HOLDOUT_RUNS = {"holdout_20": 0.2, "holdout_40": 0.4}


def read_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing", housing.HOUSING_SCHEMA)


def housing_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return describe_numeric(
        read_houses(spark, data_dir), [PRICE, LUXURY, *NUMERIC_FEATURES]
    )


DESCRIPTION_CTE = """
WITH cells AS (
    SELECT column_name, if(isfinite(v), v, NULL) AS v
    FROM (SELECT COLUMNS(* EXCLUDE (house_id, garage))::DOUBLE FROM housing)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
), description AS (
    SELECT column_name, count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value,
           min(v) AS min_value, quantile_cont(v, 0.25) AS q1, median(v) AS median_value,
           quantile_cont(v, 0.75) AS q3, max(v) AS max_value
    FROM cells
    GROUP BY ALL
)
"""

HOUSING_DESCRIBE_SQL = f"{DESCRIPTION_CTE} SELECT * FROM description"


def housing_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of price and the numeric model features, with automatic bin counts."""
    return histogram(read_houses(spark, data_dir), [PRICE, *PLOTTED_FEATURES])


HOUSING_HISTOGRAMS_SQL = f"""{DESCRIPTION_CTE}, layout AS (
    SELECT column_name, min_value AS low, max_value - min_value AS span,
           if(span = 0, 1, ceil(greatest(
               log2(n_values) + 1, span * pow(n_values, 1 / 3) / nullif(2 * (q3 - q1), 0)
           )))::INT AS b
    FROM description
    WHERE n_values > 0 AND column_name IN (
        'price', 'square_footage', 'num_bathrooms', 'crime_rate', 'school_rating',
        'renovation_quality', 'local_amenities', 'distance_to_city_center'
    )
), counts AS (
    SELECT column_name,
           if(span = 0, 0, least(floor((v - low) * b / span), b - 1))::INT AS bin_index,
           count(*) AS n
    FROM cells JOIN layout USING (column_name)
    WHERE v IS NOT NULL
    GROUP BY ALL
)
SELECT column_name, bin_index, low + bin_index * span / b AS lower_edge,
       low + (bin_index + 1) * span / b AS upper_edge, coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(b))::INT AS bin_index FROM layout)
LEFT JOIN counts USING (column_name, bin_index)
"""


def housing_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates for price and the numeric model features."""
    return kernel_density(read_houses(spark, data_dir), [PRICE, *PLOTTED_FEATURES])


def price_feature_grids(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Build a 2D histogram of price against each numeric model feature, with per-bin means."""
    grids = bivariate_grid(
        read_houses(spark, data_dir), PLOTTED_FEATURES, PRICE, bins=bins
    )
    return grids.toDF(
        "feature", "feature_bin", "price_bin", "houses", "mean_feature", "mean_price"
    )


def luxury_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count houses per luxury label to show the majority-class baseline accuracy."""
    return value_counts(read_houses(spark, data_dir), [LUXURY], "houses")


LUXURY_CLASS_BALANCE_SQL = (
    "SELECT is_luxury, count(*) AS houses FROM housing GROUP BY ALL"
)


def luxury_share_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of luxury houses in 20 equal-width bins of each classifier feature."""
    return housing.luxury_shares(read_houses(spark, data_dir))


LUXURY_SHARE_BY_FEATURE_SQL = """
WITH labelled AS (
    SELECT * REPLACE (CASE garage WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END::DOUBLE AS garage)
    FROM housing
    WHERE is_luxury IN (0, 1)
), points AS (
    SELECT feature, v, is_luxury, min(v) OVER same AS low, max(v) OVER same AS high
    FROM labelled UNPIVOT (v FOR feature IN (
        square_footage, num_bathrooms, crime_rate, school_rating, renovation_quality,
        local_amenities, distance_to_city_center, garage
    ))
    WHERE isfinite(v)
    WINDOW same AS (PARTITION BY feature)
)
SELECT feature,
       if(low = high, 0, least(floor((v - low) * 20 / (high - low)), 19))::INT AS bin_index,
       count(*) AS houses, sum(is_luxury)::BIGINT AS luxury_houses,
       avg(is_luxury) AS luxury_share, avg(v) AS mean_value
FROM points
GROUP BY ALL
"""


def listed_houses(
    spark: SparkSession, data_dir: str, house_ids: Sequence[int] = INSPECTED_HOUSES
) -> DataFrame:
    """Look up houses by ID, preserving the order of ``house_ids``."""
    houses = read_houses(spark, data_dir).select(KEY, PRICE, LUXURY, "square_footage")
    return lookup_rows_by_key(houses, KEY, house_ids)


LISTED_HOUSES_SQL = f"""
SELECT list_position::INT AS list_position, id AS house_id, house_id IS NOT NULL AS found,
       price, is_luxury, square_footage
FROM unnest({list(INSPECTED_HOUSES)}::BIGINT[]) WITH ORDINALITY AS wanted(id, list_position)
LEFT JOIN housing ON house_id = id
"""


def housing_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Write the ``train`` and ``test`` CSV directories and return each house's split assignment."""
    houses = train_test_split(read_houses(spark, data_dir), [KEY], test_share, seed)
    write_outputs(
        spark,
        output or generate_scratch_path(spark, "split"),
        get_train_test_sets(houses),
    )
    return houses.select(KEY, SPLIT)


HOUSING_SPLIT_SQL = """
SELECT house_id,
       if(('0x' || left(md5('42:' || house_id), 8))::BIGINT / 2 ** 32 < 0.2, 'test', 'train')
           AS split
FROM housing
"""


def housing_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the twelve numeric features to mean 0 and population standard deviation 1."""
    return housing.standardize_features(read_houses(spark, data_dir))


HOUSING_STANDARDIZE_SQL = """
WITH features AS (SELECT * EXCLUDE (price, is_luxury, garage) FROM housing),
     complete AS (SELECT * FROM features WHERE isfinite(COLUMNS(* EXCLUDE house_id)))
SELECT house_id,
       coalesce(
           (COLUMNS(* EXCLUDE house_id) - avg(COLUMNS(* EXCLUDE house_id)) OVER ())
           / nullif(stddev_pop(COLUMNS(* EXCLUDE house_id)) OVER (), 0),
           0
       )
FROM complete
"""


def _fit_price_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Moments, LinearFit]:
    """Return the split-labeled data, the training moments, and the fit on all model features."""
    price_data = housing.prepare_price_data(read_houses(spark, data_dir))
    moments = compute_moments(select_split(price_data, TRAIN), [*MODEL_FEATURES, PRICE])
    return price_data, moments, solve_linear(moments, PRICE, MODEL_FEATURES)


def _build_elimination_table(
    spark: SparkSession, steps: Sequence[SelectionStep]
) -> DataFrame:
    return (
        trace_table(spark, steps)
        .drop("action")
        .withColumnRenamed("feature", "removed_feature")
    )


def price_coefficients(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = tuple(MODEL_FEATURES),
    formula: str | None = None,
) -> DataFrame:
    """Return the price model's coefficients, significance tests and 95% confidence intervals.

    A ``formula`` such as ``price ~ a + b`` overrides ``features``. Collinear features are logged
    and have null statistics.
    """
    train_df = select_split(
        housing.prepare_price_data(read_houses(spark, data_dir)), TRAIN
    )
    fit = (
        formula_fit(train_df, formula)
        if formula
        else linear_fit(train_df, PRICE, features)
    )
    return round_p_values(fit.coefficient_table(spark), "p_value").drop("collinear")


def price_formula_fit(
    spark: SparkSession,
    data_dir: str,
    formula: str = "price ~ square_footage + num_bathrooms + school_rating + renovation_quality",
) -> DataFrame:
    """Fit a price model from a formula and return its coefficients, flagging collinear features."""
    train_df = select_split(
        housing.prepare_price_data(read_houses(spark, data_dir)), TRAIN
    )
    return round_p_values(
        formula_fit(train_df, formula).coefficient_table(spark), "p_value"
    )


def price_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full price model's R-squared, F-test, likelihood and information criteria."""
    *_, fit = _fit_price_model(spark, data_dir)
    return round_p_values(fit.summary_table(spark), "f_p_value")


def price_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return residual normality and autocorrelation tests, and the features' condition number."""
    price_data, moments, fit = _fit_price_model(spark, data_dir)
    predictions = evaluation.predict_residuals(
        select_split(price_data, TRAIN), fit.model, PRICE
    )
    test_results = round_p_values(
        diagnostics.residual_diagnostics(predictions, KEY), "jarque_bera_p", "omnibus_p"
    )
    condition_number = diagnostics.condition_number(moments.select(MODEL_FEATURES))
    return test_results.withColumn("condition_number", F.lit(condition_number))


def price_backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step of AIC-based backward elimination for the price model."""
    _, moments, _ = _fit_price_model(spark, data_dir)
    _, steps = select_linear(moments, PRICE, MODEL_FEATURES, "backward")
    return _build_elimination_table(spark, steps)


def price_stepwise_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step of bidirectional stepwise selection by AIC, starting with no features."""
    _, moments, _ = _fit_price_model(spark, data_dir)
    _, steps = select_linear(moments, PRICE, MODEL_FEATURES, "both")
    return trace_table(spark, steps)


def price_test_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual price, prediction and residual for each house in the test set."""
    price_data, _, fit = _fit_price_model(spark, data_dir)
    predictions = evaluation.predict_residuals(
        select_split(price_data, TEST), fit.model, PRICE
    )
    return predictions.select(KEY, "actual", "predicted", "residual")


def model_run_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register a price model per holdout size, then reload each and rescore its test set."""
    houses = read_houses(spark, data_dir)
    registry = RunRegistry(spark, output or generate_scratch_path(spark, "runs"))
    run_ids = [
        housing.record_holdout_run(houses, registry, *run)
        for run in HOLDOUT_RUNS.items()
    ]

    rows = []
    for run in map(registry.load, run_ids):
        test_share = float(run.parameters["test_share"])
        seed = int(run.parameters["seed"])
        test_df = select_split(
            housing.prepare_price_data(houses, test_share, seed), TEST
        )
        _, reloaded_mse = evaluation.mean_squared_error(test_df, run.model, PRICE)
        recorded_metrics = (run.metrics["mse_train"], run.metrics["mse_test"])
        rows.append(
            (run.run_name, run.run_id, test_share, *recorded_metrics, reloaded_mse)
        )
    return create_small_dataframe(
        spark,
        rows,
        """run_name string, run_id string, test_share double,
        mse_train double, mse_test double, reloaded_mse_test double""",
    )


def price_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register a price model and score every house, including those with a missing price."""
    houses = read_houses(spark, data_dir)
    registry = RunRegistry(spark, output or generate_scratch_path(spark, "runs"))
    run_id = housing.record_holdout_run(houses, registry, "estimates", test_share=0.2)
    return housing.estimate_prices(houses, registry.load(run_id)).select(
        KEY, PRICE, "estimate"
    )


def _read_luxury_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return select_split(
        housing.prepare_luxury_data(read_houses(spark, data_dir)), split
    )


def luxury_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's coefficients, significance tests, likelihood and pseudo R-squared."""
    fit = logistic_fit(
        _read_luxury_split(spark, data_dir, TRAIN), LUXURY, MODEL_FEATURES
    )
    return round_p_values(fit.coefficient_table(spark), "p_value").drop("collinear")


def luxury_backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step of backward elimination for the classifier, using likelihood-based AIC."""
    _, steps = select_logistic(
        _read_luxury_split(spark, data_dir, TRAIN), LUXURY, MODEL_FEATURES
    )
    return _build_elimination_table(spark, steps)


def luxury_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both class probabilities and the predicted class for each house in the test set."""
    fit = logistic_fit(
        _read_luxury_split(spark, data_dir, TRAIN), LUXURY, MODEL_FEATURES
    )
    predictions = evaluation.predict_classes(
        _read_luxury_split(spark, data_dir, TEST), fit.model, LUXURY
    )
    return predictions.select(KEY, "actual", "p0", "p1", "predicted")


def housing_variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure multicollinearity among the classifier's features with variance inflation factors."""
    moments = compute_moments(
        _read_luxury_split(spark, data_dir, TRAIN), MODEL_FEATURES
    )
    return diagnostics.variance_inflation(spark, moments)


def housing_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance explained by each principal component of the numeric features."""
    moments = compute_moments(read_houses(spark, data_dir), NUMERIC_FEATURES)
    return principal_components(moments).variance_table(spark)


def housing_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each house with no missing numeric features onto the principal components."""
    houses = read_houses(spark, data_dir).select(KEY, *NUMERIC_FEATURES)
    return principal_components(compute_moments(houses, NUMERIC_FEATURES)).scores(
        houses
    )


def housing_kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means elbow curve for 1 to 11 clusters, to choose the number of segments."""
    return housing.elbow_curve(read_houses(spark, data_dir))


def housing_kmeans_segments(
    spark: SparkSession, data_dir: str, k: int = 2
) -> DataFrame:
    """Segment houses into ``k`` clusters using k-means."""
    return housing.segments(read_houses(spark, data_dir), k)


def housing_segment_profiles(
    spark: SparkSession, data_dir: str, k: int = 2
) -> DataFrame:
    """Summarize each of the ``k`` segments by size, price, luxury share and feature means."""
    return housing.segment_profiles(read_houses(spark, data_dir), k)

"""Prepare daily weather data, estimate restaurant sales from it, and fit a sales model."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.columns import indicator, lookup
from tablecraft.functions.dates import calendar_features
from tablecraft.functions.numbers import weighted_measure
from tablecraft.models.components import Components, principal_components
from tablecraft.models.evaluation import mean_squared_error
from tablecraft.models.linear import LinearFit, select_linear, solve_linear
from tablecraft.models.moments import compute_moments
from tablecraft.models.selection import trace_table
from tablecraft.operators.cleaning import (
    conform_to_schema,
    filter_finite_rows,
    non_finite_to_null,
)
from tablecraft.operators.joins import merge_on, union_all, union_tagged
from tablecraft.operators.reshape import one_hot, stack_columns
from tablecraft.operators.splits import (
    TEST,
    TRAIN,
    get_train_test_sets,
    train_test_split,
)
from tablecraft.session import run_concurrently
from tablecraft.sources.csv_files import read_csv_by_name, write_csv
from tablecraft.sources.folders import require_no_overlap, join_path
from tablecraft.sources.outputs import write_outputs
from tablecraft.sources.scratch import cached
from tablecraft.sources.tables import create_small_dataframe

WEATHER_SCHEMA = """
    station_id bigint, obs_date date, city string, tavg double, tmin double, tmax double,
    prcp double, snow double, wdir double, wspd double, wpgt double, pres double, tsun double
"""
CLEAN_WEATHER_SCHEMA = """
    station_id bigint, obs_date date, city string, tavg double, tmin double, tmax double,
    prcp double, wspd double, pres double
"""
SALES_SCHEMA = f"""
    {CLEAN_WEATHER_SCHEMA}, month int, month_name string, season string,
    estimated_population bigint, daily_sales double
"""

KEY = ["station_id", "obs_date"]
TARGET = "daily_sales"
MEASURES = ["tavg", "tmin", "tmax", "prcp", "wspd", "pres"]
SPARSE_MEASURES = ["snow", "wdir", "wpgt", "tsun"]

# Population of each city with a restaurant.
POPULATIONS = {
    "Velmouth": 742386,
    "Orrwick": 268412,
    "Taskford": 214958,
    "Brunmere": 181274,
    "Kelvhaven": 143862,
    "Myrstead": 120548,
    "Dovbridge": 99126,
    "Iskport": 84734,
    "Hulvale": 67218,
    "Zelcombe": 49652,
}
# Weekend and season multipliers for sales per thousand residents.
WEEKEND_WEIGHTS = {"Yes": 2, "No": 1}
SEASON_WEIGHTS = {"Winter": 2, "Spring": 3, "Summer": 5, "Autumn": 4}

# Season encodings for the model: ordinal, or one-hot with autumn as the baseline.
SEASON_NUMBERS = {"Winter": 1, "Spring": 2, "Summer": 3, "Autumn": 4}
ONE_HOT_SEASONS = ["Spring", "Summer", "Winter"]

# Explained variance ratios below this threshold are treated as floating-point error.
_FLOAT_TOLERANCE = 1e-9


def _with_calendar_columns(df: DataFrame, *names: str) -> DataFrame:
    features = calendar_features("obs_date")
    return df.withColumns({name: features[name] for name in names})


def with_calendar(weather: DataFrame) -> DataFrame:
    """Add ``month``, ``month_name``, ``season`` and ``weekend``."""
    return _with_calendar_columns(weather, "month", "month_name", "season", "weekend")


def union_city_weather(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-city weather tables by column name and add calendar columns."""
    return with_calendar(
        conform_to_schema(union_tagged(tables, "city"), WEATHER_SCHEMA)
    )


def clean_weather(weather: DataFrame) -> DataFrame:
    """Drop sparse measures, null out non-finite values and fill missing precipitation with 0."""
    return non_finite_to_null(weather.drop(*SPARSE_MEASURES)).fillna(0.0, ["prcp"])


def daily_sales(
    weather: DataFrame,
    populations: Mapping[str, int] = POPULATIONS,
    weekend_weights: Mapping[str, float] = WEEKEND_WEIGHTS,
    season_weights: Mapping[str, float] = SEASON_WEIGHTS,
) -> DataFrame:
    """Add calendar columns, ``estimated_population`` and estimated ``daily_sales`` to weather data.

    Sales are the population in thousands times both weights, plus mean temperature and
    precipitation. Rows with a missing population or temperature are kept, with null sales.
    """
    df = with_calendar(clean_weather(weather))
    df = df.withColumn(
        "estimated_population", lookup("city", populations).cast("bigint")
    )
    weights = [lookup("weekend", weekend_weights), lookup("season", season_weights)]
    sales = weighted_measure(
        F.col("estimated_population") / 1000, weights, ["tavg", "prcp"]
    )
    return df.withColumn(TARGET, sales).drop("weekend")


def merge_sales_with_weather(weather: DataFrame, output: str) -> DataFrame:
    """Write daily sales to the ``extract`` CSV, and sales joined with weather to ``merged``.

    The join key is station and date; joining on date alone would match rows across cities.
    """
    extract = daily_sales(weather).select(*KEY, "city", TARGET)
    sales = write_csv(extract, join_path(output, "extract"))
    return write_csv(
        merge_on(sales, clean_weather(weather), KEY), join_path(output, "merged")
    )


def prepare_model_inputs(
    sales: DataFrame, by_city: bool = True
) -> tuple[DataFrame, list[str]]:
    """Return the complete rows of :func:`daily_sales` with numeric features, and the feature names.

    If ``by_city`` is true, city is one-hot encoded and season is ordinal-encoded. Otherwise,
    population is used instead of city and season is one-hot encoded.
    """
    df = filter_finite_rows(sales, [*MEASURES, "estimated_population", TARGET])
    df = _with_calendar_columns(df, "year", "day_of_year")
    if by_city:
        df = df.withColumn("season", lookup("season", SEASON_NUMBERS))
        df, indicator_cols = one_hot(df, ["city"], drop_first=True)
        return df, [
            *MEASURES,
            "month",
            "season",
            "year",
            "day_of_year",
            *indicator_cols["city"],
        ]
    season_cols = {
        f"season_{name}": indicator(F.col("season") == name) for name in ONE_HOT_SEASONS
    }
    features = [
        *MEASURES,
        "estimated_population",
        "month",
        "year",
        "day_of_year",
        *season_cols,
    ]
    return df.withColumns(season_cols), features


def fit_population_pca(sales: DataFrame) -> Components:
    """Fit PCA on the population-based model features, excluding the sales target."""
    return principal_components(
        compute_moments(*prepare_model_inputs(sales, by_city=False))
    )


def fit_city_pca(sales: DataFrame) -> Components:
    """Fit PCA on the city-based model features plus population."""
    df, features = prepare_model_inputs(sales)
    return principal_components(
        compute_moments(df, [*features, "estimated_population"])
    )


def sales_by_city(sales: DataFrame) -> DataFrame:
    """Return each city's count of ``days`` with known sales and its min, mean and max sales."""
    return (
        filter_finite_rows(sales, [TARGET])
        .groupBy("city")
        .agg(
            F.count("*").alias("days"),
            F.min(TARGET).alias("min_sales"),
            F.avg(TARGET).alias("mean_sales"),
            F.max(TARGET).alias("max_sales"),
        )
    )


def run_city_exploration(
    spark: SparkSession, source: str, output: str, line_breaks: bool = True
) -> DataFrame:
    """Write sales statistics and PCA results to the CSV directories ``cities`` and ``components``.

    Returns both in long format: one ``amount`` per ``measure`` and ``member`` (a city or component
    number). Components that are redundant due to collinearity have a variance ratio of exactly 0.
    """
    require_no_overlap(spark, output, source)
    with cached(read_csv_by_name(spark, source, SALES_SCHEMA, line_breaks)) as sales:
        components = (
            fit_city_pca(sales)
            .variance_table(spark)
            .selectExpr(
                "component",
                f"if(explained_ratio >= {_FLOAT_TOLERANCE}, explained_ratio, 0) AS explained_ratio",
            )
        )
        tables = {"cities": sales_by_city(sales), "components": components}
        written_tables = write_outputs(spark, output, tables)

    def to_long_format(table: DataFrame) -> DataFrame:
        id_col, *measure_cols = table.columns
        return stack_columns(table, measure_cols, "double", keep=[id_col]).selectExpr(
            "column_name AS measure", f"string({id_col}) AS member", "value AS amount"
        )

    return union_all([to_long_format(table) for table in written_tables.values()])


def run_weather_stack(
    spark: SparkSession,
    cities: Mapping[str, str],
    output: str,
    line_breaks: bool = True,
) -> DataFrame:
    """Union the per-city weather CSVs into one CSV with month, season and weekend columns."""
    require_no_overlap(spark, output, *cities.values())
    if not cities:
        return write_csv(
            with_calendar(create_small_dataframe(spark, [], WEATHER_SCHEMA)), output
        )

    def read_weather(path: str) -> DataFrame:
        return read_csv_by_name(
            spark, path, WEATHER_SCHEMA, line_breaks, allow_missing=True
        )

    tables = run_concurrently(
        spark, [partial(read_weather, path) for path in cities.values()]
    )
    return write_csv(union_city_weather(dict(zip(cities, tables))), output)


def run_daily_sales(
    spark: SparkSession,
    source: str,
    output: str,
    populations: Mapping[str, int] = POPULATIONS,
    weekend_weights: Mapping[str, float] = WEEKEND_WEIGHTS,
    season_weights: Mapping[str, float] = SEASON_WEIGHTS,
    line_breaks: bool = True,
) -> DataFrame:
    """Build the sales dataset from a weather CSV and write it as CSV, dropping unused columns."""
    require_no_overlap(spark, output, source)
    weather = read_csv_by_name(spark, source, CLEAN_WEATHER_SCHEMA, line_breaks)
    sales = daily_sales(weather, populations, weekend_weights, season_weights)
    return write_csv(conform_to_schema(sales, SALES_SCHEMA), output)


def _build_fit_tables(
    spark: SparkSession, fits: Mapping[str, LinearFit]
) -> dict[str, DataFrame]:
    summaries = {name: fit.summary_table(spark) for name, fit in fits.items()}
    coefficients = {name: fit.coefficient_table(spark) for name, fit in fits.items()}
    return {
        "summaries": union_tagged(summaries, "fit"),
        "coefficients": union_tagged(coefficients, "fit"),
    }


def run_sales_model(
    spark: SparkSession,
    source: str,
    output: str,
    by_city: bool = True,
    test_share: float = 0.2,
    seed: int = 42,
    line_breaks: bool = True,
) -> DataFrame:
    """Fit a least-squares sales model with backward feature elimination by AIC.

    Writes the CSV directories ``trace``, ``summaries`` and ``coefficients``; the last two cover
    both the full and selected models. Returns the selected terms with the train and test MSE.
    """
    require_no_overlap(spark, output, source)
    with cached(read_csv_by_name(spark, source, SALES_SCHEMA, line_breaks)) as sales:
        df, features = prepare_model_inputs(sales, by_city)
        splits = get_train_test_sets(train_test_split(df, KEY, test_share, seed))
        moments = compute_moments(splits[TRAIN], [*features, TARGET])
        selected_fit, steps = select_linear(moments, TARGET, features, "backward")
        _, mse_test = mean_squared_error(splits[TEST], selected_fit.model, TARGET)

    fits = {"full": solve_linear(moments, TARGET, features), "selected": selected_fit}
    write_outputs(
        spark,
        output,
        {"trace": trace_table(spark, steps), **_build_fit_tables(spark, fits)},
    )
    return create_small_dataframe(
        spark,
        [
            (*term, selected_fit.mse, mse_test)
            for term in selected_fit.model.terms.items()
        ],
        "term string, coefficient double, mse_train double, mse_test double",
    )

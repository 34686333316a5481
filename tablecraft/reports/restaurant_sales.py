"""Queries over daily weather observations and the restaurant sales estimated from them."""

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators.distributions import bivariate_grid
from tablecraft.plans import restaurant_sales
from tablecraft.sources.scratch import generate_scratch_path
from tablecraft.sources.tables import read_table


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_weather", restaurant_sales.WEATHER_SCHEMA)


SALES_CTE = """
WITH dated AS (
    SELECT *, month(obs_date)::INT AS month, monthname(obs_date) AS month_name,
           CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month <= 5 THEN 'Spring'
                WHEN month <= 8 THEN 'Summer' ELSE 'Autumn' END AS season,
           if(isodow(obs_date) >= 6, 'Yes', 'No') AS weekend
    FROM daily_weather
), usable AS (
    SELECT * EXCLUDE (snow, wdir, wpgt, tsun) REPLACE (
        if(isfinite(tavg), tavg, NULL) AS tavg, if(isfinite(tmin), tmin, NULL) AS tmin,
        if(isfinite(tmax), tmax, NULL) AS tmax, if(isfinite(prcp), prcp, 0) AS prcp,
        if(isfinite(wspd), wspd, NULL) AS wspd, if(isfinite(pres), pres, NULL) AS pres
    )
    FROM dated
), populations(city, estimated_population) AS (
    VALUES ('Velmouth', 742386::BIGINT), ('Orrwick', 268412), ('Taskford', 214958),
           ('Brunmere', 181274), ('Kelvhaven', 143862), ('Myrstead', 120548), ('Dovbridge', 99126),
           ('Iskport', 84734), ('Hulvale', 67218), ('Zelcombe', 49652)
), sales AS (
    SELECT * EXCLUDE weekend,
           round_even(100 * (
               estimated_population / 1000 * if(weekend = 'Yes', 2, 1)
               * CASE season WHEN 'Winter' THEN 2 WHEN 'Spring' THEN 3
                             WHEN 'Summer' THEN 5 ELSE 4 END
               + tavg + prcp
           ), 0) / 100 AS daily_sales
    FROM usable LEFT JOIN populations USING (city)
)
"""


def sales_weather_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join a CSV extract of daily sales to the weather data, suffixing duplicate column names."""
    output = output or generate_scratch_path(spark, "sales")
    return restaurant_sales.merge_sales_with_weather(
        read_weather(spark, data_dir), output
    )


SALES_WEATHER_MERGE_SQL = f"""{SALES_CTE}
SELECT station_id, obs_date, s.city AS city_x, s.daily_sales, w.city AS city_y,
       w.tavg, w.tmin, w.tmax, w.prcp, w.wspd, w.pres
FROM sales s JOIN usable w USING (station_id, obs_date)
"""


def sales_feature_grids(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute 2D histograms of daily sales against each feature, with counts and means per bin."""
    sales_df = restaurant_sales.daily_sales(read_weather(spark, data_dir))
    model_input_df, feature_cols = restaurant_sales.prepare_model_inputs(
        sales_df, by_city=False
    )
    return bivariate_grid(
        model_input_df, feature_cols, restaurant_sales.TARGET, bins=bins
    ).toDF("feature", "feature_bin", "sales_bin", "days", "mean_feature", "mean_sales")


def sales_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance of each principal component of the sales model's features."""
    sales_df = restaurant_sales.daily_sales(read_weather(spark, data_dir))
    return (
        restaurant_sales.fit_population_pca(sales_df)
        .variance_table(spark)
        .drop("cumulative_ratio")
    )


def sales_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PCA scores of the sales model's features for each complete station-day record."""
    sales_df = restaurant_sales.daily_sales(read_weather(spark, data_dir))
    model_input_df, _ = restaurant_sales.prepare_model_inputs(sales_df, by_city=False)
    pca_model = restaurant_sales.fit_population_pca(sales_df)
    return pca_model.scores(model_input_df).select(
        *restaurant_sales.KEY, *pca_model.names
    )

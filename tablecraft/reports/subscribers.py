"""Queries over telecom subscribers: dashboard sheets, distributions and hypothesis tests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.numbers import fixed_width_bin
from tablecraft.operators.distributions import bivariate_grid, kernel_density
from tablecraft.operators.joins import union_tagged
from tablecraft.operators.profile import describe_categorical, value_counts
from tablecraft.operators.reshape import crosstab, sparse_sums
from tablecraft.operators.significance import (
    chi_square_test,
    round_p_values,
    welch_t_test,
)
from tablecraft.plans import churn
from tablecraft.plans.exploration import run_exploration
from tablecraft.session import run_concurrently
from tablecraft.sources.scratch import cut_lineage, generate_scratch_path
from tablecraft.sources.tables import read_table, table_path

# The width, in years, of the dashboard's age bins.
AGE_BIN_WIDTH = 4.91

# Default filter selections for the cross-filtered dashboard.
DEFAULT_SELECTIONS = {
    "state_name": ["Velamark", "Orramark"],
    "marital": ["Married", "Divorced"],
    "contract": ["Month-to-month"],
}


def read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telecom_subscribers", churn.SUBSCRIBER_SCHEMA)


# Requires a preceding ``selected`` CTE that flags whether each subscriber matches each of the
# four filters.
SHEETS_FROM_SELECTED = """, usable AS (
    SELECT * REPLACE (
        if(isfinite(income), income, NULL) AS income, if(isfinite(tenure), tenure, NULL) AS tenure,
        if(isfinite(monthly_charge), monthly_charge, NULL) AS monthly_charge,
        if(isfinite(outage_sec_perweek), outage_sec_perweek, NULL) AS outage_sec_perweek
    )
    FROM selected
), sheets(sheet, member, retained, measures, amounts) AS (
    SELECT 'revenue', contract, churn = 'No', ['monthly_charge'], [sum(monthly_charge)]
    FROM usable WHERE by_churn AND by_state AND by_marital GROUP BY 2, 3
    UNION ALL
    SELECT 'states', state_name, NULL, ['churn'], [count(churn)]
    FROM usable WHERE by_churn AND by_marital AND by_term GROUP BY 2
    UNION ALL
    SELECT 'marital', marital, NULL, ['population'], [sum(population)]
    FROM usable WHERE by_churn AND by_state AND by_term GROUP BY 2
    UNION ALL
    SELECT 'profile', churn, NULL, ['income', 'monthly_charge', 'age'],
           [avg(income), avg(monthly_charge), avg(age)]
    FROM usable WHERE by_state AND by_marital AND by_term GROUP BY 2
    UNION ALL
    SELECT 'satisfaction', NULL, NULL, ['item' || n FOR n IN range(1, 9)],
           [avg(item1), avg(item2), avg(item3), avg(item4),
            avg(item5), avg(item6), avg(item7), avg(item8)]
    FROM usable WHERE by_churn AND by_state AND by_marital AND by_term
    UNION ALL
    SELECT 'reliability', NULL, NULL,
           ['yearly_equip_failure', 'outage_sec_perweek', 'tenure', 'contacts'],
           [avg(yearly_equip_failure), avg(outage_sec_perweek), avg(tenure), sum(contacts)]
    FROM usable WHERE by_churn AND by_state AND by_marital AND by_term
)
SELECT sheet, member, retained, unnest(measures) AS measure, unnest(amounts) AS amount FROM sheets
"""


def churn_cross_filter(
    spark: SparkSession,
    data_dir: str,
    selections: churn.Selections = DEFAULT_SELECTIONS,
) -> DataFrame:
    """Cross-filter the churn dashboard, applying each selection to all sheets except its source."""
    extract_df = cut_lineage(churn.build_extract(read_subscribers(spark, data_dir)))
    return churn.cross_filter(extract_df, selections)


CHURN_CROSS_FILTER_SQL = f"""
WITH selected AS (
    SELECT *, true AS by_churn, state_name IN ('Velamark', 'Orramark') AS by_state,
           marital IN ('Married', 'Divorced') AS by_marital, contract = 'Month-to-month' AS by_term
    FROM telecom_subscribers
){SHEETS_FROM_SELECTED}"""


def churn_profile(
    spark: SparkSession, data_dir: str, income_range: tuple[float, float] | None = None
) -> DataFrame:
    """Return mean income, charge and age by churn status, optionally filtered by mean income."""
    profile_df = churn.build_sheet_table(
        churn.build_extract(read_subscribers(spark, data_dir)), "profile"
    )
    return (
        profile_df.filter(F.col("income_mean").between(*income_range))
        if income_range
        else profile_df
    )


CHURN_PROFILE_SQL = """
SELECT churn, avg(income) FILTER (isfinite(income)) AS income_mean,
       avg(monthly_charge) FILTER (isfinite(monthly_charge)) AS monthly_charge_mean,
       avg(age) AS age_mean
FROM telecom_subscribers
GROUP BY ALL
"""


def service_bundle_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean monthly charge per service bundle, for charges in the dashboard's range."""
    return churn.service_bundle_matrix(read_subscribers(spark, data_dir))


SERVICE_BUNDLE_MATRIX_SQL = """
SELECT internet_service, multiple_lines, streaming_tv, streaming_movies, tablet, phone,
       avg(monthly_charge) AS mean_charge
FROM telecom_subscribers
WHERE monthly_charge BETWEEN 79.97886 AND 290.160419
GROUP BY ALL
"""


def population_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum subscribers' local population by state and retention status."""
    return churn.population_by_state(read_subscribers(spark, data_dir))


POPULATION_BY_STATE_SQL = """
SELECT state_name, churn = 'No' AS retained, sum(population)::BIGINT AS total_population
FROM telecom_subscribers
GROUP BY ALL
"""


def subscriber_age_bins(
    spark: SparkSession, data_dir: str, width: float = AGE_BIN_WIDTH
) -> DataFrame:
    """Count subscribers per fixed-width age bin, with a separate bin for null ages."""
    bin_index = fixed_width_bin("age", width).cast("int")
    bin_cols = (bin_index.alias("bin_index"), (bin_index * width).alias("bin_start"))
    binned_df = read_subscribers(spark, data_dir).select(*bin_cols)
    return value_counts(binned_df, binned_df.columns, "subscribers")


SUBSCRIBER_AGE_BINS_SQL = """
SELECT bin_index, bin_index * 4.91::DOUBLE AS bin_start, count(*) AS subscribers
FROM (SELECT floor(age / 4.91::DOUBLE)::INT AS bin_index FROM telecom_subscribers)
GROUP BY ALL
"""


def state_gender_crosstab(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-tabulate subscribers by state and gender, including zero counts and marginal totals.

    Also write the counts to CSV in wide format.
    """
    counts_df = crosstab(
        read_subscribers(spark, data_dir), "state_name", "gender"
    ).drop("grand_total")
    counts_df = counts_df.toDF(
        "state_name", "gender", "subscribers", "state_total", "gender_total"
    )
    pivot = sparse_sums(counts_df, "state_name", "gender", "subscribers")
    pivot.write_csv(
        output or generate_scratch_path(spark, "crosstab"), "state_name", pivot.listed()
    )
    return counts_df


STATE_GENDER_CROSSTAB_SQL = """
WITH counts AS (
    SELECT state_name, gender, count(*) AS n
    FROM telecom_subscribers
    WHERE state_name IS NOT NULL AND gender IS NOT NULL
    GROUP BY ALL
), grid AS (
    FROM (SELECT state_name, sum(n)::BIGINT AS state_total FROM counts GROUP BY ALL),
         (SELECT gender, sum(n)::BIGINT AS gender_total FROM counts GROUP BY ALL)
)
SELECT state_name, gender, coalesce(n, 0) AS subscribers, state_total, gender_total
FROM grid LEFT JOIN counts USING (state_name, gender)
"""


def subscriber_describe_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count, distinct count, mode and mode frequency of each string column."""
    subscribers_df = read_subscribers(spark, data_dir)
    string_cols = [
        name for name, data_type in subscribers_df.dtypes if data_type == "string"
    ]
    return describe_categorical(subscribers_df, string_cols)


SUBSCRIBER_DESCRIBE_CATEGORIES_SQL = """
WITH counts AS (
    SELECT column_name, value, count(value) AS n
    FROM telecom_subscribers UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        state_name, area, marital, gender, churn, contract, internet_service, tablet, phone,
        multiple_lines, streaming_tv, streaming_movies
    ))
    GROUP BY ALL
)
SELECT column_name, sum(n)::BIGINT AS n_values, count(value) AS n_distinct,
       first(value ORDER BY n DESC, value) AS top_value, nullif(max(n), 0) AS top_count
FROM counts
GROUP BY ALL
"""


def charge_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate of monthly charges."""
    density_df = kernel_density(read_subscribers(spark, data_dir), ["monthly_charge"])
    return density_df.drop("column_name").withColumnRenamed("value", "charge")


CHARGE_DENSITY_SQL = """
WITH charges AS (
    SELECT monthly_charge AS v FROM telecom_subscribers WHERE isfinite(monthly_charge)
), shape AS (
    SELECT min(v) AS low, max(v) AS high, stddev_samp(v) * pow(count(*), -0.2) AS h FROM charges
), points AS (
    SELECT i::INT AS point_index, low + i * (high - low) / 199 AS charge, h
    FROM shape, range(200) steps(i)
    WHERE high > low
)
SELECT point_index, charge, avg(exp(-pow((charge - v) / h, 2) / 2) / h) / sqrt(2 * pi()) AS density
FROM points, charges
GROUP BY ALL
"""


def age_charge_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of age and monthly charge by gender, with counts and means per bin."""
    grid_df = bivariate_grid(
        read_subscribers(spark, data_dir), ["age"], "monthly_charge", ["gender"]
    )
    return grid_df.drop("column_name").toDF(
        "gender", "age_bin", "charge_bin", "subscribers", "mean_age", "mean_charge"
    )


AGE_CHARGE_GRID_SQL = """
WITH points AS (
    SELECT gender, age::DOUBLE AS x, monthly_charge AS y
    FROM telecom_subscribers
    WHERE age IS NOT NULL AND isfinite(monthly_charge)
), placed AS (
    SELECT *, (x - min(x) OVER ()) * 20 / nullif(max(x) OVER () - min(x) OVER (), 0) AS x_place,
           (y - min(y) OVER ()) * 20 / nullif(max(y) OVER () - min(y) OVER (), 0) AS y_place
    FROM points
)
SELECT gender, least(floor(coalesce(x_place, 0)), 19)::INT AS age_bin,
       least(floor(coalesce(y_place, 0)), 19)::INT AS charge_bin,
       count(*) AS subscribers, avg(x) AS mean_age, avg(y) AS mean_charge
FROM placed
GROUP BY ALL
"""


def charge_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean monthly charges of churned and retained subscribers using Welch's t-test."""
    result_df = welch_t_test(
        read_subscribers(spark, data_dir), "monthly_charge", "churn", "Yes", "No"
    )
    rename_map = {
        "n_first": "n_yes",
        "n_second": "n_no",
        "mean_first": "mean_yes",
        "mean_second": "mean_no",
    }
    return round_p_values(result_df, "p_value").withColumnsRenamed(rename_map)


def category_chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-cell chi-square test results for contract vs. area and churn vs. tablet."""
    subscribers_df = read_subscribers(spark, data_dir)
    pairs = [("contract", "area"), ("churn", "tablet")]
    results = run_concurrently(
        spark, [partial(chi_square_test, subscribers_df, *pair) for pair in pairs]
    )
    results_by_name = dict(zip(map("_".join, pairs), results))
    return round_p_values(union_tagged(results_by_name, "test_name"), "p_value")


def exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop incomplete subscriber records, write distributions and report two hypothesis tests."""
    output = output or generate_scratch_path(spark, "exploration")
    result_df = run_exploration(
        spark, table_path(data_dir, "telecom_subscribers"), output
    )
    return round_p_values(result_df, "welch_p", "chi_square_p")

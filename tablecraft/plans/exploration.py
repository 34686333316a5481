"""Exploratory analysis of customer charges: completeness, distributions and hypothesis tests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.cleaning import all_finite, floating_columns, is_incomplete
from tablecraft.operators.distributions import bivariate_grid, histogram, kernel_density
from tablecraft.operators.profile import subset_profiles, value_counts
from tablecraft.operators.significance import chi_square_test, welch_t_test
from tablecraft.plans.churn import SUBSCRIBER_SCHEMA
from tablecraft.sources.folders import require_no_overlap
from tablecraft.sources.outputs import Output, write_outputs
from tablecraft.sources.scratch import cached
from tablecraft.sources.tables import create_small_dataframe

AGE_BINS = 5
ANALYSED_COLUMNS = ["age", "monthly_charge", "gender", "area", "contract", "churn"]

FINDINGS_SCHEMA = """
    rows_read bigint, rows_kept bigint, welch_t double, welch_p double,
    chi_square double, chi_square_p double
"""


def _build_analyses(df: DataFrame) -> dict[str, Output]:
    return {
        "charge_histogram": partial(histogram, df, ["monthly_charge"]),
        "age_histogram": partial(histogram, df, ["age"], AGE_BINS),
        "term_by_area_test": partial(chi_square_test, df, "contract", "area"),
        "charge_by_churn_test": partial(
            welch_t_test, df, "monthly_charge", "churn", "Yes", "No"
        ),
        "densities": partial(kernel_density, df, ["age", "monthly_charge"]),
        "age_charge_grid": partial(
            bivariate_grid, df, ["age"], "monthly_charge", ["gender"]
        ),
        "gender_counts": value_counts(df, ["gender"]),
        "area_counts": value_counts(df, ["area"]),
        "gender_area_counts": value_counts(df, ["gender", "area"]),
    }


def run_exploration(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Profile the complete rows of a Parquet subscriber table and run two hypothesis tests.

    Welch's t-test compares the monthly charges of churned and retained subscribers, and a
    chi-square test checks whether contract term depends on area. Each supporting table is written
    to a CSV directory under ``output``.

    Returns one summary row, with nulls for any test that is undefined for the data. If there is
    only one contract term or area, the two are treated as independent, with a statistic of 0.
    """
    require_no_overlap(spark, output, source)
    subscribers_df = spark.read.schema(SUBSCRIBER_SCHEMA).parquet(source)
    is_complete = ~is_incomplete(subscribers_df) & all_finite(
        floating_columns(subscribers_df)
    )
    profiles_df = subset_profiles(
        subscribers_df, {"before": F.lit(True), "after": is_complete}
    )
    with cached(
        subscribers_df.filter(is_complete).select(*ANALYSED_COLUMNS)
    ) as complete_df:
        results = write_outputs(
            spark, output, {"profiles": profiles_df, **_build_analyses(complete_df)}
        )

    row_counts = dict(results["profiles"].select("subset", "row_count").collect())
    welch = results["charge_by_churn_test"].first()
    chi_square = results["term_by_area_test"].first()
    chi_square_stats = (
        (chi_square.statistic, chi_square.p_value) if chi_square else (None, None)
    )
    row = (
        row_counts["before"],
        row_counts["after"],
        welch.t_value,
        welch.p_value,
        *chi_square_stats,
    )
    return create_small_dataframe(spark, [row], FINDINGS_SCHEMA)

"""Queries over business financial filings."""

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators.distributions import bivariate_grid
from tablecraft.plans import finance
from tablecraft.sources.scratch import cut_lineage, generate_scratch_path
from tablecraft.sources.tables import read_table, table_path


def _read_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    filings = read_table(spark, data_dir, "business_finance", finance.FINANCE_SCHEMA)
    return finance.deduplicate_filings(filings)


BUSINESSES_CTE = """
WITH filings AS (
    SELECT DISTINCT business_id, business_state,
           if(isfinite(total_long_term_debt), total_long_term_debt, NULL) AS total_long_term_debt,
           if(isfinite(total_revenue), total_revenue, NULL) AS total_revenue,
           if(isfinite(debt_to_equity), debt_to_equity, NULL) AS debt_to_equity
    FROM business_finance
), businesses AS (
    SELECT *, if(total_revenue = 0, 0, total_long_term_debt / total_revenue) AS debt_to_income,
           coalesce(debt_to_equity < 0, false) AS negative_equity
    FROM filings
)
"""


def financial_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return deduplicated businesses with debt ratios.

    Also writes the negative-equity and state statistics reports to ``output``.
    """
    output = output or generate_scratch_path(spark, "finance")
    return finance.run_financial_report(
        spark, table_path(data_dir, "business_finance"), output
    )


FINANCIAL_REPORT_SQL = f"{BUSINESSES_CTE} SELECT * FROM businesses"


def finance_state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median, minimum and maximum of each financial metric per state."""
    return finance.state_statistics(cut_lineage(_read_businesses(spark, data_dir)))


FINANCE_STATE_STATS_SQL = f"""{BUSINESSES_CTE}
SELECT business_state,
       avg(total_long_term_debt) AS total_long_term_debt_mean,
       median(total_long_term_debt) AS total_long_term_debt_median,
       min(total_long_term_debt) AS total_long_term_debt_min,
       max(total_long_term_debt) AS total_long_term_debt_max,
       avg(total_revenue) AS total_revenue_mean, median(total_revenue) AS total_revenue_median,
       min(total_revenue) AS total_revenue_min, max(total_revenue) AS total_revenue_max,
       avg(debt_to_equity) AS debt_to_equity_mean, median(debt_to_equity) AS debt_to_equity_median,
       min(debt_to_equity) AS debt_to_equity_min, max(debt_to_equity) AS debt_to_equity_max
FROM businesses
WHERE business_state IS NOT NULL
GROUP BY ALL
"""


def finance_state_leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by mean debt-to-equity and mean debt-to-income, including business counts."""
    return finance.rank_states_by_leverage(_read_businesses(spark, data_dir))


FINANCE_STATE_LEVERAGE_SQL = f"""{BUSINESSES_CTE}, states AS (
    SELECT business_state, count(business_id) AS business_count,
           avg(debt_to_equity) AS mean_debt_to_equity, avg(debt_to_income) AS mean_debt_to_income
    FROM businesses
    WHERE business_state IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (row_number() OVER (ORDER BY mean_debt_to_equity DESC, business_state))::INT AS equity_rank,
       (row_number() OVER (ORDER BY mean_debt_to_income DESC, business_state))::INT AS income_rank
FROM states
"""


def approx_state_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and quartiles of each financial metric per state."""
    return finance.approx_state_quartiles(_read_businesses(spark, data_dir))


def debt_revenue_grid(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Build a 2D histogram of revenue against long-term debt to show whether they correlate."""
    businesses = cut_lineage(_read_businesses(spark, data_dir))
    grid = bivariate_grid(
        businesses, ["total_long_term_debt"], "total_revenue", bins=bins
    )
    return grid.drop("column_name").toDF(
        "debt_bin", "revenue_bin", "businesses", "mean_debt", "mean_revenue"
    )

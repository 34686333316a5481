"""Business debt ratios and summary statistics by state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.numbers import safe_divide
from tablecraft.operators.cleaning import drop_missing, non_finite_to_null
from tablecraft.operators.ordering import number_rows
from tablecraft.operators.profile import approx_quartiles, group_stats
from tablecraft.sources.folders import require_no_overlap, join_path
from tablecraft.sources.outputs import write_outputs
from tablecraft.sources.tables import write_parquet

FINANCE_SCHEMA = """
    business_id bigint, business_state string,
    total_long_term_debt double, total_revenue double, debt_to_equity double
"""

STATE_COLUMN = "business_state"
METRIC_COLUMNS = ["total_long_term_debt", "total_revenue", "debt_to_equity"]


def deduplicate_filings(filings: DataFrame) -> DataFrame:
    """Replace non-finite values with null and drop duplicate rows. IDs may still repeat."""
    return non_finite_to_null(filings).distinct()


def with_ratios(businesses: DataFrame) -> DataFrame:
    """Add ``debt_to_income`` (0 when there is no revenue) and the ``negative_equity`` flag."""
    return businesses.withColumns(
        {
            "debt_to_income": safe_divide("total_long_term_debt", "total_revenue"),
            "negative_equity": (F.col("debt_to_equity") < 0).eqNullSafe(True),
        }
    )


def state_statistics(businesses: DataFrame) -> DataFrame:
    """Compute each metric's mean, exact median, min and max by state. Scans the input twice."""
    return group_stats(
        drop_missing(businesses, [STATE_COLUMN]), [STATE_COLUMN], METRIC_COLUMNS
    )


def approx_state_quartiles(businesses: DataFrame) -> DataFrame:
    """Compute approximate quartiles by state and metric (``figure``) in a single scan."""
    quartiles_df = approx_quartiles(
        drop_missing(businesses, [STATE_COLUMN]), [STATE_COLUMN], METRIC_COLUMNS
    )
    return quartiles_df.withColumnRenamed("column_name", "figure")


def rank_states_by_leverage(businesses: DataFrame) -> DataFrame:
    """Rank states separately by mean debt-to-equity and debt-to-income, with 1 as the highest."""
    states_df = (
        with_ratios(drop_missing(businesses, [STATE_COLUMN]))
        .groupBy(STATE_COLUMN)
        .agg(
            F.count("business_id").alias("business_count"),
            F.avg("debt_to_equity").alias("mean_debt_to_equity"),
            F.avg("debt_to_income").alias("mean_debt_to_income"),
        )
    )
    rank_metrics = {
        "equity_rank": "mean_debt_to_equity",
        "income_rank": "mean_debt_to_income",
    }
    for rank_col, metric_col in rank_metrics.items():
        states_df = number_rows(
            states_df, [F.desc_nulls_last(metric_col), F.asc(STATE_COLUMN)], rank_col
        )
        states_df = states_df.withColumn(rank_col, F.col(rank_col).cast("int"))
    return states_df


def run_financial_report(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Build a financial report from a Parquet table of filings.

    Overwrites the Parquet directories ``businesses``, ``negative_equity`` and ``state_statistics``
    under ``output``, and returns the ``businesses`` table.
    """
    require_no_overlap(spark, output, source)
    filings_df = spark.read.schema(FINANCE_SCHEMA).parquet(source)
    businesses_df = write_parquet(
        with_ratios(deduplicate_filings(filings_df)), join_path(output, "businesses")
    )
    side_outputs = {
        "state_statistics": partial(state_statistics, businesses_df),
        "negative_equity": businesses_df.filter("negative_equity"),
    }
    write_outputs(spark, output, side_outputs, write_parquet)
    return businesses_df

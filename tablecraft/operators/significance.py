"""Hypothesis tests. Spark aggregates the data; p-values are computed on the driver."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import column
from tablecraft.functions.tails import chi_square_tail, t_two_sided
from tablecraft.operators.cleaning import filter_finite_rows
from tablecraft.operators.reshape import crosstab
from tablecraft.sources.tables import create_small_dataframe

WELCH_SCHEMA = """
    n_first bigint, n_second bigint, mean_first double, mean_second double,
    t_value double, degrees_of_freedom double, p_value double
"""

P_VALUE_DECIMALS = 5


def round_p_values(df: DataFrame, *columns: str) -> DataFrame:
    """Round p-values to the precision used in reports."""
    return df.withColumns(
        {name: F.round(column(name), P_VALUE_DECIMALS) for name in columns}
    )


def welch_t_test(
    df: DataFrame, value: str, group: str, first: object, second: object
) -> DataFrame:
    """Run Welch's two-sided t-test on the difference in mean ``value``, ``first`` minus ``second``.

    Returns one row. ``t_value``, ``degrees_of_freedom`` and ``p_value`` are null if either group
    has fewer than two values or both have zero variance.
    """
    valid_df = filter_finite_rows(df, [value]).filter(column(group).isin(first, second))
    samples = [
        F.when(column(group) == label, column(value)).cast("double")
        for label in (first, second)
    ]
    sizes, means, variances = valid_df.agg(
        *(F.array(*map(agg_func, samples)) for agg_func in (F.count, F.avg, F.var_samp))
    ).first()

    result = (None, None, None)
    if min(sizes) >= 2 and max(variances) > 0:
        squared_std_errors = [
            variance / size for variance, size in zip(variances, sizes)
        ]
        t_value = (means[0] - means[1]) / math.sqrt(sum(squared_std_errors))
        dof = 1 / sum(
            (se2 / sum(squared_std_errors)) ** 2 / (size - 1)
            for se2, size in zip(squared_std_errors, sizes)
        )
        result = (t_value, dof, t_two_sided(t_value, dof))
    return create_small_dataframe(
        df.sparkSession, [(*sizes, *means, *result)], WELCH_SCHEMA
    )


def chi_square_test(df: DataFrame, row: str, across: str) -> DataFrame:
    """Run Pearson's chi-square independence test, with Yates's correction at one degree of freedom.

    Returns one row per cell, including empty cells: ``row_value``, ``column_value``, ``observed``
    and ``expected``, with ``statistic``, ``degrees_of_freedom`` and ``p_value`` repeated on each.
    """
    expected = (
        F.col("row_total").cast("double") * F.col("column_total") / F.col("grand_total")
    )
    cells = crosstab(df, row, across).select(
        "row_value", "column_value", "observed", expected.alias("expected")
    )

    def compute_chi_square(correction: float):
        deviation = F.greatest(
            F.abs(F.col("observed") - F.col("expected")) - correction, F.lit(0.0)
        )
        return F.sum(deviation * deviation / F.col("expected"))

    num_cells, num_columns, uncorrected, corrected = cells.agg(
        F.count("*"),
        F.count_distinct("column_value"),
        compute_chi_square(0.0),
        compute_chi_square(0.5),
    ).first()
    dof = (num_cells // num_columns - 1) * (num_columns - 1) if num_cells else 0
    statistic = {0: 0.0, 1: corrected}.get(dof, uncorrected)
    return cells.withColumns(
        {
            "statistic": F.lit(statistic),
            "degrees_of_freedom": F.lit(dof),
            "p_value": F.lit(chi_square_tail(statistic, dof)),
        }
    )

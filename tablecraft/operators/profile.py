"""Table profiling: shape, duplicates, missing values, value domains and summary statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import column, quoted
from tablecraft.functions.numbers import is_finite
from tablecraft.operators.cleaning import floating_columns, nan_to_null
from tablecraft.operators.joins import union_all, union_tagged
from tablecraft.operators.quantiles import QUARTILES, summarize
from tablecraft.operators.reshape import stack_columns
from tablecraft.sources.tables import from_values

GROUP_STATISTICS = ("mean", "median", "min", "max")


def row_counts(
    dfs: Mapping[str, DataFrame], tag_col: str, count_col: str = "row_count"
) -> DataFrame:
    """Count the rows in each named DataFrame."""
    return union_tagged(
        {name: df.agg(F.count("*").alias(count_col)) for name, df in dfs.items()},
        tag_col,
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], count_col: str = "row_count"
) -> DataFrame:
    """Count the rows for each combination of values, including nulls."""
    return df.groupBy(*map(column, columns)).agg(F.count("*").alias(count_col))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``copies``."""
    return value_counts(df, keys, "copies").filter(F.col("copies") > 1)


def top_k_by_count(
    df: DataFrame, value_col: str, k: int, count_col: str = "row_count"
) -> DataFrame:
    """Return the ``k`` most frequent non-null values, breaking ties by lowest value."""
    counts = value_counts(
        df.filter(column(value_col).isNotNull()), [value_col], count_col
    )
    return counts.orderBy(column(count_col).desc(), column(value_col)).limit(k)


def table_profile(df: DataFrame) -> DataFrame:
    """Return each column's type and missing count, plus the table's shape and duplicate count.

    NaN is treated as null. ``duplicate_rows`` excludes the first occurrence of each row.
    """
    return subset_profiles(df, {"all": F.lit(True)}).drop("subset")


def subset_profiles(df: DataFrame, subsets: Mapping[str, Column]) -> DataFrame:
    """Compute :func:`table_profile` for each named ``subset``, shuffling the input only once."""
    matching_subsets = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in subsets.items()))
    )
    distinct_rows = value_counts(nan_to_null(df), df.columns, "_copies")
    subset_rows = distinct_rows.withColumn("_subset", F.explode(matching_subsets))
    placeholder_rows = from_values(df.sparkSession, subsets, "_subset")

    null_count_exprs = (
        f"nvl(sum(if({quoted(name)} IS NULL, _copies, 0)), 0)" for name in df.columns
    )
    agg_exprs = [
        f"array({', '.join(null_count_exprs)}) AS missing",
        "nvl(sum(_copies), 0) AS row_count",
        "nvl(sum(_copies - 1), 0) AS duplicate_rows",
    ]
    totals = (
        union_all([subset_rows, placeholder_rows])
        .groupBy("_subset")
        .agg(*map(F.expr, agg_exprs))
    )
    names, types = (F.lit(list(values)) for values in zip(*df.dtypes))
    return totals.select(
        F.col("_subset").alias("subset"),
        F.inline(F.arrays_zip(names, types, "missing")).alias(
            "column_name", "data_type", "missing_count"
        ),
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        "duplicate_rows",
    )


def value_domains(df: DataFrame) -> DataFrame:
    """Return each column's distinct values with their ``row_count``. NaN is treated as null.

    Floating-point values are returned in ``number_value`` and all others in ``text_value``.
    """
    float_cols = floating_columns(df)

    def build_value_struct(name: str) -> Column:
        null = F.lit(None)
        text, number = (
            (null, column(name)) if name in float_cols else (column(name), null)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            text.cast("string").alias("text_value"),
            number.cast("double").alias("number_value"),
        )

    stacked_df = nan_to_null(df).select(
        F.inline(F.array(*map(build_value_struct, df.columns)))
    )
    return value_counts(stacked_df, stacked_df.columns)


def _stack_with_null_rows(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    """Unpivot the columns and add a null row for each, so that an empty table is still profiled."""
    placeholder_rows = from_values(df.sparkSession, columns, "column_name")
    return union_all([stack_columns(df, columns, data_type), placeholder_rows])


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize finite values per column: count, mean, sample stddev, min, max, exact quartiles."""
    summary = summarize(
        _stack_with_null_rows(df, columns, "double"), ["column_name"], "value"
    )
    return summary.select(
        "column_name",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, distinct count and mode (the lowest value if tied)."""
    stacked_df = _stack_with_null_rows(df, columns, "string")
    counts = stacked_df.groupBy("column_name", "value").agg(F.count("value").alias("n"))
    return counts.groupBy("column_name").agg(
        F.sum("n").alias("n_values"),
        F.count("value").alias("n_distinct"),
        F.min_by("value", F.struct(-F.col("n"), "value")).alias("top_value"),
        F.nullif(F.max("n"), F.lit(0)).alias("top_count"),
    )


def group_stats(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``<column>_mean``, the exact ``_median``, ``_min`` and ``_max`` for each group."""
    stacked_df = stack_columns(df, columns, "double", keep=group_cols)
    summary = summarize(
        stacked_df, [*group_cols, "column_name"], "value", {"median_value": 0.5}
    )
    agg_exprs = [
        F.max(F.when(F.col("column_name") == name, F.col(f"{statistic}_value"))).alias(
            f"{name}_{statistic}"
        )
        for name in columns
        for statistic in GROUP_STATISTICS
    ]
    return summary.groupBy(*map(column, group_cols)).agg(*agg_exprs)


def approx_quartiles(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quartiles per group and column in one scan, to within ``n / accuracy`` ranks."""
    summary = (
        stack_columns(df, columns, "double", keep=group_cols)
        .filter(is_finite("value"))
        .groupBy(*map(column, group_cols), "column_name")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("value", list(QUARTILES.values()), accuracy).alias(
                "_quartiles"
            ),
        )
    )
    quartile_exprs = {
        name: F.col("_quartiles")[index] for index, name in enumerate(QUARTILES)
    }
    return summary.withColumns(quartile_exprs).drop("_quartiles")

"""Aggregations for histograms, density curves and scatter plots.

Each operator processes multiple columns in shared scans and identifies the source column in
``column_name``. It first computes one row of statistics per column, then broadcasts those rows to
assign values to bins or grid points. Non-finite values are skipped.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.columns import column
from tablecraft.functions.numbers import equal_width_bin, is_finite
from tablecraft.operators.cleaning import filter_finite_rows
from tablecraft.operators.joins import union_all
from tablecraft.operators.profile import value_counts
from tablecraft.operators.quantiles import summarize
from tablecraft.sources.tables import create_small_dataframe

HISTOGRAM_SCHEMA = "column_name string, bin_index int, lower_edge double, upper_edge double, n_values bigint"

# Beyond this many bandwidths the Gaussian kernel is exactly 0 in double precision.
_KERNEL_CUTOFF = 39


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int | None = None
) -> DataFrame:
    """Compute an equal-width histogram for each column, including empty bins.

    The last bin includes its upper edge. If ``bins`` is omitted, the bin count is derived from each
    column's value count and exact quartiles. A constant column has one bin, and a column with no
    values has none.
    """
    spark = df.sparkSession
    values_df = _stack_finite_values(df, columns)
    quartiles = {} if bins else {"q1": 0.25, "q3": 0.75}
    specs = [
        (row.position, row.min_value, row.max_value, _bin_count(row, bins))
        for row in summarize(values_df, ["position"], "x", quartiles).collect()
    ]
    if not specs:
        return create_small_dataframe(spark, [], HISTOGRAM_SCHEMA)

    specs_df = create_small_dataframe(
        spark, specs, "position int, low double, high double, bins int"
    )
    bin_index = equal_width_bin("x", specs_df.low, specs_df.high, specs_df.bins)
    binned_df = values_df.join(F.broadcast(specs_df), "position").withColumn(
        "bin_index", bin_index
    )
    join_keys = ["position", "bin_index"]
    all_bins_df = union_all([_bin_edges(spark, *spec) for spec in specs])
    counts_df = all_bins_df.join(
        value_counts(binned_df, join_keys, "n_values"), join_keys, "left"
    )
    return _with_column_name(counts_df.fillna(0, ["n_values"]), columns)


def kernel_density(
    df: DataFrame, columns: Sequence[str], points: int = 200
) -> DataFrame:
    """Estimate Gaussian kernel densities at evenly spaced points from each column's min to max.

    The output columns are ``column_name``, ``point_index``, ``value`` and ``density``. Bandwidth
    follows Scott's rule: the sample standard deviation times ``n ** -0.2``. Each distinct value is
    evaluated once, and only at points within the kernel cutoff. A column with fewer than two
    distinct values produces no rows.
    """
    if points < 2:
        raise ValueError("a density needs at least two points")
    x, low, step, bandwidth = map(F.col, ("x", "low", "step", "bandwidth"))
    values_df = _stack_finite_values(df, columns)
    stats_df = values_df.groupBy("position").agg(
        F.count(x).alias("n"),
        F.min(x).alias("low"),
        ((F.max(x) - F.min(x)) / (points - 1)).alias("step"),
        (F.stddev(x) * F.count(x) ** -0.2).alias("bandwidth"),
    )
    params_df = _materialize_stats(stats_df.filter(step > 0))

    radius = _KERNEL_CUTOFF * bandwidth
    point_indices = F.sequence(
        F.greatest(F.floor((x - radius - low) / step), F.lit(0)).cast("int"),
        F.least(F.ceil((x + radius - low) / step), F.lit(points - 1)).cast("int"),
    )
    grid_point = low + F.col("point_index") * step
    distance = (grid_point - x) / bandwidth
    kernel_sums_df = (
        value_counts(values_df, values_df.columns, "copies")
        .join(F.broadcast(params_df), "position")
        .withColumn("point_index", F.explode(point_indices))
        .groupBy("position", "point_index")
        .agg(F.sum(F.col("copies") * F.exp(-0.5 * distance * distance)).alias("mass"))
    )
    density = F.coalesce("mass", F.lit(0.0)) / (
        F.col("n") * bandwidth * math.sqrt(2 * math.pi)
    )
    density_df = (
        params_df.withColumn(
            "point_index", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
        )
        .join(kernel_sums_df, ["position", "point_index"], "left")
        .select(
            "position",
            "point_index",
            grid_point.alias("value"),
            density.alias("density"),
        )
    )
    return _with_column_name(density_df, columns)


def bivariate_grid(
    df: DataFrame,
    columns: Sequence[str],
    y: str,
    by: Sequence[str] = (),
    bins: int = 20,
) -> DataFrame:
    """Bin ``y`` against each column on a 2D grid and return the non-empty cells for scatter plots.

    All ``by`` groups in a plot share the same grid. The output columns are ``column_name``, the
    ``by`` columns, ``x_bin``, ``y_bin``, ``row_count``, ``mean_x`` and ``mean_y``.
    """
    group_aliases = {f"group{i}": name for i, name in enumerate(by)}
    group_cols = [column(name).alias(alias) for alias, name in group_aliases.items()]
    points_df = _stack_finite_values(
        filter_finite_rows(df, [y]),
        columns,
        column(y).cast("double").alias("y"),
        *group_cols,
    )
    range_exprs = (
        "min(x) AS x_low",
        "max(x) AS x_high",
        "min(y) AS y_low",
        "max(y) AS y_high",
    )
    ranges_df = _materialize_stats(
        points_df.groupBy("position").agg(*map(F.expr, range_exprs))
    )
    cells_df = (
        points_df.join(F.broadcast(ranges_df), "position")
        .groupBy(
            "position",
            *group_aliases,
            equal_width_bin("x", ranges_df.x_low, ranges_df.x_high, bins).alias(
                "x_bin"
            ),
            equal_width_bin("y", ranges_df.y_low, ranges_df.y_high, bins).alias(
                "y_bin"
            ),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
        )
    )
    return _with_column_name(cells_df, columns).withColumnsRenamed(group_aliases)


def _stack_finite_values(
    df: DataFrame, columns: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Unpivot ``columns`` into one row per finite value ``x``, with its column's ``position``."""
    values = F.array(*(column(name).cast("double") for name in columns))
    return df.select(*extra_cols, F.posexplode(values).alias("position", "x")).filter(
        is_finite("x")
    )


def _materialize_stats(stats_df: DataFrame) -> DataFrame:
    """Materialize per-column statistics so that reusing them does not rescan the source."""
    return create_small_dataframe(
        stats_df.sparkSession, stats_df.collect(), stats_df.schema
    )


def _with_column_name(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    name_col = F.lit(list(columns))[F.col("position")].alias("column_name")
    return df.select(name_col, "*").drop("position")


def _bin_count(summary: Row, requested_bins: int | None) -> int:
    """Return the bin count, by default the larger of the Sturges and Freedman-Diaconis counts."""
    span = summary.max_value - summary.min_value
    if span == 0:
        return 1
    if requested_bins:
        return requested_bins
    n, iqr = summary.n_values, summary.q3 - summary.q1
    fd_bins = span * n ** (1 / 3) / (2 * iqr) if iqr > 0 else 0
    return math.ceil(max(math.log2(n) + 1, fd_bins))


def _bin_edges(
    spark: SparkSession, position: int, low: float, high: float, bins: int
) -> DataFrame:
    """Generate the bin edges for one column.

    Uses ``spark.range`` instead of an array because extreme outliers can require millions of bins.
    """
    return spark.range(0, bins, 1, 1 + bins // 1_000_000).select(
        F.lit(position).alias("position"),
        F.col("id").cast("int").alias("bin_index"),
        (low + F.col("id") * (high - low) / bins).alias("lower_edge"),
        (low + (F.col("id") + 1) * (high - low) / bins).alias("upper_edge"),
    )

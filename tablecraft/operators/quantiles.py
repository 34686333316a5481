"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects each group's values in one task. Here, a first scan counts values in
narrow buckets to locate each target rank, and a second scan sorts only the matching buckets. While
a bucket is still too large for one task, additional scans subdivide it.

Between scans, the state is one row per group and target rank: the range ``[low, high]`` known to
contain it, the ``size`` of that range, and the ``rank`` relative to the start of the range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import column
from tablecraft.functions.numbers import double_literal, finite_or_null
from tablecraft.sources.scratch import cut_lineage
from tablecraft.sources.tables import broadcast_if_small

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

VALUES_PER_TASK = 2_000_000

_MOMENTS = ["n_values", "mean_value", "std_value", "min_value", "max_value"]
_RANGE_AGGREGATES = ["count(value) AS size", "min(value) AS low", "max(value) AS high"]
_RANK_IN_RANGE = "rank >= 0 AND rank < size"

# Bucket IDs increase with the value, and buckets are 1.6% wide at every magnitude. The logarithm of
# the smallest double is above -750, so the sign alone separates negative and positive values.
_LOG_BUCKET_SQL = (
    "if(value = 0, 0, int(sign(value)) * int((ln(abs(value)) + 750) * 64))"
)
_SUB_BUCKET_SQL = "floor((value - low) / (high - low) * 4096)"


def summarize(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float] = QUARTILES,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute summary statistics over the finite values of each group.

    Returns ``group_cols``, ``n_values``, ``mean_value``, ``std_value`` (sample standard deviation),
    ``min_value``, ``max_value``, and one column per entry of ``quantiles``, linearly interpolated
    at position ``p * (n - 1)``. A group with no finite values has a count of 0 and null statistics.
    """
    keys = [f"key{index}" for index in range(len(group_cols))]
    values = df.select(
        *map(column, group_cols), finite_or_null(column(value_col).cast("double"))
    ).toDF(*keys, "value")
    values = values.selectExpr("*", f"{_LOG_BUCKET_SQL} AS band")
    buckets = _buckets_with_moments(values, keys)

    if quantiles:
        target_ranks = _locate_target_ranks(buckets, keys, set(quantiles.values()))
        ranks = _resolve_ranks(values, target_ranks, keys, values_per_task)
        result = ranks.groupBy(*keys, *_MOMENTS).agg(
            *map(_interpolate_quantile, quantiles.values())
        )
    else:
        result = buckets.select(*keys, *_MOMENTS).distinct()
    return result.toDF(*group_cols, *_MOMENTS, *quantiles)


def _over_clause(partition_cols: Sequence[str], frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(partition_cols) or 'true'} {frame})"


def _preceding_count_sql(partition_cols: Sequence[str]) -> str:
    return f"(sum(size) {_over_clause(partition_cols, 'ORDER BY low ROWS UNBOUNDED PRECEDING')} - size)"


def _buckets_with_moments(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each bucket's bounds and count of preceding values, plus its group's moments."""
    agg_exprs = [*_RANGE_AGGREGATES, "avg(value) AS centre", "var_pop(value) AS spread"]
    group_window = _over_clause(keys)
    sum_of_squares = (
        f"sum(size * (spread + pow(centre - mean_value, 2))) {group_window}"
    )
    return (
        values.groupBy(*keys, "band")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*",
            f"{_preceding_count_sql(keys)} AS before",
            f"sum(size) {group_window} AS n_values",
            f"try_divide(sum(size * centre) {group_window}, sum(size) {group_window}) AS mean_value",
            f"min(low) {group_window} AS min_value",
            f"max(high) {group_window} AS max_value",
        )
        .selectExpr(
            "* EXCEPT (centre, spread)",
            f"sqrt(try_divide(if(min_value = max_value, 0, {sum_of_squares}), n_values - 1)) AS std_value",
        )
    )


def _locate_target_ranks(
    buckets: DataFrame, keys: Sequence[str], probabilities: set[float]
) -> DataFrame:
    """Find the bucket of each rank (``place``) adjacent to a quantile, keeping empty groups."""
    position = "p * (n_values - 1)"
    adjacent_ranks = f"array_distinct(array(floor({position}), ceil({position})))"
    probabilities_sql = ", ".join(map(double_literal, probabilities))
    return (
        buckets.selectExpr("*", f"explode(array({probabilities_sql})) AS p")
        .selectExpr("*", f"explode({adjacent_ranks}) AS place")
        .selectExpr("* EXCEPT (before)", "place - before AS rank")
        .filter(f"{_RANK_IN_RANGE} OR n_values = 0")
    )


def _resolve_ranks(
    values: DataFrame, ranks: DataFrame, keys: Sequence[str], values_per_task: int
) -> DataFrame:
    """Narrow each rank's range to a single value."""
    while True:
        ranks = cut_lineage(ranks)
        unresolved = ranks.filter("low < high")
        max_range_size, size_in_bytes = unresolved.selectExpr(
            "max(size)", "sum(octet_length(to_json(struct(*))))"
        ).first()
        if max_range_size is None:
            return ranks
        unresolved = broadcast_if_small(unresolved, size_in_bytes)
        is_last_scan = max_range_size <= values_per_task
        narrowed = _narrow_rank_ranges(
            values, unresolved, keys, "value" if is_last_scan else _SUB_BUCKET_SQL
        )
        ranks = ranks.filter("low <=> high").unionByName(narrowed)
        if is_last_scan:
            return ranks


def _narrow_rank_ranges(
    values: DataFrame, ranks: DataFrame, keys: Sequence[str], bucket_sql: str
) -> DataFrame:
    """Split each rank's range into sub-buckets and keep the one that contains the rank."""
    same_bucket = " AND ".join(f"v.{name} <=> r.{name}" for name in [*keys, "band"])
    passthrough_cols = [
        f"r.{name}" for name in ranks.columns if name not in ("size", "low", "high")
    ]
    return (
        values.alias("v")
        .join(
            ranks.alias("r"),
            F.expr(f"{same_bucket} AND value >= low AND value <= high"),
        )
        .groupBy(*passthrough_cols, F.expr(f"{bucket_sql} AS cell"))
        .agg(*map(F.expr, _RANGE_AGGREGATES))
        .withColumn(
            "rank", F.expr(f"rank - {_preceding_count_sql([*keys, 'p', 'place'])}")
        )
        .filter(_RANK_IN_RANGE)
        .drop("cell")
    )


def _interpolate_quantile(probability: float) -> Column:
    p = double_literal(probability)
    lower, upper = (
        f"{agg_func}(low) FILTER (WHERE p = {p})" for agg_func in ("min", "max")
    )
    return F.expr(f"{lower} + {p} * (n_values - 1) % 1 * ({upper} - {lower})")

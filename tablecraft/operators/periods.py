"""Split each key's events into periods delimited by marker events.

An event's period is the number of markers with the same key at or after it. For non-skewed keys,
this takes one window and one shuffle. A window would send all events of a skewed key to one task,
so those events are aggregated per timestamp and grouped into one-minute blocks, and each block's
running count is offset by the total of all later blocks. A task then sorts only one minute of
timestamps, or one row per minute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.columns import column, indicator
from tablecraft.operators.skew import split_skewed_keys

BLOCK_MS = 60_000


def event_phase(
    df: DataFrame, key: str, time_col: str, is_marker: Column, output_col: str = "phase"
) -> DataFrame:
    """Add a column counting the markers with the same key at or after each row's timestamp.

    ``time_col`` holds epoch milliseconds. Null timestamps compare equal and precede all others.
    Null is treated as a regular key.
    """
    non_skewed_df, skewed_df = split_skewed_keys(df, key)
    phases = (
        _periods_by_instant(skewed_df, key, [time_col], is_marker, F.lit(True))
        .filter(F.col("period") > 0)
        .select(column(key), column(time_col), "period")
        .toDF("_key", "_time", "_phase")
    )
    join_condition = column(key).eqNullSafe(F.col("_key")) & column(
        time_col
    ).eqNullSafe(F.col("_time"))
    skewed_df = skewed_df.join(phases, join_condition, "left").select(
        *map(column, df.columns), F.coalesce("_phase", F.lit(0)).alias(output_col)
    )
    return non_skewed_df.withColumn(
        output_col, _reverse_marker_count(key, [time_col], is_marker)
    ).unionByName(skewed_df)


def events_per_period(
    df: DataFrame,
    key: str,
    time_col: str,
    is_marker: Column,
    is_event: Column,
    tiebreak_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``key``, ``period`` and the ``events`` count per non-empty period; 0 is the latest.

    ``tiebreak_cols`` order rows with equal timestamps. An event still tied with a marker is
    treated as preceding it.
    """
    order = [time_col, *tiebreak_cols]
    non_skewed_df, skewed_df = split_skewed_keys(df.filter(is_marker | is_event), key)
    non_skewed_periods = non_skewed_df.withColumn("events", indicator(is_event)).select(
        column(key),
        _reverse_marker_count(key, order, is_marker).alias("period"),
        "events",
    )
    skewed_periods = _periods_by_instant(
        skewed_df, key, order, is_marker, is_event
    ).drop(*order)
    return (
        non_skewed_periods.unionByName(skewed_periods)
        .filter(F.col("events") > 0)
        .groupBy(column(key), "period")
        .agg(F.sum("events").alias("events"))
    )


def mean_events_between(
    df: DataFrame,
    key: str,
    time_col: str,
    is_marker: Column,
    is_event: Column,
    tiebreak_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row: non-empty ``periods``, total ``events`` and ``mean_events`` per period."""
    return events_per_period(df, key, time_col, is_marker, is_event, tiebreak_cols).agg(
        F.count("*").alias("periods"),
        F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.avg("events").alias("mean_events"),
    )


def _descending_order(order: Sequence[str]) -> list[Column]:
    return [column(name).desc_nulls_last() for name in order]


def _reverse_marker_count(key: str, order: Sequence[str], is_marker: Column) -> Column:
    """Compute each row's period with a window partitioned by key. Tied rows share a period."""
    window = Window.partitionBy(column(key)).orderBy(*_descending_order(order))
    return F.count_if(is_marker).over(window)


def _periods_by_instant(
    df: DataFrame, key: str, order: Sequence[str], is_marker: Column, is_event: Column
) -> DataFrame:
    """Compute ``events`` and ``period`` per combination of ``key`` and the ``order`` columns."""
    bucketed_df = df.withColumn("_block", F.floor(column(order[0]) / BLOCK_MS))
    timestamp_counts = bucketed_df.groupBy(
        column(key), "_block", *map(column, order)
    ).agg(F.count_if(is_marker).alias("_markers"), F.count_if(is_event).alias("events"))

    later_blocks_window = (
        Window.partitionBy(column(key))
        .orderBy(F.desc_nulls_last("_block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        bucketed_df.groupBy(column(key), "_block")
        .agg(F.count_if(is_marker).alias("_markers"))
        .withColumn("_markers", F.sum("_markers").over(later_blocks_window))
        .filter(F.col("_markers") > 0)
    )

    # Each block's offset is added as an extra row that sorts first and seeds the running sum.
    is_timestamp_row = F.col("events").isNotNull()
    block_window = (
        Window.partitionBy(column(key), "_block")
        .orderBy(is_timestamp_row, *_descending_order(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timestamp_counts.unionByName(block_offsets, allowMissingColumns=True)
        .withColumn("period", F.sum("_markers").over(block_window))
        .filter(is_timestamp_row)
        .drop("_block", "_markers")
    )

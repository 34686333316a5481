"""Order-dependent operators that never sort all rows for a key in a single task."""

from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.columns import column, quoted
from tablecraft.sources.scratch import cut_lineage
from tablecraft.sources.tables import (
    BROADCAST_BYTES,
    estimate_size_bytes,
    create_small_dataframe,
)

# Up to this many stored rows, a full shuffle is cheaper than finding the rows a batch affects.
FEW_STORED_ROWS = 5_000_000

# Each level of sum_squared_steps merges up to 2^16 segments, so four levels cover a 64-bit key.
_LEVEL_BITS = 16


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *, latest: bool = False
) -> DataFrame:
    """Deduplicate to the first row per key by ``order``, breaking ties on each column in turn.

    The order is ascending with nulls first, or descending with nulls last if ``latest``. Null keys
    form a group. Uses an aggregation, so each task shuffles only one row per key.
    """
    sort_struct = F.struct(*map(quoted, dict.fromkeys([*order, *df.columns])))
    first_row = F.max(sort_struct) if latest else F.min(sort_struct)
    deduped_df = df.groupBy(*map(quoted, keys)).agg(first_row.alias("_row"))
    # Read the keys from the selected row too, so a downstream join on them reshuffles this side.
    # Adaptive query execution needs that shuffle to split a skewed partition on the other side.
    return deduped_df.selectExpr(*(f"_row.{quoted(name)}" for name in df.columns))


def merge_first_per_key(
    stored_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    latest: bool = False,
) -> DataFrame:
    """Merge a batch into a table that already has one row per key, using :func:`first_per_key`.

    If the batch's key set is small enough to broadcast, stored rows for all other keys pass through
    without being sorted or shuffled.
    """
    deduplicate = partial(first_per_key, keys=keys, order=order, latest=latest)
    if stored_df.count() <= FEW_STORED_ROWS:
        return deduplicate(stored_df.unionByName(batch_df))

    incoming_df = cut_lineage(
        deduplicate(batch_df.select(*map(column, stored_df.columns)))
    )
    # Wrap the keys in a struct to make the join null-safe.
    key_struct = F.struct(*map(column, keys))
    keys_df = incoming_df.select(key_struct.alias("_keys"))
    if estimate_size_bytes(keys_df) > BROADCAST_BYTES:
        return deduplicate(stored_df.unionByName(incoming_df))

    unmatched_df, matched_df = (
        stored_df.join(F.broadcast(keys_df), key_struct == F.col("_keys"), how)
        for how in ("left_anti", "left_semi")
    )
    return unmatched_df.unionByName(deduplicate(matched_df.unionByName(incoming_df)))


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add a global, 1-based row number following ``order``.

    Rows are range-partitioned, then sorted and numbered within each partition. Only each
    partition's first ID and row count are collected to the driver.
    """
    sorted_df = cut_lineage(
        df.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partitions = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partitions), initial=1)
    offsets_df = create_small_dataframe(
        df.sparkSession,
        [
            (index, start - first_id)
            for (index, first_id, _), start in zip(partitions, starts)
        ],
        "_range int, _shift bigint",
    )
    row_num = F.col("_serial") + F.col("_shift")
    return sorted_df.join(offsets_df, "_range").select(
        *map(column, df.columns), row_num.alias(name)
    )


def sum_squared_steps(df: DataFrame, key: str, value: str) -> DataFrame:
    """Sum the squared differences between successive values into a single ``squared_steps`` row.

    ``key`` is a unique integer column that defines the order. This is a tree aggregation: segments
    of adjacent keys are reduced to their first value, last value and partial sum, then merged the
    same way at each level.
    """
    segments_df = df.select(
        # Flip the sign bit so that unsigned shifts keep negative keys before positive ones.
        column(key).cast("bigint").bitwiseXOR(-(2**63)).alias("position"),
        column(value).alias("first"),
        column(value).alias("last"),
        F.lit(0.0).alias("squared_steps"),
    )
    window = Window.partitionBy("parent").orderBy("position")
    boundary_diff = F.coalesce(F.col("first") - F.lag("last").over(window), F.lit(0.0))
    for _ in range(64 // _LEVEL_BITS):
        segments_df = (
            segments_df.withColumn(
                "parent", F.shiftrightunsigned("position", _LEVEL_BITS)
            )
            .withColumn("gap", boundary_diff)
            .groupBy("parent")
            .agg(
                F.min_by("first", "position").alias("first"),
                F.max_by("last", "position").alias("last"),
                F.sum(F.col("squared_steps") + F.col("gap") * F.col("gap")).alias(
                    "squared_steps"
                ),
            )
            .withColumnRenamed("parent", "position")
        )
    return segments_df.select("squared_steps")

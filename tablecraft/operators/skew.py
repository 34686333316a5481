"""Skew handling for cases that adaptive query execution (AQE) does not cover.

AQE splits join partitions with large inputs. It does not help with windows, or with joins where a
modest input fans out into a huge output. Keys that cause either problem are detected from row
counts and processed separately. Results are the same whether or not a key is treated as skewed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import column
from tablecraft.operators.joins import join_exists, join_missing, join_on
from tablecraft.operators.profile import value_counts
from tablecraft.session import get_shuffle_partitions
from tablecraft.sources.scratch import cut_lineage

# A join key that produces more row pairs than this is salted into grid cells of about this size.
PAIRS_PER_CELL = 100_000
# Up to this many left rows per key, fan-out is low enough that input size reflects the join's cost.
_SMALL_ROW_COUNT = 16


def split_skewed_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with non-skewed keys and rows with skewed keys.

    A key is skewed if it alone would fill over half an average shuffle partition. At any table
    size, there are fewer skewed keys than twice the partition count, so they are collected to the
    driver and used as a filter. Null is treated as a regular key.
    """
    key_counts = value_counts(df, [key], "_size")
    num_partitions = get_shuffle_partitions(df.sparkSession)
    skew_threshold = key_counts.agg(F.sum("_size")).scalar() / (2 * num_partitions)
    skewed_keys = [
        row[0] for row in key_counts.filter(F.col("_size") > skew_threshold).collect()
    ]

    is_skewed = column(key).isin(skewed_keys) if skewed_keys else F.lit(False)
    if None in skewed_keys:
        is_skewed |= column(key).isNull()
    return df.filter(~is_skewed.eqNullSafe(True)), df.filter(is_skewed)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    pairs_per_cell: int = PAIRS_PER_CELL,
) -> DataFrame:
    """Run :func:`join_on` with salting for many-to-many keys. Pass the smaller side as ``left``.

    Each key with a high fan-out gets its own salt grid, whose cells are distributed across tasks.
    If there are no such keys, the overhead is usually one count of the left side's keys.
    """
    left_counts = _count_rows_per_key(left, list(on), "_left_rows").filter(
        F.col("_left_rows") > _SMALL_ROW_COUNT
    )
    if left_counts.isEmpty():
        return join_on(left, right, on)

    right_to_left = {right_key: left_key for left_key, right_key in on.items()}
    right_counts = _count_rows_per_key(
        join_exists(right, left_counts, right_to_left),
        list(right_to_left),
        "_right_rows",
    )
    key_counts = left_counts.join(right_counts.toDF(*on, "_right_rows"), list(on))
    grids = cut_lineage(plan_salt_grids(key_counts, pairs_per_cell))
    if grids.isEmpty():
        return join_on(left, right, on)
    non_skewed_df = join_missing(left, grids, {key: key for key in on})
    return join_on(non_skewed_df, right, on).union(
        _join_on_salt_grids(left, right, on, grids)
    )


def _count_rows_per_key(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    return value_counts(df.select(*map(column, keys)).dropna(), keys, count_col)


def plan_salt_grids(key_counts: DataFrame, pairs_per_cell: int) -> DataFrame:
    """Compute the number of left and right salt buckets for keys exceeding ``pairs_per_cell``.

    Each side is replicated once per bucket of the other, which is cheapest when cells are square.
    The cell count grows with a key's row pairs, capped at a few cells per shuffle partition.
    """
    left_count = F.col("_left_rows").cast("double")
    right_count = F.col("_right_rows")
    max_cells = 4 * get_shuffle_partitions(key_counts.sparkSession)
    num_cells = F.least(
        F.ceil(left_count * right_count / pairs_per_cell), F.lit(max_cells)
    )
    num_left_buckets = F.least(
        F.ceil(F.sqrt(num_cells * left_count / right_count)), num_cells
    )
    bucket_counts = {
        "_left_parts": num_left_buckets,
        "_right_parts": F.ceil(num_cells / num_left_buckets),
    }
    return (
        key_counts.filter(num_cells > 1)
        .withColumns(bucket_counts)
        .drop("_left_rows", "_right_rows")
    )


def _join_on_salt_grids(
    left: DataFrame, right: DataFrame, on: Mapping[str, str], grids: DataFrame
) -> DataFrame:
    """Join the rows whose keys have a salt grid.

    Each left record is replicated across one grid row and each right record across one grid
    column, so every pair matches in exactly one cell.
    """
    salt_keys = {"_left_line": "_right_line", "_left_column": "_right_column"}
    join_keys = {**on, **salt_keys}

    def add_salt(
        df: DataFrame, key_cols: list[str], random_salt: tuple, replicated_salt: tuple
    ) -> DataFrame:
        joined_df = df.join(
            grids.toDF(*key_cols, "_left_parts", "_right_parts"), key_cols
        )
        # Materialize the random salt; otherwise a retried task would generate different values.
        salted_df = cut_lineage(
            joined_df.withColumn(
                random_salt[0], F.floor(F.rand() * F.col(random_salt[1]))
            )
        )
        exploded_salt = F.explode(
            F.sequence(F.lit(0), F.col(replicated_salt[1]) - 1)
        ).alias(replicated_salt[0])
        return salted_df.select(*map(column, df.columns), random_salt[0], exploded_salt)

    grid_height_col = "_left_parts"
    grid_width_col = "_right_parts"
    left = add_salt(
        left,
        list(on),
        ("_left_line", grid_height_col),
        ("_left_column", grid_width_col),
    )
    right = add_salt(
        right,
        list(on.values()),
        ("_right_column", grid_width_col),
        ("_right_line", grid_height_col),
    )
    # An explicit partition count prevents AQE from coalescing partitions with small inputs.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left = left.repartition(num_partitions, *map(column, join_keys))
    right = right.repartition(num_partitions, *map(column, join_keys.values()))
    return join_on(left, right, join_keys).drop(*salt_keys, *salt_keys.values())

"""Helpers for joins and unions that take more than one Spark call.

None of them forces a broadcast. Spark automatically broadcasts a side that is small enough;
otherwise, adaptive query execution (AQE) splits skewed partitions across multiple tasks.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import column, quoted
from tablecraft.sources.tables import create_small_dataframe


def _join_on_keys(
    left: DataFrame, right: DataFrame, on: Mapping[str, str], how: str
) -> DataFrame:
    aliases = [f"_key{i}" for i in range(len(on))]
    # AQE cannot split the right side of a semi or anti join, so deduplicate its keys first.
    # Deduplicating them as a struct gives the join its own shuffle on that side, without which
    # AQE will not split a skewed partition on the left.
    key_struct = F.struct(
        *(column(key).alias(alias) for key, alias in zip(on.values(), aliases))
    )
    keys_df = right.select(key_struct.alias("keys")).distinct().select("keys.*")
    return left.join(
        keys_df, [left[quoted(k)] == keys_df[a] for k, a in zip(on, aliases)], how
    )


def join_exists(left: DataFrame, right: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Return each matching left row once (semi join). ``on`` maps left to right columns."""
    return _join_on_keys(left, right, on, "left_semi")


def join_missing(left: DataFrame, right: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Return unmatched left rows (anti join). Null keys never match, so their rows are included."""
    return _join_on_keys(left, right, on, "left_anti")


def join_on(left: DataFrame, right: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Inner join on differently named keys, keeping the columns from both sides."""
    return left.join(
        right, [left[quoted(a)] == right[quoted(b)] for a, b in on.items()]
    )


def merge_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Inner join, keeping one copy of the join keys and suffixing other overlapping columns."""
    overlapping_columns = (set(left.columns) & set(right.columns)) - set(on)
    left, right = (
        df.withColumnsRenamed({name: name + suffix for name in overlapping_columns})
        for df, suffix in zip((left, right), suffixes)
    )
    return left.join(right, list(on))


def lookup_rows_by_key(df: DataFrame, key: str, values: Sequence) -> DataFrame:
    """Look up rows for a short list of keys, in list order, adding ``list_position`` and ``found``.

    The list is also pushed down to the scan as a filter, so only the requested rows are joined.
    """
    key_type = df.schema[key].dataType.simpleString()
    keys_df = create_small_dataframe(
        df.sparkSession,
        enumerate(values, start=1),
        f"list_position int, {quoted(key)} {key_type}",
    )
    matched_df = df.filter(column(key).isin(list(values))).withColumn(
        "found", F.lit(True)
    )
    data_cols = [column(name) for name in df.columns if name != key]
    return (
        keys_df.join(matched_df, key, "left")
        .select(
            "list_position",
            column(key),
            F.col("found").isNotNull().alias("found"),
            *data_cols,
        )
        .orderBy("list_position")
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    if not dfs:
        raise ValueError("there is nothing to stack")
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union named DataFrames, recording each row's source name in a leading ``tag_col`` column."""
    return union_all(
        [
            df.drop(tag_col).select(F.lit(name).alias(tag_col), "*")
            for name, df in dfs.items()
        ]
    )

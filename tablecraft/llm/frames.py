"""Shared DataFrame helpers for corpus operators: row keys and salted joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import ColumnOrName, column
from tablecraft.session import get_shuffle_partitions

HotKeys = dict[int, int]


def normalize_text(text: ColumnOrName = "text") -> Column:
    """Replace invalid UTF-8 bytes and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(column(text)), F.lit(""))


def row_key() -> Column:
    """Build a composite key of ID and text hash to distinguish rows with null or duplicate IDs."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def find_hot_keys(df: DataFrame, key: str, count_col: str) -> HotKeys:
    """Return the salt bucket count for each key with more rows than half a shuffle partition.

    ``count_col`` holds the row count per key. The result is keyed by hash and always has fewer than
    two entries per shuffle partition.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    max_rows = df.agg(F.ceil(F.sum(count_col) / (2 * num_partitions))).scalar()
    buckets = df.select(
        F.xxhash64(key), F.ceil(F.try_divide(count_col, max_rows)).alias("parts")
    )
    return dict(buckets.filter("parts > 1").collect())


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, salting hot keys to spread them across tasks."""
    if not hot_keys:
        return df.join(lookup_df, key, how)

    values_sql = ", ".join(
        f"({key_hash}L, {buckets}L)" for key_hash, buckets in hot_keys.items()
    )
    hot_keys_df = F.broadcast(
        df.sparkSession.sql(f"VALUES {values_sql} AS hot(_hot, _parts)")
    )
    num_buckets = F.coalesce("_parts", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(hot_keys_df, F.xxhash64(key) == F.col("_hot"), "left")
        return joined_df.select(*input_df.columns, salt.alias("_salt"))

    salted_df = add_salt(df, F.pmod(F.xxhash64(*df.columns), num_buckets))
    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")

"""Deterministic train/test splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.keys import hash_fraction

SPLIT, TRAIN, TEST = "split", "train", "test"


def train_test_split(
    df: DataFrame, keys: Sequence[str], test_share: float, seed: int
) -> DataFrame:
    """Add a ``split`` column that assigns each row to ``train`` or ``test``.

    The assignment depends only on a hash of the seed and the row's key, so it is stable when rows
    are added or repartitioned or a task is retried. ``test_share`` is met only approximately.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    is_test = hash_fraction(seed, keys) < test_share
    return df.withColumn(SPLIT, F.when(is_test, TEST).otherwise(TRAIN))


def select_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split, without the ``split`` column."""
    return df.filter(F.col(SPLIT) == split_name).drop(SPLIT)


def get_train_test_sets(df: DataFrame) -> dict[str, DataFrame]:
    """Return the train and test DataFrames, keyed by split name."""
    return {split_name: select_split(df, split_name) for split_name in (TRAIN, TEST)}

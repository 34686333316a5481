from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablecraft.operators.skew import (
    PAIRS_PER_CELL,
    plan_salt_grids,
    salted_join,
    split_skewed_keys,
)
from tablecraft.session import session_settings
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

RARE_KEYS = [f"k{i}" for i in range(60)]


@pytest.mark.parametrize(
    ("hot", "rare"), [(["a"], [None]), ([None], []), (["a", None], [""])]
)
def test_split_isolates_skewed_keys_and_preserves_all_rows(table, hot, rare):
    skewed_rows = [(key,) for key in hot * 30]
    regular_rows = [(key,) for key in [*rare, *RARE_KEYS]]
    regular_df, skewed_df = split_skewed_keys(
        table("k string", *skewed_rows, *regular_rows), "k"
    )
    assert_rows_equal(regular_df, regular_rows)
    assert_rows_equal(skewed_df, skewed_rows)


@pytest.mark.parametrize("keys", [[None, *RARE_KEYS], []])
def test_uniformly_distributed_keys_are_not_skewed(table, keys):
    df = table("k string", *([key] for key in keys))
    regular_df, skewed_df = split_skewed_keys(df, "k")
    assert_rows_equal(regular_df, df)
    assert_rows_equal(skewed_df, [])


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_salted_join_returns_all_matches_and_spreads_skewed_keys_across_partitions(
    spark, table, broadcast_bytes
):
    """Key 0 is skewed on both sides and has duplicate rows; keys 1 and 2 are skewed on one side."""
    left = [
        (key, n % 7) for n, key in enumerate([0] * 90 + [1] * 20 + [2, 3] + [None] * 20)
    ]
    right = [
        (key, n % 5) for n, key in enumerate([0] * 80 + [2] * 20 + [1, 4] + [None] * 20)
    ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        joined_df = salted_join(
            table("k int, a int", *left),
            table("key int, b int", *right),
            {"k": "key"},
            10,
        )
        actual = collect_rows(joined_df.withColumn("task", F.spark_partition_id()))

    expected = [
        (*a, *b) for a in left for b in right if a[0] == b[0] and a[0] is not None
    ]
    assert joined_df.columns == ["k", "a", "key", "b"]
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert max(Counter(row[-1] for row in actual).values()) < len(expected) / 2


def test_salted_join_skips_salting_without_skewed_keys(table):
    left = table("k int", [1], [1], [None])
    right = table("key int", [1], [2], [None])
    joined_df = salted_join(left, right, {"k": "key"})
    assert_rows_equal(joined_df, [(1, 1), (1, 1)])
    assert "Union" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("partitions", ["64", "8000"])
def test_salt_grid_size_depends_on_key_counts_not_shuffle_partitions(
    spark, table, partitions
):
    schema = "k int, _left_rows bigint, _right_rows bigint"
    key_counts = table(
        schema, (1, 257, 257), (2, 256, 20_000), (3, 1000, 900), (4, 10**6, 1)
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        grids = plan_salt_grids(key_counts, PAIRS_PER_CELL)
    assert_rows_equal(grids, [(2, 1, 52), (3, 4, 3), (4, 10, 1)])

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecraft.operators import ordering
from tablecraft.operators.ordering import first_per_key, number_rows, sum_squared_steps
from tablecraft.session import session_settings
from tests.support import assert_rows_equal, get_physical_plan


def test_first_and_latest_row_per_key(table):
    rows = [
        ("a", 2, "z"),
        ("a", 2, "é"),
        ("a", None, "x"),
        (None, 1, "b"),
        (None, 1, None),
    ]
    df = table("k string, t int, v string", *rows, *rows)
    assert_rows_equal(
        first_per_key(df, ["k"], ["t"]), [("a", None, "x"), (None, 1, None)]
    )
    assert_rows_equal(
        first_per_key(df, ["k"], ["t"], latest=True), [("a", 2, "é"), (None, 1, "b")]
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, table):
    values = random.Random(1).sample(range(1000), 200)
    df = table("v int", *([value] for value in [*values, None]))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = number_rows(df, [F.desc_nulls_last("v")], "place")
    assert_rows_equal(
        numbered.select("place", "v"), list(enumerate([*sorted(values)[::-1], None], 1))
    )


def test_sum_squared_steps_matches_numpy_across_full_bigint_key_range(table):
    rng = random.Random(2)
    keys = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (4, 17, 33, 49, 63)
        for _ in range(40)
    }
    rows = [(key, rng.gauss(0, 1)) for key in keys | {-(2**63), 2**63 - 1}]
    expected = (np.diff([value for _, value in sorted(rows)]) ** 2).sum()
    result = sum_squared_steps(table("id bigint, v double", *rows), "id", "v")
    assert [row.squared_steps for row in result.collect()] == [pytest.approx(expected)]


@pytest.mark.parametrize(
    ("few_rows", "broadcast_bytes", "passes_through"),
    [(100, 1000, False), (0, 0, False), (0, 1000, True)],
)
def test_all_merge_strategies_return_same_rows(
    table, monkeypatch, few_rows, broadcast_bytes, passes_through
):
    monkeypatch.setattr(ordering, "FEW_STORED_ROWS", few_rows)
    monkeypatch.setattr(ordering, "BROADCAST_BYTES", broadcast_bytes)
    existing = table(
        "k string, t int", ("idle", 5), ("kept", 5), ("beaten", 5), (None, 5)
    )
    batch = table(
        "t int, k string", (6, "kept"), (4, "beaten"), (None, None), *[(1, "new")] * 2
    )
    merged = ordering.merge_first_per_key(existing, batch, ["k"], ["t"])
    assert ("LeftAnti" in get_physical_plan(merged)) == passes_through
    assert_rows_equal(
        merged, [("idle", 5), ("kept", 5), ("beaten", 4), (None, None), ("new", 1)]
    )

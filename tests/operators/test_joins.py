import pytest

from tablecraft.operators import joins
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def left(table):
    return table("k string, n int", ("a", 1), ("a", 1), ("b", 2), (None, 3))


@pytest.fixture
def right(table):
    return table("key string", ["a"], ["a"], ["B"], [None])


def test_duplicate_right_keys_fan_out_inner_join_but_not_semi_join(left, right):
    assert_rows_equal(
        joins.join_on(left, right, {"k": "key"}).select(*left.columns), [("a", 1)] * 4
    )
    assert_rows_equal(joins.join_exists(left, right, {"k": "key"}), [("a", 1)] * 2)


def test_anti_join_treats_null_keys_as_unmatched(left, right):
    assert_rows_equal(
        joins.join_missing(left, right, {"k": "key"}), [("b", 2), (None, 3)]
    )


def test_semi_join_supports_self_join_on_composite_key(left):
    assert_rows_equal(
        joins.join_exists(left, left.filter("n = 2"), {"k": "k", "n": "n"}), [("b", 2)]
    )


def test_merge_keeps_join_keys_once_and_suffixes_overlapping_columns(table):
    sales_df = table("day int, city string, sales int", (1, "A", 5), (2, "A", 6))
    merged = joins.merge_on(sales_df, table("city string, day int", ("B", 1)), ["day"])
    assert merged.columns == ["day", "city_x", "sales", "city_y"]
    assert_rows_equal(merged, [(1, "A", 5, "B")])


def test_lookup_rows_by_key_preserves_requested_order(table):
    df = table("id bigint, v string", (1, "one"), (2, None), (3, "three"))
    assert collect_rows(joins.lookup_rows_by_key(df, "id", [3, 9, 2, 3])) == [
        (1, 3, True, "three"),
        (2, 9, False, None),
        (3, 2, True, None),
        (4, 3, True, "three"),
    ]


def test_union_tagged_matches_columns_by_name(table):
    dfs_by_tag = {
        "x": table("a int, b int", (1, 2), (1, 2)),
        "y": table("b int, tag string", (3, "old")),
    }
    assert_rows_equal(
        joins.union_tagged(dfs_by_tag, "tag"),
        [("x", 1, 2), ("x", 1, 2), ("y", None, 3)],
    )
    with pytest.raises(ValueError, match="nothing"):
        joins.union_tagged({}, "tag")

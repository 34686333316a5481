import math

from tablecraft.functions import numbers
from tablecraft.functions.columns import column, indicator, lookup
from tests.support import collect_rows


def collect_values(df, expression):
    return [row[0] for row in df.select(expression).collect()]


def test_finite_or_null_replaces_nan_and_infinities(table):
    df = table("v double", [1.5], [math.nan], [math.inf], [-math.inf], [None])
    assert collect_values(df, numbers.finite_or_null("v")) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_safe_divide_returns_zero_for_zero_denominator(table):
    df = table("a double, b double", (5, 0), (None, 0), (5, None), (1, -0.0), (1, 4))
    assert collect_values(df, numbers.safe_divide("a", "b")) == [0, 0, None, 0, 0.25]


def test_round_half_even_uses_binary_float_value(table):
    df = table("v double", [0.125], [1.015], [0.375], [None])
    assert collect_values(df, numbers.round_half_even("v")) == [0.12, 1.01, 0.38, None]


def test_weighted_measure_is_null_if_any_input_is_null(table):
    df = table(
        "base double, weight int, extra double", (1.234, 3, 0.5), (1.0, None, 0.5)
    )
    assert collect_values(
        df, numbers.weighted_measure("base", ["weight"], ["extra"])
    ) == [4.2, None]


def test_fixed_width_bin_floors_negative_values(table):
    df = table("age int", [-1], [0], [4], [5], [None])
    assert collect_values(df, numbers.fixed_width_bin("age", 4.91)) == [
        -1,
        0,
        0,
        1,
        None,
    ]


def test_equal_width_bin_assigns_maximum_to_last_bin(table):
    df = table("v double", [0], [4.9], [5], [10], [None])
    assert collect_values(df, numbers.equal_width_bin("v", 0, 10, 2)) == [
        0,
        0,
        1,
        1,
        None,
    ]
    assert collect_values(df.limit(1), numbers.equal_width_bin("v", 0, 0, 2)) == [0]


def test_special_characters_in_column_names_are_escaped(table):
    df = table("`a.b` double, `Long-term ``Debt` int", (0.1, 2))
    combination = numbers.linear_combination({"a.b": 1e-7, "Long-term `Debt": -3}, 0.5)
    assert collect_values(df, combination) == [0.5 + 0.1 * 1e-7 - 6]


def test_lookup_and_indicator_with_unknown_values(table):
    df = table("label string", ["Low"], ["low"], [None])
    encoded_df = df.select(
        lookup("label", {"Low": 0, "High": 2}), indicator(column("label") == "Low")
    )
    assert collect_rows(encoded_df) == [(0, 1), (None, 0), (None, 0)]

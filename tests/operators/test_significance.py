import math

import pytest

from tablecraft.operators.significance import chi_square_test, welch_t_test
from tests.support import assert_rows_equal


def run_welch_t_test(table, sample_a, sample_b):
    rows = [
        *(("a", v) for v in sample_a),
        *(("b", v) for v in sample_b),
        ("c", 1e9),
        (None, 1e9),
    ]
    return welch_t_test(table("g string, v double", *rows), "v", "g", "a", "b")


def run_chi_square_test(table, counts):
    cells = [
        (str(r), str(c), n) for r, row in enumerate(counts) for c, n in enumerate(row)
    ]
    rows = [(r, c) for r, c, n in cells for _ in range(n)]
    return chi_square_test(table("r string, c string", *rows, ("0", None)), "r", "c")


def select_test_result(df):
    return df.select("statistic", "degrees_of_freedom", "p_value").distinct()


def test_welch_matches_closed_form_with_two_degrees_of_freedom(table):
    t = -3 / math.sqrt(2)
    p_value = 1 - abs(t) / math.sqrt(2 + t * t)
    result = run_welch_t_test(table, [1, 3, None, math.nan], [4, 6, math.inf])
    assert_rows_equal(result, [(2, 2, 2.0, 5.0, t, 2.0, p_value)])


def test_welch_degrees_of_freedom_ignore_zero_variance_group(table):
    result = run_welch_t_test(table, [1, 2, 6], [4, 4, 4, 4, 4]).select(
        "t_value", "degrees_of_freedom"
    )
    assert_rows_equal(result, [(-1 / math.sqrt(7 / 3), 2.0)])


@pytest.mark.parametrize(
    ("first", "second", "described"),
    [
        ([1], [2, 4], (1, 2, 1.0, 3.0)),
        ([], [2, 4], (0, 2, None, 3.0)),
        ([1, 1], [2, 2], (2, 2, 1.0, 2.0)),
    ],
)
def test_welch_returns_nulls_when_undefined(table, first, second, described):
    assert_rows_equal(
        run_welch_t_test(table, first, second), [(*described, None, None, None)]
    )


def test_chi_square_applies_continuity_correction_to_2x2_tables(table):
    p_value = math.erfc(math.sqrt(5.4 / 2))
    assert_rows_equal(
        select_test_result(run_chi_square_test(table, [[10, 20], [20, 10]])),
        [(5.4, 1, p_value)],
    )
    assert_rows_equal(
        select_test_result(run_chi_square_test(table, [[5, 5], [5, 6]])),
        [(0.0, 1, 1.0)],
    )


def test_chi_square_includes_zero_count_cells(table):
    result = run_chi_square_test(table, [[4, 0, 2], [0, 4, 2]])
    assert_rows_equal(
        result.select("observed", "expected"), [(0, 2.0), (2, 2.0), (4, 2.0)] * 2
    )
    assert_rows_equal(select_test_result(result), [(8.0, 2, math.exp(-4))])


def test_chi_square_handles_single_category_and_empty_input(table):
    assert_rows_equal(
        select_test_result(run_chi_square_test(table, [[3, 4]])), [(0.0, 0, 1.0)]
    )
    assert_rows_equal(run_chi_square_test(table, []), [])

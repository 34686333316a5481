import math

import pytest
from pyspark.sql import functions as F

from tablecraft.operators import cleaning
from tests.support import SPARK_EXCEPTIONS, assert_rows_equal


@pytest.fixture
def gaps(table):
    rows = [(1, "a", 1.0), (2, "", math.inf), (3, None, 1.0), (4, "a", math.nan)]
    return table("id int, text string, v double", *rows)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_nan_is_missing_by_default_and_empty_strings_are_opt_in(gaps):
    assert ids(gaps.filter(cleaning.is_incomplete(gaps))) == [3, 4]
    assert ids(cleaning.drop_missing(gaps)) == [1, 2]
    assert ids(cleaning.drop_missing(gaps, ["text"], blank=True)) == [1, 4]


def test_infinity_is_missing_only_when_finite_values_are_required(gaps):
    assert ids(cleaning.nan_to_null(gaps).filter("v IS NULL")) == [4]
    assert ids(cleaning.non_finite_to_null(gaps).filter("v IS NULL")) == [2, 4]
    assert ids(cleaning.filter_finite_rows(gaps, ["id", "v"])) == [1, 3]


def test_conform_to_schema_selects_and_casts_by_name(table):
    df = table("extra int, N string, v double", (0, "12", -2.9), (0, "many", None))
    conformed = cleaning.conform_to_schema(df, "v int, n bigint, absent date")
    assert conformed.dtypes == [("v", "int"), ("n", "bigint"), ("absent", "date")]
    assert_rows_equal(conformed, [(-2, 12, None), (None, None, None)])


def test_repair_sign(table):
    repaired = cleaning.repair_sign(
        table("a double, b int", (-1.5, -2), (None, 3)), ["a"]
    )
    assert_rows_equal(repaired, [(1.5, -2), (None, 3)])


def test_label_rules_are_applied_sequentially(table):
    df = table("t string", ["one ALPHA"], [" other "], [None])
    relabelled = cleaning.canonicalize_labels(
        df, "t", {"alpha": "beta", "bet": "Gamma"}
    )
    assert_rows_equal(relabelled, [("Gamma",), (" other ",), (None,)])


def test_violations_are_listed_and_counted_per_rule(table):
    df = table("v int", [-1], [3], [None], [2])
    rules = {
        "negative": F.col("v") < 0,
        "odd": F.col("v") % 2 != 0,
        "huge": F.col("v") > 99,
    }
    assert_rows_equal(
        cleaning.rule_violations(df, rules), [("negative", -1), ("odd", -1), ("odd", 3)]
    )
    assert_rows_equal(
        cleaning.violation_counts(df, rules), [("negative", 1), ("odd", 2), ("huge", 0)]
    )


def test_enforce_rules_returns_valid_rows_or_raises_with_rule_name(table):
    df = table("v int", [1], [None])
    assert_rows_equal(cleaning.enforce_rules(df, {"negative": F.col("v") < 0}), df)
    with pytest.raises(SPARK_EXCEPTIONS, match="rule positive"):
        cleaning.enforce_rules(df, {"positive": F.col("v") > 0}).collect()

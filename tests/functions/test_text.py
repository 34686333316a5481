import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecraft.functions import text
from tablecraft.sources.tables import from_values


def apply_to_values(spark, function, values):
    return [
        row[0] for row in from_values(spark, values).select(function("value")).collect()
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (text.strip_text, {" \t a  b\xa0\n": "a  b", "": "", "\N{EM SPACE}": ""}),
        (text.collapse_whitespace, {" 1 Elm\r\n Lane\xa0\t7 ": "1 Elm Lane 7"}),
        (text.title_text, {"e\u0301VA": "E\u0301Va"}),
        (text.digits_only, {"+1-555-010-0000x12": "1555010000012", "none": ""}),
        (
            text.title_text,
            {
                "o'neil mc-DONALD 3rd": "O'Neil Mc-Donald 3Rd",
                "éVA  åS": "Éva  Ås",
                "": "",
            },
        ),
    ],
)
def test_text_cleaning_returns_expected_values(spark, function, cases):
    assert apply_to_values(spark, function, [*cases, None]) == [*cases.values(), None]


def test_white_space_matches_unicode_property():
    bmp_characters = "".join(map(chr, range(0x10000)))
    assert text.WHITE_SPACE == "".join(
        regex.findall(r"\p{White_Space}", bmp_characters)
    )


def test_contains_text_matches_literal_substring(spark):
    values = ["by E.MAIL (x)", "by e-mail (x)", None]
    actual = apply_to_values(
        spark, lambda value: text.contains_text(value, "e.mail (x"), values
    )
    assert actual == [True, False, None]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.text("aZéÖßΣς1'- \t\n\xa0"), min_size=20, max_size=20))
def test_text_cleaning_is_idempotent(spark, values):
    for function in (
        text.strip_text,
        text.collapse_whitespace,
        text.title_text,
        text.digits_only,
    ):
        cleaned = apply_to_values(spark, function, values)
        assert apply_to_values(spark, function, cleaned) == cleaned
